"""Rounding for fixed-point text of many numbers at once."""

from __future__ import annotations

import numpy as np

#: Doubles from here on have no digits beyond the third decimal to round.
WHOLE_FROM = 1e12


def round_half_up(values: np.ndarray, decimals: int = 3) -> np.ndarray:
    """Values that ``%.<decimals>f`` prints with ties rounded away from zero.

    Negative zero becomes zero. Values of ``WHOLE_FROM`` or more are returned
    as they are.
    """
    small = np.abs(values) < WHOLE_FROM
    scaled = np.abs(np.where(small, values, 0.0)) * 10**decimals
    whole = np.floor(scaled)
    whole += scaled - whole >= 0.5
    rounded = np.where(small, np.copysign(whole / 10**decimals, values), values)
    return np.where(values == 0, 0.0, rounded)
