"""Readers and writers: raw text lines in, text and Parquet results out."""

from cinegrid.sources.lines import read_text_lines
from cinegrid.sources.text_sinks import (
    key_value_line,
    read_key_value_tsv,
    read_lines,
    tuple_line,
    write_key_value_tsv,
    write_lines,
    write_tuples,
)

__all__ = [
    "key_value_line",
    "read_key_value_tsv",
    "read_lines",
    "read_text_lines",
    "tuple_line",
    "write_key_value_tsv",
    "write_lines",
    "write_tuples",
]
