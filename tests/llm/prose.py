import random


def prose(seed, n):
    """Invented words, some frequent and many rare."""
    draw = random.Random(seed)
    return " ".join(draw.choice(("the", "of", "and")) if draw.random() < 0.3 else f"w{draw.randrange(5000)}" for _ in range(n))
