"""Small invented document tables for the text operators."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, first_id: int = 0):
    """A documents table of the given texts, with ascending ids."""
    rows = [(first_id + i, t, None, None, None if t is None else len(t)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def prose(seed: int, words: int, vocabulary: int = 4000) -> str:
    """Invented prose; the same seed gives the same text."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(words))


def edited(text: str, seed: int, edits: int) -> str:
    """The text with some words replaced by new ones."""
    rng = random.Random(seed)
    words = text.split(" ")
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10 ** 9)}"
    return " ".join(words)
