"""Small document tables for the tests; all texts, credentials and addresses are made up."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, source string, dropped string"


def documents(spark, texts, source=None):
    """One row per text, with a column whose name an operator might use itself."""
    rows = [(i, text, source(i) if source else "s", "x") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(words))


#: Null, empty, blank, one word, non-ASCII, control characters, and a very long text.
ODD = [None, "", " \n\t ", "word", "Ünïcode ▁ 漢字 🙂\x0b\x85x", "a" * 300_000, "tie tie tie\ntie tie tie", "tie tie tie\ntie tie tie"]
