"""Small document tables for the text operators, odd rows included. All texts are made up for the tests."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, Score string, node string"


def documents(spark, texts, sources=None, langs=None):
    """Rows numbered from 0; the last two columns clash with names that operators use."""
    rows = [(k, t, langs[k] if langs else None, sources[k] if sources else "a", len(t or ""), "own", "own")
            for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def prose(seed: int, words: int, vocabulary: int = 400) -> str:
    r = random.Random(seed)
    return " ".join(f"w{r.randrange(vocabulary)}" for _ in range(words))


def odd_texts() -> list[str | None]:
    """Nulls, empty and blank texts, one word, repeats, a very long text and one of a single letter."""
    long = prose(1, 30_000)
    return [None, "", " \n\t", "word", "Word", "é É ß", prose(2, 50), prose(2, 50), prose(2, 50).upper(), long,
            long + " end", "a" * 5000, "\0\x01 x"]
