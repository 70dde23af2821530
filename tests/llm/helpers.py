"""Small tables for the corpus tests. All texts are made up for the tests."""

import random

DOC_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, sources=None):
    """Documents 0, 1, 2, ... with the given texts."""
    sources = sources or ["web"] * len(texts)
    rows = [(i, t, "en", s, None if t is None else len(t)) for i, (t, s) in enumerate(zip(texts, sources, strict=True))]
    return spark.createDataFrame(rows, DOC_SCHEMA)


def words(rng: random.Random, n: int, vocabulary: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


def near_copies(rng: random.Random, base: list[str], copies: int, edits: int) -> list[str]:
    """Copies of a text with up to ``edits`` words replaced in each."""
    out = []
    for _ in range(copies):
        copy = list(base)
        for _ in range(rng.randrange(edits + 1)):
            copy[rng.randrange(len(copy))] = f"x{rng.randrange(10**9)}"
        out.append(" ".join(copy))
    return out
