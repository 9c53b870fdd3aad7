"""Small corpora that the tests build, with the odd rows every operator must take."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, found string, row long, `end` int"


def prose(rng: random.Random, words: int, stock: int = 4000) -> str:
    """Made-up prose of random words with punctuation and line breaks."""
    out = []
    for _ in range(words):
        n = rng.randrange(stock)
        word = "".join("aeioubdglmnrstß"[(n // 15**k) % 15] for k in range(1 + n % 5))
        out.append(word.capitalize() if rng.random() < 0.1 else word)
        out.append(rng.choice([" "] * 12 + [", ", ". ", "\n", "  ", "\t"]))
    return "".join(out)


def odd_texts() -> list[str | None]:
    return [None, "", "   \n\t ", "one", "one two", "é ß", "a\x00b c", "x " * 30_000, "...", "\n\n\n", "one"]


def frame(spark, texts, ids=None):
    """Documents with these texts, and further columns whose names clash with those inside the operators."""
    ids = range(len(texts)) if ids is None else ids
    rows = [(i, t, None, "s", None, "f", 7, 3) for i, t in zip(ids, texts, strict=True)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)
