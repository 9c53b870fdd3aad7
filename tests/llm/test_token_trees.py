import random

import pytest
from pyspark.sql import functions as F

from kinora.llm.token_trees import (
    BYTE_VOCABULARY, SEGMENT_CHARS, TokenTree, count_tokens, edited, join_edits, segments, token_trees
)
from kinora.llm.word_tokens import tokenizer_path
from tests.llm.corpus import frame, odd_texts, prose


@pytest.fixture(scope="module")
def vocabulary():
    return tokenizer_path(BYTE_VOCABULARY)


def test_counts_after_random_edits_equal_those_of_the_whole_text(vocabulary):
    rng = random.Random(9)
    for text in [*(t or "" for t in odd_texts()), *(prose(rng, rng.randrange(1, 1500)) for _ in range(15))]:
        tree = TokenTree(text, vocabulary)
        assert tree.total() == count_tokens(text, vocabulary) and "".join(segments(text)) == text
        for _ in range(25):
            start, length = rng.randrange(len(text) + 3), rng.choice([0, 1, 5, 40, 900])
            insert = rng.choice(["", " ", "x", "  \n", "'s", " new words", "9", prose(rng, 30), prose(rng, 600)])
            tree.edit(start, length, insert)
            start = min(start, len(text))
            text = text[:start] + insert + text[start + length :]
            assert tree.text == text and tree.total() == count_tokens(text, vocabulary)
            assert tree.chars[1] == len(text)


def test_an_edit_encodes_only_what_it_touches(vocabulary):
    tree = TokenTree(prose(random.Random(1), 20_000), vocabulary)
    tree.encoded = 0
    tree.edit(50_000, 3, "abc")
    assert 0 < tree.encoded < 4 * SEGMENT_CHARS
    long = prose(random.Random(2), 2000)
    tree.encoded = 0
    tree.edit(20_000, 0, long)
    assert len(long) < tree.encoded < len(long) + 4 * SEGMENT_CHARS
    assert tree.total() == count_tokens(tree.text, vocabulary)


def test_tables_of_trees_and_edits(spark, vocabulary):
    texts = [*odd_texts(), prose(random.Random(2), 500)]
    docs = frame(spark, texts)
    edits = [(11, 2, 0, 4, ""), (11, 1, 100, 7, "more, words"), (0, 1, 0, 0, "new"), (3, 1, None, None, None)]
    edits = spark.createDataFrame(edits, "doc_id long, number int, start long, length long, text string")
    trees = token_trees(docs.withColumn("n_tokens", F.lit("another")), vocabulary)
    result = edited(join_edits(trees, edits), vocabulary)
    rows = {r["doc_id"]: r for r in result.collect()}
    expected = dict(enumerate(texts)) | {0: "new", 11: (texts[11][:100] + "more, words" + texts[11][107:])[4:]}
    assert {i: r["text"] for i, r in rows.items()} == expected
    for i, r in rows.items():
        assert r["n_tokens_before"] == count_tokens(texts[i] or "", vocabulary)
        assert r["n_tokens"] == count_tokens(expected[i] or "", vocabulary)
    assert set(docs.columns) <= set(result.columns) and result.where(F.lit(False)).count() == 0
