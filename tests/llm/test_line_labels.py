import itertools
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from kinora.llm import line_labels
from tests.llm.corpus import frame, odd_texts, prose


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(words, words[1:], words[2:]))
    again = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again)
    )


def test_counts_equal_plain_ones(spark):
    rng = random.Random(1)
    texts = odd_texts() + [prose(rng, rng.randrange(1, 300), 30) + "\n# a | b\n# a | b" for _ in range(60)]
    docs = frame(spark, texts)
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    rows = line_labels.judged(docs, line_labels.HAND_SET, line_labels.HAND_SET_STAY).collect()
    assert {r["doc_id"]: tuple(r[c] for c in names) for r in rows} == {i: plain_counts(t) for i, t in enumerate(texts)}
    for r in rows:
        assert r["base_failed"] == (r["n_words"] < 50 or 100 * r["n_repeat_words"] > 50 * r["n_words"])
        assert not (r["kept"] and r["base_failed"])
    kept = line_labels.good_documents(docs, line_labels.HAND_SET, line_labels.HAND_SET_STAY)
    assert kept.schema == docs.schema
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(r["doc_id"] for r in rows if r["kept"])


def path_score(scores, stay, labels):
    return sum(s for s, label in zip(scores, labels) if label) + stay * sum(a == b for a, b in zip(labels, labels[1:]))


def test_viterbi_finds_the_best_labels():
    rng = np.random.default_rng(0)
    for n in range(1, 9):
        scores, stay = rng.normal(size=n) * 2, rng.normal()
        best = max(path_score(scores, stay, x) for x in itertools.product([0, 1], repeat=n))
        assert path_score(scores, stay, line_labels.viterbi(scores, stay).tolist()) == pytest.approx(best)
    assert len(line_labels.viterbi(np.zeros(0), 1.0)) == 0


def test_verdicts_agree_with_held_out_labels(spark, data_dir):
    """Fitted on the small table's labels, tried on labelled documents of the larger one."""
    small, large = (os.path.join(data_dir, scale) for scale in ("sf0.01", "sf0.1"))
    read = spark.read.parquet
    weights, stay = line_labels.fit_to_labels(read(f"{small}/documents.parquet"), read(f"{small}/labels.parquet"))
    held_out = read(f"{large}/documents.parquet").where("doc_id >= 1000").join(read(f"{large}/labels.parquet"), "doc_id")
    rows = line_labels.judged(held_out, weights, stay).join(held_out.select("doc_id", "quality"), "doc_id")
    rows = rows.where("n_words >= 50").select("kept", "quality").collect()
    good = [r["kept"] for r in rows if r["quality"] == 1]
    bad = [r["kept"] for r in rows if r["quality"] == 0]
    assert len(bad) > 50 and sum(good) / len(good) > 0.98 and sum(bad) / len(bad) < 0.05


def test_a_footer_is_told_from_the_article_above_it(spark, data_dir):
    """Held-out articles with lines of rejected documents below them, put together for this test."""
    small, large = (os.path.join(data_dir, scale) for scale in ("sf0.01", "sf0.1"))
    read = spark.read.parquet
    weights, stay = line_labels.fit_to_labels(read(f"{small}/documents.parquet"), read(f"{small}/labels.parquet"))
    held_out = read(f"{large}/documents.parquet").where("doc_id BETWEEN 1000 AND 3000 AND n_chars < 6000")
    rows = held_out.join(read(f"{large}/labels.parquet"), "doc_id").orderBy("doc_id").collect()
    articles = [r["text"] for r in rows if r["quality"] == 1 and len(r["text"].split()) > 60]
    lines = [r["text"].split("\n") for r in rows if r["quality"] == 0]
    footers = ["\n".join(x[1:4] if len(x) > 2 else x[:1]) for x in lines]
    texts = [f"{article}\n{footers[i % len(footers)]}" for i, article in enumerate(articles)]
    shares = {r["doc_id"]: r["content_share"] for r in line_labels.judged(frame(spark, texts), weights, stay).collect()}
    near = [abs(shares[i] - len(a.split()) / len(texts[i].split())) < 0.05 for i, a in enumerate(articles)]
    assert len(near) > 200 and sum(near) / len(near) > 0.8


def test_texts_that_are_no_valid_utf8(spark):
    docs = frame(spark, ["x"]).withColumn("text", F.expr("cast(concat(X'FF', cast(repeat('a b c ', 30) as binary)) as string)"))
    weights = line_labels.HAND_SET, line_labels.HAND_SET_STAY
    assert line_labels.judged(docs, *weights).first()["n_words"] == 90
    assert line_labels.good_documents(docs, *weights).count() == 0


def test_without_labels_the_hand_set_weights_hold(spark):
    docs = frame(spark, odd_texts())
    labels = spark.createDataFrame([], "doc_id long, quality int")
    weights, stay = line_labels.fit_to_labels(docs, labels)
    assert weights == pytest.approx(line_labels.HAND_SET) and stay == line_labels.HAND_SET_STAY
