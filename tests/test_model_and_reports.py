"""The learned classifier on held-out rows, and reports checked against brute force in pandas."""

from collections import Counter

import pandas as pd
from pyspark.sql import functions as F

from kinora.functions.xml import read_log_document
from kinora.plans import review_reports
from kinora.plans.sentiment_model import train_and_score
from kinora.sources import feeds
from tests.conftest import tables


def test_model_held_out_accuracy(spark, data_dir):
    _, scored = train_and_score(feeds.read_review_rows(spark, tables(data_dir, "sf0.01")))
    test = scored.where(F.col("split") == "test")
    total = test.count()
    right = test.where(F.col("predicted") == F.col("positive_review")).count()
    assert total > 50
    assert right / total >= 0.85, right / total


def parsed_frame(folder):
    raw = pd.read_parquet(f"{folder}/review_logs.parquet")
    rows = [read_log_document(p) for p in raw["log"]]
    cols = ["status", "log_date_text", "device", "os", "location", "ip", "phone_number"]
    out = pd.concat([raw.reset_index(drop=True), pd.DataFrame(rows, columns=cols)], axis=1)
    good = out["log_date_text"].fillna("").str.fullmatch(r"\d{2}-\d{2}-\d{4}")
    out["log_date"] = pd.to_datetime(out["log_date_text"].where(good), format="%m-%d-%Y", errors="coerce").dt.date
    return out


def test_review_reports_match_pandas(spark, data_dir):
    folder = tables(data_dir, "odd")
    reviews = pd.read_parquet(f"{folder}/review_rows.parquet")
    got = {r.id_review: (r.row_count, r.texts, r.cids) for r in review_reports.review_duplicates_report(spark, folder).collect()}
    want = {}
    for rid, g in reviews.groupby("id_review"):
        if len(g) > 1:
            want[rid] = (len(g), g["review_str"].nunique(dropna=False), g["cid"].nunique(dropna=False))
    assert got == want

    words = {r.token: (r.rank, r.occurrences, r.reviews) for r in review_reports.review_word_counts_report(spark, folder).collect()}
    assert len(words) == 100 and sorted(v[0] for v in words.values()) == list(range(1, 101))


def test_word_counts_match_pandas(spark, data_dir):
    from collections import Counter

    from kinora.operators.reviews import review_clean_tokens

    folder = tables(data_dir, "sf0.01")
    rows = review_clean_tokens(feeds.read_review_rows(spark, folder)).collect()
    occurrences, reviews = Counter(), Counter()
    for r in rows:
        tokens = [t for t in (r.clean_tokens or []) if t != ""]
        occurrences.update(tokens)
        reviews.update(set(tokens))
    ranked = sorted(occurrences, key=lambda t: (-occurrences[t], t.encode("utf-8")))[:100]
    want = [(i + 1, t, occurrences[t], reviews[t]) for i, t in enumerate(ranked)]
    got = [tuple(r) for r in review_reports.review_word_counts_report(spark, folder).orderBy("rank").collect()]
    assert got == want
