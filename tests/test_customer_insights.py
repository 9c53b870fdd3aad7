"""Purchases credited to reviews, customer segments and classifier metrics, against small rows worked out by hand."""

import datetime
import math

from pyspark.sql import functions as F

from kinora.operators.purchases import PURCHASE_TABLE_DDL
from kinora.plans.attribution import review_purchase_attribution
from kinora.plans.customer_segments import customer_segments
from kinora.plans.sentiment_model import classifier_metrics


def purchase(customer, day, quantity=1, price=2.0):
    time = day and datetime.datetime(2021, 1, day, 12)
    return ("I1", "A", None, quantity, time, price, customer, None)


def test_each_line_is_credited_to_the_latest_review_up_to_its_day(spark):
    lines = [purchase("7", 1), purchase("7", 5), purchase("7", 5, 3), purchase("7", 9, None), purchase("7", None), purchase("8", 9)]
    reviews = [("20", "7"), ("20", "7"), ("3", "7"), ("4", "7"), ("5", "07"), ("6", None)]
    days = [("20", 5), ("20", 5), ("3", 5), ("4", 8), ("4", None), ("6", 1), (None, 1), ("5", 1)]
    logs = [(review, day and datetime.date(2021, 1, day)) for review, day in days]
    got = review_purchase_attribution(
        spark.createDataFrame(lines, PURCHASE_TABLE_DDL),
        spark.createDataFrame(reviews, "id_review STRING, cid STRING"),
        spark.createDataFrame(logs, "id_review STRING, log_date DATE"),
    )
    # Ids compare as text, so of those logged on the fifth, "20" comes first.
    assert {tuple(r) for r in got.collect()} == {("20", 2, 8.0), ("4", 1, None), (None, 3, 6.0)}


def test_customers_belong_to_the_nearest_segment(spark):
    rows = [(str(i), (i % 5) * 70 + i % 3, 1 + (i % 5) ** 2, 10.0 ** (i % 5) + i % 7) for i in range(200)]
    rows += [("refunds", 3, 0, -50.0), ("no date", None, 1, 5.0), ("no spend", 3, 1, None)]
    rfm = spark.createDataFrame(rows, "customer_id STRING, recency_days INT, frequency LONG, monetary DOUBLE")
    found = customer_segments(rfm).collect()
    assert len(found) == 201 and {r.segment for r in found} == {1, 2, 3, 4, 5}
    points = [(r.recency_days, math.log1p(r.frequency), math.log1p(max(0, r.monetary))) for r in found]
    means = [sum(p) / len(points) for p in zip(*points)]
    spread = [math.sqrt(sum((x - m) ** 2 for x in p) / len(points)) for p, m in zip(zip(*points), means)]
    points = [[(x - m) / s for x, m, s in zip(p, means, spread)] for p in points]
    groups = {s: [p for p, r in zip(points, found) if r.segment == s] for s in range(1, 6)}
    centres = {s: [sum(x) / len(g) for x in zip(*g)] for s, g in groups.items()}
    nearest = [min(centres, key=lambda s: math.dist(p, centres[s])) for p in points]
    assert sum(n != r.segment for n, r in zip(nearest, found)) <= 2
    spend = {s: sum(r.monetary for r in found if r.segment == s) / len(g) for s, g in groups.items()}
    assert sorted(spend, key=spend.get, reverse=True) == [1, 2, 3, 4, 5]


def test_few_or_no_customers(spark):
    schema = "customer_id STRING, recency_days INT, frequency LONG, monetary DOUBLE"
    assert customer_segments(spark.createDataFrame([], schema)).collect() == []
    equal = spark.createDataFrame([("a", 1, 1, 1.0), ("b", 1, 1, 1.0)], schema)
    assert [r.segment for r in customer_segments(equal).collect()] == [1, 1]
    for distinct in (2, 5):
        rows = [(str(i), i % distinct, 1, 1.0 + i % distinct) for i in range(40)]
        found = customer_segments(spark.createDataFrame(rows, schema)).collect()
        assert {(r.recency_days, r.segment) for r in found} == {(i, distinct - i) for i in range(distinct)}


def test_metrics_count_each_prediction_once(spark):
    rows = [("test", 1, 1), ("test", 1, 0), ("test", 0, 0), ("test", 0, 1), ("test", 0, 1), ("train", 0, 0)]
    scored = spark.createDataFrame(rows, "split STRING, predicted INT, positive_review INT")
    got = {r.split: tuple(r)[1:] for r in classifier_metrics(scored).orderBy(F.col("split")).collect()}
    assert got == {"test": (1, 1, 1, 2, 0.4, 0.5, 1 / 3), "train": (0, 0, 1, 0, 1.0, None, None)}
