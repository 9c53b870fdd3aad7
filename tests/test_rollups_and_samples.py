"""Rollups against brute force, the sample over several partitionings, long documents."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from kinora.functions.xml import with_log_fields
from kinora.plans.fact_reports import fact_monthly_location_rollup, fact_season_rollup
from kinora.plans.review_reports import review_sample

SEASON = {12: "Winter", 1: "Winter", 2: "Winter", 3: "Spring", 4: "Spring", 5: "Spring", 6: "Summer", 7: "Summer",
          8: "Summer", 9: "Autum", 10: "Autum", 11: "Autum"}


def test_fact_rollups(spark):
    rows = [(dt.date(2021, 1 + i % 12, 1 + i % 27), "d", "AB"[i % 2], "o", i * 0.5, i % 3, 1 + i % 4) for i in range(90)]
    names = "log_date date, device string, location string, os string, amount_spent double, review_score long, review_count long"
    natural = spark.createDataFrame(rows, names)
    seasons, months = defaultdict(lambda: [0, 0, 0]), defaultdict(lambda: [0, 0, 0])
    for date, _, location, _, *measures in rows:
        for sums, key in ((seasons, (date.year, SEASON[date.month])), (months, (date.year, date.month, location))):
            sums[key] = [a + b for a, b in zip(sums[key], measures, strict=True)]
    found = {(r["year"], r["season"]): list(r)[2:] for r in fact_season_rollup(natural).collect()}
    assert found == dict(seasons)
    found = {(r["year"], r["month"], r["location"]): list(r)[3:] for r in fact_monthly_location_rollup(natural).collect()}
    assert found == {k: [*v, pytest.approx(v[1] / v[2])] for k, v in months.items()}


def test_a_sample_depends_on_the_rows_alone(spark):
    rows = spark.range(20_000).select(
        (F.col("id") % 900).cast("string").alias("cid"), F.lit("r").alias("id_review"), (F.col("id") % 2).alias("positive_review")
    )
    samples = [sorted(map(tuple, review_sample(rows.repartition(n)).collect())) for n in (1, 5, 8)]
    assert samples[0] == samples[1] == samples[2] and 120 < len(samples[0]) < 290


@pytest.mark.parametrize("elements", [2_000, 50_000])
def test_long_documents_parse(spark, elements):
    document = "<r><log>" + "<x>1</x>" * elements + "<device>Mobile</device></log></r>"
    row = with_log_fields(spark.createDataFrame([(document,)], "log string")).first()
    assert row["parsed"]["status"] == "ok" and row["parsed"]["device"] == "Mobile"
