"""Streaming jobs over files that land in two deliveries, with a restart in between."""

import datetime as dt
import os
import tempfile
from collections import Counter

from kinora.session import checkpoint_root, unique_name
from kinora.sources import catalog
from kinora.streaming import jobs
from kinora.streaming.sinks import read_batches, run_available
from kinora.streaming.fact_refresh import PARSED_LOG_SCHEMA


def log_xml(date, device="Mobile", os="Linux", location="Ohio"):
    return f"<r><log><logDate>{date}</logDate><device>{device}</device><os>{os}</os><location>{location}</location></log></r>"


# Made-up feed rows: a few well-formed logs, a repeat delivery, a malformed payload and a NULL one.
FIRST = [
    ("1", log_xml("03-01-2021"), dt.datetime(2021, 3, 2, 10)),
    ("1", log_xml("03-01-2021"), dt.datetime(2021, 3, 2, 10)),
    ("2", "<r><log><os>A</os></log>", dt.datetime(2021, 3, 3, 9)),
]
SECOND = [
    ("3", log_xml("03-01-2021", location="Iowa"), dt.datetime(2021, 3, 31, 23)),
    ("4", log_xml("03-01-2021"), dt.datetime(2021, 4, 1, 0)),
    ("5", None, dt.datetime(2021, 4, 2, 0)),
]


def land(spark, folder, name, rows):
    spark.createDataFrame(rows, jobs.LOG_FEED_SCHEMA).coalesce(1).write.parquet(f"{folder}/{name}")


def test_log_parse_stream_is_exactly_once_across_restart(spark):
    run = tempfile.mkdtemp(prefix="kinora-stream-")
    start = lambda: jobs.start_log_parse(
        spark, f"{run}/landing", f"{run}/parsed", f"{run}/quarantine", f"{run}/checkpoint", 1
    )
    land(spark, f"{run}/landing", "a", FIRST)
    run_available(start())
    land(spark, f"{run}/landing", "b", SECOND)
    run_available(start())
    run_available(start())
    parsed = Counter(r.id_review for r in read_batches(spark, f"{run}/parsed", PARSED_LOG_SCHEMA).collect())
    assert parsed == Counter({"1": 2, "3": 1, "4": 1})
    quarantine = spark.read.parquet(f"{run}/quarantine").collect()
    assert sorted((r.id_review, r.reason) for r in quarantine) == [("2", "malformed"), ("5", "null_payload")]


def test_dedup_and_daily_counts(spark):
    run = tempfile.mkdtemp(prefix="kinora-stream-")
    land(spark, f"{run}/landing", "a", FIRST)
    land(spark, f"{run}/landing", "b", SECOND)
    run_available(jobs.start_log_dedup(spark, f"{run}/landing", f"{run}/unique", f"{run}/ck-dedup", 1))
    unique = spark.read.parquet(f"{run}/unique").collect()
    assert len(unique) == len(set(FIRST + SECOND))

    run_available(
        jobs.start_daily_log_counts(
            spark, f"{run}/landing", f"{run}/state", f"{run}/ck-daily", 1, final_path=f"{run}/final"
        )
    )
    counts = {str(r.log_date): (r.logs, r.dropped_late) for r in jobs.latest_version(spark, f"{run}/state").collect()}
    # A log of 2021-03-01 counts when it arrives before 2021-04-01 00:00; the one at midnight is late.
    assert counts == {"2021-03-01": (3, 1)}
    # The midnight arrival moves the feed past the date's limit, so the date is emitted as final once.
    final = [(str(r.log_date), r.logs) for r in spark.read.parquet(f"{run}/final").collect()]
    assert final == [("2021-03-01", 3)]


def test_daily_counts_keep_their_small_state_in_few_partitions(spark):
    run, key = tempfile.mkdtemp(prefix="kinora-stream-"), "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, 30)
    try:
        land(spark, f"{run}/landing", "a", FIRST)
        run_available(jobs.start_daily_log_counts(spark, f"{run}/landing", f"{run}/state", f"{run}/checkpoint"))
        assert spark.conf.get(key) == "30"
    finally:
        spark.conf.set(key, before)
    partitions = [name for name in os.listdir(f"{run}/checkpoint/state/0") if name.isdigit()]
    assert len(partitions) == jobs.DATE_PARTITIONS


def test_dedup_keeps_new_rows_however_late(spark):
    run = tempfile.mkdtemp(prefix="kinora-stream-")
    rows = [("1", "new", dt.datetime(2021, 6, 1)), ("2", "late", dt.datetime(2021, 1, 1)), ("1", "new", dt.datetime(2021, 6, 1))]
    for i, row in enumerate(rows):
        land(spark, f"{run}/landing", str(i), [row])
        run_available(jobs.start_log_dedup(spark, f"{run}/landing", f"{run}/unique", f"{run}/checkpoint", 1))
    assert sorted(tuple(r) for r in spark.read.parquet(f"{run}/unique").collect()) == sorted(set(rows))


def test_queries_with_other_checkpoints_add_to_one_table(spark):
    run, database = tempfile.mkdtemp(prefix="kinora-stream-"), unique_name("streams")
    catalog.create_database(spark, database, f"{run}/db")
    catalog.create_purchase_table(spark, f"{database}.purchases")
    line = ("1", "A", None, "1", "2021-01-01 00:00:00", "1.0", "5.0", "UK", "f")
    for name in ("a", "b"):
        spark.createDataFrame([line], jobs.PURCHASE_FEED_SCHEMA).write.parquet(f"{run}/{name}/piece")
        run_available(
            jobs.start_purchase_load(spark, f"{run}/{name}", f"{database}.purchases", f"{run}/q-{name}", f"{run}/ck-{name}")
        )
    assert spark.table(f"{database}.purchases").count() == 2


def test_dedup_tells_apart_rows_whose_joined_texts_are_equal(spark):
    run = tempfile.mkdtemp(prefix="kinora-stream-")
    at = dt.datetime(2021, 3, 2)
    # Made-up rows.
    rows = [("1", "23", at), ("12", "3", at), (None, "3", at), ("", "3", at), ("3", None, at), ("3", "", at), ("3", "-", at)]
    land(spark, f"{run}/landing", "a", rows + rows)
    run_available(jobs.start_log_dedup(spark, f"{run}/landing", f"{run}/unique", f"{run}/checkpoint"))
    assert Counter(tuple(r) for r in spark.read.parquet(f"{run}/unique").collect()) == Counter(rows)
    partitions = [p for p in os.listdir(f"{run}/checkpoint/state/0") if p.isdigit()]
    assert len(partitions) == 2 * spark.sparkContext.defaultParallelism


def test_purchase_batches_are_written_without_a_copy_in_between(spark):
    run, database = tempfile.mkdtemp(prefix="kinora-stream-"), unique_name("streamed")
    catalog.create_database(spark, database, f"{run}/db")
    catalog.create_purchase_table(spark, f"{database}.purchases")
    # Made-up upload lines, one of them refused.
    lines = [("1", "p", None, "2", None, "1.5", customer, None, "a.csv") for customer in ("7.0", "8", "x")]
    spark.createDataFrame(lines, jobs.PURCHASE_FEED_SCHEMA).write.parquet(f"{run}/landing/a")
    copies = lambda: [p for p in os.listdir(checkpoint_root(spark).removeprefix("file:")) if p.startswith("purchase-lines")]
    before = copies()
    run_available(jobs.start_purchase_load(spark, f"{run}/landing", f"{database}.purchases", f"{run}/refused", f"{run}/checkpoint"))
    assert sorted(r.customer_id for r in spark.table(f"{database}.purchases").collect()) == ["7", "8"]
    assert [r.customer_ref for r in spark.read.parquet(f"{run}/refused").collect()] == ["x"]
    assert copies() == before
