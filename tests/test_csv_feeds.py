"""Feeds delivered as CSV files, and logs staged with dates as day numbers."""

import datetime
from kinora.session import new_run_dir
from kinora.sources import catalog, feeds

# A log made up for this test, with a quoted attribute and a line break.
LOG = '<r kind=""a, b""><log>\n<logDate>03-01-2021</logDate><os> Linux</os></log></r>'


def test_purchase_customer_is_found_by_its_header(spark, tmp_path):
    path = tmp_path / "march.csv"
    path.write_text('CustomerID,no,code,text,units,time,price,land\n7.0,I1,A,"a ""b"",\nc",2,2021-01-01 10:00:00,1.5,Spain\n')
    (row,) = feeds.read_purchase_csv(spark, str(path)).collect()
    assert tuple(row) == ("I1", "A", 'a "b",\nc', "2", "2021-01-01 10:00:00", "1.5", "7.0", "Spain", "march.csv")


def test_large_files_are_spread_over_more_parts_than_cores(spark, monkeypatch):
    path, cores = new_run_dir(spark, "feed"), spark.sparkContext.defaultParallelism
    spark.range(0, 50_000, 1, 1).selectExpr("uuid() AS name").write.parquet(path)
    rows = spark.read.parquet(path)
    assert feeds.spread(rows).rdd.getNumPartitions() == cores
    monkeypatch.setattr(feeds, "SPREAD_BYTES", feeds.stored_bytes(rows) // (3 * cores))
    spread = feeds.spread(rows)
    assert spread.rdd.getNumPartitions() >= 3 * cores
    assert spread.exceptAll(rows).isEmpty() and spread.count() == 50_000
