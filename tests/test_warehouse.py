"""The warehouse build on a hand-computed example, reruns, and the fact plan."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from kinora.operators.fact import fact_by_natural_keys, fact_table
from kinora.operators.dimensions import date_dimension, dimension
from kinora.operators.purchases import PURCHASE_TABLE_DDL, accepted_purchases
from kinora.plans.inputs import labelled_reviews, staged_purchases, well_formed_logs
from kinora.plans.warehouse import Warehouse, build_warehouse
from kinora.session import new_run_dir, unique_name
from kinora.sources import catalog, feeds
from kinora.sources.feeds import PURCHASE_ROW_COLUMNS
from tests.conftest import assert_rows_match, tables

PURCHASE_LINES = [
    ("1001", "A1", "mug", "2", "2021-01-05 10:00:00", "2.50", "10.0", "UK", "f1.csv"),
    ("1002", "B2", "lamp, red", "1", "2021-02-01 09:30:00", "4.00", "10.0", "UK", "f1.csv"),
    ("C1003", "A1", "mug", "-1", "2021-02-02 12:00:00", "2.50", "20.0", "FR", "f1.csv"),
    ("1004", "C3", "pen", "5", "2021-03-01 08:00:00", "1.00", None, "DE", "f2.csv"),
    ("1005", "C3", "pen", "3", "2021-03-02 08:00:00", "1.00", "40.0", "DE", "f2.csv"),
]
REVIEWS = [
    ("1", "10", "A GOOD film"),
    ("2", "10", "It was good."),
    ("3", "20", "not good"),
    ("4", "30", "good"),
    ("5", "10", "good"),
    ("6", "20", "dull"),
]


def log(date, device, os, location):
    os_part = f"<os>{os}</os>" if os else ""
    return f"<r><log><logDate>{date}</logDate><device>{device}</device>{os_part}<location>{location}</location></log></r>"


LOGS = [
    ("1", log("04-25-2021", "Mobile", "Linux", "Ohio")),
    ("2", log("04-25-2021", "Mobile", "Linux", "Ohio")),
    ("3", log("10-01-2021", "Computer", "Unix", "Texas")),
    ("4", log("12-31-2021", "Tablet", "Linux", "Ohio")),
    ("5", log("07-04-2021", "Mobile", None, "Iowa")),
    ("7", log("junk", "Mobile", "Linux", "Ohio")),
]


def golden_inputs(spark):
    purchases = spark.createDataFrame(
        PURCHASE_LINES,
        "invoice_number string, stock_code string, detail string, quantity string, invoice_date string, "
        "unit_price string, customer_ref string, country string, source_file string",
    )
    stored = spark.createDataFrame([], PURCHASE_TABLE_DDL)
    reviews = spark.createDataFrame(REVIEWS, "id_review string, cid string, review_str string")
    logs = spark.createDataFrame(
        [(i, p, None) for i, p in LOGS], "id_review string, log string, received_at timestamp_ntz"
    )
    return purchases, stored, reviews, logs


EXPECTED_FACT = [
    dict(id_dim_date=2, id_dim_device=2, id_dim_location=2, id_dim_os=2, amount_spent=18.0, review_score=2, review_count=4),
    dict(id_dim_date=4, id_dim_device=1, id_dim_location=3, id_dim_os=3, amount_spent=-2.5, review_score=1, review_count=1),
]


def test_golden_example_and_reruns(spark):
    root, db = new_run_dir(spark, "golden"), unique_name("golden")
    inputs = golden_inputs(spark)
    fact = build_warehouse(spark, *inputs, root, database=db)
    assert_rows_match([r.asDict() for r in fact.collect()], EXPECTED_FACT, ["id_dim_date"], ["amount_spent"])

    dim_date = [(r.id_dim_date, str(r.log_date) if r.log_date else None, r.season) for r in spark.table(f"{db}.dim_date").orderBy("id_dim_date").collect()]
    assert dim_date == [(1, None, "Winter"), (2, "2021-04-25", "Spring"), (3, "2021-07-04", "Summer"), (4, "2021-10-01", "Autum"), (5, "2021-12-31", "Winter")]
    assert [tuple(r) for r in spark.table(f"{db}.dim_devices").orderBy("id_dim_device").collect()] == [(1, "Computer"), (2, "Mobile"), (3, "Tablet")]
    assert [tuple(r) for r in spark.table(f"{db}.dim_location").orderBy("id_dim_location").collect()] == [(1, "Iowa"), (2, "Ohio"), (3, "Texas")]
    assert [tuple(r) for r in spark.table(f"{db}.dim_os").orderBy("id_dim_os").collect()] == [(1, None), (2, "Linux"), (3, "Unix")]
    assert spark.table(f"{db}.user_purchase").count() == 4
    assert [r.reason for r in spark.table(f"{db}.purchase_rejects").collect()] == ["missing_customer"]

    with pytest.raises(RuntimeError):
        build_warehouse(spark, *inputs, root, database=db)
    again = build_warehouse(spark, *inputs, root, database=db, rebuild=True)
    assert_rows_match([r.asDict() for r in again.collect()], EXPECTED_FACT, ["id_dim_date"], ["amount_spent"])
    assert spark.table(f"{db}.user_purchase").count() == 4
    staged = spark.table(f"{db}.user_purchase_staged")
    assert staged.schema.simpleString() == "struct<customer_id:string,quantity:bigint,unit_price:double>"
    assert sorted(r.unit_price for r in staged.collect()) == [1.0, 2.5, 2.5, 4.0]


def literal_fact(logs, reviews, staged, dims):
    """Brute force: the fact query joined row by row, exactly as defined."""
    joined = (
        logs.alias("l")
        .join(reviews.alias("r"), F.col("l.id_review") == F.col("r.id_review"))
        .join(staged.alias("p"), F.col("p.customer_id") == F.col("r.cid"))
    )
    d_date, d_dev, d_loc, d_os = dims
    keyed = (
        joined.join(d_date, joined["log_date"] == d_date["log_date"])
        .join(d_os, joined["os"] == d_os["os"])
        .join(d_loc, joined["location"] == d_loc["location"])
        .join(d_dev, joined["device"] == d_dev["device"])
    )
    return keyed.groupBy("id_dim_date", "id_dim_device", "id_dim_location", "id_dim_os").agg(
        F.sum(F.col("quantity") * F.col("unit_price")).alias("amount_spent"),
        F.sum("positive_review").alias("review_score"),
        F.count("r.id_review").alias("review_count"),
    )


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_eager_fact_equals_literal_join(spark, data_dir, scale):
    folder = tables(data_dir, scale)
    logs = well_formed_logs(spark, folder).select("id_review", "log_date", "device", "os", "location").cache()
    reviews, staged = labelled_reviews(spark, folder).cache(), staged_purchases(spark, folder).cache()
    dims = (
        date_dimension(logs),
        dimension(logs, "device", "id_dim_device"),
        dimension(logs, "location", "id_dim_location"),
        dimension(logs, "os", "id_dim_os"),
    )
    eager = [r.asDict() for r in fact_table(logs, reviews, staged, *dims).collect()]
    literal = [r.asDict() for r in literal_fact(logs, reviews, staged, dims).collect()]
    assert len(eager) > 0
    assert_rows_match(eager, literal, ["id_dim_date", "id_dim_device", "id_dim_location", "id_dim_os"], ["amount_spent"])


def test_build_keeps_stored_rows_and_reruns_do_not_double(spark, data_dir):
    folder = tables(data_dir, "odd")
    raw, stored = feeds.read_purchase_rows(spark, folder), feeds.read_stored_purchases(spark, folder)
    expected = stored.count() + accepted_purchases(raw).count()
    root, db = new_run_dir(spark, "odd-build"), unique_name("odd")
    args = (raw, stored, feeds.read_review_rows(spark, folder), feeds.read_review_logs(spark, folder), root)
    build_warehouse(spark, *args, database=db)
    assert spark.table(f"{db}.user_purchase").count() == expected
    assert spark.table(f"{db}.user_purchase_staged").count() == expected
    build_warehouse(spark, *args, database=db, rebuild=True)
    assert spark.table(f"{db}.user_purchase").count() == expected


class Stop(Exception):
    """Ends a load or build where a test wants it."""


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def new_warehouse(spark, label):
    wh = Warehouse(new_run_dir(spark, label), unique_name(label))
    catalog.create_database(spark, wh.database, wh.database_path)
    return wh


@pytest.fixture()
def uploads(spark, data_dir):
    folder = tables(data_dir, "odd")
    return feeds.read_purchase_rows(spark, folder), feeds.read_stored_purchases(spark, folder)


def test_a_hot_review_is_split_over_tasks(spark):
    logs = spark.range(60_000).select(
        F.when(F.col("id") % 5 < 4, "1").otherwise(F.col("id").cast("string")).alias("id_review"),
        F.lit("2021-01-01").cast("date").alias("log_date"),
        *[F.concat(F.lit(c), F.col("id")).alias(c) for c in ("device", "location", "os")],
    )
    reviews = spark.range(60_000).select(
        F.col("id").cast("string").alias("id_review"), F.lit("7").alias("cid"), F.lit(1).alias("positive_review")
    )
    staged = spark.createDataFrame([("7", 2, 1.5)], "customer_id string, quantity long, unit_price double")
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    }
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        fact = fact_by_natural_keys(logs.repartition(8), reviews, staged)
        assert fact.agg(F.sum("review_count")).first()[0] == 60_000
        fact.collect()
        assert "skew=true" in fact._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
