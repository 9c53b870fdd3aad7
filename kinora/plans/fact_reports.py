"""The fact table as a job, rollups of its measures, and full warehouse runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinora.functions.dates import season
from kinora.operators.fact import fact_by_natural_keys
from kinora.plans.inputs import labelled_reviews, staged_purchases, well_formed_logs
from kinora.plans.warehouse import build_warehouse
from kinora.session import new_run_dir, unique_name
from kinora.sources import feeds


def _build(spark: SparkSession, tables_dir: str, root: str, database: str, rebuild: bool) -> DataFrame:
    return build_warehouse(
        spark,
        feeds.read_purchase_rows(spark, tables_dir),
        feeds.read_stored_purchases(spark, tables_dir),
        feeds.read_review_rows(spark, tables_dir),
        feeds.read_review_logs(spark, tables_dir),
        root,
        database=database,
        rebuild=rebuild,
    )


def warehouse_build_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the whole star schema in a fresh warehouse; returns the fact table."""
    return _build(spark, tables_dir, new_run_dir(spark, "warehouse"), unique_name("warehouse"), rebuild=False)


def warehouse_rebuild_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build, then rebuild over the same inputs; returns the fact table after the rebuild."""
    root, database = new_run_dir(spark, "warehouse"), unique_name("warehouse")
    _build(spark, tables_dir, root, database, rebuild=False)
    return _build(spark, tables_dir, root, database, rebuild=True)


def fact_movie_analytics_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact table, written to the warehouse as ``facts_movie_analytics``."""
    return warehouse_build_run(spark, tables_dir)


def natural_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact measures per natural (date, device, location, os) values."""
    return fact_by_natural_keys(
        well_formed_logs(spark, tables_dir), labelled_reviews(spark, tables_dir), staged_purchases(spark, tables_dir)
    )


def _rollup(natural: DataFrame, *keys) -> DataFrame:
    return natural.groupBy(*keys).agg(
        F.sum("amount_spent").alias("amount_spent"),
        F.sum("review_score").cast("long").alias("review_score"),
        F.sum("review_count").cast("long").alias("review_count"),
    )


def fact_season_rollup(natural: DataFrame) -> DataFrame:
    """Fact measures per year and season of the log date.

    Each fact key maps to exactly one date, so grouping the measures by the
    natural date gives the same sums as joining the fact to the date dimension.
    """
    return _rollup(
        natural,
        F.year("log_date").cast("long").alias("year"),
        season(F.month("log_date")).alias("season"),
    )


def fact_monthly_location_rollup(natural: DataFrame) -> DataFrame:
    """Fact measures per calendar month and location, with the positive share."""
    rolled = _rollup(
        natural,
        F.year("log_date").cast("long").alias("year"),
        F.month("log_date").cast("long").alias("month"),
        "location",
    )
    share = F.when(F.col("review_count") != 0, F.col("review_score") / F.col("review_count"))
    return rolled.withColumn("positive_share", share.cast("double"))


def fact_season_rollup_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fact_season_rollup(natural_fact(spark, tables_dir))


def fact_monthly_location_rollup_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fact_monthly_location_rollup(natural_fact(spark, tables_dir))
