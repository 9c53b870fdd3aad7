"""Approximate reports: mergeable sketches instead of exact distinct counts.

HyperLogLog sketches are built per task and merged, so distinct counts need
no shuffle of the values themselves; quantiles use Spark's mergeable
percentile digest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinora.operators.purchases import line_amount
from kinora.plans.inputs import purchase_table, well_formed_logs
from kinora.sources import feeds

# Relative standard deviation of HyperLogLog++ per-date estimates.
DAILY_RSD = 0.01
# log2 of the HLL sketch size for whole-table estimates (about 0.4% error).
SKETCH_LG_K = 16
# Accuracy of the percentile digest: rank error at most 1/ACCURACY of the lines.
QUANTILE_ACCURACY = 10000


def approx_daily_reviewers(logs: DataFrame, reviews: DataFrame, rsd: float = DAILY_RSD) -> DataFrame:
    """Estimated distinct reviewing customers per log date."""
    dated = logs.where(F.col("id_review").isNotNull() & F.col("log_date").isNotNull()).select(
        "id_review", "log_date"
    ).distinct()
    reviewers = reviews.where(F.col("id_review").isNotNull() & F.col("cid").isNotNull()).select(
        "id_review", "cid"
    ).distinct()
    return (
        dated.join(reviewers, "id_review")
        .groupBy("log_date")
        .agg(F.approx_count_distinct("cid", rsd).cast("long").alias("reviewers"))
    )


def approx_daily_reviewers_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_daily_reviewers(well_formed_logs(spark, tables_dir), feeds.read_review_rows(spark, tables_dir))


def approx_distinct_customers(purchases: DataFrame, reviews: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """One row: estimated buyers, reviewers, and customers who are both.

    One sketch per side is merged from per-task sketches; the overlap is
    buyers + reviewers minus the estimate of the merged (union) sketch.
    """
    buyers = purchases.select(F.lit("buyers").alias("side"), F.col("customer_id").alias("id"))
    reviewers = reviews.where(F.col("cid").isNotNull()).select(F.lit("reviewers").alias("side"), F.col("cid").alias("id"))
    sketches = (
        buyers.unionByName(reviewers)
        .where(F.col("id").isNotNull())
        .groupBy("side")
        .agg(F.hll_sketch_agg("id", lg_k).alias("sketch"))
    )
    est = sketches.agg(
        F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("side") == "buyers", F.col("sketch")))).alias("b"),
        F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("side") == "reviewers", F.col("sketch")))).alias("r"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("u"),
    )
    return est.select(
        F.coalesce("b", F.lit(0)).cast("long").alias("buyers"),
        F.coalesce("r", F.lit(0)).cast("long").alias("reviewers"),
        F.greatest(
            F.lit(0), F.coalesce("b", F.lit(0)) + F.coalesce("r", F.lit(0)) - F.coalesce("u", F.lit(0))
        ).cast("long").alias("both_estimate"),
    )


def approx_distinct_customers_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_customers(purchase_table(spark, tables_dir), feeds.read_review_rows(spark, tables_dir))


def approx_line_amount_quantiles(purchases: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per country: exact number of line amounts and approximate p50 and p90."""
    amounts = purchases.select("country", line_amount().alias("amount")).where(F.col("amount").isNotNull())
    q = F.percentile_approx("amount", [0.5, 0.9], accuracy)
    return (
        amounts.groupBy("country")
        .agg(F.count(F.lit(1)).alias("lines"), q.alias("q"))
        .select("country", "lines", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
    )


def approx_line_amount_quantiles_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_line_amount_quantiles(purchase_table(spark, tables_dir))


def top_locations(logs: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` log locations by row count, in one pass over the logs.

    Counts combine map-side (one partial count per location per task) and
    only the small per-location totals are shuffled and ranked.
    """
    counts = (
        logs.where(F.col("location").isNotNull())
        .groupBy("location")
        .agg(F.count(F.lit(1)).alias("logs"))
        .orderBy(F.col("logs").desc(), F.col("location").asc())
        .limit(top)
    )
    from pyspark.sql import Window

    order = Window.orderBy(F.col("logs").desc(), F.col("location").asc())
    return counts.select(F.row_number().over(order).cast("int").alias("rank"), "location", "logs")


def approx_top_locations_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_locations(well_formed_logs(spark, tables_dir))
