"""Spend credited to reviews, each purchase line once.

A line goes to the customer's latest logged review up to its day.  Purchases
are summed per customer and day first, and reviews reduced to one per customer
and log date, so the step that finds the latest review sees at most a few rows
for each day of a customer, however many lines that customer has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kinora.operators.purchases import line_amount
from kinora.plans.inputs import purchase_table, well_formed_logs
from kinora.sources import feeds


def review_purchase_attribution(purchases: DataFrame, reviews: DataFrame, logs: DataFrame) -> DataFrame:
    """``lines`` and ``spend`` per credited ``id_review``; NULL for lines before any logged review of their customer.

    Of several reviews logged on the latest day, the smallest id is credited.
    """
    bought = (
        purchases.select("customer_id", F.to_date("invoice_date").alias("day"), line_amount().alias("amount"))
        .groupBy("customer_id", "day")
        .agg(F.count("*").alias("lines"), F.sum("amount").alias("spend"))
    )
    seen = logs.where("id_review IS NOT NULL AND log_date IS NOT NULL").select("id_review", "log_date").distinct()
    written = reviews.where("cid IS NOT NULL").select("id_review", "cid").distinct()
    reviewed = (
        seen.join(written, "id_review")
        .groupBy(F.col("cid").alias("customer_id"), F.col("log_date").alias("day"))
        .agg(F.min("id_review").alias("id_review"))
    )
    both = bought.withColumn("id_review", F.lit(None).cast("string")).unionByName(reviewed, allowMissingColumns=True)
    # On one day, the review comes before the purchases.
    so_far = Window.partitionBy("customer_id").orderBy("day", F.col("id_review").isNull())
    so_far = so_far.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    credited = both.withColumn("id_review", F.last("id_review", ignorenulls=True).over(so_far)).where("lines IS NOT NULL")
    return credited.groupBy("id_review").agg(F.sum("lines").alias("lines"), F.sum("spend").alias("spend"))


def review_purchase_attribution_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return review_purchase_attribution(
        purchase_table(spark, tables_dir), feeds.read_review_rows(spark, tables_dir), well_formed_logs(spark, tables_dir)
    )
