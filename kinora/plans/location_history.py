"""Where each reviewing customer was over time, and what they bought while there.

Logs are reduced to one location per customer and day, and purchases to one sum
per customer and day, before either is put in order.  So the ordered steps see
at most two rows for each day of a customer, however many logs and lines there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kinora.operators.purchases import line_amount
from kinora.plans.inputs import purchase_table, well_formed_logs
from kinora.sources import feeds


def location_intervals(logs: DataFrame, reviews: DataFrame) -> DataFrame:
    """``cid, valid_from, valid_to, location``: the days on which a customer's location stayed the same.

    The last log of a day decides, or the smallest location if several came
    at the same time.  An interval lasts until the next one begins; the
    customer's last one has no end.
    """
    written = reviews.where("id_review IS NOT NULL AND cid IS NOT NULL").select("id_review", "cid").distinct()
    located = logs.where("id_review IS NOT NULL AND log_date IS NOT NULL AND location IS NOT NULL")
    # Repeated logs of a review on one day count once, before the join.
    latest = located.groupBy("id_review", "log_date", "location").agg(F.max("received_at").alias("received_at"))
    last_first = F.struct((-F.unix_micros(F.col("received_at").cast("timestamp"))).alias("order"), "location")
    daily = (
        latest.join(written, "id_review")
        .groupBy("cid", "log_date")
        .agg(F.min(last_first)["location"].alias("location"))
    )
    days = Window.partitionBy("cid").orderBy("log_date")
    moved = daily.withColumn("_before", F.lag("location").over(days)).where("_before IS NULL OR _before <> location")
    ends = F.date_sub(F.lead("log_date").over(days), 1)
    return moved.select("cid", F.col("log_date").alias("valid_from"), ends.alias("valid_to"), "location")


def customer_location_history(purchases: DataFrame, logs: DataFrame, reviews: DataFrame) -> DataFrame:
    """:func:`location_intervals` with the purchase lines of their days and what these cost."""
    bought = (
        purchases.where("customer_id IS NOT NULL AND invoice_date IS NOT NULL")
        .select(F.col("customer_id").alias("cid"), F.to_date("invoice_date").alias("_day"), line_amount().alias("_amount"))
        .groupBy("cid", "_day")
        .agg(F.count("*").alias("_lines"), F.sum("_amount").alias("_spend"))
    )
    intervals = location_intervals(logs, reviews).withColumn("_day", F.col("valid_from"))
    both = intervals.unionByName(bought, allowMissingColumns=True)
    # On one day, the interval comes before the purchases.
    so_far = Window.partitionBy("cid").orderBy("_day", F.col("valid_from").isNull())
    so_far = so_far.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        both.withColumn("valid_from", F.last("valid_from", ignorenulls=True).over(so_far))
        .where("valid_from IS NOT NULL")
        .groupBy("cid", "valid_from")
        .agg(
            F.max("valid_to").alias("valid_to"),
            F.max("location").alias("location"),
            F.coalesce(F.sum("_lines"), F.lit(0)).alias("lines"),
            F.sum("_spend").alias("spend"),
        )
    )


def customer_location_history_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_location_history(
        purchase_table(spark, tables_dir), well_formed_logs(spark, tables_dir), feeds.read_review_rows(spark, tables_dir)
    )
