"""Returned units matched to the purchases they came from.

A customer's returns of a product take back the units bought first.  So the
units taken back are always the first ones of all that were bought, and only
their number has to be found: all returned units, less those that came when
nothing was left.  That shortfall is the largest lead that returns ever had over
purchases.  Both come from running sums, which are taken within each day first
and then over the days, so no task has to put all lines of a customer in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kinora.functions.customers import float_to_double_exact
from kinora.plans.inputs import purchase_table

KEY = ["customer_id", "stock_code"]


def purchase_return_matching(purchases: DataFrame) -> DataFrame:
    """Per customer and product with a return: ``bought, returned, unmatched, refund``.

    Units bought at one time are taken back cheapest first, those without a
    price before all others.  ``returned`` counts the units that a purchase
    was found for, and ``refund`` is what they cost.  Lines without a
    customer, product, time or quantity are left out.
    """
    known = purchases.where("customer_id IS NOT NULL AND stock_code IS NOT NULL AND invoice_date IS NOT NULL AND quantity <> 0")
    back = F.col("quantity") < 0
    events = (
        known.select(
            *KEY,
            F.to_date("invoice_date").alias("day"),
            F.col("invoice_date").alias("time"),
            back.alias("back"),
            F.when(~back, float_to_double_exact(F.col("unit_price"))).alias("price"),
            F.abs(F.col("quantity").cast("long")).alias("units"),
        )
        .groupBy(*KEY, "day", "time", "back", "price")
        .agg(F.sum("units").alias("units"))
    )
    bought, returned = F.when(~F.col("back"), F.col("units")), F.when(F.col("back"), F.col("units"))
    # At one time, purchases come before returns.
    in_day = Window.partitionBy(*KEY, "day").orderBy("time", "back", F.col("price").asc_nulls_first())
    in_day = in_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = events.withColumn("so_far", F.coalesce(F.sum(bought).over(in_day), F.lit(0))).withColumn(
        "lead", F.coalesce(F.sum(returned).over(in_day), F.lit(0)) - F.col("so_far")
    )
    daily = running.groupBy(*KEY, "day").agg(
        F.coalesce(F.sum(bought), F.lit(0)).alias("bought"),
        F.coalesce(F.sum(returned), F.lit(0)).alias("asked"),
        F.max("lead").alias("lead"),
    )
    earlier = Window.partitionBy(*KEY).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    offsets = daily.withColumn("before", F.coalesce(F.sum("bought").over(earlier), F.lit(0))).withColumn(
        "lead", F.col("lead") + F.coalesce(F.sum("asked").over(earlier), F.lit(0)) - F.col("before")
    )
    whole = Window.partitionBy(*KEY)
    totals = (
        offsets.withColumn("unmatched", F.greatest(F.max("lead").over(whole), F.lit(0)))
        .withColumn("returned", F.sum("asked").over(whole) - F.col("unmatched"))
        .where(F.col("returned") + F.col("unmatched") > 0)
    )
    days = totals.select(*KEY, "day", "before", "returned", "unmatched")
    start = F.col("before") + F.col("so_far") - F.col("units")
    taken = F.greatest(F.least(F.col("returned") - start, F.col("units")), F.lit(0))
    return (
        running.join(days, [*KEY, "day"])
        .groupBy(*KEY)
        .agg(
            F.coalesce(F.sum(bought), F.lit(0)).alias("bought"),
            F.max("returned").alias("returned"),
            F.max("unmatched").alias("unmatched"),
            F.coalesce(F.sum(F.when(~F.col("back"), taken * F.col("price"))), F.lit(0.0)).alias("refund"),
        )
    )


def purchase_return_matching_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return purchase_return_matching(purchase_table(spark, tables_dir))
