"""The fact table of spend and review measures per date, device, location and OS.

Semantics: every parsed log is
joined to every labelled review row with the same ``id_review`` and then to
every staged purchase row whose ``customer_id`` equals the review's ``cid`` as
exact text.  Duplicates multiply, so a review by a customer with *n* purchase
lines counts *n* times, and invoice dates play no part.  Rows with a NULL date,
device, location or OS drop out, as do reviews without a log or a purchase.

Execution does not form that fan-out.  Purchases are reduced first to one
row per customer (spend and line count, combined map-side), which every
review row then meets on ``cid``; the review side is summed per
``id_review`` into the three measures it contributes per log.  The logs,
the largest input, are shuffled at most once: on ``id_review`` to meet those
per-review sums, or not at all when adaptive execution finds the per-review
side small enough to broadcast.  A review id or customer holding a large
share of rows is split by adaptive skew-join handling, and the final
aggregation per natural dimension values is combined map-side before its
small shuffle.  The four key lookups then join two small relations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinora.session import stored

FACT_COLUMNS = [
    "id_dim_date",
    "id_dim_device",
    "id_dim_location",
    "id_dim_os",
    "amount_spent",
    "review_score",
    "review_count",
]
NATURAL_KEYS = ["log_date", "device", "location", "os"]


def customer_totals(staged_purchases: DataFrame) -> DataFrame:
    """One row per customer: ``spend`` (NULL products skipped) and ``lines``."""
    return (
        staged_purchases.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.sum(F.col("quantity") * F.col("unit_price")).alias("spend"),
            F.count(F.lit(1)).alias("lines"),
        )
    )


def fact_by_natural_keys(logs: DataFrame, reviews: DataFrame, staged_purchases: DataFrame) -> DataFrame:
    """Fact measures per (log_date, device, location, os), before key lookup."""
    # Both sums are stored before they are joined: a join of plain shuffles is
    # what adaptive execution can split at a hot customer or review.
    totals = stored(customer_totals(staged_purchases), "customer-totals")
    review_rows = reviews.where(F.col("id_review").isNotNull() & F.col("cid").isNotNull()).select(
        "id_review", "cid", F.col("positive_review").cast("long").alias("positive")
    )
    per_review = (
        review_rows.join(totals, review_rows["cid"] == totals["customer_id"], "inner")
        .groupBy("id_review")
        .agg(
            F.sum("spend").alias("amount"),
            F.sum(F.col("positive") * F.col("lines")).alias("score"),
            F.sum("lines").alias("count"),
        )
    )
    per_review = stored(per_review, "review-totals")
    log_rows = logs.where(F.col("id_review").isNotNull()).dropna(subset=NATURAL_KEYS).select("id_review", *NATURAL_KEYS)
    return (
        log_rows.join(per_review, "id_review", "inner")
        .groupBy(*NATURAL_KEYS)
        .agg(
            F.sum("amount").alias("amount_spent"),
            F.sum("score").cast("long").alias("review_score"),
            F.sum("count").cast("long").alias("review_count"),
        )
    )


def fact_table(
    logs: DataFrame,
    reviews: DataFrame,
    staged_purchases: DataFrame,
    dim_date: DataFrame,
    dim_devices: DataFrame,
    dim_location: DataFrame,
    dim_os: DataFrame,
) -> DataFrame:
    """``facts_movie_analytics``: measures per dimension-key combination."""
    natural = fact_by_natural_keys(logs, reviews, staged_purchases)
    keyed = (
        natural.join(dim_date.select("id_dim_date", "log_date"), "log_date")
        .join(dim_devices.select("id_dim_device", "device"), "device")
        .join(dim_location.select("id_dim_location", "location"), "location")
        .join(dim_os.select("id_dim_os", "os"), "os")
    )
    return keyed.select(
        F.col("id_dim_date").cast("long"),
        F.col("id_dim_device").cast("long"),
        F.col("id_dim_location").cast("long"),
        F.col("id_dim_os").cast("long"),
        F.col("amount_spent").cast("double"),
        "review_score",
        "review_count",
    )
