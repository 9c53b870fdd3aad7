"""Cleaning, typing and staging of purchase lines.

Upload lines arrive as nine text columns.  A line without a customer is
dropped; a line whose customer is not a number, or whose quantity, time or
price does not parse, is refused with a reason; every other line is typed like
the stored purchase table and appended to it.  The staged export keeps three
columns for the warehouse.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinora.functions.customers import (
    customer_id_from_ref,
    float_to_double_exact,
    is_missing_ref,
    parse_invoice_time,
    parse_quantity,
    parse_unit_price,
)
from kinora.sources.feeds import PURCHASE_ROW_COLUMNS

PURCHASE_COLUMNS = [
    "invoice_number",
    "stock_code",
    "detail",
    "quantity",
    "invoice_date",
    "unit_price",
    "customer_id",
    "country",
]
PURCHASE_TABLE_DDL = (
    "invoice_number STRING, stock_code STRING, detail STRING, quantity INT, "
    "invoice_date TIMESTAMP_NTZ, unit_price FLOAT, customer_id STRING, country STRING"
)
STAGED_PURCHASE_DDL = "customer_id STRING, quantity BIGINT, unit_price DOUBLE"

MISSING_CUSTOMER, BAD_CUSTOMER, BAD_VALUE = "missing_customer", "bad_customer", "bad_value"
REJECT_REASONS = [MISSING_CUSTOMER, BAD_CUSTOMER, BAD_VALUE]


def classify_purchase_lines(raw: DataFrame) -> DataFrame:
    """Raw lines with their typed values and a ``reason`` (NULL when accepted)."""
    typed = raw.select(
        "*",
        customer_id_from_ref(F.col("customer_ref")).alias("_customer_id"),
        parse_quantity(F.col("quantity")).alias("_quantity"),
        parse_invoice_time(F.col("invoice_date")).alias("_invoice_date"),
        parse_unit_price(F.col("unit_price")).alias("_unit_price"),
    )
    bad_value = (
        (F.col("quantity").isNotNull() & F.col("_quantity").isNull())
        | (F.col("invoice_date").isNotNull() & F.col("_invoice_date").isNull())
        | (F.col("unit_price").isNotNull() & F.col("_unit_price").isNull())
    )
    reason = (
        F.when(is_missing_ref(F.col("customer_ref")), F.lit(MISSING_CUSTOMER))
        .when(F.col("_customer_id").isNull(), F.lit(BAD_CUSTOMER))
        .when(bad_value, F.lit(BAD_VALUE))
    )
    return typed.withColumn("reason", reason)


def _typed_columns(classified: DataFrame) -> list[Column]:
    return [
        F.col("invoice_number"),
        F.col("stock_code"),
        F.col("detail"),
        F.col("_quantity").alias("quantity"),
        F.col("_invoice_date").alias("invoice_date"),
        F.col("_unit_price").alias("unit_price"),
        F.col("_customer_id").alias("customer_id"),
        F.col("country"),
    ]


def accepted_from_classified(classified: DataFrame, keep_source: bool = False) -> DataFrame:
    """Accepted lines of :func:`classify_purchase_lines` output, typed as the purchase table."""
    accepted = classified.where(F.col("reason").isNull())
    cols = _typed_columns(accepted)
    if keep_source:
        cols.append(F.col("source_file"))
    return accepted.select(*cols)


def rejected_from_classified(classified: DataFrame) -> DataFrame:
    """Refused lines of :func:`classify_purchase_lines` output: raw columns plus ``reason``."""
    return classified.where(F.col("reason").isNotNull()).select(*PURCHASE_ROW_COLUMNS, "reason")


def accepted_purchases(raw: DataFrame, keep_source: bool = False) -> DataFrame:
    """Accepted upload lines typed as the purchase table (optionally with ``source_file``)."""
    return accepted_from_classified(classify_purchase_lines(raw), keep_source)


def rejected_purchases(raw: DataFrame) -> DataFrame:
    """Refused upload lines: the nine raw columns unchanged plus ``reason``."""
    return rejected_from_classified(classify_purchase_lines(raw))


def purchase_table_after_load(stored: DataFrame, raw: DataFrame) -> DataFrame:
    """The purchase table as one load leaves it: stored rows plus accepted lines."""
    return stored.select(*PURCHASE_COLUMNS).unionByName(accepted_purchases(raw))


def stage_purchases(purchases: DataFrame) -> DataFrame:
    """Three staged columns: text customer, 64-bit quantity, price widened exactly."""
    return purchases.select(
        F.col("customer_id").cast("string").alias("customer_id"),
        F.col("quantity").cast("long").alias("quantity"),
        float_to_double_exact(F.col("unit_price")).alias("unit_price"),
    )


def line_amount() -> Column:
    """Quantity times exactly widened unit price; NULL when either is NULL."""
    return F.col("quantity").cast("long") * float_to_double_exact(F.col("unit_price"))

