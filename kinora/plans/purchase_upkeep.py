"""Upkeep of the purchase tables: few data files, few versions, and repaired lines out of the quarantine."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinora.operators.purchases import (
    BAD_CUSTOMER,
    MISSING_CUSTOMER,
    PURCHASE_COLUMNS,
    accepted_from_classified,
    classify_purchase_lines,
    line_amount,
)
from kinora.plans.purchase_jobs import fresh_warehouse, upload_month, upload_months
from kinora.plans.warehouse import (
    PURCHASES,
    REJECTS,
    REPAIRS,
    STORED_LOAD,
    Warehouse,
    load_purchases,
    publish_purchases,
    purchase_tables,
)
from kinora.session import stored
from kinora.sources import feeds
from kinora.sources.feeds import PURCHASE_ROW_COLUMNS

KEPT_VERSIONS = 4


def tidy_purchases(spark: SparkSession, wh: Warehouse, keep: int = KEPT_VERSIONS) -> list[str]:
    """Merges the purchase table's data files and gives up all but its newest versions.

    Returns folders that no kept version uses but that other runs wrote; they are safe to delete.
    """
    tables = purchase_tables(spark, wh)
    tables.merge_files([PURCHASES])
    publish_purchases(spark, wh)
    return tables.keep_newest(keep)


def version_summary(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Per kept version of the purchase table: ``version, row_count, customers, amount, data_files``."""
    tables = purchase_tables(spark, wh)

    def summary(version: int) -> DataFrame:
        rows = tables.read(PURCHASES, version).select("customer_id", line_amount().alias("amount"), F.input_file_name().alias("file"))
        return rows.agg(
            F.lit(version).alias("version"),
            F.count("*").alias("row_count"),
            F.countDistinct("customer_id").alias("customers"),
            F.sum("amount").alias("amount"),
            F.countDistinct("file").alias("data_files"),
        )

    return reduce(DataFrame.unionByName, map(summary, range(tables.oldest(), tables.newest() + 1)))


def purchase_table_versions_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A version of the purchase table for each month's load, tidied up at the end; one row per kept version."""
    wh, rows = fresh_warehouse(spark, "purchase-versions"), feeds.read_purchase_rows(spark, tables_dir)
    held = feeds.read_stored_purchases(spark, tables_dir).select(*PURCHASE_COLUMNS)
    purchase_tables(spark, wh).append({PURCHASES: held}, STORED_LOAD)
    for month in upload_months(rows):
        load_purchases(spark, wh, rows.where(upload_month() == month), None)
    tidy_purchases(spark, wh)
    return version_summary(spark, wh)


def replay_quarantine(spark: SparkSession, wh: Warehouse, before_commit: Callable[[], None] | None = None) -> bool:
    """Moves refused lines whose customer is known from their invoice to the purchase table.

    A line without a readable customer gets that of the purchase table's lines
    with the same invoice number, if they all have the same one and the line's
    other values can be read.  The lines leave the quarantine and join the
    purchase table in one new version, so a stopped replay has changed nothing
    and a further one finds nothing left to move.  ``purchase_repairs`` keeps
    them as they came, with their customer.  Returns whether lines were moved.

    ``before_commit`` runs when all is written and nothing is visible yet.
    """
    tables = purchase_tables(spark, wh)
    while True:
        parts = tables.parts()
        refused = tables.read_parts(REJECTS, parts[REJECTS])
        known = (
            tables.read_parts(PURCHASES, parts[PURCHASES])
            .groupBy("invoice_number")
            .agg(F.min("customer_id").alias("_known"), F.max("customer_id").alias("_other"))
            .where("_known = _other")
            .drop("_other")
        )
        # With any readable customer in its place, a line is refused for its other values only.
        others = refused.withColumnsRenamed({"reason": "_reason", "customer_ref": "_ref"}).withColumn("customer_ref", F.lit("0"))
        classified = classify_purchase_lines(others).join(known, "invoice_number", "left")
        movable = F.col("_reason").isin(MISSING_CUSTOMER, BAD_CUSTOMER) & F.col("reason").isNull() & F.col("_known").isNotNull()
        judged = stored(classified.withColumn("_moves", F.coalesce(movable, F.lit(False))), "quarantined-lines")
        moved, left = judged.where("_moves"), judged.where("NOT _moves")
        if moved.isEmpty():
            return False
        raw = [F.col({"customer_ref": "_ref"}.get(c, c)).alias(c) for c in PURCHASE_ROW_COLUMNS] + [F.col("_reason").alias("reason")]
        typed = accepted_from_classified(moved.withColumn("_customer_id", F.col("_known")))
        new = {
            PURCHASES: [tables.write(typed, PURCHASES, "replay")],
            REJECTS: [tables.write(left.select(*raw), REJECTS, "replay")],
            REPAIRS: [tables.write(moved.select(*raw, F.col("_known").alias("customer_id")), REPAIRS, "replay")],
        }
        if before_commit is not None:
            before_commit()
        # If another replay has changed the quarantine meanwhile, this one starts over.
        if tables.replace({REJECTS: parts[REJECTS]}, new) is not None:
            publish_purchases(spark, wh)
            return True


def refused_and_repaired(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Every line that a load has refused, with the ``customer_id`` that a replay found, or NULL while it is quarantined."""
    tables = purchase_tables(spark, wh)
    quarantined = tables.read(REJECTS).withColumn("customer_id", F.lit(None).cast("string"))
    return quarantined.unionByName(tables.read(REPAIRS))
