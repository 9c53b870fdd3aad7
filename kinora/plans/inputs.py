"""Derived inputs shared by the reports, each computed from a folder of feeds.

``tables_dir`` is a folder holding the feeds as ``<name>.parquet``.  Nothing
here writes: every function returns a lazy DataFrame that Catalyst plans
together with the report that uses it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kinora.operators.logs import read_logs
from kinora.operators.purchases import purchase_table_after_load, stage_purchases
from kinora.operators.reviews import label_reviews
from kinora.sources import feeds


def purchase_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The purchase table after one load: stored rows plus accepted upload lines."""
    return purchase_table_after_load(
        feeds.read_stored_purchases(spark, tables_dir), feeds.read_purchase_rows(spark, tables_dir)
    )


def staged_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three staged purchase columns of every purchase table row."""
    return stage_purchases(purchase_table(spark, tables_dir))


def labelled_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``cid``, ``id_review``, ``positive_review`` for every review row."""
    return label_reviews(feeds.read_review_rows(spark, tables_dir))


def logs_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw log row with parse status, field texts and ``log_date``."""
    return read_logs(feeds.read_review_logs(spark, tables_dir))


def well_formed_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed rows of well-formed logs, with ``received_at`` and the raw date text."""
    read = logs_read(spark, tables_dir)
    return read.where(read["status"] == "ok")
