"""Idempotent per-batch sinks for ``foreachBatch``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kinora.sources.files import path_exists

BATCH_COLUMN = "batch_id"


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch to its own folder, replacing any earlier attempt.

    A batch replayed after a restart rewrites exactly the folder it wrote
    before, so every batch's rows appear once however often it runs.
    """
    df.write.mode("overwrite").parquet(f"{path}/{BATCH_COLUMN}={batch_id}")


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All rows written by :func:`write_batch` under ``path``, without the batch column.

    Before the first batch there is no such folder, and no rows; any other failure to read is an error.
    """
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path).drop(BATCH_COLUMN)


def run_available(query) -> None:
    """Wait for an ``availableNow`` query to drain its input, surfacing its error."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
