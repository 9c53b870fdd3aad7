"""Keep the fact table current while logs, reviews and purchases stream in.

Dimension keys are dense ranks over every value seen so far, so a new value
can renumber keys: the fact is therefore recomputed from the staged streams
(parsed logs, labelled reviews, the purchase table) rather than patched, and
written as a new version.  The staged inputs are already parsed and typed, and
the eager-aggregated plan reduces each to one row per key before joining.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kinora.operators.dimensions import date_dimension, dimension
from kinora.operators.fact import fact_table
from kinora.operators.purchases import stage_purchases
from kinora.sources import catalog
from kinora.streaming.sinks import read_batches

PARSED_LOG_SCHEMA = (
    "id_review STRING, log_date DATE, device STRING, os STRING, location STRING, ip STRING, phone_number STRING"
)
LABELLED_SCHEMA = "cid STRING, id_review STRING, positive_review INT"


def refresh_fact(
    spark: SparkSession, parsed_logs_path: str, labelled_path: str, purchase_table: str, output_path: str, version: int
) -> DataFrame:
    """Recompute dimensions and fact from the staged streams; write version ``version``.

    The dimensions go to ``<output_path>-<dimension>`` before the fact, so a
    version of the fact always has its keys.
    """
    logs = read_batches(spark, parsed_logs_path, PARSED_LOG_SCHEMA)
    reviews = read_batches(spark, labelled_path, LABELLED_SCHEMA)
    staged = stage_purchases(catalog.read_purchase_table(spark, purchase_table))
    dimensions = {
        "dim_date": date_dimension(logs),
        "dim_devices": dimension(logs, "device", "id_dim_device"),
        "dim_location": dimension(logs, "location", "id_dim_location"),
        "dim_os": dimension(logs, "os", "id_dim_os"),
    }
    for name, rows in dimensions.items():
        rows.write.mode("overwrite").parquet(f"{output_path}-{name}/v={version}")
        dimensions[name] = spark.read.parquet(f"{output_path}-{name}/v={version}")
    fact = fact_table(logs, reviews, staged, *dimensions.values())
    path = f"{output_path}/v={version}"
    fact.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


class FactRefresher:
    """Per-batch callback that refreshes the fact after any of the streams commits a batch.

    Versions are numbered after the newest one on storage, so a restarted
    application continues the sequence; refreshes are serialised, since the
    streams' batches may finish concurrently.
    """

    def __init__(self, spark: SparkSession, parsed_logs_path: str, labelled_path: str, purchase_table: str, output_path: str):
        import threading

        self.spark = spark
        self.paths = (parsed_logs_path, labelled_path, purchase_table, output_path)
        self.lock = threading.Lock()

    def __call__(self, _batch_id: int) -> None:
        from kinora.streaming.jobs import latest_version_number

        with self.lock:
            version = (latest_version_number(self.spark, self.paths[3]) or 0) + 1
            refresh_fact(self.spark, *self.paths, version)

    def latest(self) -> DataFrame:
        from kinora.streaming.jobs import latest_version

        return latest_version(self.spark, self.paths[3])
