"""Streaming jobs: parse logs, label reviews, load purchases, dedup, daily counts, fact refresh.

Each ``start_*`` function starts a query over a landing folder of Parquet
files and returns it.  ``available_now=True`` processes what has landed and
stops, which is how a scheduled job runs; ``False`` keeps running.
Restarting with the same checkpoint resumes after the last committed batch.
"""

from __future__ import annotations

import hashlib
import threading
from collections.abc import Callable
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kinora.operators.logs import parsed_logs, quarantined_logs, read_logs, store_read_logs
from kinora.operators.purchases import PURCHASE_COLUMNS, accepted_purchases, rejected_purchases
from kinora.operators.reviews import label_reviews
from kinora.session import stored
from kinora.sources import catalog
from kinora.streaming.sinks import write_batch

LOG_FEED_SCHEMA = "id_review STRING, log STRING, received_at TIMESTAMP_NTZ"
REVIEW_FEED_SCHEMA = "id_review STRING, cid STRING, review_str STRING"
PURCHASE_FEED_SCHEMA = (
    "invoice_number STRING, stock_code STRING, detail STRING, quantity STRING, invoice_date STRING, "
    "unit_price STRING, customer_ref STRING, country STRING, source_file STRING"
)
LATENESS_DAYS = 30
#: Partitions of a state with one entry per date.  Each is written once per batch, however little changed in it.
DATE_PARTITIONS = 8

_partitions_lock = threading.Lock()


def read_landing(spark: SparkSession, landing: str, schema: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream of the Parquet files landing under ``landing`` (one level of subfolders)."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{landing.rstrip('/')}/*")


def trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")


@contextmanager
def state_partitions(spark: SparkSession, number: int):
    """A query started within this scope keeps its state in ``number`` partitions for good.

    Spark takes the number from the session when a query first starts; the
    session gets its own value back at the end.
    """
    key = "spark.sql.shuffle.partitions"
    with _partitions_lock:
        before = spark.conf.get(key)
        spark.conf.set(key, number)
        try:
            yield
        finally:
            spark.conf.set(key, before)


def start_log_parse(
    spark: SparkSession,
    landing: str,
    parsed_path: str,
    quarantine_path: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
    after_batch: Callable[[int], None] | None = None,
) -> StreamingQuery:
    """Parse arriving logs; typed rows and quarantined payloads go to two sinks.

    Each batch is parsed once and both outputs are written to that batch's
    folders, so a replayed batch replaces, never duplicates, its rows.
    ``after_batch`` runs once a batch's outputs are written.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        read = store_read_logs(batch)
        write_batch(parsed_logs(read), parsed_path, batch_id)
        write_batch(quarantined_logs(read), quarantine_path, batch_id)
        if after_batch is not None:
            after_batch(batch_id)

    stream = read_landing(spark, landing, LOG_FEED_SCHEMA, files_per_batch)
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return trigger(writer, available_now).start()


def start_review_classify(
    spark: SparkSession,
    landing: str,
    output_path: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
    after_batch: Callable[[int], None] | None = None,
) -> StreamingQuery:
    """Label arriving reviews into a Parquet sink, exactly once.

    Without ``after_batch`` this is Spark's file sink (exactly-once by its
    commit log).  With it, each batch goes to its own replaceable folder and
    ``after_batch`` runs once the batch is written.
    """
    stream = read_landing(spark, landing, REVIEW_FEED_SCHEMA, files_per_batch)
    labelled = label_reviews(stream)
    if after_batch is None:
        writer = (
            labelled.writeStream.format("parquet")
            .option("path", output_path)
            .option("checkpointLocation", checkpoint)
            .outputMode("append")
        )
        return trigger(writer, available_now).start()

    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, output_path, batch_id)
        after_batch(batch_id)

    writer = labelled.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return trigger(writer, available_now).start()


def start_purchase_load(
    spark: SparkSession,
    landing: str,
    purchase_table: str,
    quarantine_path: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
    after_batch: Callable[[int], None] | None = None,
) -> StreamingQuery:
    """Append accepted upload lines to the purchase table as they arrive.

    Each batch becomes a table partition named for the query's checkpoint and
    the batch, written with dynamic partition overwrite, and its refused lines
    a quarantine folder of the same batch; a replay replaces both, and queries
    with other checkpoints never touch them.
    """
    query = hashlib.sha256(checkpoint.rstrip("/").encode()).hexdigest()[:12]

    def process(batch: DataFrame, batch_id: int) -> None:
        # Reading the lines twice costs less than storing them with their typed values.
        load_id = F.lit(f"stream-{query}-{batch_id}").alias("load_id")
        rows = accepted_purchases(batch).select(*PURCHASE_COLUMNS, load_id)
        catalog.insert_partitions(rows, purchase_table, replace=True, one=True)
        write_batch(rejected_purchases(batch), quarantine_path, batch_id)
        if after_batch is not None:
            after_batch(batch_id)

    stream = read_landing(spark, landing, PURCHASE_FEED_SCHEMA, files_per_batch)
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return trigger(writer, available_now).start()


def start_log_dedup(
    spark: SparkSession,
    landing: str,
    output_path: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Drop repeated deliveries (equal id, payload and arrival time) of arriving logs.

    The state holds the SHA-256 digest of each distinct row, and never forgets
    one, so a copy is dropped and a new row kept however late it comes.  Every
    batch writes all partitions of the state, so they are two for each core at
    the first start.  For long feeds, let the session keep state in RocksDB, on
    disk rather than in memory.
    """
    stream = read_landing(spark, landing, LOG_FEED_SCHEMA, files_per_batch)
    # With its length before it, no text can pass for parts of two columns.
    texts = [F.concat(F.length(c).cast("string"), F.lit(":"), c) for c in ("id_review", "log")]
    fields = [F.coalesce(c, F.lit("-")) for c in (*texts, F.col("received_at").cast("string"))]
    unique = stream.withColumn("_digest", F.unhex(F.sha2(F.concat(*fields), 256))).dropDuplicates(["_digest"]).drop("_digest")
    writer = (
        unique.writeStream.format("parquet")
        .option("path", output_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    with state_partitions(spark, 2 * spark.sparkContext.defaultParallelism):
        return trigger(writer, available_now).start()


def start_daily_log_counts(
    spark: SparkSession,
    landing: str,
    state_path: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
    days: int = LATENESS_DAYS,
    final_path: str | None = None,
) -> StreamingQuery:
    """Count logs per log date, accepting logs up to ``days`` days late.

    Lateness is decided per row from its own arrival time, so the counts do
    not depend on how rows fall into batches, and a row that is too late is
    counted as dropped instead of vanishing.  The running totals per date
    (and each date's latest arrival) are Spark's streaming aggregation state,
    kept in the checkpoint; it holds one entry per calendar date, so it stays
    small whatever the volume.

    Each batch's updated totals replace those dates in a new version
    ``v=<batch>`` of the result, built from the newest version before it, so
    a replayed batch rewrites the same version.  Once the feed has moved past
    a date's limit (some log arrived at or after it), that date's ``logs``
    can no longer change; with ``final_path`` such dates are appended there
    once, in the batch that finalises them.
    """

    def publish(totals: DataFrame, batch_id: int) -> None:
        # Every use of a batch runs its parsing and its state again, so one run stores the few rows it changed.
        updated = stored(totals.repartition(1), "daily-totals")
        previous = latest_version(spark, state_path, before=batch_id)
        if previous is None:
            merged = updated
        else:
            kept = previous.select(*updated.columns).join(updated.select("log_date"), "log_date", "left_anti")
            merged = kept.unionByName(updated)
        progress = merged.agg(F.max("last_arrival")).first()[0]
        limit = F.date_add(F.col("log_date"), days + 1).cast("timestamp_ntz")
        flagged = merged.withColumn(
            "final", F.lit(progress).cast("timestamp_ntz").isNotNull() & (F.lit(progress).cast("timestamp_ntz") >= limit)
        )
        flagged.write.mode("overwrite").parquet(f"{state_path}/v={batch_id}")
        flagged = spark.read.schema(flagged.schema).parquet(f"{state_path}/v={batch_id}")
        if final_path:
            was_final = previous.where("final").select("log_date") if previous is not None else None
            newly = flagged.where("final")
            if was_final is not None:
                newly = newly.join(was_final, "log_date", "left_anti")
            write_batch(newly.select("log_date", "logs", "dropped_late"), final_path, batch_id)

    stream = read_landing(spark, landing, LOG_FEED_SCHEMA, files_per_batch)
    parsed = parsed_logs_with_arrival(stream)
    limit = F.date_add(F.col("log_date"), days + 1).cast("timestamp_ntz")
    totals = (
        parsed.where(F.col("log_date").isNotNull())
        .withColumn("on_time", F.col("received_at") < limit)
        .groupBy("log_date")
        .agg(
            F.count(F.when(F.col("on_time"), 1)).alias("logs"),
            F.count(F.when(~F.col("on_time"), 1)).alias("dropped_late"),
            F.max("received_at").alias("last_arrival"),
        )
    )
    writer = (
        totals.writeStream.outputMode("update")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
    )
    with state_partitions(spark, DATE_PARTITIONS):
        return trigger(writer, available_now).start()


def parsed_logs_with_arrival(raw: DataFrame) -> DataFrame:
    """Well-formed logs with their ``received_at``."""
    read = read_logs(raw)
    return read.where(F.col("status") == "ok").select("id_review", "log_date", "received_at")


def _version_numbers(spark: SparkSession, state_path: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(state_path)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(path)]
    return [int(n[2:]) for n in names if n.startswith("v=") and n[2:].isdigit()]


def latest_version_number(spark: SparkSession, state_path: str, before: int | None = None) -> int | None:
    """The number of the newest ``v=<n>`` folder under ``state_path`` (optionally n < ``before``)."""
    versions = [n for n in _version_numbers(spark, state_path) if before is None or n < before]
    return max(versions) if versions else None


def latest_version(spark: SparkSession, state_path: str, before: int | None = None) -> DataFrame | None:
    """The newest ``v=<n>`` folder under ``state_path`` (optionally with n < ``before``)."""
    n = latest_version_number(spark, state_path, before)
    return None if n is None else spark.read.parquet(f"{state_path}/v={n}")
