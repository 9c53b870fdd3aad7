"""Fact table and dimensions kept current by applying each batch's changes.

The fact's measures are sums over joined logs, reviews and purchases.  A batch
of one feed therefore changes them by its own rows joined to what the other
feeds have brought so far, whatever arrived first.  Each feed is kept as small
sums per key, and a batch writes only the fact rows that it affects.

Dimension keys are given when a value is first seen and never change.

Everything lies under one folder, in tables partitioned by ``part``: what one
attempt at a batch wrote, which is its sums, new keys and changed fact rows.
The single row written to ``applied`` at the end gives the attempt a version and
publishes it whole.  Readers ignore all others, so a batch that was stopped
half-way or is replayed after a restart counts once.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kinora.operators.fact import NATURAL_KEYS, customer_totals
from kinora.operators.logs import parse_logs
from kinora.operators.purchases import PURCHASE_TABLE_DDL, accepted_purchases, stage_purchases
from kinora.operators.reviews import label_reviews
from kinora.sources.files import path_exists
from kinora.streaming.jobs import LOG_FEED_SCHEMA, PURCHASE_FEED_SCHEMA, REVIEW_FEED_SCHEMA, read_landing, trigger

KEY_COLUMNS = {"log_date": "id_dim_date", "device": "id_dim_device", "location": "id_dim_location", "os": "id_dim_os"}
MEASURES = ["amount_spent", "review_score", "review_count"]
TABLES = {
    "logs": "id_review STRING, log_date DATE, device STRING, location STRING, os STRING, n BIGINT",
    "reviews": "id_review STRING, cid STRING, positive BIGINT, n BIGINT",
    "purchases": "customer_id STRING, spend DOUBLE, lines BIGINT",
    "keys": "field STRING, value STRING, id BIGINT",
    "fact": "log_date DATE, device STRING, location STRING, os STRING, "
    + ", ".join(f"{key} BIGINT" for key in KEY_COLUMNS.values())
    + ", amount_spent DOUBLE, review_score BIGINT, review_count BIGINT",
    "applied": "feed STRING, batch BIGINT, part STRING",
}


def log_sums(raw: DataFrame) -> DataFrame:
    """Parsed logs per review and dimension values."""
    return parse_logs(raw).groupBy("id_review", *NATURAL_KEYS).agg(F.count("*").alias("n"))


def review_sums(raw: DataFrame) -> DataFrame:
    """Review rows, and positive ones among them, per review and customer."""
    return label_reviews(raw).groupBy("id_review", "cid").agg(
        F.sum("positive_review").cast("long").alias("positive"), F.count("*").alias("n")
    )


#: Each feed with its schema, the table that keeps its sums, and how a batch is summed.
FEEDS: dict[str, tuple[str, str, Callable[[DataFrame], DataFrame]]] = {
    "review_logs": (LOG_FEED_SCHEMA, "logs", log_sums),
    "review_rows": (REVIEW_FEED_SCHEMA, "reviews", review_sums),
    "purchase_rows": (PURCHASE_FEED_SCHEMA, "purchases", lambda raw: customer_totals(stage_purchases(accepted_purchases(raw)))),
    "stored_purchases": (PURCHASE_TABLE_DDL, "purchases", lambda raw: customer_totals(stage_purchases(raw))),
}


def joined_measures(logs: DataFrame, reviews: DataFrame, purchases: DataFrame) -> DataFrame:
    """What these sums of logs, reviews and purchases add to the fact, per dimension values."""
    totals = purchases.groupBy("customer_id").agg(F.sum("spend").alias("spend"), F.sum("lines").alias("lines"))
    per_review = (
        reviews.join(totals, F.col("cid") == F.col("customer_id"))
        .groupBy("id_review")
        .agg(
            F.sum(F.col("spend") * F.col("n")).alias("amount"),
            F.sum(F.col("positive") * F.col("lines")).alias("score"),
            F.sum(F.col("n") * F.col("lines")).alias("count"),
        )
    )
    return (
        logs.dropna(subset=NATURAL_KEYS)
        .join(per_review, "id_review")
        .groupBy(*NATURAL_KEYS)
        .agg(
            F.sum(F.col("amount") * F.col("n")).alias("amount_spent"),
            F.sum(F.col("score") * F.col("n")).cast("long").alias("review_score"),
            F.sum(F.col("count") * F.col("n")).cast("long").alias("review_count"),
        )
    )


def new_keys(known: DataFrame, logs: DataFrame) -> DataFrame:
    """``(field, value, id)`` for values of ``logs`` that ``known`` lacks, numbered after the largest id of their field."""
    pairs = F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).cast("string").alias("value")) for c in KEY_COLUMNS])
    values = logs.select(F.explode(pairs).alias("pair")).select("pair.*").distinct()
    seen = known.select(F.col("field").alias("_field"), F.col("value").alias("_value"))
    same = (F.col("field") == F.col("_field")) & F.col("value").eqNullSafe(F.col("_value"))
    largest = known.groupBy("field").agg(F.max("id").alias("largest"))
    place = F.row_number().over(Window.partitionBy("field").orderBy(F.col("value").asc_nulls_first()))
    return (
        values.join(seen, same, "left_anti")
        .withColumn("place", place)
        .join(largest, "field", "left")
        .select("field", "value", (F.coalesce("largest", F.lit(0)) + F.col("place")).cast("long").alias("id"))
    )


class IncrementalFact:
    """The fact table, its dimensions and the sums behind them, in one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        # Batches of several feeds may end at the same time; they are applied one after the other.
        self._lock = threading.Lock()

    def _applied(self, version: int = 2**31 - 1) -> DataFrame:
        """``(feed, batch, part, v)`` of each version up to this one."""
        schema, path = f"{TABLES['applied']}, v INT", f"{self.root}/applied"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path).where(F.col("v") <= version)

    def _read(self, table: str, version: int) -> DataFrame:
        """Published rows of a table, with their version ``v``."""
        schema, path = f"{TABLES[table]}, part STRING", f"{self.root}/{table}"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], f"{TABLES[table]}, v INT")
        rows = self.spark.read.schema(schema).parquet(path)
        return rows.join(self._applied(version).select("part", "v"), "part").drop("part")

    def _write(self, rows: DataFrame, table: str, part: str) -> DataFrame:
        path = f"{self.root}/{table}/part={part}"
        rows.write.parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def version(self) -> int:
        """The newest published version; 0 before the first."""
        return self._applied().agg(F.max("v")).first()[0] or 0

    def _current(self, version: int) -> DataFrame:
        """The fact rows as last written."""
        rows = self._read("fact", version)
        last = F.max_by(F.struct(*KEY_COLUMNS.values(), *MEASURES), "v").alias("last")
        return rows.groupBy(*NATURAL_KEYS).agg(last).select(*NATURAL_KEYS, "last.*")

    def fact(self) -> DataFrame:
        """The fact table with its dimension values."""
        return self._current(self.version()).select(*NATURAL_KEYS, *KEY_COLUMNS.values(), *MEASURES)

    def dimension(self, field: str) -> DataFrame:
        """Ids and values of the dimension of ``log_date``, ``device``, ``location`` or ``os``."""
        kind = "date" if field == "log_date" else "string"
        keys = self._read("keys", self.version()).where(F.col("field") == field)
        return keys.select(F.col("id").alias(KEY_COLUMNS[field]), F.col("value").cast(kind).alias(field))

    def apply(self, feed: str, batch: DataFrame, batch_id: int) -> None:
        """Applies a batch of one of the ``FEEDS``, unless it has been applied before."""
        with self._lock:
            now, part = self.version(), uuid.uuid4().hex
            if not self._applied().where((F.col("feed") == feed) & (F.col("batch") == batch_id)).isEmpty():
                return
            _, table, sums = FEEDS[feed]
            change, keys = self._write(sums(batch), table, part), self._read("keys", now).drop("v")
            parts = {name: self._read(name, now).drop("v") for name in ("logs", "reviews", "purchases")}
            parts[table] = change
            # Only what the change can meet is summed up.
            if table == "logs":
                parts["reviews"] = parts["reviews"].join(change.select("id_review").distinct(), "id_review", "left_semi")
                keys = keys.unionByName(self._write(new_keys(keys, change), "keys", part))
            if table != "purchases":
                customers = parts["reviews"].select(F.col("cid").alias("customer_id")).distinct()
                parts["purchases"] = parts["purchases"].join(customers, "customer_id", "left_semi")
            added = self._write(joined_measures(**parts), "added", part)
            self._write(self._changed_rows(added, now, keys), "fact", part)
            row = self.spark.range(1).select(
                F.lit(feed).alias("feed"), F.lit(batch_id).cast("long").alias("batch"), F.lit(part).alias("part")
            )
            row.coalesce(1).write.mode("overwrite").parquet(f"{self.root}/applied/v={now + 1}")

    def _changed_rows(self, added: DataFrame, now: int, keys: DataFrame) -> DataFrame:
        """The fact rows that ``added`` changes, with their new measures and their keys."""
        before = self._current(now).join(added.select(*NATURAL_KEYS), NATURAL_KEYS, "left_semi")
        both = before.select(*NATURAL_KEYS, *MEASURES).unionByName(added)
        rows = both.groupBy(*NATURAL_KEYS).agg(*[F.sum(measure).alias(measure) for measure in MEASURES])
        for field, key in KEY_COLUMNS.items():
            ids = keys.where(F.col("field") == field).select(F.col("value").alias("_value"), F.col("id").alias(key))
            rows = rows.join(ids, F.col(field).cast("string") == F.col("_value")).drop("_value")
        return rows.select(*NATURAL_KEYS, *KEY_COLUMNS.values(), *MEASURES)

    def start(
        self, feed: str, landing: str, checkpoint: str, files_per_batch: int | None = None, available_now: bool = True
    ) -> StreamingQuery:
        """Applies what lands of one feed.  Each feed has one query, which resumes from its checkpoint."""
        stream = read_landing(self.spark, landing, FEEDS[feed][0], files_per_batch)
        writer = stream.writeStream.foreachBatch(lambda batch, batch_id: self.apply(feed, batch, batch_id))
        return trigger(writer.option("checkpointLocation", checkpoint), available_now).start()
