"""Readers for the four raw feeds.

Raw feeds are read by column name with every payload column as text, the way
upload files arrive: nothing is inferred, so a dirty value can never change a
column's type or fail the scan.  Parquet and CSV inputs are both accepted; the
format follows the file suffix unless given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PURCHASE_ROW_COLUMNS = [
    "invoice_number",
    "stock_code",
    "detail",
    "quantity",
    "invoice_date",
    "unit_price",
    "customer_ref",
    "country",
    "source_file",
]
REVIEW_COLUMNS = ["id_review", "cid", "review_str"]
LOG_COLUMNS = ["id_review", "log"]
#: CSV files whose quoted fields hold doubled quotes and line breaks.
QUOTED_CSV = {"escape": '"', "multiLine": "true"}
#: A part of a feed that is spread has about so many bytes of its files, which are several times as many once read.
SPREAD_BYTES = 4_000_000


def _format_of(path: str, fmt: str | None) -> str:
    if fmt:
        return fmt
    return "csv" if path.rstrip("/").lower().endswith(".csv") else "parquet"


def read_text_feed(
    spark: SparkSession,
    path: str,
    text_columns: list[str],
    keep_columns: tuple[str, ...] = (),
    fmt: str | None = None,
    **csv_options: str,
) -> DataFrame:
    """Read ``text_columns`` by name as strings, plus those of ``keep_columns`` that exist, as stored.

    CSV files are read with a header and no schema inference, so every field is
    text; ``csv_options`` (for example ``escape='"'`` and ``multiLine='true'``)
    handle quoted fields and embedded newlines.
    """
    kind = _format_of(path, fmt)
    if kind == "csv":
        df = spark.read.option("header", True).options(**csv_options).csv(path)
    else:
        df = spark.read.format(kind).load(path)
    cols = [F.col(c).cast("string").alias(c) for c in text_columns]
    cols += [F.col(c) for c in keep_columns if c in df.columns]
    return df.select(*cols)


def stored_bytes(df: DataFrame) -> int:
    """The size of the files that ``df`` reads."""
    context = df.sparkSession.sparkContext
    jvm, total = context._jvm, 0
    for name in df.inputFiles():
        path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(name))
        total += path.getFileSystem(context._jsc.hadoopConfiguration()).getFileStatus(path).getLen()
    return total


def spread(df: DataFrame) -> DataFrame:
    """Spread a feed over the cluster's cores when its scan yields fewer splits.

    Parsing and text matching are CPU-bound per row.  A feed stored as a few
    large row groups would otherwise be parsed by a few tasks while the other
    cores idle; a large feed already has more splits than cores and is left
    as scanned, so no shuffle is added at scale.  The parts are more than the
    cores if the files are large, so no task's share grows with the feed.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        parts = max(cores, -(-stored_bytes(df) // SPREAD_BYTES))
        # Hash of the row's position in its split: as deterministic on a retry
        # as a round-robin, without the local sort Spark adds to make
        # round-robin deterministic, and indifferent to repeated rows.
        position = F.monotonically_increasing_id()
        return df.repartition(parts, position)
    return df


def table_path(root: str, name: str) -> str:
    """Path of a named feed table inside a folder of Parquet tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_purchase_upload_csv(spark: SparkSession, path: str) -> DataFrame:
    """Purchase upload CSV files: eight columns by position plus the upload file of each line.

    The upload file is the ``source_file=<name>`` folder when files are filed
    that way, else the file's own name.
    """
    from kinora.sources.files import read_csv_positional

    lines = read_csv_positional(spark, path, PURCHASE_ROW_COLUMNS[:-1])
    if "source_file" not in lines.columns:
        lines = lines.withColumn("source_file", F.regexp_extract(F.input_file_name(), "([^/]+)$", 1))
    return lines.select(*PURCHASE_ROW_COLUMNS)


def read_purchase_csv(spark: SparkSession, path: str, customer: str = "CustomerID") -> DataFrame:
    """Purchase CSV files whose customer column is found by its header and all others by position.

    The upload file of each line is the name of its own file.
    """
    lines = spark.read.option("header", True).options(**QUOTED_CSV).csv(path)
    others = [c for c in PURCHASE_ROW_COLUMNS[:-1] if c != "customer_ref"]
    found = dict(zip(others, [c for c in lines.columns if c != customer], strict=False)) | {"customer_ref": customer}
    columns = [F.col(f"`{found[c]}`").alias(c) for c in PURCHASE_ROW_COLUMNS[:-1]]
    return lines.select(*columns, F.regexp_extract(F.input_file_name(), "([^/]+)$", 1).alias("source_file"))


def read_review_file(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Film reviews from a Parquet or CSV file, by column name, as text."""
    options = QUOTED_CSV if _format_of(path, fmt) == "csv" else {}
    return spread(read_text_feed(spark, path, REVIEW_COLUMNS, fmt=fmt, **options))


def read_log_file(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Review logs from a Parquet or CSV file, by column name, as text, with ``received_at`` where the file has it."""
    options = QUOTED_CSV if _format_of(path, fmt) == "csv" else {}
    return spread(read_text_feed(spark, path, LOG_COLUMNS, ("received_at",), fmt, **options))


def read_purchase_rows(spark: SparkSession, root: str) -> DataFrame:
    """Raw purchase upload lines: nine text columns."""
    return spread(read_text_feed(spark, table_path(root, "purchase_rows"), PURCHASE_ROW_COLUMNS))


def read_stored_purchases(spark: SparkSession, root: str) -> DataFrame:
    """The typed purchase table as already held from earlier loads."""
    return spark.read.parquet(table_path(root, "stored_purchases"))


def read_review_rows(spark: SparkSession, root: str) -> DataFrame:
    """Raw film reviews: ``id_review``, ``cid``, ``review_str`` as text."""
    return read_review_file(spark, table_path(root, "review_rows"))


def read_review_logs(spark: SparkSession, root: str) -> DataFrame:
    """Raw review logs: ``id_review`` and the XML ``log`` as text, with ``received_at``."""
    return read_log_file(spark, table_path(root, "review_logs"))
