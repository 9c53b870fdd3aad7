"""XML review logs to typed rows, with a quarantine for unreadable payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinora.functions.dates import parse_log_date
from kinora.functions.xml import LOG_FIELDS, OK, PLAIN_DOCUMENT, with_log_fields
from kinora.session import stored

PARSED_LOG_COLUMNS = ["id_review", "log_date", "device", "os", "location", "ip", "phone_number"]


def read_logs(raw_logs: DataFrame, log: str = "log", date_format: str = "MM-dd-yyyy") -> DataFrame:
    """Every raw log row with its parse ``status``, field texts and typed ``log_date``.

    ``status`` is ``ok``, ``null_payload`` or ``malformed``.  Other input columns
    (such as ``received_at``) are carried along.
    """
    parsed = with_log_fields(raw_logs, log, "_parsed")
    fields = [F.col("_parsed." + column).alias(column) for _, column in LOG_FIELDS]
    return parsed.select(
        *[c for c in raw_logs.columns],
        F.col("_parsed.status").alias("status"),
        *fields,
    ).withColumn("log_date", parse_log_date(F.col("log_date_text"), date_format))


def parsed_logs(read: DataFrame) -> DataFrame:
    """Well-formed logs as typed rows: id, date, device, os, location, ip, phone."""
    return read.where(F.col("status") == F.lit(OK)).select(*PARSED_LOG_COLUMNS)


def quarantined_logs(read: DataFrame) -> DataFrame:
    """Rows whose payload is NULL or not well-formed, with ``reason``."""
    extra = ["received_at"] if "received_at" in read.columns else []
    return read.where(F.col("status") != F.lit(OK)).select(
        "id_review", "log", *extra, F.col("status").alias("reason")
    )


def store_read_logs(raw_logs: DataFrame) -> DataFrame:
    """:func:`read_logs` in shared storage, for jobs that write typed rows and quarantine from one pass.

    Payloads are kept only where the quarantine needs them.
    """
    read = read_logs(raw_logs)
    return stored(read.withColumn("log", F.when(F.col("status") != F.lit(OK), F.col("log"))), "read-logs")


def parse_logs(raw_logs: DataFrame, log: str = "log", date_format: str = "MM-dd-yyyy") -> DataFrame:
    """Typed rows of the well-formed logs (the quarantine is :func:`quarantined_logs`)."""
    return parsed_logs(read_logs(raw_logs, log, date_format))


def quarantine_raw_logs(raw_logs: DataFrame, log: str = "log") -> DataFrame:
    """The quarantine computed straight from raw logs, parsing only what can fail.

    A plain document is always well-formed, so those rows are skipped by a JVM
    filter before any parsing; only NULL and irregular payloads are parsed.
    The result equals :func:`quarantined_logs` over all rows.
    """
    payload = F.col(log)
    candidates = raw_logs.where(payload.isNull() | ~payload.rlike(PLAIN_DOCUMENT))
    return quarantined_logs(read_logs(candidates, log))
