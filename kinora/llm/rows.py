"""Shared pieces of the corpus operators: Python steps on executors, stored tables, word tables."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import kinora
from kinora.session import stored

__all__ = ["LOWER_CASE", "PLAIN_WORDS", "map_batches", "read_table", "stored", "text_key", "utf8"]

#: Bytes of UTF-8 text with A-Z in lower case and every other ASCII character that is no letter or digit as a blank.
PLAIN_WORDS = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256)
)
#: Bytes of UTF-8 text with A-Z in lower case, nothing else changed.
LOWER_CASE = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def map_batches(
    df: DataFrame, step: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str
) -> DataFrame:
    """``df.mapInArrow`` whose Python workers can import this package.

    Workers look for it where the driver has it (one machine, or a path that
    all machines share), besides what ``--py-files`` has shipped.
    """
    environment = df.sparkSession.sparkContext.environment
    home = str(Path(kinora.__file__).resolve().parents[1])
    paths = [p for p in environment.get("PYTHONPATH", "").split(os.pathsep) if p]
    if home not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, home])
    return df.mapInArrow(step, schema)


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """One table of a folder of Parquet tables."""
    return spark.read.parquet(f"{tables.rstrip('/')}/{name}.parquet")


def utf8(text: str | Column) -> Column:
    """The UTF-8 bytes of a text column, which Python steps read without decoding."""
    return (F.col(text) if isinstance(text, str) else text).cast("binary")


def text_key(text: str | Column) -> Column:
    """Tells apart rows that share an id: a hash of the text, never null."""
    return F.xxhash64(text)
