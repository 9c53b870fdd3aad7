"""Dimensions with dense surrogate keys.

Keys number the distinct values 1, 2, 3 ... in ascending order with NULL first;
strings compare by Unicode code points (Spark compares UTF-8 bytes, which is
the same order), so the numbering never depends on partitioning.

Two ways to number:

* :func:`dimension` for attributes with few distinct values (dates, devices,
  operating systems, locations).  The distinct values are reduced with a
  partial aggregation first, so only they reach the one task that numbers them.
* :func:`dense_keys` for dimensions too large for one task (customers,
  products).  Distinct values are range-partitioned and sorted, written once
  to the shared checkpoint folder so the numbering is fixed, and each value's
  key is its position inside its range plus the count of all earlier ranges.
  Only one count per range meets on the driver side, and it is broadcast back
  with a size bounded by the number of ranges.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kinora.functions.dates import SEASONS, date_parts, season
from kinora.session import checkpoint_root


def dimension(values: DataFrame, column: str, id_column: str) -> DataFrame:
    """``(id_column, column)`` over the distinct values of a low-cardinality column."""
    distinct = values.select(column).distinct()
    order = Window.orderBy(F.col(column).asc_nulls_first())
    return distinct.select(F.row_number().over(order).cast("long").alias(id_column), column)


def dense_keys(
    values: DataFrame, column: str, id_column: str, ranges: int | None = None
) -> DataFrame:
    """``(id_column, column)`` with dense keys for a dimension of any size."""
    spark = values.sparkSession
    checkpoint_root(spark)
    n = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    key = F.col(column).asc_nulls_first()
    ordered = (
        values.select(column)
        .distinct()
        .repartitionByRange(n, key)
        .sortWithinPartitions(key)
        .withColumn("_position", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    # monotonically_increasing_id holds the partition index in its upper 31 bits
    # and the row number inside the partition in its lower 33 bits.
    part = F.shiftright(F.col("_position"), 33)
    sizes = ordered.groupBy(part.alias("_range")).agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_range", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    local = F.col("_position") - F.shiftleft(F.col("_range"), 33)
    return (
        ordered.withColumn("_range", part)
        .join(F.broadcast(offsets), "_range")
        .select((F.col("_offset") + local + F.lit(1)).cast("long").alias(id_column), column)
    )


def date_dimension(logs: DataFrame, column: str = "log_date", labels: dict[str, str] = SEASONS) -> DataFrame:
    """Date dimension over the dates that occur (not a calendar), NULL date first.

    Columns: ``id_dim_date, log_date, day, month, year, season``; the NULL date
    has NULL parts and falls in winter.
    """
    keyed = dimension(logs.select(F.col(column).alias("log_date")), "log_date", "id_dim_date")
    return keyed.select(
        "id_dim_date",
        "log_date",
        *date_parts(F.col("log_date")),
        season(F.month("log_date"), labels).alias("season"),
    )


def new_dimension_rows(
    existing: DataFrame,
    values: DataFrame,
    column: str,
    id_column: str,
    number: Callable[[DataFrame, str, str], DataFrame] = dimension,
) -> DataFrame:
    """Rows for the values not yet in ``existing``, keyed after its largest key.

    New values are numbered in ascending order with NULL first, starting
    after the largest existing key; NULL is matched as a value.  ``number`` is
    :func:`dense_keys` where the new values may be too many for one task.
    """
    seen = existing.select(F.col(column).alias("_seen"))
    fresh = (
        values.select(F.col(column).alias("_value"))
        .distinct()
        .join(seen, F.col("_value").eqNullSafe(F.col("_seen")), "left_anti")
        .select(F.col("_value").alias(column))
    )
    start = existing.agg(F.max(id_column)).first()[0] or 0
    numbered = number(fresh, column, "_new_id")
    return numbered.select((F.lit(start) + F.col("_new_id")).cast("long").alias(id_column), column)


def merge_dimension(existing: DataFrame, values: DataFrame, column: str, id_column: str) -> DataFrame:
    """``existing`` plus keys for its new values; existing keys never change."""
    return existing.select(id_column, column).unionByName(new_dimension_rows(existing, values, column, id_column))
