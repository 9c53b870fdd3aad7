"""Completeness profiles: rows, NULLs and distinct values per column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def field_profile(df: DataFrame, fields: list[str]) -> DataFrame:
    """One row per field: ``row_count``, ``nulls`` and ``distinct_values`` (non-NULL, exact).

    Each row becomes one (field, value) pair per field, counted per pair with
    map-side combining and then per field, so a value repeated in most rows
    costs one partial count per task rather than one shuffled record per row.
    """
    pairs = F.explode(
        F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).cast("string").alias("value")) for f in fields])
    )
    per_value = df.select(pairs.alias("p")).select("p.field", "p.value").groupBy("field", "value").count()
    # A field without any row still has its line in the profile.
    none = df.sparkSession.createDataFrame([(f, None, 0) for f in fields], "field STRING, value STRING, count BIGINT")
    return per_value.unionByName(none).groupBy("field").agg(
        F.sum("count").cast("long").alias("row_count"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("count"))), F.lit(0)).cast("long").alias("nulls"),
        F.count("value").alias("distinct_values"),
    )
