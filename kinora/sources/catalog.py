"""Catalog objects: the warehouse database, the purchase table, views, tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kinora.operators.purchases import PURCHASE_COLUMNS, PURCHASE_TABLE_DDL
from kinora.session import session_setting, unsorted_folders


def create_database(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create the warehouse database if absent."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name}{where}")


def table_exists(spark: SparkSession, name: str) -> bool:
    return bool(spark.catalog.tableExists(name))


def create_purchase_table(spark: SparkSession, name: str, location: str | None = None) -> bool:
    """Create the typed purchase table if absent; True when it was created now.

    The table is partitioned by ``load_id``, which names what was written
    together: part of a load, or a stream's batch.
    """
    if table_exists(spark, name):
        return False
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({PURCHASE_TABLE_DDL}, load_id STRING) "
        f"USING parquet PARTITIONED BY (load_id){where}"
    )
    return True


def dynamic_partition_overwrite(spark: SparkSession):
    """Within this scope, overwriting inserts replace only the partitions they write.

    ``insertInto`` reads the overwrite mode from the session, not from writer options.
    """
    return session_setting(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic")


def insert_partitions(df: DataFrame, table: str, replace: bool, one: bool = False) -> None:
    """Insert rows into a partitioned table, columns in table order.

    ``replace=False`` appends.  ``replace=True`` overwrites only the partitions
    present in ``df`` (dynamic partition overwrite), which makes a rerun of the
    same load idempotent: each partition is swapped whole at commit.  Rows
    are rebalanced by the partition column first, so each partition is
    written by few tasks; adaptive execution splits a very large partition
    and merges small ones.  ``one`` says that all rows are of one partition,
    and so are written where they are read.
    """
    spark = df.sparkSession
    rows = df if one else df.hint("rebalance", df.columns[-1])
    with unsorted_folders(spark):
        if not replace:
            rows.write.mode("append").insertInto(table)
            return
        with dynamic_partition_overwrite(spark):
            rows.write.mode("overwrite").insertInto(table)


def partition_values(spark: SparkSession, table: str) -> list[str]:
    """The partitions of a table with one partition column, a few for each load."""
    return [row[0].split("=", 1)[1] for row in spark.sql(f"SHOW PARTITIONS {table}").collect()]


def swap_partitions(spark: SparkSession, table: str, wanted: dict[str, str], unwanted: list[str]) -> None:
    """Lets a table partitioned by ``load_id`` have the folders of ``wanted``, by value, and not those of ``unwanted``.

    Files stay as they are.
    """
    if wanted:
        added = " ".join(f"PARTITION (load_id = '{value}') LOCATION '{path}'" for value, path in wanted.items())
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {added}")
    if unwanted:
        dropped = ", ".join(f"PARTITION (load_id = '{value}')" for value in unwanted)
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {dropped}")


def read_purchase_table(spark: SparkSession, name: str) -> DataFrame:
    """The purchase table's eight declared columns."""
    return spark.table(name).select(*PURCHASE_COLUMNS)


def create_partitioned_table(
    spark: SparkSession, name: str, ddl: str, partition_column: str, location: str | None = None
) -> bool:
    """Create a Parquet table partitioned by its last column if absent; True when created."""
    if table_exists(spark, name):
        return False
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({ddl}) USING parquet "
        f"PARTITIONED BY ({partition_column}){where}"
    )
    return True


def create_view(spark: SparkSession, name: str, sql: str) -> None:
    """Create or replace a named catalog view from SQL text."""
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {sql}")


def write_table(df: DataFrame, name: str, overwrite: bool = False) -> None:
    """Save ``df`` as a catalog table.

    Fails when the table exists and holds rows unless ``overwrite`` is asked;
    an existing empty table is replaced.
    """
    spark = df.sparkSession
    if table_exists(spark, name) and not overwrite:
        if spark.table(name).limit(1).count() > 0:
            raise RuntimeError(f"table {name} is not empty; ask for overwrite to replace it")
        overwrite = True
    df.write.mode("overwrite" if overwrite else "errorifexists").format("parquet").saveAsTable(name)

