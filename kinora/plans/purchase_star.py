"""A star schema of purchases, loaded piece by piece, whose dimension keys never change.

A load sums its own lines per day, customer, product and country, gives keys to
the values that are new, and adds its sums to the fact table as they are.  It
reads no earlier lines or facts: sums of several loads are added up by whoever
reads them, or once and for all by :func:`compact_star`.  Fact and dimensions
change together, in one version.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinora.operators.dimensions import dense_keys, new_dimension_rows
from kinora.operators.purchases import PURCHASE_COLUMNS, accepted_purchases, line_amount
from kinora.plans.purchase_jobs import lines_by_month
from kinora.plans.purchase_reports import PURCHASE_TABLE_SQL
from kinora.session import new_run_dir, stored
from kinora.sources import feeds
from kinora.sources.versions import VersionedTables

#: Each dimension's table, value column and key column.
STAR_DIMENSIONS = [
    ("dim_customer", "customer_id", "id_dim_customer"),
    ("dim_product", "stock_code", "id_dim_product"),
    ("dim_country", "country", "id_dim_country"),
]
FACT = "fact_purchases"
FACT_KEYS = ["invoice_day", *(key for _, _, key in STAR_DIMENSIONS)]
MEASURES = ["lines", "units", "amount"]
STAR_TABLES = {table: f"{key} BIGINT, {column} STRING" for table, column, key in STAR_DIMENSIONS} | {
    FACT: "invoice_day DATE, id_dim_customer BIGINT, id_dim_product BIGINT, id_dim_country BIGINT, "
    "lines BIGINT, units BIGINT, amount DOUBLE"
}


def star_tables(spark: SparkSession, root: str) -> VersionedTables:
    """The star schema's tables, with all their versions, below ``root``."""
    return VersionedTables(spark, root, STAR_TABLES)


def _with_key(facts: DataFrame, dimension: DataFrame, column: str, key: str) -> DataFrame:
    """``facts`` with a dimension's key in place of its value; NULL is a value."""
    values = dimension.select(key, F.col(column).alias("_value"))
    return facts.join(values, F.col(column).eqNullSafe(F.col("_value"))).drop(column, "_value")


def load_star(star: VersionedTables, purchases: DataFrame, load: str) -> bool:
    """Adds purchase table rows to the star schema; False if the load of this name is in it already."""
    values = [column for _, column, _ in STAR_DIMENSIONS]
    sums = stored(
        purchases.select(F.to_date("invoice_date").alias("invoice_day"), *values, "quantity", line_amount().alias("amount"))
        .groupBy("invoice_day", *values)
        .agg(F.count("*").alias("lines"), F.sum("quantity").alias("units"), F.sum("amount").alias("amount")),
        "purchase-sums",
    )
    while True:
        before = star.parts()
        if any(part.owner == load for part in before[FACT]):
            return False
        facts, new = sums, {}
        for table, column, key in STAR_DIMENSIONS:
            known = star.read_parts(table, before[table])
            part = star.write(new_dimension_rows(known, sums, column, key, dense_keys), table, load)
            new[table] = [*before[table], part]
            facts = _with_key(facts, star.read_parts(table, new[table]), column, key)
        new[FACT] = [*before[FACT], star.write(facts.select(*FACT_KEYS, *MEASURES), FACT, load)]
        # If another load has given keys meanwhile, this one gives its own after those.
        if star.commit(lambda parts: new if parts == before else None) is not None:
            return True


def added_up(facts: DataFrame) -> DataFrame:
    """One row per day and keys, from the sums of all loads."""
    return facts.groupBy(*FACT_KEYS).agg(*(F.sum(c).alias(c) for c in MEASURES))


def compact_star(star: VersionedTables) -> int | None:
    """Adds up the fact rows of all loads and merges the dimensions' files; returns the new version.

    The names of earlier loads are forgotten, so do this only after loads that won't be started again.
    None if another job has replaced the facts meanwhile.
    """
    facts = star.parts()[FACT]
    merged = star.write(added_up(star.read_parts(FACT, facts)), FACT, "compacted")
    if star.replace({FACT: facts}, {FACT: [merged]}) is None:
        return None
    return star.merge_files([table for table, _, _ in STAR_DIMENSIONS])


def star_facts(star: VersionedTables, version: int | None = None) -> DataFrame:
    """The fact table of a version, by default the newest, with its dimensions' values."""
    version = star.newest() if version is None else version
    rows = reduce(
        lambda rows, d: rows.join(star.read(d[0], version), d[2]), STAR_DIMENSIONS, added_up(star.read(FACT, version))
    )
    return rows.select("invoice_day", *(c for _, c, _ in STAR_DIMENSIONS), *FACT_KEYS[1:], *MEASURES)


def purchase_star_monthly_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored purchases, then each upload month, loaded into a new star schema; its fact table at the end."""
    star = star_tables(spark, new_run_dir(spark, "purchase-star"))
    load_star(star, feeds.read_stored_purchases(spark, tables_dir).select(*PURCHASE_COLUMNS), "stored")
    for month, lines in lines_by_month(feeds.read_purchase_rows(spark, tables_dir)):
        load_star(star, accepted_purchases(lines), month)
    return star_facts(star)


def _keys_sql(name: str, column: str) -> str:
    """Numbers the values of a column by their first load, and by value within it."""
    return f"""{name} AS (
  SELECT {column} AS value, row_number() OVER (ORDER BY MIN(upload_month), {column} NULLS FIRST) AS id
  FROM dated GROUP BY {column}
)"""


PURCHASE_STAR_MONTHLY_SQL = PURCHASE_TABLE_SQL + f"""
, dated AS (
  SELECT '' AS upload_month, invoice_date, customer_id, stock_code, country, quantity, unit_price FROM stored_purchases
  UNION ALL
  SELECT substring(source_file, 8, 6), CAST(STRPTIME(invoice_date, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP), parsed_customer,
         stock_code, country, CAST(trim(quantity) AS INTEGER), CAST(trim(unit_price) AS FLOAT)
  FROM classified WHERE reason IS NULL
), {_keys_sql("customers", "customer_id")}, {_keys_sql("products", "stock_code")}, {_keys_sql("countries", "country")}
SELECT CAST(invoice_date AS DATE) AS invoice_day, customer_id, stock_code, country, c.id AS id_dim_customer,
       p.id AS id_dim_product, l.id AS id_dim_country, COUNT(*) AS lines, CAST(SUM(quantity) AS BIGINT) AS units,
       SUM(quantity * CAST(CAST(unit_price AS VARCHAR) AS DOUBLE)) AS amount
FROM dated
JOIN customers c ON customer_id IS NOT DISTINCT FROM c.value
JOIN products p ON stock_code IS NOT DISTINCT FROM p.value
JOIN countries l ON country IS NOT DISTINCT FROM l.value
GROUP BY ALL
"""
