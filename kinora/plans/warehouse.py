"""The whole star-schema build as one Spark application.

Order of work, all over one snapshot of the four feeds:

1. create the warehouse database and the typed purchase table if absent;
2. load purchases: accepted lines are added to the table, and refused lines to
   a quarantine table with their reason;
3. stage the three purchase columns as CSV with a header and register an
   external table over it;
4. label reviews and stage them as Avro; parse logs, stage them as Avro and
   quarantine unreadable payloads; register both as external tables;
5. create the four dimension views over the staged logs;
6. compute the fact table from the staged tables and views and save it.

A build fails before writing anything when staged outputs or a non-empty fact
table already exist, unless ``rebuild`` is asked; a rebuild overwrites them,
and its purchase load takes the place of the build's earlier one, so
purchases are never doubled or lost however often the build is stopped or rerun.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinora.functions.dates import date_to_epoch_days, epoch_days_to_date
from kinora.operators.dimensions import date_dimension, dimension
from kinora.operators.fact import fact_table
from kinora.operators.logs import parsed_logs, quarantined_logs, store_read_logs
from kinora.operators.purchases import (
    PURCHASE_COLUMNS,
    PURCHASE_TABLE_DDL,
    STAGED_PURCHASE_DDL,
    accepted_from_classified,
    classify_purchase_lines,
    rejected_from_classified,
    stage_purchases,
)
from kinora.operators.reviews import label_reviews
from kinora.session import stored, unique_name
from kinora.sources import catalog
from kinora.sources.feeds import PURCHASE_ROW_COLUMNS
from kinora.sources.files import (
    path_exists,
    register_avro_table,
    register_csv_table,
    write_avro,
    write_csv,
)
from kinora.sources.versions import PART, Parts, VersionedTables

#: Tables of purchase loads, which change together: accepted lines, refused lines, refused lines that were repaired
#: and moved to the accepted ones, and the ledger of upload files.
PURCHASES, REJECTS, REPAIRS, PROGRESS = "user_purchase", "purchase_rejects", "purchase_repairs", "purchase_load_progress"
REJECT_DDL = ", ".join([f"{c} STRING" for c in PURCHASE_ROW_COLUMNS] + ["reason STRING"])
PURCHASE_TABLES = {
    PURCHASES: PURCHASE_TABLE_DDL,
    REJECTS: REJECT_DDL,
    REPAIRS: f"{REJECT_DDL}, customer_id STRING",
    PROGRESS: "source_file STRING, accepted BIGINT, refused BIGINT, run INT",
}
#: The load that brings rows from before the first load, and that of the whole build.
STORED_LOAD, BUILD_LOAD = "stored", "build"
LOG_QUARANTINE_COLUMNS = ["id_review", "log", "received_at", "reason"]

# Dimension views: (view name, column, key column).
DIMENSIONS = [
    ("dim_devices", "device", "id_dim_device"),
    ("dim_location", "location", "id_dim_location"),
    ("dim_os", "os", "id_dim_os"),
]


@dataclass(frozen=True)
class Warehouse:
    """Names and paths of one warehouse."""

    root: str
    database: str = "warehouse"

    def table(self, name: str) -> str:
        return f"{self.database}.{name}"

    @property
    def database_path(self) -> str:
        return f"{self.root}/{self.database}.db"

    def staged(self, name: str) -> str:
        return f"{self.root}/staging/{name}"

    @property
    def staged_paths(self) -> list[str]:
        return [self.staged(n) for n in ("user_purchase", "movies_reviews", "logs_reviews")]


def purchase_tables(spark: SparkSession, wh: Warehouse) -> VersionedTables:
    """The tables of purchase loads with all their versions."""
    return VersionedTables(spark, f"{wh.database_path}/purchases", PURCHASE_TABLES)


def publish_purchases(spark: SparkSession, wh: Warehouse) -> None:
    """Brings the catalog's purchase tables to the newest version: each part of it is a partition there.

    Repeats until no other load has made a version meanwhile, so the last one to end leaves them current.
    """
    tables, shown = purchase_tables(spark, wh), None
    while shown != (newest := tables.newest()):
        for name, parts in tables.parts(newest).items():
            listed = {part.path.rsplit("/", 1)[1]: part.path for part in parts}
            known = set(catalog.partition_values(spark, wh.table(name)))
            added = {value: path for value, path in listed.items() if value not in known}
            catalog.swap_partitions(spark, wh.table(name), added, sorted(v for v in known if v.startswith(PART) and v not in listed))
        shown = newest


def load_purchases(
    spark: SparkSession,
    wh: Warehouse,
    purchase_rows: DataFrame,
    stored_purchases: DataFrame | None,
    groups: int = 1,
    after_group: Callable[[int], None] | None = None,
    load: str | None = None,
    replace: bool = False,
) -> None:
    """Adds upload lines to the purchase table, and refused ones to the quarantine.

    Every load adds all its lines, also of files that earlier loads have
    brought, and several may run at the same time.  To start a stopped load
    again, name both runs alike in ``load``: the second skips the files that
    the first has finished.  With ``replace`` it takes the place of all that
    loads of this name have brought instead.

    Upload files are dealt into ``groups``; each group's accepted lines,
    refused lines and ledger rows appear together in one new version.
    ``after_group`` runs after each.  ``stored_purchases``, rows from before
    the first load, come with the first group unless the table has them.
    """
    for name, ddl in PURCHASE_TABLES.items():
        catalog.create_partitioned_table(spark, wh.table(name), f"{ddl}, load_id STRING", "load_id", f"{wh.database_path}/{name}")
    tables, load = purchase_tables(spark, wh), load or unique_name("load")
    earlier = tables.read(PROGRESS, owner=load)
    run = 1 + (earlier.agg(F.max("run")).first()[0] or 0)
    if run > 1 and not replace:
        done = earlier.select(F.col("source_file").alias("_done"))
        purchase_rows = purchase_rows.join(done, F.col("source_file").eqNullSafe(F.col("_done")), "left_anti")

    # Each line is classified once, into shared storage that all writes of its group read.
    group = F.pmod(F.xxhash64("source_file"), F.lit(groups)).cast("int")
    classified = classify_purchase_lines(purchase_rows).withColumn("_group", group)
    lines = stored(classified, "purchase-lines", "_group" if groups > 1 else None, deal=False)

    def commit(new: Parts, first: bool) -> None:
        def added(parts: Parts) -> Parts:
            if replace and first:
                parts = {table: [p for p in listed if p.owner != load] for table, listed in parts.items()}
            seeded = any(part.owner == STORED_LOAD for part in parts[PURCHASES])
            return {t: [*listed, *(p for p in new.get(t, []) if not (seeded and p.owner == STORED_LOAD))] for t, listed in parts.items()}

        tables.commit(added)
        publish_purchases(spark, wh)

    with ThreadPoolExecutor(max_workers=4) as pool:
        for number in range(groups):
            part = lines.where(F.col("_group") == number)
            counts = part.groupBy("source_file").agg(
                F.count(F.when(F.col("reason").isNull(), 1)).alias("accepted"), F.count("reason").alias("refused")
            )
            writes = [
                pool.submit(tables.write, accepted_from_classified(part), PURCHASES, load),
                pool.submit(tables.write, rejected_from_classified(part), REJECTS, load),
                pool.submit(tables.write, counts.withColumn("run", F.lit(run)).coalesce(1), PROGRESS, load),
            ]
            if number == 0 and stored_purchases is not None and not tables.holds(PURCHASES, STORED_LOAD):
                writes.append(pool.submit(tables.write, stored_purchases.select(*PURCHASE_COLUMNS), PURCHASES, STORED_LOAD))
            accepted, refused, counted, *seed = [write.result() for write in writes]
            commit({PURCHASES: [accepted, *seed], REJECTS: [refused], PROGRESS: [counted]}, number == 0)
            if after_group is not None:
                after_group(number)


def stage_purchase_file(spark: SparkSession, wh: Warehouse, mode: str) -> None:
    """Export the three staged purchase columns and register them as a table."""
    purchases = catalog.read_purchase_table(spark, wh.table("user_purchase"))
    path = wh.staged("user_purchase")
    write_csv(stage_purchases(purchases), path, header=True, mode=mode)
    register_csv_table(spark, wh.table("user_purchase_staged"), STAGED_PURCHASE_DDL, path)


def stage_reviews(spark: SparkSession, wh: Warehouse, review_rows: DataFrame, mode: str) -> None:
    """Label reviews, write them as Avro and register the external table."""
    path = wh.staged("movies_reviews")
    write_avro(label_reviews(review_rows), path, mode=mode)
    register_avro_table(spark, wh.table("movies_reviews"), path)


def stage_logs(
    spark: SparkSession, wh: Warehouse, review_logs: DataFrame, mode: str, dates_as_days: bool = False
) -> None:
    """Write typed logs as Avro and unreadable payloads to the quarantine table, from one pass over the logs.

    ``dates_as_days`` stores ``log_date`` as a number of days since 1970-01-01.
    """
    path, read = wh.staged("logs_reviews"), store_read_logs(review_logs)
    typed = parsed_logs(read)
    if dates_as_days:
        typed = typed.withColumn("log_date", date_to_epoch_days(F.col("log_date")))
    write_avro(typed, path, mode=mode)
    register_avro_table(spark, wh.table("logs_reviews"), path)
    quarantine = quarantined_logs(read)
    if "received_at" not in quarantine.columns:
        quarantine = quarantine.withColumn("received_at", F.lit(None).cast("timestamp_ntz"))
    catalog.write_table(
        quarantine.select(*LOG_QUARANTINE_COLUMNS), wh.table("log_quarantine"), overwrite=mode == "overwrite"
    )


def staged_logs(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """The staged logs, with ``log_date`` as a date however it is stored."""
    logs = spark.table(wh.table("logs_reviews"))
    if dict(logs.dtypes)["log_date"] == "date":
        return logs
    return logs.withColumn("log_date", epoch_days_to_date(F.col("log_date")))


def create_dimension_views(spark: SparkSession, wh: Warehouse) -> None:
    """The four dimensions of the staged logs, as views over stored keys.

    The logs are read once for the distinct values of all dimensions.
    """
    logs = staged_logs(spark, wh)
    columns = ["log_date", *(column for _, column, _ in DIMENSIONS)]
    pairs = F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).cast("string").alias("value")) for c in columns])
    values = stored(logs.select(F.explode(pairs).alias("pair")).select("pair.*").distinct(), "log-values")

    def of(column: str) -> DataFrame:
        return values.where(F.col("field") == column).select(F.col("value").alias(column))

    keys = None
    for view, column, key in DIMENSIONS:
        keyed = dimension(of(column), column, key).select(F.lit(view).alias("view"), F.col(key).alias("key"), F.col(column).alias("value"))
        keys = keyed if keys is None else keys.unionByName(keyed)
    catalog.write_table(keys, wh.table("dimension_keys"), overwrite=True)
    dates = date_dimension(of("log_date").select(F.col("log_date").cast("date")))
    catalog.write_table(dates, wh.table("date_keys"), overwrite=True)
    for view, column, key in DIMENSIONS:
        query = f"SELECT key AS {key}, value AS {column} FROM {wh.table('dimension_keys')} WHERE view = '{view}'"
        catalog.create_view(spark, wh.table(view), query)
    catalog.create_view(spark, wh.table("dim_date"), f"SELECT * FROM {wh.table('date_keys')}")


def compute_fact(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """The fact table over the staged logs and reviews, the dimension views and the staged purchases.

    The staged purchase rows are read from the typed purchase table through
    the same three-column staging projection the CSV export writes; the rows
    are identical, and the columnar table reads only the three columns.
    """
    purchases = catalog.read_purchase_table(spark, wh.table("user_purchase"))
    return fact_table(
        staged_logs(spark, wh),
        spark.table(wh.table("movies_reviews")),
        stage_purchases(purchases),
        spark.table(wh.table("dim_date")),
        spark.table(wh.table("dim_devices")),
        spark.table(wh.table("dim_location")),
        spark.table(wh.table("dim_os")),
    )


def build_warehouse(
    spark: SparkSession,
    purchase_rows: DataFrame,
    stored_purchases: DataFrame | None,
    review_rows: DataFrame,
    review_logs: DataFrame,
    root: str,
    database: str = "warehouse",
    rebuild: bool = False,
    dates_as_days: bool = False,
) -> DataFrame:
    """Build (or with ``rebuild``, rebuild) the star schema; returns the fact table.

    ``dates_as_days`` is for staged logs whose other readers expect dates as day numbers.
    """
    wh = Warehouse(root.rstrip("/"), database)
    fact_name = wh.table("facts_movie_analytics")
    if not rebuild:
        existing = [p for p in wh.staged_paths if path_exists(spark, p)]
        if existing:
            raise RuntimeError(f"staged outputs exist: {existing}; ask for a rebuild to replace them")
        if catalog.table_exists(spark, fact_name) and spark.table(fact_name).limit(1).count() > 0:
            raise RuntimeError(f"{fact_name} is not empty; ask for a rebuild to replace it")
    mode = "overwrite" if rebuild else "errorifexists"

    catalog.create_database(spark, database, wh.database_path)

    # Independent branches run as concurrent Spark jobs so the scheduler can
    # fill the cluster with all of them.  Every insert into the purchase table
    # stays in one branch; the CSV export and the fact both only read it.
    with ThreadPoolExecutor(max_workers=3) as pool:
        branches = [
            pool.submit(load_purchases, spark, wh, purchase_rows, stored_purchases, load=BUILD_LOAD, replace=True),
            pool.submit(stage_reviews, spark, wh, review_rows, mode),
            pool.submit(stage_logs, spark, wh, review_logs, mode, dates_as_days),
        ]
        for branch in branches:
            branch.result()
        export = pool.submit(stage_purchase_file, spark, wh, mode)
        create_dimension_views(spark, wh)
        catalog.write_table(compute_fact(spark, wh), fact_name, overwrite=rebuild)
        export.result()
    return spark.table(fact_name)
