"""Distinct reviewers over any range of days, estimated from stored summaries.

A summary is a sketch of the customers who reviewed on one day.  Beside those
of single days lie merged ones of 2, 4, 8 ... days, each starting at a multiple
of its length.  Any range of days is made up of at most two of each length, so
a year takes about a dozen sketches instead of 365.

Sketches of the same days can be added at any time and are merged when read.
So new and late logs are summarised alone, and repeated ones change nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kinora.plans.inputs import well_formed_logs
from kinora.session import new_run_dir
from kinora.sources import feeds
from kinora.sources.versions import VersionedTables

SUMMARIES = "reviewer_summaries"
SUMMARY_TABLES = {SUMMARIES: "level INT, block BIGINT, reviewers BINARY"}
#: log2 of a sketch's registers: a standard error of about 0.7%, in at most 16 KB.
SKETCH_LG_K = 14
#: The longest summaries are of 2 ** LEVELS days; longer ranges take several of them.
LEVELS = 12
REPORTED_DAYS = (7, 28, 364)


def reviewer_days(logs: DataFrame, reviews: DataFrame) -> DataFrame:
    """``log_date, cid`` of the reviews that have logs; ``cid`` may be NULL."""
    dated = logs.where("id_review IS NOT NULL AND log_date IS NOT NULL").select("id_review", "log_date").distinct()
    return dated.join(reviews.where("id_review IS NOT NULL").select("id_review", "cid").distinct(), "id_review").drop("id_review")


def summarise(days: DataFrame) -> DataFrame:
    """``level, block, reviewers``: sketches of single days (level 0) and of blocks of 2 ** level days."""
    daily = days.groupBy(F.unix_date("log_date").cast("long").alias("day")).agg(
        F.hll_sketch_agg("cid", SKETCH_LG_K).alias("reviewers")
    )
    level = F.explode(F.sequence(F.lit(0), F.lit(LEVELS))).alias("level")
    blocks = daily.select("day", "reviewers", level).withColumn("block", F.expr("shiftright(day, level)"))
    return blocks.groupBy("level", "block").agg(F.hll_union_agg("reviewers").alias("reviewers"))


def _blocks(first: Column, last: Column) -> Column:
    """The fewest blocks, as ``(level, block)``, that make up the days from ``first`` to ``last``."""

    def of_level(level: int) -> Column:
        # Blocks that lie wholly in the range; all but the outer ones are part of longer such blocks.
        low = F.shiftright(first + F.lit((1 << level) - 1), level)
        high = F.shiftright(last + F.lit(1), level) - 1
        inside = F.when(low <= high, F.sequence(low, high)).otherwise(F.array().cast("array<bigint>"))
        if level < LEVELS:
            ends = F.array(F.when(low % 2 != 0, low), F.when(high % 2 == 0, high))
            inside = F.when(low <= high, F.array_compact(ends)).otherwise(F.array().cast("array<bigint>"))
        return F.transform(inside, lambda block: F.struct(F.lit(level).alias("level"), block.alias("block")))

    return F.concat(*map(of_level, range(LEVELS + 1)))


def reviewers_in(summaries: DataFrame, ranges: DataFrame) -> DataFrame:
    """``ranges`` (``first_day, last_day``, both included) with the estimated number of different ``reviewers``."""
    first, last = (F.unix_date(c).cast("long") for c in ("first_day", "last_day"))
    distinct = ranges.select("first_day", "last_day").distinct()
    needed = distinct.select("first_day", "last_day", F.explode(_blocks(first, last)).alias("_part"))
    found = needed.select("first_day", "last_day", "_part.level", "_part.block").join(summaries, ["level", "block"])
    counted = found.groupBy("first_day", "last_day").agg(F.hll_sketch_estimate(F.hll_union_agg("reviewers")).alias("reviewers"))
    return ranges.join(counted, ["first_day", "last_day"], "left").fillna(0, ["reviewers"])


def reviewers_up_to(summaries: DataFrame, lengths: tuple[int, ...] = REPORTED_DAYS) -> DataFrame:
    """Per day with logs, the different reviewers of the last so many days, itself included."""
    days = summaries.where("level = 0").select(F.date_from_unix_date(F.col("block").cast("int")).alias("last_day")).distinct()
    length = F.explode(F.array(*map(F.lit, lengths))).alias("length")
    ranges = days.select("last_day", length).withColumn("first_day", F.expr("date_sub(last_day, length - 1)"))
    columns = [F.max(F.when(F.col("length") == n, F.col("reviewers"))).alias(f"last_{n}_days") for n in lengths]
    return reviewers_in(summaries, ranges).groupBy(F.col("last_day").alias("log_date")).agg(*columns)


def reviewers_by_date_range_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores the summaries of all logs, and reads the reviewers of the last week, four weeks and 52 weeks from them."""
    tables = VersionedTables(spark, new_run_dir(spark, "reviewer-summaries"), SUMMARY_TABLES)
    days = reviewer_days(well_formed_logs(spark, tables_dir), feeds.read_review_rows(spark, tables_dir))
    tables.append({SUMMARIES: summarise(days)}, "logs")
    return reviewers_up_to(tables.read(SUMMARIES))
