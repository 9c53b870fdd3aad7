"""Jobs and reports over reviews, alone or against logs and purchases.

Reports that relate reviews to logs or purchases reduce each side to one row
per join key before joining (distinct ids, per-customer line counts), so no
report forms the review x log x purchase fan-out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kinora.operators.fact import NATURAL_KEYS, customer_totals
from kinora.functions.text import default_stop_words
from kinora.operators.reviews import label_reviews, positive_review, review_clean_tokens, review_tokens
from kinora.plans.inputs import labelled_reviews, staged_purchases, well_formed_logs
from kinora.plans.purchase_reports import PURCHASE_TABLE_SQL, customer_spend
from kinora.session import new_run_dir, stored
from kinora.sources import feeds
from kinora.sources.files import read_avro, write_avro

SAMPLE_SEED = 20240601


def review_sentiment_job(spark: SparkSession, reviews_path: str, output_path: str) -> DataFrame:
    """Label a raw review file (read by header name, all text) and stage it as Avro.

    The write fails rather than overwrite an existing path.  Returns the staged rows.
    """
    raw = feeds.read_text_feed(spark, reviews_path, feeds.REVIEW_COLUMNS, escape='"', multiLine="true")
    write_avro(label_reviews(raw), output_path)
    return read_avro(spark, output_path).select("cid", "id_review", "positive_review")


def review_sentiment_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_dir(spark, "review-sentiment")
    return review_sentiment_job(spark, feeds.table_path(tables_dir, "review_rows"), f"{run}/movies_reviews")


def review_tokens_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return review_tokens(feeds.read_review_rows(spark, tables_dir))


def review_clean_tokens_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return review_clean_tokens(feeds.read_review_rows(spark, tables_dir))


def review_word_counts(clean: DataFrame, top: int = 100) -> DataFrame:
    """The ``top`` tokens by occurrences (ties by token) with the rows containing them.

    Every token of a row contributes one occurrence and every distinct token
    of a row one review, from a single explode; the aggregation per token
    combines map-side, so the shuffle carries about one record per word of
    the vocabulary per task rather than one per word of text.
    """
    tokens = F.filter(F.col("clean_tokens"), lambda t: t != F.lit(""))
    weighted = F.concat(
        F.transform(tokens, lambda t: F.struct(t.alias("token"), F.lit(1).alias("o"), F.lit(0).alias("r"))),
        F.transform(F.array_distinct(tokens), lambda t: F.struct(t.alias("token"), F.lit(0).alias("o"), F.lit(1).alias("r"))),
    )
    totals = (
        clean.select(F.explode(weighted).alias("w"))
        .groupBy(F.col("w.token").alias("token"))
        .agg(F.sum("w.o").alias("occurrences"), F.sum("w.r").alias("reviews"))
    )
    ranked = totals.orderBy(F.col("occurrences").desc(), F.col("token").asc()).limit(top)
    order = Window.orderBy(F.col("occurrences").desc(), F.col("token").asc())
    return ranked.select(
        F.row_number().over(order).cast("int").alias("rank"),
        "token",
        F.col("occurrences").cast("long"),
        F.col("reviews").cast("long"),
    )


def review_word_counts_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return review_word_counts(review_clean_tokens(feeds.read_review_rows(spark, tables_dir)))


def _distinct_with_null(column: str) -> Column:
    return F.countDistinct(column) + F.max(F.when(F.col(column).isNull(), 1).otherwise(0))


def review_duplicates(reviews: DataFrame) -> DataFrame:
    """Ids in more than one review row, with distinct texts, customers and labels.

    NULL counts as one value among texts and customers.
    """
    ids = reviews.groupBy(F.col("id_review").alias("_id")).agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1")
    repeated = reviews.join(stored(ids, "repeated-reviews"), F.col("id_review").eqNullSafe(F.col("_id")), "left_semi")
    # Texts of any length are compared by their digests, and only those of repeated ids.
    rows = repeated.select(
        "id_review",
        "cid",
        F.sha2("review_str", 256).alias("text"),
        positive_review(stop_words=default_stop_words()).alias("label"),
    )
    return rows.groupBy("id_review").agg(
        F.count(F.lit(1)).alias("row_count"),
        _distinct_with_null("text").cast("long").alias("texts"),
        _distinct_with_null("cid").cast("long").alias("cids"),
        F.countDistinct("label").alias("labels"),
    )


def review_duplicates_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return review_duplicates(feeds.read_review_rows(spark, tables_dir))


def reviews_without_logs(labelled: DataFrame, logs: DataFrame) -> DataFrame:
    """Labelled review rows whose id is NULL or has no parsed log."""
    ids = logs.select("id_review").where(F.col("id_review").isNotNull()).distinct()
    return labelled.join(ids, "id_review", "left_anti").select("cid", "id_review", "positive_review")


def reviews_without_logs_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reviews_without_logs(labelled_reviews(spark, tables_dir), well_formed_logs(spark, tables_dir))


def positive_rate_by_location(labelled: DataFrame, logs: DataFrame) -> DataFrame:
    """Per log location: distinct reviews, how many are positive, and the share.

    Reviews collapse to one row per id (positive if any row is) and logs to
    distinct (id, location) pairs before the join, so repeated rows and
    several logs per review change nothing.
    """
    per_review = (
        labelled.where(F.col("id_review").isNotNull())
        .groupBy("id_review")
        .agg(F.max("positive_review").alias("positive"))
    )
    places = logs.where(F.col("id_review").isNotNull()).select("id_review", "location").distinct()
    return (
        places.join(per_review, "id_review")
        .groupBy("location")
        .agg(F.count(F.lit(1)).alias("reviews"), F.sum("positive").cast("long").alias("positive"))
        .select("location", "reviews", "positive", (F.col("positive") / F.col("reviews")).alias("share"))
    )


def positive_rate_by_location_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return positive_rate_by_location(labelled_reviews(spark, tables_dir), well_formed_logs(spark, tables_dir))


def customer_review_summary(labelled: DataFrame, staged: DataFrame) -> DataFrame:
    """Per reviewing customer: reviews, positive reviews, purchase lines and spend."""
    per_cid = (
        labelled.where(F.col("cid").isNotNull())
        .groupBy("cid")
        .agg(F.count(F.lit(1)).alias("reviews"), F.sum("positive_review").cast("long").alias("positive"))
    )
    spend = customer_spend(staged)
    return per_cid.join(spend, per_cid["cid"] == spend["customer_id"], "left").select(
        "cid", "reviews", "positive", F.coalesce("lines", F.lit(0)).cast("long").alias("lines"), "spend"
    )


def customer_review_summary_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_review_summary(labelled_reviews(spark, tables_dir), staged_purchases(spark, tables_dir))


def review_sample(labelled: DataFrame, fraction: float = 0.01, seed: int = SAMPLE_SEED) -> DataFrame:
    """Each row with probability ``fraction``, by a seeded hash of the row and its occurrence number.

    The same rows give the same sample, however they are partitioned.
    """
    columns = labelled.columns
    counted = labelled.groupBy(*columns).agg(F.count("*").alias("_n"))
    rows = counted.select(*columns, F.explode(F.sequence(F.lit(1).cast("long"), "_n")).alias("_occurrence"))
    drawn = F.pmod(F.xxhash64(F.lit(seed), *columns, "_occurrence"), F.lit(1_000_000)) < fraction * 1_000_000
    return rows.where(drawn).select(*columns)


def review_sample_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return review_sample(labelled_reviews(spark, tables_dir))


def review_fanout(labelled: DataFrame, logs: DataFrame, staged: DataFrame) -> DataFrame:
    """Per review id: logs, review rows, purchase lines and the joined rows they form."""
    lines = customer_totals(staged).select("customer_id", "lines")
    per_review = (
        labelled.where(F.col("id_review").isNotNull())
        .join(lines, labelled["cid"] == lines["customer_id"], "left")
        .groupBy("id_review")
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.coalesce(F.sum("lines"), F.lit(0)).cast("long").alias("purchase_lines"),
        )
    )
    per_log = logs.where(F.col("id_review").isNotNull()).groupBy("id_review").agg(F.count(F.lit(1)).alias("logs"))
    return per_review.join(per_log, "id_review", "left").select(
        "id_review",
        F.coalesce("logs", F.lit(0)).cast("long").alias("logs"),
        "reviews",
        "purchase_lines",
        (F.coalesce("logs", F.lit(0)) * F.col("purchase_lines")).cast("long").alias("joined_rows"),
    )


def review_fanout_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return review_fanout(
        labelled_reviews(spark, tables_dir), well_formed_logs(spark, tables_dir), staged_purchases(spark, tables_dir)
    )


def fact_dropout_audit(labelled: DataFrame, logs: DataFrame, staged: DataFrame) -> DataFrame:
    """Count labelled review rows by why they do or do not reach the fact table.

    Status, first that applies: ``no_log``, ``no_purchase``, ``null_dimension``
    (every log of the review lacks a dimension value), else ``counted``.
    """
    complete = F.lit(True)
    for key in NATURAL_KEYS:
        complete = complete & F.col(key).isNotNull()
    per_log = (
        logs.where(F.col("id_review").isNotNull())
        .groupBy("id_review")
        .agg(F.max(complete.cast("int")).alias("complete"))
    )
    buyers = staged.where(F.col("customer_id").isNotNull()).select(F.col("customer_id").alias("cid")).distinct()
    buyers = buyers.withColumn("bought", F.lit(True))
    status = (
        F.when(F.col("complete").isNull(), "no_log")
        .when(F.col("bought").isNull(), "no_purchase")
        .when(F.col("complete") == 0, "null_dimension")
        .otherwise("counted")
    )
    return (
        labelled.join(per_log, "id_review", "left")
        .join(buyers, "cid", "left")
        .groupBy(status.alias("status"))
        .agg(F.count(F.lit(1)).alias("review_rows"))
    )


def fact_dropout_audit_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fact_dropout_audit(
        labelled_reviews(spark, tables_dir), well_formed_logs(spark, tables_dir), staged_purchases(spark, tables_dir)
    )


REVIEW_SENTIMENT_SQL = PURCHASE_TABLE_SQL + """
SELECT cid, id_review, CAST(positive_review AS INTEGER) AS positive_review FROM labelled
"""

REVIEW_DUPLICATES_SQL = PURCHASE_TABLE_SQL + """
SELECT r.id_review, COUNT(*) AS row_count,
       COUNT(DISTINCT r.review_str) + MAX(CASE WHEN r.review_str IS NULL THEN 1 ELSE 0 END) AS texts,
       COUNT(DISTINCT r.cid) + MAX(CASE WHEN r.cid IS NULL THEN 1 ELSE 0 END) AS cids,
       COUNT(DISTINCT CASE WHEN regexp_matches(lower(r.review_str), '(^|[ \t\n\x0B\f\r])good([ \t\n\x0B\f\r]|$)')
                           THEN 1 ELSE 0 END) AS labels
FROM review_rows r GROUP BY r.id_review HAVING COUNT(*) > 1
"""

CUSTOMER_REVIEW_SUMMARY_SQL = PURCHASE_TABLE_SQL + """
, per_cid AS (
  SELECT cid, COUNT(*) AS reviews, CAST(SUM(positive_review) AS BIGINT) AS positive
  FROM labelled WHERE cid IS NOT NULL GROUP BY cid
), spend AS (SELECT customer_id, SUM(amount) AS spend, COUNT(*) AS lines FROM priced GROUP BY customer_id)
SELECT p.cid, p.reviews, p.positive, COALESCE(s.lines, 0) AS lines, s.spend
FROM per_cid p LEFT JOIN spend s ON p.cid = s.customer_id
"""


REVIEW_TOKENS_SQL = r"""
SELECT id_review,
       CASE
         WHEN review_str IS NULL THEN NULL
         WHEN lower(review_str) <> '' AND regexp_replace(lower(review_str), '[ \t\n\x0B\f\r]+$', '') = ''
           THEN CAST([] AS VARCHAR[])
         ELSE string_split_regex(regexp_replace(lower(review_str), '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]')
       END AS tokens
FROM review_rows
"""
