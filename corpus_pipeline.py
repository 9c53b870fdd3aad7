"""Turns raw documents into packed training sequences, stage by stage.

Each stage takes ``(spark, docs, tables)`` and works on all rows that the one
before it has kept.  ``tables`` is the folder with the tables ``labels`` and
``benchmark``.  All stages but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinora.llm import benchmark_overlap, line_labels, packing, repeated_lines, simhash
from kinora.llm.rows import read_table, stored
from kinora.llm.word_tokens import WORD_VOCABULARY, tokenizer_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drops documents that the quality rules reject."""
    weights, stay = line_labels.fit_to_labels(docs, read_table(spark, tables, "labels"))
    return line_labels.good_documents(docs, weights, stay)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Cuts lines that repeat earlier ones out of the texts; ``n_chars``, if there, counts what is left."""
    cut = repeated_lines.without_repeated_lines(docs, "_n_removed_lines")
    if "n_chars" in docs.columns:
        n_chars = F.when(F.col("_n_removed_lines") > 0, F.length("text")).otherwise(F.col("n_chars"))
        cut = cut.withColumn("n_chars", n_chars.cast(docs.schema["n_chars"].dataType))
    return cut.drop("_n_removed_lines")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return simhash.without_near_duplicates(docs)


def drop_contaminated_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drops documents that contain too much of the benchmark."""
    return benchmark_overlap.without_benchmark_passages(docs, read_table(spark, tables, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Packs the documents into training sequences, one row per piece with its token ids."""
    return packing.pack(docs, tokenizer_path(WORD_VOCABULARY))


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", remove_repeated_lines),
    ("near dedup", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_contaminated_documents),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the documents in ``tables``, each one's result stored for the next."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables)
