"""Finds phrases whose words stand together more often than chance, from a graph of three-word phrases.

In the graph (a weighted de Bruijn graph) a node is two words in a row, and an
edge leads from the first two to the last two of three words in a row, weighing
as much as the three occur.  Only edges are counted in the texts.  Shorter
phrases follow from them: two words occur as often as edges leave their node,
plus the times that their piece of text ends there.  Likewise for single words.

Where nodes have one frequent edge in and one out, the edges are compacted into
one path: a longer passage that repeats as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kinora.llm.rows import map_batches, read_table, stored, utf8

MIN_COUNT = 10
TOP = 2000
#: A phrase goes if a longer one around it has at least this part of its count, in percent.
CONTAINED_PERCENT = 50
SCORE_ONE = 1_000_000
NO_LANGUAGE = "und"

#: Lower-cases A-Z and turns tabs into blanks and whatever ends a piece of text into a line feed.
_PIECES = bytes(c + 32 if 65 <= c <= 90 else 32 if c == 9 else 10 if c in b".,;:!?\n\x0b\x0c\r" else c for c in range(256))
#: Words that a task counts at a time; a longer text is counted whole.
CHUNK_WORDS = 1 << 22
_BREAK, _NOTHING = 0, -1


class _Numbers(dict):
    """Numbers new words from 1; line feeds are breaks."""

    def __init__(self) -> None:
        super().__init__({b"\n": _BREAK, b"": _NOTHING})

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self) - 1
        return number


def _edges(text: np.ndarray, words: pa.Array, lang: str) -> Iterator[pa.RecordBatch]:
    """Edges of one language's numbered words, the weights that single words pass on, and the number of words."""
    first, second, third = text[:-2], text[1:-1], text[2:]
    begins = first != _BREAK
    nodes, node = np.unique((first << 32 | second)[begins], return_inverse=True)
    third = np.where(second == _BREAK, _BREAK, third)[begins]
    keys, weights = np.unique(node << 32 | third, return_counts=True)
    node, third = nodes[keys >> 32], keys & 0xFFFFFFFF
    first, second = node >> 32, node & 0xFFFFFFFF
    flow = np.bincount(first, weights).astype(np.int64)
    single = np.flatnonzero(flow)
    edge = second != _BREAK
    start = pc.binary_join_element_wise(words.take(first[edge]), words.take(second[edge]), " ")
    last = words.take(pa.array(third[edge], mask=third[edge] == _BREAK))
    texts = pa.concat_arrays([pa.array([""]), words.take(single), start])
    columns = [
        pa.repeat(lang, len(texts)),
        texts,
        pa.concat_arrays([pa.nulls(1 + len(single), pa.string()), last]),
        pa.array(np.concatenate([[flow.sum()], flow[single], weights[edge]])),
    ]
    batch = pa.RecordBatch.from_arrays(columns, names=["lang", "node", "next", "n"])
    for begin in range(0, len(batch), 50_000):
        yield batch.slice(begin, 50_000)


def edge_weights(documents: DataFrame) -> DataFrame:
    """``(lang, node, next, n)``, each task's counts on their own.

    ``next`` follows the two words of ``node``; it is null where their piece
    ends.  Single words, and the empty node that stands for all words, have no ``next``.
    """

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, texts, size = _Numbers(), {}, 0

        def counted() -> Iterator[pa.RecordBatch]:
            names = [b"", *(word for word, number in numbers.items() if number > 0)]
            words = pa.array(names, pa.binary()).view(pa.string())
            for lang, parts in texts.items():
                yield from _edges(np.concatenate([*parts, [_BREAK, _BREAK]]), words, lang)

        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"], strict=True):
                tokens = (text.as_py() or b"").translate(_PIECES).replace(b"\n", b" \n ").split(b" ")
                tokens.append(b"\n")
                found = np.fromiter(map(numbers.__getitem__, tokens), np.int64, len(tokens))
                texts.setdefault(lang.as_py(), []).append(found[found != _NOTHING])
                size += len(tokens)
                if size >= CHUNK_WORDS:
                    yield from counted()
                    numbers, texts, size = _Numbers(), {}, 0
        yield from counted()

    rows = documents.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), utf8("text").alias("text"))
    return map_batches(rows, step, "lang string, node string, next string, n long")


def phrase_counts(documents: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """``(lang, phrase, n)``: how often each phrase of one to three words occurs, if at least ``min_count`` times.

    The empty phrase counts all words of a language.
    """
    # All edges that leave a node meet in one partition, so its flow needs no second shuffle.
    edges = edge_weights(documents).repartition("lang", "node").groupBy("lang", "node", "next").agg(F.sum("n").alias("n"))
    none = F.lit(None).cast("string").alias("next")
    flow = F.struct(none, F.col("n"))
    edge = F.struct(F.col("next"), F.col("n"))
    frequent = F.col("next").isNotNull() & (F.col("n") >= min_count)
    passed_on = edges.select("lang", "node", F.explode(F.when(frequent, F.array(flow, edge)).otherwise(F.array(flow))).alias("to"))
    counts = passed_on.groupBy("lang", "node", F.col("to.next").alias("next")).agg(F.sum("to.n").alias("n"))
    phrase = F.concat_ws(" ", "node", "next").alias("phrase")
    return counts.where((F.col("n") >= min_count) | (F.col("node") == "")).select("lang", phrase, "n")


def _first(phrase: str, n: int):
    return F.substring_index(phrase, " ", n)


def scored(counts: DataFrame) -> DataFrame:
    """``(lang, phrase, a, l, r, score)`` for phrases of two or three words in ``counts``.

    The score of a cut into two parts that occur l and r times is a*a/(l*r) in
    millionths; a phrase has that of its weakest cut.
    """
    n_words = F.size(F.split("phrase", " "))
    phrases = counts.where(n_words > 1).select("lang", "phrase", F.col("n").alias("a"), n_words.alias("n_words"))
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("n_words") - 1)).alias("k")).select(
        "lang",
        "phrase",
        "a",
        "k",
        F.expr("substring_index(phrase, ' ', k)").alias("left"),
        F.expr("substring_index(phrase, ' ', k - n_words)").alias("right"),
    )
    left = counts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l"))
    right = counts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r"))
    whole = "decimal(19, 0)"
    score = F.expr(f"(CAST(a AS {whole}) * CAST(a AS {whole}) * {SCORE_ONE}) div (CAST(l AS {whole}) * CAST(r AS {whole}))")
    weakest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    judged = cuts.join(left, ["lang", "left"]).join(right, ["lang", "right"]).groupBy("lang", "phrase", "a").agg(weakest)
    return judged.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def passages(counts: DataFrame) -> DataFrame:
    """``(lang, phrase, passage)``: each frequent edge, and the text of the compacted path that it lies on.

    Rings of edges, which no other edge enters, are left as they are.
    """
    edges = counts.where(F.size(F.split("phrase", " ")) == 3).select(
        "lang", "phrase", _first("phrase", 2).alias("source"), _first("phrase", -2).alias("target")
    )
    after = edges.groupBy("lang", F.col("source").alias("node")).agg(F.count("*").alias("n_out"), F.min("phrase").alias("next"))
    before = edges.groupBy("lang", F.col("target").alias("node")).agg(F.count("*").alias("n_in"), F.min("phrase").alias("previous"))
    unary = after.join(before, ["lang", "node"]).where("n_in = 1 AND n_out = 1 AND next <> previous")
    links = unary.select("lang", F.col("next").alias("phrase"), "previous")
    # Each edge looks back along its path; every round doubles how far.
    reached = stored(
        edges.join(links, ["lang", "phrase"], "left").select(
            "lang", "phrase", F.coalesce("previous", "phrase").alias("start"), F.when(F.col("previous").isNull(), 0).otherwise(1).alias("steps"), F.col("previous").isNull().alias("settled")
        ),
        "paths",
    )
    open_before = None
    while (left_open := reached.where("NOT settled").count()) and left_open != open_before:
        further = reached.select(
            "lang", F.col("phrase").alias("start"), F.col("start").alias("_start"), F.col("steps").alias("_steps"), F.col("settled").alias("_settled")
        )
        reached = stored(
            reached.join(further, ["lang", "start"]).select(
                "lang", "phrase", F.col("_start").alias("start"), (F.col("steps") + F.col("_steps")).alias("steps"), (F.col("settled") | F.col("_settled")).alias("settled")
            ),
            "paths",
        )
        open_before = left_open
    # A path is no longer than the text that repeats.
    placed = F.struct("steps", F.when(F.col("steps") == 0, F.col("phrase")).otherwise(_first("phrase", -1)).alias("words"))
    whole = reached.where("settled").groupBy("lang", "start").agg(F.array_sort(F.collect_list(placed)).alias("path"))
    texts = whole.select("lang", "start", F.array_join("path.words", " ").alias("passage"))
    return reached.join(texts, ["lang", "start"], "left").select("lang", "phrase", F.coalesce("passage", "phrase").alias("passage"))


def collocations(documents: DataFrame, min_count: int = MIN_COUNT, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of two or three words of each language, by how strongly they hold together.

    Columns: ``lang, rank, phrase, a, l, r, n, score, passage``: counts of the
    phrase, of its parts at the weakest cut, and of all words; the score in
    millionths; and the longer passage around the phrase, if it mostly occurs in one.  A phrase
    that mostly occurs inside a longer one is left out.

    Pieces of text end at punctuation and line breaks, and phrases lie inside
    them.  Null and empty texts have no words; a null language is ``und``;
    repeated rows count each time; other columns don't matter.
    """
    counts = stored(phrase_counts(documents, min_count), "phrase-counts")
    totals = counts.where("phrase = ''").select("lang", F.col("n").alias("n"))
    counts = counts.where(f"phrase <> '' AND n >= {int(min_count)}")
    edges = counts.where(F.size(F.split("phrase", " ")) == 3)
    inner = edges.select("lang", "n", F.explode(F.array(_first("phrase", 2), _first("phrase", -2))).alias("phrase"))
    around = inner.groupBy("lang", "phrase").agg(F.max("n").alias("around"))
    free = F.col("around").isNull() | (100 * F.col("around") < CONTAINED_PERCENT * F.col("a"))
    kept = stored(scored(counts).join(around, ["lang", "phrase"], "left").where(free).drop("around"), "scored-phrases")

    order = [F.desc("score"), F.desc("a"), "phrase"]
    # Each part of a language's phrases sends on its own best ones, so no task ranks them all.
    part = F.pmod(F.xxhash64("phrase"), F.lit(64))
    best = kept.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))).where(F.col("rank") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    return (
        ranked.where(F.col("rank") <= top)
        .join(totals, "lang")
        .join(passages(counts), ["lang", "phrase"], "left")
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score", F.coalesce("passage", "phrase").alias("passage"))
    )


def corpus_collocations(spark: SparkSession, tables: str) -> DataFrame:
    """The strongest phrases of each language in the corpus."""
    return collocations(read_table(spark, tables, "documents"))
