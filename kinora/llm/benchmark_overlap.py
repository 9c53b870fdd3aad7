"""Benchmark decontamination by winnowing.

A document is compared with all benchmark items through few fingerprints: of
the hashes of all k consecutive words, only the smallest of every w neighbours
is kept (Schleimer et al., "Winnowing").  A passage of w + k - 1 shared words
always has such a minimum on both sides, so no shared window is missed.  Equal
fingerprints are joined, and each hit is extended word by word to both sides
to prove a whole shared window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinora.llm.rows import PLAIN_WORDS, map_batches, read_table, stored, text_key, utf8

WINDOW_WORDS = 13
GRAM_WORDS = 5
#: A document is contaminated if at least one word in this many is hit.
HIT_SHARE = 20
#: Bits of the filter over the benchmark's fingerprints; it takes 2 MB at any size of the benchmark.
FILTER_BITS = 24
#: Words whose hashes a Python worker keeps.
CACHED_WORDS = 250_000


class WordHashes(dict):
    """The hash of each word as 8 bytes, kept for words seen before."""

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        found = self[word] = xxhash.xxh64_digest(word)
        return found


#: One for all operators, so that a worker that runs several of them keeps each word once.
WORD_HASHES = WordHashes()


def _running(values: np.ndarray, width: int, best: np.ufunc) -> np.ndarray:
    """``best`` of every ``width`` neighbours."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = best(values[:-step], values[step:])
        done += step
    return values


def winnow(words: list[bytes], gram: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the ``gram``-word sequences that are smallest among some ``width`` neighbours."""
    n = len(words) - gram + 1
    if n < width:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    hashes = np.frombuffer(b"".join(map(WORD_HASHES.__getitem__, words)), "<u8")
    mixed = np.full(n, gram, np.uint64)
    for k in range(gram):
        mixed = (mixed ^ hashes[k : k + n]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    least = _running(mixed, width, np.minimum)
    edge = np.zeros(width - 1, np.uint64)
    chosen = np.flatnonzero(_running(np.concatenate([edge, least, edge]), width, np.maximum) == mixed)
    return chosen, mixed[chosen]


def window_levels(words: int) -> tuple[int, int]:
    """Gram length and winnowing width that find every shared sequence of this many words."""
    gram = min(GRAM_WORDS, words)
    return gram, words - gram + 1


def item_fingerprints(benchmark: DataFrame) -> DataFrame:
    """``(fingerprint, item_id, item, place, gram, width)`` of all items with a word.

    ``item`` has the words around the fingerprint, up to a window's length to
    either side, and ``place`` is the fingerprint's place among them.
    """

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for item_id, text in zip(batch["item_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
                words = (text or b"").translate(PLAIN_WORDS).split()
                if words:
                    gram, width = window_levels(min(len(words), WINDOW_WORDS))
                    places, found = winnow(words, gram, width)
                    for p, h in zip(places.tolist(), found.view(np.int64).tolist(), strict=True):
                        begin = max(0, p - WINDOW_WORDS)
                        item = b" ".join(words[begin : p + WINDOW_WORDS + 1]).decode(errors="replace")
                        rows.append((h, item_id, item, p - begin, gram, width))
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row, strict=True)) for row in rows], schema=schema)

    schema = pa.schema(
        [("fingerprint", pa.int64()), ("item_id", pa.string()), ("item", pa.string())]
        + [(c, pa.int32()) for c in ("place", "gram", "width")]
    )
    rows = benchmark.select(F.col("item_id").cast("string").alias("item_id"), utf8("text").alias("text"))
    return map_batches(rows, step, "fingerprint long, item_id string, item string, place int, gram int, width int")


def _fingerprint_filter(items: DataFrame) -> np.ndarray:
    """A bit for the lowest bits of each fingerprint: at most 2**18 longs reach the driver, whatever the benchmark."""
    slot = F.col("fingerprint").bitwiseAND(F.lit((1 << FILTER_BITS) - 1))
    words = items.groupBy(F.shiftright(slot, 6).alias("at")).agg(
        F.bit_or(F.expr("shiftleft(1L, int(fingerprint & 63))")).alias("bits")
    )
    found = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    for at, bits in words.collect():
        found[at] = bits
    return np.unpackbits(found.view(np.uint8), bitorder="little").view(bool)


def document_fingerprints(documents: DataFrame, items: DataFrame) -> DataFrame:
    """Per row ``(doc_id, text_key, n_words, found)``; ``found`` has fingerprints that may occur in an item.

    Each comes with its place and the words around it, up to a window's length
    to either side.  ``items`` are stored :func:`item_fingerprints`.
    """
    # At most one row for each length up to that of a window.
    levels = {}
    for gram, width in items.select("gram", "width").distinct().collect():
        levels[gram] = min(width, levels.get(gram, width))
    likely = documents.sparkSession.sparkContext.broadcast(np.packbits(_fingerprint_filter(items)))

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, mask = np.unpackbits(likely.value).view(bool), np.uint64((1 << FILTER_BITS) - 1)
        for batch in batches:
            counts, found = [], []
            for text in batch["text"]:
                words = (text.as_py() or b"").translate(PLAIN_WORDS).split()
                hits = []
                for gram, width in levels.items():
                    places, hashes = winnow(words, gram, width)
                    passed = known[hashes & mask]
                    for p, h in zip(places[passed].tolist(), hashes[passed].view(np.int64).tolist(), strict=True):
                        begin = max(0, p - WINDOW_WORDS)
                        around = b" ".join(words[begin : p + WINDOW_WORDS + 1]).decode(errors="replace")
                        hits.append({"fingerprint": h, "at": p, "begin": begin, "around": around})
                counts.append(len(words))
                found.append(hits)
            columns = [batch["doc_id"], batch["text_key"], pa.array(counts, pa.int64()), pa.array(found, kind)]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "text_key", "n_words", "found"])

    kind = pa.list_(
        pa.struct([("fingerprint", pa.int64()), ("at", pa.int32()), ("begin", pa.int32()), ("around", pa.string())])
    )
    id_type = documents.schema["doc_id"].dataType.simpleString()
    rows = documents.select("doc_id", text_key("text").alias("text_key"), utf8("text").alias("text"))
    return map_batches(
        rows,
        step,
        f"doc_id {id_type}, text_key long, n_words long,"
        " found array<struct<fingerprint: long, at: int, begin: int, around: string>>",
    )


def shared_run(document: list[str], at: int, item: list[str], place: int) -> tuple[int, int]:
    """The longest run of equal words through ``document[at]`` and ``item[place]``, as begin and end in the document."""
    begin = end = 0
    while begin < min(at, place) and document[at - begin - 1] == item[place - begin - 1]:
        begin += 1
    while at + end < len(document) and place + end < len(item) and document[at + end] == item[place + end]:
        end += 1
    return at - begin, at + end


def _extended(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Joined fingerprints whose run of shared words has a whole window, with the run's place in the document."""
    for batch in batches:
        kept, begins, ends = [], [], []
        values = [batch[c].to_pylist() for c in ("around", "begin", "at", "item", "place")]
        for i, (around, begin, at, item, place) in enumerate(zip(*values, strict=True)):
            words = item.split(" ")
            first, last = shared_run(around.split(" "), at - begin, words, place)
            if last - first >= min(WINDOW_WORDS, len(words)):
                kept.append(i)
                begins.append(begin + first)
                ends.append(begin + last)
        left = batch.select(["doc_id", "text_key", "item_id"]).take(pa.array(kept, pa.int64()))
        columns = [*left.columns, pa.array(begins, pa.int32()), pa.array(ends, pa.int32())]
        yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "text_key", "item_id", "begin", "end"])


def benchmark_overlap(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """How much of every document consists of windows of benchmark items.

    Columns: ``doc_id, text_key, n_words, n_hit`` (words inside a window that
    occurs), ``items`` (sorted ids of the items these come from, as text) and
    ``contaminated`` (a word is hit, and at least one in ``HIT_SHARE``).  A
    window is 13 consecutive words of an item, or all of a shorter item.  Null
    and wordless texts have no words and no hits.  Rows equal in ``doc_id`` and
    text share their result; items may repeat.  Only ``doc_id``, ``text``
    and ``item_id`` are read.
    """
    items = stored(item_fingerprints(benchmark), "benchmark-fingerprints")
    prints = stored(document_fingerprints(documents, items), "document-fingerprints")
    id_type = documents.schema["doc_id"].dataType.simpleString()
    candidates = prints.select("doc_id", "text_key", F.explode("found").alias("hit")).select(
        "doc_id", "text_key", "hit.*"
    )
    joined = candidates.join(items, "fingerprint").select(
        "doc_id", "text_key", "around", "begin", "at", "item_id", "item", "place"
    )
    runs = map_batches(
        joined, _extended, f"doc_id {id_type}, text_key long, item_id string, begin int, end int"
    ).distinct()
    covered = F.aggregate(
        F.array_sort(F.collect_list(F.struct("begin", "end"))),
        F.struct(F.lit(0).cast("long").alias("words"), F.lit(0).alias("end")),
        lambda so_far, run: F.struct(
            (so_far["words"] + F.greatest(F.lit(0), run["end"] - F.greatest(run["begin"], so_far["end"]))).alias("words"),
            F.greatest(so_far["end"], run["end"]).alias("end"),
        ),
        lambda total: total["words"],
    )
    hits = runs.groupBy("doc_id", "text_key").agg(
        covered.alias("n_hit"), F.array_sort(F.collect_set("item_id")).alias("items")
    )
    hits = stored(hits, "benchmark-hits").select(
        F.col("doc_id").alias("_hit_id"), F.col("text_key").alias("_hit_key"), "n_hit", "items"
    )
    match = prints["doc_id"].eqNullSafe(hits["_hit_id"]) & (prints["text_key"] == hits["_hit_key"])
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return prints.join(hits, match, "left").select(
        "doc_id",
        "text_key",
        "n_words",
        n_hit.alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        ((n_hit > 0) & (n_hit * HIT_SHARE >= F.col("n_words"))).alias("contaminated"),
    )


def without_benchmark_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without the contaminated ones; all other rows and all columns stay."""
    bad = benchmark_overlap(documents, benchmark).where("contaminated").select(
        F.col("doc_id").alias("_bad_id"), F.col("text_key").alias("_bad_key")
    )
    bad = stored(bad.distinct(), "contaminated")
    match = documents["doc_id"].eqNullSafe(bad["_bad_id"]) & (text_key(documents["text"]) == bad["_bad_key"])
    return documents.join(bad, match, "left_anti")


def contaminated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Per document of the corpus: words, words hit by benchmark items, those items' digest, and the verdict."""
    found = benchmark_overlap(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        "contaminated",
    )
