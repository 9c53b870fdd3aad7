"""Near-duplicate documents by SimHash fingerprints, with candidates found by the pigeonring principle.

A fingerprint has 64 bits; two documents are linked if theirs differ in at most
``max_bits``.  The bits form a ring of segments.  If the differences around
the ring sum to at most t over m segments, then some segment starts a chain in
which every first l segments differ in at most l*t/m bits together (Qin and
Xiao, "Pigeonring").  With t = 3 and m = 5 such a chain starts with an equal
segment, and one of the next two is equal too.  So fingerprints meet in
buckets of two equal segments (25 or 26 bits), and a pair there must pass the
chain's budgets, one segment after the other, up to the full distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinora.llm.rows import LOWER_CASE, map_batches, read_table, stored, text_key, utf8
from kinora.operators.components import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
#: Lengths of the ring's segments, from the highest bit down.
SEGMENTS = (13, 13, 13, 13, 12)
#: The second equal segment lies this many segments after the first.
STEPS = (1, 2)
#: Fingerprints of one bucket that are compared in one piece; larger buckets are split into pairs of such blocks.
BLOCK = 1024

_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of a UTF-8 text; 0 if it has no word.

    A bit is set if it is set in over half of the shingles' hashes.
    """
    words = text.translate(LOWER_CASE).split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(joined, HASH_SEED)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[:-shingle_words]))
    pieces = map(joined.__getitem__, map(slice, starts.tolist(), (ends[shingle_words - 1 :] - 1).tolist()))
    hashes = np.frombuffer(b"".join(map(xxhash.xxh64_digest, pieces, repeat(HASH_SEED))), np.uint8).reshape(-1, 8)
    counts = np.concatenate([np.bincount(hashes[:, i], minlength=256) @ _BITS for i in range(8)])
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big")


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, text_key, fingerprint)`` of every row, the fingerprint as a signed long.

    A null or wordless text has fingerprint 0.
    """

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [simhash(text.as_py() or b"", shingle_words) for text in batch["text"]]
            column = pa.array(np.array(found, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text_key"], column], names=schema_names)

    kind = documents.schema["doc_id"].dataType.simpleString()
    schema_names = ["doc_id", "text_key", "fingerprint"]
    rows = documents.select("doc_id", text_key("text").alias("text_key"), utf8("text").alias("text"))
    return map_batches(rows, step, f"doc_id {kind}, text_key long, fingerprint long")


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def _segment_masks() -> list[int]:
    low = np.cumsum(SEGMENTS)
    return [((1 << size) - 1) << int(64 - end) for size, end in zip(SEGMENTS, low, strict=True)]


def chain_near(one: np.uint64, others: np.ndarray, start: int, max_bits: int = MAX_BITS) -> np.ndarray:
    """Positions of ``others`` within ``max_bits`` of ``one`` by a chain from segment ``start``.

    A candidate leaves as soon as its first l segments exceed l*t/m bits; the
    last budget is the full Hamming distance.
    """
    masks = _MASKS
    left, spent = np.arange(len(others)), np.zeros(len(others), np.uint8)
    differing = others ^ one
    for length in range(1, len(masks) + 1):
        spent = spent + np.bitwise_count(differing & masks[(start + length - 1) % len(masks)])
        keep = spent <= length * max_bits // len(masks)
        if not keep.all():
            left, spent, differing = left[keep], spent[keep], differing[keep]
    return left


_MASKS = np.array(_segment_masks(), np.uint64)


def _stars(prints: np.ndarray, start: int) -> Iterator[tuple[np.ndarray, np.uint64]]:
    """Groups of fingerprints joined by links inside one bucket, each with its first member."""
    rest = np.unique(prints)
    while len(rest) > 1:
        root, rest, front = rest[0], rest[1:], [rest[0]]
        while front and len(rest):
            near = chain_near(front.pop(), rest, start)
            if len(near):
                found = rest[near]
                yield found, root
                front += list(found)
                rest = np.delete(rest, near)


def _bucket_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within runs of rows of one bucket; a run may go on in the next batch, and has at most two blocks."""
    kept = None
    for batch in _with_end(batches):
        if batch is None:
            now, done = kept, True
        else:
            table = np.stack([batch[c].to_numpy(zero_copy_only=False) for c in ("ring", "bits", "pair", "fingerprint")])
            now, done = (table if kept is None else np.concatenate([kept, table], axis=1)), False
        if now is None or not now.shape[1]:
            continue
        changes = np.flatnonzero((now[:3, 1:] != now[:3, :-1]).any(axis=0)) + 1
        edges = [0, *changes.tolist(), *([now.shape[1]] if done else [])]
        kept = now[:, edges[-1] :]
        a, b = [], []
        for begin, end in zip(edges, edges[1:], strict=False):
            if end - begin > 1:
                for found, root in _stars(now[3, begin:end].view(np.uint64), int(now[0, begin]) // len(STEPS)):
                    a.append(found)
                    b.append(np.full(len(found), root))
        if a:
            columns = [pa.array(np.concatenate(x).astype(np.uint64).view(np.int64)) for x in (a, b)]
            yield pa.RecordBatch.from_arrays(columns, names=["a", "b"])


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def links(prints: DataFrame) -> DataFrame:
    """``(a, b)``: links that join all ``fingerprint`` values within ``MAX_BITS`` bits of each other.

    Inside a bucket each group of linked fingerprints gives a star, not all its
    pairs, so the components are those of all links.  Takes distinct values.
    """
    masks = _segment_masks()
    keys = [
        F.struct(
            F.lit(i * len(STEPS) + k).cast("long").alias("ring"),
            F.col("fingerprint").bitwiseAND(F.lit(_signed(masks[i] | masks[(i + step) % len(masks)]))).alias("bits"),
        )
        for i in range(len(masks))
        for k, step in enumerate(STEPS)
    ]
    keyed = prints.select("fingerprint", F.explode(F.array(*keys)).alias("key")).select("fingerprint", "key.*")
    shared = keyed.groupBy("ring", "bits").agg(F.count("*").alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK)
    own = F.pmod(F.xxhash64("fingerprint"), blocks)
    partner = F.explode(F.when(blocks == 1, F.array(F.lit(0).cast("long"))).otherwise(
        F.filter(F.sequence(F.lit(0).cast("long"), blocks - 1), lambda other: other != F.col("own"))
    ))
    dealt = (
        keyed.join(stored(shared, "fingerprint-buckets"), ["ring", "bits"])
        .withColumn("own", own)
        .select("ring", "bits", "fingerprint", "own", blocks.alias("blocks"), partner.alias("partner"))
        .withColumn("pair", F.least("own", "partner") * F.col("blocks") + F.greatest("own", "partner"))
        .select("ring", "bits", "pair", "fingerprint")
        .repartition("ring", "bits", "pair")
        .sortWithinPartitions("ring", "bits", "pair")
    )
    return map_batches(dealt, _bucket_links, "a long, b long")


def near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Every row's fingerprint and the first document of its group of near-duplicates.

    Columns: ``doc_id, text_key, fingerprint`` (long), ``first`` (struct of
    ``no_id, doc_id, text_key``: the group's smallest id, null ids last).
    Groups are connected components of links of at most ``MAX_BITS`` bits.
    Null, empty and wordless texts have fingerprint 0 and are linked like any
    other.  Rows that repeat an id are rows of their own; other columns of
    ``documents`` don't matter.
    """
    prints = stored(fingerprints(documents, shingle_words), "fingerprints")
    row = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min(row).alias("first")), "distinct-fingerprints")
    members = stored(
        connected_components(links(distinct.select("fingerprint"))).withColumnRenamed("node", "fingerprint"), "members"
    )
    firsts = members.join(distinct, "fingerprint").groupBy("component").agg(F.min("first").alias("group_first"))
    grouped = members.join(firsts, "component").select("fingerprint", "group_first")
    groups = distinct.join(grouped, "fingerprint", "left").select(
        "fingerprint", F.coalesce("group_first", "first").alias("first")
    )
    return prints.join(stored(groups, "fingerprint-groups"), "fingerprint")


def without_near_duplicates(documents: DataFrame) -> DataFrame:
    """``documents`` with one row of each group of near-duplicates: that of the smallest id."""
    first = near_duplicates(documents).select("first").distinct().select(
        F.col("first.doc_id").alias("_first_id"), F.col("first.text_key").alias("_first_key")
    )
    keyed = documents.withColumn("_text_key", text_key("text"))
    match = keyed["doc_id"].eqNullSafe(first["_first_id"]) & (keyed["_text_key"] == first["_first_key"])
    return keyed.join(first.hint("merge"), match, "left_semi").dropDuplicates(["doc_id", "_text_key"]).drop("_text_key")


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Per document of the corpus: its fingerprint in hexadecimal and the smallest ``doc_id`` of its group."""
    found = near_duplicates(read_table(spark, tables, "documents"))
    return found.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("first.doc_id").alias("component_id"),
    )
