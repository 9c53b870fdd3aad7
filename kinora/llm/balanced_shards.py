"""Deals documents to shards of nearly equal bytes, equal texts always together.

Groups of equal texts are atoms, lined up so that each stretch of them has about
as many bytes as the next.  A binary search finds the smallest shard capacity with which filling one shard after
the other needs no more shards than there are; the atoms are then cut there.
Groups too small to matter for the balance share atoms by their hash, so the
search runs over a bounded number of sizes whatever the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kinora.llm.rows import read_table, stored

SHARDS = 40
ROW_BYTES = 16
#: A group with at least this part of all bytes is an atom of its own.
LARGE_PART = 2560
#: All other groups share this many atoms.
SMALL_ATOMS = 8192
#: Parts in which a shard's rows are numbered.
NUMBERED_PARTS = 256


def row_bytes(text: str = "text") -> Column:
    """UTF-8 bytes of a text, none for null, plus a fixed part for the row."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + ROW_BYTES).cast("long")


def _shards_needed(sizes: Column, capacity: Column) -> Column:
    """Shards that are filled if each takes atoms in order until the next one exceeds the capacity."""
    none = F.struct(F.lit(0).alias("shards"), F.lit(0).cast("long").alias("load"))
    return F.aggregate(
        sizes,
        none,
        lambda s, size: F.when(
            (s["shards"] > 0) & (s["load"] + size <= capacity),
            F.struct(s["shards"].alias("shards"), (s["load"] + size).alias("load")),
        ).otherwise(F.struct((s["shards"] + 1).alias("shards"), size.alias("load"))),
        lambda s: s["shards"],
    )


def smallest_capacity(sizes: Column, shards: Column) -> Column:
    """The smallest capacity with which the sizes, cut in their order, fit into this many shards."""
    total = F.aggregate(sizes, F.lit(0).cast("long"), lambda a, b: a + b)
    span = F.struct(F.coalesce(F.array_max(sizes), F.lit(0).cast("long")).alias("low"), total.alias("high"))

    def halved(span: Column, _: Column) -> Column:
        middle = F.floor((span["low"] + span["high"]) / 2).cast("long")
        return F.when(
            _shards_needed(sizes, middle) <= shards, F.struct(span["low"].alias("low"), middle.alias("high"))
        ).otherwise(F.struct(F.least(middle + 1, span["high"]).alias("low"), span["high"].alias("high")))

    return F.aggregate(F.sequence(F.lit(1), F.lit(62)), span, halved, lambda span: span["high"])


def _alone(sizes: Column, shards: int) -> Column:
    """How many of the first atoms exceed an equal share of what is left, and so fill a shard alone."""
    total = F.aggregate(sizes, F.lit(0).cast("long"), lambda a, b: a + b)
    start = F.struct(F.lit(0).alias("n"), total.alias("left"), F.lit(True).alias("open"))
    return F.aggregate(
        sizes,
        start,
        lambda s, size: F.when(
            s["open"] & (size * (F.lit(shards) - s["n"]) > s["left"]),
            F.struct((s["n"] + 1).alias("n"), (s["left"] - size).alias("left"), F.lit(True).alias("open")),
        ).otherwise(F.struct(s["n"].alias("n"), s["left"].alias("left"), F.lit(False).alias("open"))),
        lambda s: s["n"],
    )


def _cuts(sizes: Column, capacity: Column) -> Column:
    """Positions of the atoms that begin a shard."""
    start = F.struct(
        F.lit(0).alias("at"), F.lit(0).cast("long").alias("load"), F.array().cast("array<int>").alias("cuts")
    )
    return F.aggregate(
        sizes,
        start,
        lambda s, size: F.when(
            (s["at"] > 0) & (s["load"] + size <= capacity),
            F.struct((s["at"] + 1).alias("at"), (s["load"] + size).alias("load"), s["cuts"].alias("cuts")),
        ).otherwise(
            F.struct(
                (s["at"] + 1).alias("at"), size.alias("load"), F.concat(s["cuts"], F.array(s["at"])).alias("cuts")
            )
        ),
        lambda s: s["cuts"],
    )


def _stretches(sizes: Column, shards: Column) -> Column:
    """For each atom, largest first, the stretch it lines up in: the one with the fewest bytes so far."""
    empty = F.transform(
        F.sequence(F.lit(1), shards), lambda k: F.struct(F.lit(0).cast("long").alias("load"), k.alias("stretch"))
    )

    def deal(s: Column, size: Column) -> Column:
        least = s["loads"][0]
        grown = F.struct((least["load"] + size).alias("load"), least["stretch"].alias("stretch"))
        return F.struct(
            F.array_sort(F.concat(F.array(grown), F.slice(s["loads"], 2, F.size(s["loads"])))).alias("loads"),
            F.concat(s["places"], F.array(least["stretch"])).alias("places"),
        )

    start = F.struct(empty.alias("loads"), F.array().cast("array<int>").alias("places"))
    return F.aggregate(sizes, start, deal, lambda s: s["places"])


def shards_of_atoms(atoms: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``(atom, shard)`` for a bounded table ``(atom, bytes)``.

    Each step's one row is stored, so that no step is computed again for every atom.
    """
    ordered = F.sort_array(F.collect_list(F.struct("bytes", "atom")), asc=False)
    one = stored(atoms.agg(ordered.alias("atoms")), "shard-atoms")
    one = stored(one.withColumn("alone", _alone(F.col("atoms.bytes"), shards)), "shard-atoms")
    one = stored(one.withColumn("rest", F.slice("atoms", F.col("alone") + 1, F.size("atoms"))), "shard-atoms")
    places = _stretches(F.col("rest.bytes"), F.lit(shards) - F.col("alone"))
    one = stored(one.withColumn("places", places), "shard-atoms")
    line = F.transform(
        "rest", lambda x, at: F.struct(F.col("places")[at].alias("stretch"), at.alias("rank"), x["bytes"], x["atom"])
    )
    one = stored(one.withColumn("rest", F.array_sort(line)).withColumn("sizes", F.col("rest.bytes")), "shard-atoms")
    capacity = smallest_capacity(F.col("sizes"), F.lit(shards) - F.col("alone"))
    one = stored(one.withColumn("capacity", capacity), "shard-atoms")
    one = stored(one.withColumn("cuts", _cuts(F.col("sizes"), F.col("capacity"))), "shard-atoms")
    large = one.select(F.posexplode(F.slice("atoms", 1, F.col("alone"))).alias("shard", "found"))
    others = one.select("alone", "cuts", F.posexplode("rest").alias("at", "found"))
    begun = F.size(F.filter("cuts", lambda cut: cut <= F.col("at")))
    return large.select("found.atom", "shard").unionByName(
        others.select("found.atom", (F.col("alone") + begun - 1).cast("int").alias("shard"))
    )


def with_shard(documents: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``documents`` with a column ``_shard`` from 0 to ``shards - 1``; texts aren't shuffled.

    Equal texts, nulls among them, share a shard, so a group of more than an
    equal share has one to itself.  Other columns pass through.
    """
    text = F.xxhash64("text")
    groups = stored(documents.groupBy(text.alias("group")).agg(F.sum(row_bytes()).alias("bytes")), "text-groups")
    total = groups.agg(F.sum("bytes")).first()[0] or 0
    # At most LARGE_PART groups can have this part of the total.
    large = F.broadcast(groups.where(F.col("bytes") * LARGE_PART >= total).select(F.col("group").alias("_large")))

    def atom(df: DataFrame, group: Column) -> DataFrame:
        small = F.struct(F.lit(False).alias("large"), F.pmod(group, F.lit(SMALL_ATOMS)).cast("long").alias("id"))
        own = F.struct(F.lit(True).alias("large"), F.col("_large").alias("id"))
        joined = df.join(large, group == F.col("_large"), "left")
        return joined.withColumn("_atom", F.when(F.col("_large").isNotNull(), own).otherwise(small)).drop("_large")

    atoms = atom(groups, F.col("group")).groupBy(F.col("_atom").alias("atom")).agg(F.sum("bytes").alias("bytes"))
    # LARGE_PART + SMALL_ATOMS rows at most.
    placed = F.broadcast(
        stored(shards_of_atoms(atoms, shards), "atom-shards").select(
            F.col("atom").alias("_placed"), F.col("shard").alias("_shard")
        )
    )
    return atom(documents, text).join(placed, F.col("_atom") == F.col("_placed")).drop("_atom", "_placed")


def numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with ``slot``, a number from 0 without gaps in each ``shard``; no shard meets in one task."""
    part = F.pmod(F.xxhash64(*order), F.lit(NUMBERED_PARTS))
    rows = rows.withColumn("part", part)
    counts = rows.groupBy("shard", "part").agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each shard and part.
    offsets = F.broadcast(counts.select("shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset")))
    number = F.row_number().over(Window.partitionBy("shard", "part").orderBy(*order)) - 1
    slot = (F.col("offset") + F.col("number")).cast("long")
    return rows.withColumn("number", number).join(offsets, ["shard", "part"]).withColumn("slot", slot).drop(
        "part", "number", "offset"
    )


def shard_plan(documents: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Per row of ``documents``: ``doc_id, size, text_crc32, shard, slot``.

    Null texts have no bytes and checksum 0.  Repeated rows get slots of their own.
    """
    rows = with_shard(documents.select("doc_id", "text"), shards).select(
        "doc_id",
        row_bytes().alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.col("_shard").alias("shard"),
    )
    return numbered(stored(rows, "sharded-rows"), ["doc_id", "text_crc32", "size"])


def write_shards(documents: DataFrame, path: str, shards: int = SHARDS) -> None:
    """Writes ``documents`` as Parquet, one folder ``_shard=N`` for each shard."""
    with_shard(documents, shards).write.partitionBy("_shard").parquet(path)


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """The shard and place of every document of the corpus, dealt by bytes."""
    plan = shard_plan(read_table(spark, tables, "documents"))
    return plan.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
