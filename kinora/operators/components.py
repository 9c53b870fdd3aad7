"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinora.session import stored


def _to_least(links: DataFrame, node: str, other: str) -> DataFrame:
    """Each link with ``least``, the smallest node among ``node`` and all its neighbours."""
    least = links.groupBy(node).agg(F.min(other).alias("least"))
    return links.join(stored(least, "least-neighbours"), node).withColumn("least", F.least(node, "least"))


def connected_components(links: DataFrame, rounds: int = 100) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; component is the smallest node reachable.

    Alternates two star operations (Kiveris et al., "Connected Components in
    MapReduce and Beyond"): hang larger neighbours on the least neighbour, then
    smaller ones.  The links shrink to one star per component in a number of
    rounds that grows with the logarithm of the longest path.  Every round is
    written to the shared checkpoint folder.  Nodes without a link (or linked
    to themselves only) don't occur in the result.
    """
    def tidy(df: DataFrame) -> DataFrame:
        return df.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()

    def digest(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    links = stored(tidy(links), "links")
    before, now = None, digest(links)
    for _ in range(rounds):
        if now[0] == 0 or before == now:
            break
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_least(both, "a", "b").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        small = _to_least(tidy(large), "a", "b")
        small = small.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            small.select("a", F.col("least").alias("b"))
        )
        links = stored(tidy(small), "links")
        before, now = now, digest(links)
    else:
        raise RuntimeError(f"components did not settle within {rounds} rounds")
    roots = links.select(F.col("b").alias("node")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        roots.withColumn("component", F.col("node"))
    )
