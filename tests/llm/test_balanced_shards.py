import random
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from kinora.llm.balanced_shards import shard_plan, smallest_capacity, write_shards
from tests.llm.corpus import frame, odd_texts, prose


def plan(spark, texts, **more):
    rows = shard_plan(frame(spark, texts), **more).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(len(texts)))
    slots, loads, shard_of = defaultdict(list), defaultdict(int), {}
    for r in rows:
        text = texts[r["doc_id"]]
        assert r["size"] == len((text or "").encode()) + 16
        assert r["text_crc32"] == zlib.crc32((text or "").encode())
        assert shard_of.setdefault(text, r["shard"]) == r["shard"]
        slots[r["shard"]].append(r["slot"])
        loads[r["shard"]] += r["size"]
    for found in slots.values():
        assert sorted(found) == list(range(len(found)))
    return loads


def test_shards_are_nearly_equal_and_keep_equal_texts_together(spark):
    rng = random.Random(1)
    texts = odd_texts()[:7] + [prose(rng, rng.randrange(1, 300)) for _ in range(900)]
    texts += [rng.choice(texts) for _ in range(300)]
    loads = plan(spark, texts)
    assert set(loads) == set(range(40))
    assert max(loads.values()) < 1.02 * min(loads.values())


def test_a_group_larger_than_a_share_has_its_own_shard(spark):
    rng = random.Random(2)
    loads = plan(spark, ["the same text " * 20] * 300 + [prose(rng, 40) for _ in range(400)])
    others = sorted(loads.values())[:-1]
    assert len(others) == 39 and others[-1] < 1.1 * others[0]


def plain_capacity(sizes, shards):
    capacity = max(sizes)
    while True:
        used, load = 1, 0
        for size in sizes:
            if load + size > capacity:
                used, load = used + 1, 0
            load += size
        if used <= shards:
            return capacity
        capacity += 1


@pytest.mark.parametrize("shards", [1, 3, 7])
def test_capacity_is_the_smallest_feasible(spark, shards):
    rng = random.Random(shards)
    rows = [([rng.randrange(1, 60) for _ in range(rng.randrange(1, 30))],) for _ in range(20)]
    df = spark.createDataFrame(rows, "sizes array<long>")
    found = df.select("sizes", smallest_capacity(F.col("sizes"), F.lit(shards)).alias("capacity")).collect()
    assert all(r["capacity"] == plain_capacity(r["sizes"], shards) for r in found)


def test_few_rows_null_ids_and_files(spark, tmp_path):
    docs = frame(spark, ["a", "a", None], [None, 4, 4])
    assert shard_plan(docs).count() == 3
    assert shard_plan(docs.limit(0)).count() == 0
    write_shards(docs, str(tmp_path / "shards"), 2)
    assert spark.read.parquet(str(tmp_path / "shards")).drop("_shard").columns == docs.columns
