import random

import xxhash
from pyspark.sql import functions as F

from kinora.llm import simhash
from kinora.operators.components import connected_components
from tests.llm.corpus import frame, odd_texts, prose


def plain_fingerprint(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").encode().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64(s, seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, bits=3):
    group = list(range(len(prints)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= bits:
                a, b = sorted((root(i), root(j)))
                group[b] = a
    return [root(i) for i in range(len(prints))]


def edited(rng, text, edits):
    words = text.split(" ")
    for _ in range(edits):
        words[rng.randrange(len(words))] = "changed"
    return " ".join(words)


def test_groups_equal_those_of_all_pairs(spark):
    rng = random.Random(5)
    originals = [prose(rng, rng.randrange(5, 400)) for _ in range(25)]
    texts = odd_texts() + originals + [edited(rng, rng.choice(originals), rng.randrange(4)) for _ in range(80)]
    prints = [plain_fingerprint(t) for t in texts]
    found = {
        r["doc_id"]: (r["fingerprint"] % 2**64, r["first"]["doc_id"])
        for r in simhash.near_duplicates(frame(spark, texts)).collect()
    }
    assert found == dict(enumerate(zip(prints, plain_groups(prints), strict=True)))


def test_links_join_all_near_fingerprints_in_large_buckets(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 16)
    rng = random.Random(1)
    centres = [rng.getrandbits(64) for _ in range(6)]
    prints = {c ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(5))) for c in centres for _ in range(60)}
    prints = sorted(p - 2**64 if p >> 63 else p for p in prints)
    links = simhash.links(spark.createDataFrame([(p,) for p in prints], "fingerprint long"))
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    expected = plain_groups([p % 2**64 for p in prints])
    assert [found.get(p, p) for p in prints] == [prints[g] for g in expected]


def test_components_of_a_long_chain(spark):
    rows = [(i, i + 1) for i in range(40)] + [(100, 101), (7, 7), (200, 200)]
    found = {tuple(r) for r in connected_components(spark.createDataFrame(rows, "a long, b long")).collect()}
    assert found == {(i, 0) for i in range(41)} | {(100, 100), (101, 100)}


def test_one_row_of_each_group_stays(spark):
    text = "a b c d e f g"
    docs = frame(spark, [text, text, text, "other words here", None, ""], [3, 1, 1, None, 9, 8])
    kept = simhash.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {(r["doc_id"], r["text"]) for r in kept.collect()} == {(1, text), (None, "other words here"), (8, "")}
    assert kept.count() == 3
    assert simhash.near_duplicates(docs.where(F.lit(False))).count() == 0
