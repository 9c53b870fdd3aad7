import random
import re

from kinora.llm.benchmark_overlap import benchmark_overlap, winnow, window_levels, without_benchmark_passages
from tests.llm.corpus import frame, odd_texts, prose

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def plain_overlap(text, items):
    document, hit, ids = words(text), set(), set()
    for item_id, item in items:
        item = words(item)
        n = min(13, len(item))
        windows = {tuple(item[i : i + n]) for i in range(len(item) - n + 1)} if n else set()
        for i in range(len(document) - n + 1) if n else ():
            if tuple(document[i : i + n]) in windows:
                hit.update(range(i, i + n))
                ids.add(str(item_id))
    return len(document), len(hit), sorted(ids), bool(hit) and 20 * len(hit) >= len(document)


def corpus():
    rng = random.Random(8)
    items = [(i, prose(rng, rng.randrange(13, 60))) for i in range(12)]
    items += [(20, "only three words"), (21, "lonely"), (22, None), (23, "?!"), (0, items[1][1]), (24, "six words are in this item")]
    texts = odd_texts()
    for _ in range(80):
        parts = [prose(rng, rng.randrange(0, 90)) for _ in range(3)]
        item = (rng.choice(items)[1] or "lonely").split(" ")
        a = rng.randrange(len(item))
        parts.insert(rng.randrange(4), " ".join(item[a : a + rng.randrange(8, 30)]).upper())
        texts.append(" - ".join(parts))
    return texts, items


def test_overlap_equals_search_for_every_window(spark):
    texts, items = corpus()
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = benchmark_overlap(frame(spark, texts), benchmark).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"], r["contaminated"]) for r in found} == {
        i: plain_overlap(t, items) for i, t in enumerate(texts)
    }


def test_only_contaminated_documents_go(spark):
    texts, items = corpus()
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = frame(spark, [*texts, texts[20]], [*range(len(texts)), None])
    kept = without_benchmark_passages(docs, benchmark)
    assert kept.columns == docs.columns
    clean = [i for i, t in enumerate(texts) if not plain_overlap(t, items)[3]]
    assert sorted(r["doc_id"] for r in kept.where("doc_id IS NOT NULL").collect()) == clean
    assert without_benchmark_passages(docs, benchmark.limit(0)).count() == len(texts) + 1


def test_every_shared_sequence_has_a_common_fingerprint():
    rng = random.Random(2)
    for n in (1, 3, 5, 8, 13):
        shared = [b"w%d" % rng.randrange(4) for _ in range(n)]
        sides = [[b"x%d" % rng.randrange(9) for _ in range(20)] + shared + [b"y"] * 9 for _ in range(2)]
        found = [set(winnow(side, *window_levels(n))[1].tolist()) for side in sides]
        assert found[0] & found[1]

