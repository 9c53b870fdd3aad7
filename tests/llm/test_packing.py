import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kinora.llm.packing import Limits, pack
from kinora.llm.word_tokens import WORD_VOCABULARY, tokenizer_path, word_tokens
from tests.llm.corpus import frame, odd_texts, prose


@pytest.fixture(scope="module")
def vocabulary():
    return tokenizer_path(WORD_VOCABULARY)


@pytest.fixture(scope="module")
def tokenizer(vocabulary):
    return Tokenizer.from_file(vocabulary)


def test_words_give_the_ids_of_the_whole_text(vocabulary, tokenizer):
    rng = random.Random(4)
    odd = ["it's don't 'LL x'sy", "a!!, b.. c,. 12,5 3. 007", "ab*** é$$$ (x) y)' it's!! l'll.. [a]_ {b}~ `c`@ d!'s", "İstanbul ΣΑΣ é ́x", "a b c\x1cd\x85e",
           "<|endoftext|> <|startoftext|>a", "b<|endoftext|>c d<|ENDOFTEXT|>", "<|EndOfText|> e",
           "É, Ñandú. ÿ× ß, Ǆ. éa, l'été. 5é, ª. Æ.", "日本語 テキスト, 👍🏽.", "x\x00y, \x0b", "½, ²."]
    for text in [*odd, *(t or "" for t in odd_texts()), *(prose(rng, 300) for _ in range(20))]:
        ids = np.frombuffer(word_tokens(vocabulary).encode(text.encode()), "<u4").tolist()
        assert ids == tokenizer.encode(text, add_special_tokens=False).ids, text


def check(rows, texts, tokenizer, limits):
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append(r)
    assert set(pieces) == set(range(len(texts)))
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        at = 0
        for r in sorted(pieces[i], key=lambda r: r["start"]):
            part = ids[at : at + r["length"]].tobytes()
            assert (r["start"], r["doc_tokens"], r["ids_crc32"], bytes(r["ids"])) == (at, len(ids), zlib.crc32(part), part)
            at += r["length"]
        assert at == len(ids)
    for parts in sequences.values():
        at = 0
        for r in sorted(parts, key=lambda r: r["offset"]):
            assert r["offset"] == at and r["length"] > 0
            at += r["length"]
        assert at <= limits.tokens and len(parts) <= limits.segments
        assert sum(r["n_loss"] for r in parts) <= limits.loss_tokens
    return [sum(r["length"] for r in parts) for parts in sequences.values()]


def test_each_token_lies_in_one_piece_without_padding(spark, vocabulary, tokenizer):
    rng = random.Random(6)
    texts = odd_texts() + [prose(rng, rng.choice([3, 50, 400, 3000])) for _ in range(200)]
    sizes = check(pack(frame(spark, texts), vocabulary).collect(), texts, tokenizer, Limits())
    assert all(n & (n - 1) == 0 for n in sizes)


def test_all_limits_hold_at_once(spark, vocabulary, tokenizer):
    rng = random.Random(7)
    texts = [prose(rng, rng.choice([2, 30, 200])) for _ in range(150)]
    limits = Limits(tokens=256, segments=5, loss_tokens=200)
    check(pack(frame(spark, texts), vocabulary, limits).collect(), texts, tokenizer, limits)
    prompted = pack(frame(spark, ["answer"]), vocabulary, limits, prompt=F.lit("a question of five words"))
    rows = prompted.collect()
    assert sum(r["n_loss"] for r in rows) == 2 and sum(r["length"] for r in rows) > 6


def test_empty_table(spark, vocabulary):
    assert pack(frame(spark, ["a"]).limit(0), vocabulary).count() == 0
