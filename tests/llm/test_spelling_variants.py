"""Spelling variants against a comparison of all pairs of words."""

import random

import pytest

from kinora.llm import spelling_variants as sv

from tests.llm.corpus import frame, odd_texts


def one_edit(a, b):
    """Whether one inserted, deleted or replaced letter makes a into b."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)) :] == b[i + 1 :]


def expected(counts):
    result = {}
    for word, n in counts.items():
        near = sorted((-m, other) for other, m in counts.items() if one_edit(word, other))
        fits = near and -near[0][0] >= 2 * n
        result[word] = (near[0][1] if fits else None, n, len(near), -near[0][0] if fits else None)
    roots = {}
    for word in counts:
        roots[word] = word
        while result[roots[word]][0]:
            roots[word] = result[roots[word]][0]
    return {w: (f, roots[w], n, k, m) for w, (f, n, k, m) in result.items()}


def vocabulary(rng, size):
    """Made-up words, many of them one letter apart, with letters that repeat."""
    words = set()
    while len(words) < size:
        word = "".join(rng.choice("abé") for _ in range(rng.randrange(5, 9)))
        words.add(word)
        words.add(word[:2] + word[3:] + "s")
    return sorted(words)


def found(frame_of_words):
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in frame_of_words.collect()}


@pytest.mark.parametrize("part", [1024, 16])
def test_equals_comparison_of_all_pairs(spark, monkeypatch, part):
    monkeypatch.setattr(sv, "PART", part)
    rng = random.Random(4)
    counts = {w: rng.choice([1, 2, 3, 4, 7, 9, 20, 40]) for w in vocabulary(rng, 400)}
    words = [w for w, n in counts.items() for _ in range(n)] + ["aaaa"] * 9 + ["ab" * 4000] * 3 + ["ab" * 4000 + "a"] * 6
    rng.shuffle(words)
    texts = [" ".join(words[i : i + 50]).upper().replace("É", "é") for i in range(0, len(words), 50)]
    counts |= {"ab" * 4000: 3, "ab" * 4000 + "a": 6}
    want = expected({w: n for w, n in counts.items() if n >= 3 and len(w) >= 5})
    assert found(sv.spelling_variants(frame(spark, texts))) == want


def test_odd_rows(spark):
    rows = found(sv.spelling_variants(frame(spark, [*odd_texts(), "Hello, hello", "hello×1 HELLO hell", "hellos " * 7])))
    assert rows == {"hello": ("hellos", "hellos", 3, 1, 7), "hellos": (None, "hellos", 7, 1, None)}
    assert found(sv.spelling_variants(frame(spark, [None]))) == {}
    assert found(sv.spelling_variants(frame(spark, ["x"]).where("false"))) == {}
