"""Groups spelling variants: each word's likely correct form among the words one edit away.

Words meet in small groups, and each group has a bit-sliced position index:
for every position and letter, the set of words with that letter there, one
bit a word.  Reading a word letter by letter, a few operations on whole sets
track which others agree so far, and which agree but for one replaced, missing
or extra letter; after an edit the index is read one position to the side.

One edit leaves the first or the last half of the shorter word as it is, so
words need to meet only those that share a half.  Groups too large for one set
are dealt into parts that meet in pairs.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinora.llm.rows import LOWER_CASE, map_batches, stored, utf8

#: Runs of Latin letters, in text whose A-Z are in lower case.
LETTERS = re.compile("[a-zÀ-ÿ]+")
MIN_LETTERS = 5
MIN_COUNT = 3
#: A form occurs at least this many times as often as its variants.
FORM_RATIO = 2
#: Different words whose counts a task keeps before it passes them on.
COUNTED_WORDS = 500_000
#: Words of one group that are indexed together; larger groups are dealt into parts of about this size.
PART = 1024
#: Letters in one index, so that very long words are indexed a few at a time.
INDEX_LETTERS = 1 << 21


def word_counts(documents: DataFrame, min_letters: int = MIN_LETTERS) -> DataFrame:
    """``(word, n)``: how often each word of at least ``min_letters`` letters occurs in all texts."""

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            kept = [(w, n) for w, n in counts.items() if len(w) >= min_letters]
            counts.clear()
            columns = [pa.array([w for w, _ in kept], pa.string()), pa.array([n for _, n in kept], pa.int64())]
            return pa.RecordBatch.from_arrays(columns, names=["word", "n"])

        for batch in batches:
            for text in batch["text"]:
                lower = (text.as_py() or b"").translate(LOWER_CASE).decode(errors="replace")
                counts.update(LETTERS.findall(lower))
                if len(counts) >= COUNTED_WORDS:
                    yield counted()
        yield counted()

    partial = map_batches(documents.select(utf8("text").alias("text")), step, "word string, n long")
    return partial.groupBy("word").agg(F.sum("n").alias("n"))


def _packed(flags: np.ndarray) -> np.ndarray:
    """Rows of flags as rows of 64-bit sets."""
    packed = np.packbits(flags, axis=1, bitorder="little")
    return np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8))).view(np.uint64)


def one_edit_sets(words: list[str], candidates: np.ndarray, half: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each word, the set of ``candidates`` one edit away, and that of those sharing its first ``half`` letters.

    ``candidates`` has a row of flags for each word, its own not set; sets are rows of 64-bit numbers.
    """
    longest = max(map(len, words))
    # Words end in padding that agrees with itself, so lengths need no check of their own.
    codes = np.array(words, f"U{longest + 2}").view(np.uint32).reshape(len(words), -1)
    alphabet, letters = np.unique(codes, return_inverse=True)
    letters = letters.reshape(codes.shape)
    every_letter = np.arange(len(alphabet))[:, None]

    def index(position: int) -> np.ndarray:
        return _packed(letters[:, position] == every_letter)

    same = _packed(candidates)
    replaced, missing, extra = (np.zeros_like(same) for _ in range(3))
    same_half = same.copy()
    before, here = np.zeros((len(alphabet), same.shape[1]), np.uint64), index(0)
    for position in range(longest + 1):
        after, letter = index(position + 1), letters[:, position]
        agree = here[letter]
        extra = (extra | same) & after[letter]
        missing = (missing & before[letter]) | same
        replaced = (replaced & agree) | (same & ~agree)
        same = same & agree
        reached = half == position + 1
        same_half[reached] = same[reached]
        before, here = here, after
    return replaced | missing | extra, same_half


def _near_in_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each word, how many words of its group are one edit away, and the first of them.

    Rows come sorted by group, and within it the most frequent words first.
    """
    columns = ("shorter", "at_end", "part", "pair", "own", "word", "n")
    waiting: list[tuple] = []
    begin = 0

    def near(rows: list[tuple]) -> pa.RecordBatch:
        shorter, at_end, own = (np.array([r[i] for r in rows]) for i in (0, 1, 4))
        changes = [a[:4] != b[:4] for a, b in zip(rows[1:], rows, strict=False)]
        group = np.concatenate([[0], np.cumsum(changes)]) if changes else np.zeros(1, int)
        # Words of one part meet in that part's own pair only.
        crossing = np.array([r[3] is not None and r[3][0] != r[3][1] for r in rows])
        candidates = group[:, None] == group
        candidates &= ~crossing[:, None] | (own[:, None] != own)
        np.fill_diagonal(candidates, False)
        words = [r[5] for r in rows]
        # Two of the longer words have a group of their own length.
        longer = np.array([len(w) for w in words]) > shorter
        candidates &= ~(longer[:, None] & longer)
        found, same_half = one_edit_sets(words, candidates, shorter // 2)
        # Those that share the first half as well have met there.
        found[at_end] &= ~same_half[at_end]
        n_near = np.bitwise_count(found).sum(axis=1)
        hits = np.flatnonzero(n_near)
        first = np.unpackbits(found[hits].view(np.uint8), axis=1, bitorder="little").argmax(axis=1)
        return pa.RecordBatch.from_arrays(
            [
                pa.array([words[i] for i in hits], pa.string()),
                pa.array(n_near[hits].astype(np.int64)),
                pa.array([words[i] for i in first], pa.string()),
                pa.array([rows[i][6] for i in first], pa.int64()),
            ],
            names=["word", "n_near", "form", "form_n"],
        )

    for batch in batches:
        values = [batch[c].to_pylist() for c in columns]
        values[3] = [(p["low"], p["high"]) for p in values[3]]
        for row in zip(*values, strict=True):
            if waiting and row[:4] != waiting[-1][:4]:
                full = len(waiting) >= PART or len(waiting) * (row[0] + 1) >= INDEX_LETTERS
                if full:
                    yield near(waiting)
                    waiting = []
            waiting.append(row)
    if waiting:
        yield near(waiting)


def near_words(counts: DataFrame, min_letters: int = MIN_LETTERS) -> DataFrame:
    """Words of ``counts(word, n)`` with others one edit away: how many, and the most frequent of them.

    Columns: ``word, n_near, form, form_n``; of equally frequent forms the
    first in code-point order.  Takes distinct words of at least ``min_letters`` letters.
    """
    length = F.length("word")

    def halves(shorter):
        start = F.struct(shorter.alias("shorter"), F.lit(False).alias("at_end"), F.substr("word", F.lit(1), F.floor(shorter / 2).cast("int")).alias("part"))
        end = F.struct(shorter.alias("shorter"), F.lit(True).alias("at_end"), F.right("word", F.ceil(shorter / 2).cast("int")).alias("part"))
        return F.array(start, end)

    # A word is the shorter one, or of the same length, or one letter longer.
    keys = F.when(length > min_letters, F.concat(halves(length), halves(length - 1))).otherwise(halves(length))
    group = ["shorter", "at_end", "part"]
    keyed = counts.select("word", "n", F.explode(keys).alias("key")).select("word", "n", "key.*")
    sizes = keyed.groupBy(*group).agg(F.count("*").alias("size")).where("size > 1")
    parts = F.ceil(F.col("size") / PART)
    own = F.pmod(F.xxhash64("word"), parts)
    met = (
        keyed.join(stored(sizes, "half-word-groups"), group)
        .select(*group, "word", "n", own.alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("other"))
        .withColumn("pair", F.struct(F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")))
        .drop("other")
        .repartition(*group, "pair")
        .sortWithinPartitions(*group, "pair", F.desc("n"), "word")
    )
    found = map_batches(met, _near_in_groups, "word string, n_near long, form string, form_n long")
    best = F.min(F.struct((-F.col("form_n")).alias("rank"), F.col("form").alias("form")))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", F.col("best.form").alias("form"), (-F.col("best.rank")).alias("form_n")
    )


def last_forms(forms: DataFrame) -> DataFrame:
    """``(word, root)`` for each word of ``forms(word, form)``: the end of the chain of forms from it.

    Every round doubles the steps that are followed.  Chains must not close to rings.
    """
    reached = stored(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(reached.join(further, "root", "left").select("word", "root", "next"), "word-roots")
        if moved.where("next IS NOT NULL").isEmpty():
            return reached
        reached = moved.select("word", F.coalesce("next", "root").alias("root"))


def spelling_variants(documents: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """Every word that all texts together have at least ``min_count`` times, with its likely correct form.

    Columns: ``word, form, root, n, n_near, form_n``.  ``form`` is the most
    frequent word one edit (a replaced, missing or extra letter) away, if it
    occurs at least twice as often; ``root`` is the last form in the chain from
    the word, or the word itself.  Words are runs of Latin letters, A-Z in
    lower case.  Null and wordless texts add nothing; repeated rows count each
    time; other columns don't matter; without any word the result is empty.
    """
    counts = stored(word_counts(documents, min_letters).where(F.col("n") >= min_count), "word-counts")
    near = counts.join(near_words(counts, min_letters), "word", "left")
    has_form = F.col("form_n") >= FORM_RATIO * F.col("n")
    chosen = stored(
        near.select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
            F.when(has_form, F.col("form")).alias("form"),
            F.when(has_form, F.col("form_n")).alias("form_n"),
        ),
        "word-forms",
    )
    roots = last_forms(chosen.where("form IS NOT NULL"))
    return chosen.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
