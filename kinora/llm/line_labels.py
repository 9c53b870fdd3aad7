"""Quality rules for documents: a linear-chain conditional random field labels lines as content or boilerplate.

Each line is described by a few shares (symbols, capitals, repeated words and
so on).  The most likely sequence of labels is found by Viterbi decoding, and
a document stays if enough of its words lie in content lines.  The field's
weights are fitted to labelled documents; with few or none of them, they stay
near hand-set ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinora.llm.benchmark_overlap import WORD_HASHES
from kinora.llm.rows import map_batches, read_table, text_key, utf8

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
CONTENT_SHARE = 0.5
#: Training reads at most this many documents of each label, and this many lines of each.
SAMPLE_DOCUMENTS = 1000
SAMPLE_LINES = 48

SYMBOLS = b"#*$%&|<>"
_CAPITALS = bytes(range(65, 91))
_MARKS = b"!?;:=_~^/\\{}[]()@+\""
_DIGITS = b"0123456789"
#: What describes a line; the weights below are for boilerplate against content.
FEATURES = ("one", "symbols", "capitals", "marks", "digits", "repeated", "same_words", "short", "duplicate")
HAND_SET = np.array([-2.0, 8.0, 4.0, 4.0, 3.0, 3.0, 3.0, 0.5, 1.0])
#: Added for each line that has the label of the line before it.
HAND_SET_STAY = 1.0
PRIOR_STRENGTH = 1.0


def describe(text: bytes) -> tuple[tuple[int, ...], np.ndarray, np.ndarray]:
    """Counts of a text, and its lines' words and features.

    Counts: words, code points in words, symbols, lines equal to an earlier
    one, and words in three-word windows that occur twice or more.  Only lines
    with a word count.
    """
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    per_line = [line.split() for line in lines]
    sizes = np.fromiter(map(len, per_line), np.int64, len(lines))
    words = [word for line in per_line for word in line]
    n = len(words)
    repeated = np.zeros(n + 1, np.int64)
    if n > 3:
        hashes = np.frombuffer(b"".join(map(WORD_HASHES.__getitem__, words)), "<u8")
        mixed = (hashes[:-2] * np.uint64(3) ^ hashes[1:-1]) * np.uint64(0x9E3779B97F4A7C15) ^ hashes[2:]
        order = np.argsort(mixed, kind="stable")
        equal = mixed[order][1:] == mixed[order][:-1]
        again = np.zeros(n, bool)
        for at in (order[1:][equal], order[:-1][equal]):
            for k in range(3):
                again[at + k] = True
        repeated[1:] = np.cumsum(again)
    edges = np.concatenate(([0], np.cumsum(sizes)))
    in_windows = repeated[edges[1:]] - repeated[edges[:-1]]
    seen: set[bytes] = set()
    features = np.ones((len(lines), len(FEATURES)))
    n_symbols = n_duplicates = 0
    for i, line in enumerate(lines):
        size, in_line = len(line), per_line[i]
        symbols = size - len(line.translate(None, SYMBOLS))
        duplicate = line in seen
        seen.add(line)
        n_symbols += symbols
        n_duplicates += duplicate
        features[i, 1:] = (
            symbols / size,
            (size - len(line.translate(None, _CAPITALS))) / size,
            (size - len(line.translate(None, _MARKS))) / size,
            (size - len(line.translate(None, _DIGITS))) / size,
            in_windows[i] / len(in_line),
            1 - len(set(in_line)) / len(in_line) if len(in_line) < 200 else 0.5 * (len(set(in_line)) < 60),
            len(in_line) < 4,
            duplicate,
        )
    chars = len(b"".join(words).decode(errors="replace"))
    return (n, chars, n_symbols, n_duplicates, int(repeated[-1])), sizes, features


def viterbi(scores: np.ndarray, stay: float) -> np.ndarray:
    """The most likely labels (1: boilerplate) of lines with these scores for boilerplate against content."""
    back, content, other = [], 0.0, 0.0
    for score in scores.tolist():
        from_other, from_content = other > content + stay, content > other + stay
        back.append((from_other, not from_content))
        content, other = max(content + stay, other), max(other + stay, content) + score
    label, labels = other > content, np.zeros(len(back), bool)
    for i in range(len(back) - 1, -1, -1):
        labels[i] = label
        label = back[i][label]
    return labels


def fit(lines: np.ndarray, present: np.ndarray, labels: np.ndarray, steps: int = 150) -> tuple[np.ndarray, float]:
    """Weights and stay bonus that make these label sequences likely, with a Gaussian prior around the hand-set ones.

    ``lines`` is documents x lines x features, ``present`` tells which lines
    exist (the first ones of each document), ``labels`` is 1 for boilerplate.
    Gradient ascent with expectations from the forward and backward sums.
    """
    prior = np.append(HAND_SET, HAND_SET_STAY)
    theta, speed, square = prior.copy(), np.zeros(len(prior)), np.zeros(len(prior))
    n, length = present.shape
    pairs = present[:, 1:] & present[:, :-1]
    kept = pairs & (labels[:, 1:] == labels[:, :-1])
    observed = np.append((lines * (labels * present)[..., None]).sum((0, 1)), kept.sum())
    for t in range(1, steps + 1 if n else 1):
        score, stay = lines @ theta[:-1], theta[-1]
        ahead, behind = np.zeros((n, length, 2)), np.zeros((n, length, 2))
        ahead[:, 0, 1] = score[:, 0]
        for i in range(1, length):
            a = ahead[:, i - 1]
            ahead[:, i, 0] = np.logaddexp(a[:, 0] + stay, a[:, 1])
            ahead[:, i, 1] = np.logaddexp(a[:, 1] + stay, a[:, 0]) + score[:, i]
        for i in range(length - 2, -1, -1):
            b = behind[:, i + 1] + np.stack([np.zeros(n), score[:, i + 1]], 1)
            both = np.stack([np.logaddexp(b[:, 0] + stay, b[:, 1]), np.logaddexp(b[:, 1] + stay, b[:, 0])], 1)
            behind[:, i] = np.where(pairs[:, i, None], both, 0)
        total = np.logaddexp(*np.moveaxis(ahead + behind, 2, 0))
        other = np.exp(ahead[..., 1] + behind[..., 1] - total) * present
        after = behind[:, 1:] + np.stack([np.zeros((n, length - 1)), score[:, 1:]], 2)
        same = np.exp(ahead[:, :-1] + after + stay - total[:, :-1, None]).sum(2) * pairs
        expected = np.append((lines * other[..., None]).sum((0, 1)), same.sum())
        slope = (observed - expected - PRIOR_STRENGTH * (theta - prior)) / max(1, n)
        speed, square = 0.9 * speed + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        theta = theta + 0.2 * (speed / (1 - 0.9**t)) / (np.sqrt(square / (1 - 0.99**t)) + 1e-6)
    return theta[:-1], float(theta[-1])


def spliced(lines: np.ndarray, present: np.ndarray, bad: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Documents made of two: some lines of a content document and some of a boilerplate one, in either order.

    Labels of whole documents never change between lines, so from these alone
    the field would learn to give all lines of a document one label.  Returns
    lines, which of them exist, and their labels, one document for each given one.
    """
    n, length, _ = lines.shape
    sides = np.flatnonzero(~bad), np.flatnonzero(bad)
    made = np.zeros_like(lines), np.zeros_like(present), np.zeros_like(present)
    if min(map(len, sides)) == 0:
        return tuple(part[:0] for part in made)
    for i in range(n):
        at = 0
        for label in (i % 2, 1 - i % 2):
            source = sides[label][i // 2 % len(sides[label])]
            # From one line up to half of what fits.
            taken = min(int(present[source].sum()), 1 + (7 * i + 3 * label) % (length // 2))
            made[0][i, at : at + taken] = lines[source, :taken]
            made[1][i, at : at + taken], made[2][i, at : at + taken] = True, bool(label)
            at += taken
    return made


def fit_to_labels(documents: DataFrame, labels: DataFrame) -> tuple[np.ndarray, float]:
    """Fits the field to the lines of labelled documents.

    Takes those of lowest id hash, at most ``SAMPLE_DOCUMENTS`` of each
    quality and ``SAMPLE_LINES`` lines of each; only line features reach the
    driver.  Lines of good documents count as content, of bad ones as
    boilerplate, and :func:`spliced` documents show where one follows the other.
    """
    order = F.xxhash64("doc_id")
    marked = labels.where("quality IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", "quality").distinct()
    chosen = None
    for quality in (0, 1):
        some = marked.where(F.col("quality") == quality).orderBy(order, "doc_id").limit(SAMPLE_DOCUMENTS)
        chosen = some if chosen is None else chosen.unionByName(some)
    chosen = chosen.withColumnRenamed("doc_id", "_labelled_id")

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [describe(text.as_py() or b"")[2][:SAMPLE_LINES].ravel() for text in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["quality"].cast(pa.int64()), pa.array(found, pa.list_(pa.float64()))], names=["quality", "lines"]
            )

    # The join's small side is bounded by SAMPLE_DOCUMENTS.
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("_labelled_id"))
    rows = (
        map_batches(texts.select("quality", utf8("text").alias("text")), step, "quality long, lines array<double>")
        .where(F.size("lines") > 0)
        .orderBy("quality", F.xxhash64("lines"))
        .limit(2 * SAMPLE_DOCUMENTS)
        .collect()
    )
    lines = np.zeros((len(rows), SAMPLE_LINES, len(FEATURES)))
    present = np.zeros((len(rows), SAMPLE_LINES), bool)
    for i, row in enumerate(rows):
        found = np.reshape(row["lines"], (-1, len(FEATURES)))
        lines[i, : len(found)], present[i, : len(found)] = found, True
    bad = np.array([row["quality"] == 0 for row in rows], bool)
    whole = lines, present, bad.reshape(-1, 1) & present
    return fit(*(np.concatenate(both) for both in zip(whole, spliced(lines, present, bad), strict=True)))


def judged(documents: DataFrame, weights: np.ndarray, stay: float) -> DataFrame:
    """Counts and verdict of every row of ``documents``.

    Columns: ``doc_id, text_key, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, content_share, base_failed, kept``.  Null, empty and blank
    texts have no words and are not kept.  Rows with equal ids are judged one
    by one; other columns don't matter.
    """

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, shares = [], []
            for text in batch["text"]:
                found, sizes, features = describe(text.as_py() or b"")
                boilerplate = viterbi(features @ weights, stay)
                counts.append(found)
                shares.append(float(sizes[~boilerplate].sum() / found[0]) if found[0] else 0.0)
            columns = [pa.array(c, pa.int64()) for c in np.array(counts, np.int64).reshape(-1, 5).T]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_key"], *columns, pa.array(shares, pa.float64())],
                names=["doc_id", "text_key", *names, "content_share"],
            )

    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    id_type = documents.schema["doc_id"].dataType.simpleString()
    rows = documents.select("doc_id", text_key("text").alias("text_key"), utf8("text").alias("text"))
    schema = f"doc_id {id_type}, text_key long, {', '.join(f'{c} long' for c in names)}, content_share double"
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return (
        map_batches(rows, step, schema)
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & (F.col("content_share") >= CONTENT_SHARE))
    )


def good_documents(documents: DataFrame, weights: np.ndarray, stay: float) -> DataFrame:
    """``documents`` without the rows that :func:`judged` rejects; the verdict is reached where the row is read."""

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            # As bytes, since a text need not be valid UTF-8.
            for text in batch["text"].cast(pa.binary()):
                (n, _, _, _, repeated), sizes, features = describe(text.as_py() or b"")
                good = n >= MIN_WORDS and 100 * repeated <= MAX_REPEATED_PERCENT * n
                keep.append(good and sizes[~viterbi(features @ weights, stay)].sum() >= CONTENT_SHARE * n)
            yield batch.filter(pa.array(keep, pa.bool_()))

    return map_batches(documents, step, documents.schema)


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Per document of the corpus: its counts, whether it fails the plain rules, and whether it is kept."""
    documents = read_table(spark, tables, "documents")
    weights, stay = fit_to_labels(documents, read_table(spark, tables, "labels"))
    return judged(documents, weights, stay).drop("text_key")
