"""Token counts that follow edits without encoding the whole text again.

A text is cut into short segments where no token can span the cut, and the
segments' token counts are the leaves of a binary tree of sums.  An edit
encodes the segments that it touches, and neighbours only where the cut
between them no longer holds, then updates the sums above them.
"""

from __future__ import annotations

import base64
import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from kinora.llm.rows import map_batches

BYTE_VOCABULARY = "byte_bpe_50k.tiktoken"
SEGMENT_CHARS = 256
#: How the vocabulary splits a text before it merges bytes.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
EDITS_TYPE = "array<struct<start: long, length: long, text: string>>"


@functools.lru_cache(maxsize=2)
def encoding(path: str) -> tiktoken.Encoding:
    """The encoding of a rank file, loaded once in each Python worker."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(path, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def count_tokens(text: str, vocabulary: str) -> int:
    return len(encoding(vocabulary).encode_ordinary(text))


def _holds(text: str, at: int) -> bool:
    """Whether no token spans ``at``: white space begins there, after something else."""
    return 0 < at < len(text) and text[at] in " \n\t" and not text[at - 1].isspace()


def segments(text: str, size: int = SEGMENT_CHARS) -> list[str]:
    """Consecutive pieces of at least ``size`` characters, cut at the next place where no token is split."""
    found, begin, at = [], 0, size
    while at < len(text):
        if _holds(text, at):
            found.append(text[begin:at])
            begin, at = at, at + size
        else:
            at += 1
    return [*found, text[begin:]] if text[begin:] else found


class TokenTree:
    """The segments of a text with sums of their characters and tokens.

    ``chars`` and ``tokens`` hold the tree in levels: the root is at 1, the
    children of node i at 2i and 2i + 1, the leaves from ``width`` on.
    """

    def __init__(self, text: str, vocabulary: str, chars: np.ndarray | None = None, tokens: np.ndarray | None = None):
        self.text, self.vocabulary, self.encoded = text, vocabulary, 0
        if chars is None or tokens is None:
            self._build()
        else:
            self.chars, self.tokens, self.width = np.array(chars), np.array(tokens), len(chars) // 2

    def _build(self) -> None:
        self._fill(self._counted(segments(self.text)))

    def _fill(self, leaves: np.ndarray) -> None:
        """Makes the tree from the characters and tokens of its leaves."""
        self.width = 1 << max(0, leaves.shape[1] - 1).bit_length()
        self.chars, self.tokens = np.zeros((2, 2 * self.width), np.int64)
        for sums, values in zip((self.chars, self.tokens), leaves, strict=True):
            sums[self.width : self.width + len(values)] = values
        for i in range(self.width - 1, 0, -1):
            self._sum(i)

    def _counted(self, found: list[str]) -> np.ndarray:
        """Characters and tokens of segments, which are encoded for that."""
        self.encoded += sum(map(len, found))
        tokens = [count_tokens(segment, self.vocabulary) if segment else 0 for segment in found]
        return np.array([[len(segment) for segment in found], tokens], np.int64).reshape(2, -1)

    def _sum(self, node: int) -> None:
        for sums in (self.chars, self.tokens):
            sums[node] = sums[2 * node] + sums[2 * node + 1]

    def total(self) -> int:
        """Tokens of the whole text."""
        return int(self.tokens[1])

    def _leaf(self, at: int) -> tuple[int, int]:
        """The leaf that holds a character, and where the leaf begins."""
        node, begin = 1, 0
        while node < self.width:
            node *= 2
            if at - begin >= self.chars[node]:
                begin += int(self.chars[node])
                node += 1
        return node - self.width, begin

    def edit(self, start: int, length: int, text: str) -> None:
        """Replaces ``length`` characters from ``start`` by ``text``; both are cut to what exists."""
        start = min(max(0, start), len(self.text))
        end = min(start + max(0, length), len(self.text))
        if not self.text:
            self.text = text
            return self._build()
        first, begin = self._leaf(min(start, len(self.text) - 1))
        last, last_begin = self._leaf(max(start, end - 1) if start < len(self.text) else len(self.text) - 1)
        stop = last_begin + int(self.chars[self.width + last])
        changed = self.text[:start] + text + self.text[end:]
        grown = len(changed) - len(self.text)
        while begin > 0 and not _holds(changed, begin):
            first, begin = self._leaf(begin - 1)
        while stop < len(self.text) and not _holds(changed, stop + grown):
            last, last_begin = self._leaf(stop)
            stop = last_begin + int(self.chars[self.width + last])
        self.text = changed
        pieces, places = segments(changed[begin : stop + grown]), last - first + 1
        if len(pieces) > 8 * places:
            # Too many for their places: the tree grows, and all other leaves keep their counts.
            leaves = np.stack([self.chars, self.tokens])[:, self.width :]
            before, after = leaves[:, :first], leaves[:, last + 1 :]
            leaves = np.concatenate([before, self._counted(pieces), after], axis=1)
            return self._fill(leaves[:, leaves[0] > 0])
        share = -(-len(pieces) // places)
        counted = self._counted(["".join(pieces[i * share : (i + 1) * share]) for i in range(places)])
        self.chars[self.width + first : self.width + last + 1] = counted[0]
        self.tokens[self.width + first : self.width + last + 1] = counted[1]
        low, high = self.width + first, self.width + last
        while low > 1:
            low, high = low // 2, high // 2
            for node in range(low, high + 1):
                self._sum(node)
        return None


def token_trees(documents: DataFrame, vocabulary: str) -> DataFrame:
    """``documents`` with the trees of their texts, as ``_chars`` and ``_tokens``; a null text counts as empty."""
    return _with_trees(documents, vocabulary, None)


def edited(trees: DataFrame, vocabulary: str, edits: str = "edits") -> DataFrame:
    """Rows of :func:`token_trees` after the edits in a column of type ``EDITS_TYPE``.

    Edits apply in their order, each to the text that the one before it left;
    null edits and fields change nothing.  ``n_tokens_before``, ``n_tokens``
    and ``n_encoded`` (characters that had to be encoded again) are added, in
    place of columns of these names, and text and trees are those after the
    edits.
    """
    return _with_trees(trees, vocabulary, edits)


def _with_trees(rows: DataFrame, vocabulary: str, edits: str | None) -> DataFrame:
    counts = ["n_tokens_before", "n_tokens", "n_encoded"] if edits else []
    no_trees = {c: F.lit(None).cast("array<long>") for c in ("_chars", "_tokens")}
    before = rows.drop(*counts) if edits else rows.withColumns(no_trees)

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            new = {c: [] for c in ["text", "_chars", "_tokens", *counts]}
            for i, text in enumerate(batch["text"]):
                chars, tokens = batch["_chars"][i].values, batch["_tokens"][i].values
                old = (None, None) if chars is None else (chars.to_numpy(), tokens.to_numpy())
                tree = TokenTree(text.as_py() or "", vocabulary, *old)
                if edits:
                    total, tree.encoded = tree.total(), 0
                    for change in batch[edits][i].as_py() or ():
                        if change:
                            tree.edit(change["start"] or 0, change["length"] or 0, change["text"] or "")
                    for name, value in zip(counts, (total, tree.total(), tree.encoded), strict=True):
                        new[name].append(value)
                new["text"].append(tree.text if text.as_py() is not None or tree.text else None)
                new["_chars"].append(tree.chars)
                new["_tokens"].append(tree.tokens)
            kinds = {"text": pa.string(), "_chars": pa.list_(pa.int64()), "_tokens": pa.list_(pa.int64())}
            columns = {c: batch[c] for c in batch.schema.names}
            columns |= {c: pa.array(values, kinds.get(c, pa.int64())) for c, values in new.items()}
            yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    schema = StructType([*before.schema.fields, *(StructField(name, LongType()) for name in counts)])
    return map_batches(before, step, schema)


def join_edits(trees: DataFrame, edits: DataFrame) -> DataFrame:
    """``trees`` with the column ``edits`` from a table ``(doc_id, number, start, length, text)``."""
    one = F.struct("number", "start", "length", "text")
    listed = edits.groupBy(F.col("doc_id").alias("_edited_id")).agg(F.array_sort(F.collect_list(one)).alias("edits"))
    listed = listed.withColumn("edits", F.transform("edits", lambda x: F.struct(x["start"], x["length"], x["text"])))
    return trees.join(listed, trees["doc_id"] == listed["_edited_id"], "left").drop("_edited_id")
