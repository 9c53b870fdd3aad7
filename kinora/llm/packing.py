"""Packs tokenised examples into training sequences by vector bin packing.

A sequence is a bin with three limits: tokens, segments (pieces of examples)
and loss-bearing tokens.  The next piece is the one whose demands have the
largest dot product with what the sequence has left (Panigrahy et al.,
"Heuristics for Vector Bin Packing"), among a bounded pool of waiting
examples.  If no piece fits whole, one is cut to fill the sequence.  Each task
packs the rows it reads, so nothing is shuffled; its last pieces go to
sequences whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kinora.llm.rows import map_batches, read_table, utf8
from kinora.llm.word_tokens import WORD_VOCABULARY, tokenizer_path, word_tokens

END_ID = 1


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold."""

    tokens: int = 2048
    segments: int = 256
    loss_tokens: int = 2048


@dataclass
class Piece:
    """Tokens ``start`` to ``end`` of a waiting example; those before ``prompt`` bear no loss."""

    example: int
    start: int
    end: int
    prompt: int

    def loss(self) -> int:
        return max(0, self.end - max(self.start, self.prompt))

    def fitting(self, tokens: int, loss: int) -> int:
        """How many of its first tokens fit into this many tokens and loss-bearing tokens."""
        return min(self.end - self.start, tokens, max(0, self.prompt - self.start) + loss)


class Packer:
    """Fills one sequence after the other from a bounded pool of pieces."""

    POOL = 512

    def __init__(self, limits: Limits):
        self.limits = limits
        self.pool: list[Piece | None] = []
        self.needs = np.zeros((0, 3))
        self.waiting = 0
        self.scale = np.array([limits.tokens, 1.0 * limits.segments, max(1, limits.loss_tokens)])

    def add(self, pieces: list[Piece]) -> None:
        """Lets pieces wait."""
        self.pool = [p for p in self.pool if p] + pieces
        needs = [(p.end - p.start, 1, p.loss()) for p in self.pool]
        self.needs = np.array(needs, float).reshape(-1, 3) / self.scale
        self.waiting = len(self.pool)

    def _replace(self, at: int, piece: Piece | None) -> None:
        self.pool[at] = piece
        if piece is None:
            self.needs[at] = np.inf
            self.waiting -= 1
        else:
            self.needs[at] = np.array([piece.end - piece.start, 1, piece.loss()]) / self.scale

    def sequence(self, tokens: int) -> list[Piece]:
        """The pieces of the next sequence of at most ``tokens`` tokens."""
        placed: list[Piece] = []
        left = np.array([tokens, self.limits.segments, self.limits.loss_tokens])
        while self.waiting and left[0] and left[1]:
            room = left / self.scale
            whole = np.flatnonzero((self.needs <= room + 1e-12).all(axis=1))
            if len(whole):
                at = int(whole[np.argmax(self.needs[whole] @ room)])
                piece, rest = self.pool[at], None
            else:
                at = next(i for i, p in enumerate(self.pool) if p)
                best = self.pool[at]
                n = best.fitting(int(left[0]), int(left[2]))
                if not n:
                    break
                piece = Piece(best.example, best.start, best.start + n, best.prompt)
                rest = Piece(best.example, best.start + n, best.end, best.prompt) if best.start + n < best.end else None
            self._replace(at, rest)
            placed.append(piece)
            left = left - [piece.end - piece.start, 1, piece.loss()]
        return placed

    def tokens_waiting(self) -> int:
        return sum(p.end - p.start for p in self.pool if p)


def pack(
    documents: DataFrame, vocabulary: str, limits: Limits = Limits(), prompt: Column | None = None, with_ids: bool = True
) -> DataFrame:
    """One row per piece of each document: where it lies in which sequence, and its tokens' checksum.

    Columns: ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id,
    offset, n_loss`` and, unless ``with_ids`` is off, ``ids`` (the token ids).  Every document ends with the id 1;
    null and empty texts consist of it alone.  ``prompt`` is the text, if any,
    that comes before each document's and bears no loss.  Rows that repeat an
    id are packed as documents of their own; other columns don't matter.
    A sequence id holds the task's number in its upper bits, so ids have gaps.
    """

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = word_tokens(vocabulary), Packer(limits)
        examples: dict[int, tuple[int, bytes, int]] = {}
        ids_of, pieces, size, number, task = {}, [], 0, 0, TaskContext.get().partitionId() << 40
        out: list[tuple] = []

        def place(tokens: int) -> None:
            nonlocal number
            offset, sequence = 0, packer.sequence(tokens)
            for p in sequence:
                _, ids, total = examples[p.example]
                part = ids[4 * p.start : 4 * p.end]
                n = p.end - p.start
                out.append((ids_of[p.example], p.start, n, zlib.crc32(part), total, task + number, offset, p.loss(), *[part][:with_ids]))
                offset += n
                if p.end == total:
                    del examples[p.example], ids_of[p.example]
            number += 1

        def rows() -> pa.RecordBatch:
            columns = [pa.array(c, kind) for c, kind in zip(zip(*out, strict=True), kinds, strict=True)]
            out.clear()
            return pa.RecordBatch.from_arrays(columns, names=names)

        key = 0
        for batch in batches:
            for doc_id, text, before in zip(batch["doc_id"], batch["text"], batch["prompt"], strict=True):
                first = encoder.encode(before.as_py() or b"")
                ids = first + encoder.encode(text.as_py() or b"") + _END
                examples[key], ids_of[key] = (key, ids, len(ids) // 4), doc_id.as_py()
                pieces.append(Piece(key, 0, len(ids) // 4, len(first) // 4))
                size += len(ids) // 4
                key += 1
                if len(pieces) >= Packer.POOL or size >= Packer.POOL * limits.tokens:
                    packer.add(pieces)
                    pieces, size = [], 0
                    while packer.waiting > Packer.POOL // 4 or packer.tokens_waiting() > Packer.POOL * limits.tokens:
                        place(limits.tokens)
                        if len(out) >= 2000:
                            yield rows()
        packer.add(pieces)
        while left := packer.tokens_waiting():
            place(min(limits.tokens, 1 << left.bit_length() - 1))
            if len(out) >= 2000:
                yield rows()
        if out:
            yield rows()

    id_type = documents.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "n_loss", *["ids"][:with_ids]]
    kinds = [None, *[pa.int64()] * 7, *[pa.binary()][:with_ids]]
    before = F.lit(None).cast("binary") if prompt is None else utf8(prompt)
    rows = documents.select("doc_id", utf8("text").alias("text"), before.alias("prompt"))
    schema = f"doc_id {id_type}, " + ", ".join(f"{c} {'binary' if c == 'ids' else 'long'}" for c in names[1:])
    return map_batches(rows, step, schema)


_END = np.array([END_ID], "<u4").tobytes()


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents of the corpus, packed into sequences of at most 2048 tokens: one row per piece."""
    packed = pack(read_table(spark, tables, "documents"), tokenizer_path(WORD_VOCABULARY), with_ids=False)
    return packed.drop("n_loss")
