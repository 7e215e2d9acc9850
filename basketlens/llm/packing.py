"""Packing token sequences harmonically.

A sequence of ``capacity`` tokens has room for ``k`` pieces of up to
``capacity / k`` tokens.  Pieces fall into classes by that ``k``, and a
sequence of class ``k`` is full once it holds ``k`` pieces, so every task
fills its own sequences without knowing what others hold.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.llm.rows import batches_of
from basketlens.llm.tokens import encoder, share_tokenizer

PIECE_SCHEMA = (
    "doc_id long, start long, length long, ids binary, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
)
# Sequences per task that its numbers leave room for.
TASK_SEQUENCES = 1 << 36


class Piece(NamedTuple):
    """Consecutive tokens of a document; ``ids`` are little-endian unsigned 32-bit."""

    doc_id: int | None
    start: int
    ids: bytes
    doc_tokens: int

    @property
    def length(self) -> int:
        return len(self.ids) // 4

    def split(self, at: int) -> tuple[Piece, Piece]:
        return self._replace(ids=self.ids[: 4 * at]), self._replace(start=self.start + at, ids=self.ids[4 * at :])


def cut_lengths(tokens: int, capacity: int, slack: int = 8, least: int = 64) -> Iterator[int]:
    """Lengths to cut a document into so that each nearly fills a place of its class.

    A rest that wastes at most ``slack`` tokens of its place stays whole, and
    so does one shorter than ``least``; else the largest full place is cut off.
    """
    while tokens:
        room = capacity // max(1, capacity // tokens)
        if tokens >= capacity:
            piece = capacity
        elif tokens < least or room - tokens <= slack:
            piece = tokens
        else:
            piece = capacity // -(-capacity // tokens)
        yield piece
        tokens -= piece


def fill_sequences(pieces: Iterator[Piece], capacity: int) -> Iterator[list[Piece]]:
    """Group pieces into sequences, class by class.

    Sequences still open at the end are taken apart, and their pieces, cut
    where a sequence is full, fill the last ones without gaps.
    """
    open_bins: dict[int, list[Piece]] = {}
    for piece in pieces:
        places = capacity // piece.length
        held = open_bins.setdefault(places, [])
        held.append(piece)
        if len(held) == places:
            yield open_bins.pop(places)
    last: list[Piece] = []
    room = capacity
    for places in sorted(open_bins):
        for piece in open_bins[places]:
            if piece.length >= room:
                part, rest = piece.split(room)
                yield [*last, part]
                last, room, piece = [], capacity, rest
            if piece.length:
                last.append(piece)
                room -= piece.length
    if last:
        yield last


def pack_documents(
    docs: DataFrame, tokenizer: str | None = None, capacity: int = 1024, end_id: int = 0, ids: bool = True
) -> DataFrame:
    """Tokenise ``docs`` (``doc_id``, ``text``) and pack them into sequences.

    Each document's ids, followed by ``end_id``, are cut into pieces; every
    id lies in exactly one.  One row per piece: its place in the document
    (``start``), its ``ids`` with their CRC-32, and its ``sequence_id`` and
    ``offset``.  Sequences have at most ``capacity`` tokens, without gaps
    between pieces.  A NULL or empty text is just the end id; repeated
    documents are packed again.  Without ``ids`` that column is NULL.

    Each task packs its own documents and holds no more than one open
    sequence per class, so nothing is shuffled.
    """
    shared = share_tokenizer(docs.sparkSession, tokenizer)
    schema = pa.schema(
        [("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()), ("ids_crc32", pa.int64()),
         ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())]
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        encode, end = encoder(shared).encode, end_id.to_bytes(4, "little")
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                tokens = encode(text.as_py() or "") + end
                n, at = len(tokens) // 4, 0
                for length in cut_lengths(n, capacity):
                    yield Piece(doc_id, at, tokens[4 * at : 4 * (at + length)], n)
                    at += length

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            number = TaskContext.get().partitionId() * TASK_SEQUENCES
            for sequence in fill_sequences(cut(batches), capacity):
                offset = 0
                for p in sequence:
                    yield (p.doc_id, p.start, p.length, p.ids if ids else None, zlib.crc32(p.ids), p.doc_tokens, number, offset)
                    offset += p.length
                number += 1

        yield from batches_of(rows(), schema)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, PIECE_SCHEMA)
