"""A compact file format for token ids: static range asymmetric numeral systems.

A segment holds the ids of consecutive documents.  Its ids share one table
of frequencies and are coded in independent blocks.  In a block,
``WAYS`` coders take turns, one id each, and write to one stream of 32-bit
words, so all coders of all blocks advance together as arrays.  The final
states and word counts of the blocks are checkpoints from which any run of
blocks can be decoded alone, and each block has a checksum.

Layout: ``MAGIC``, the length of a JSON header as four bytes, the header,
then the tables it lists (compressed) and the coded words, all little-endian.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Sequence

import numpy as np

MAGIC = b"TOKSEG1\n"
WAYS = 32
BLOCK = 16_384
LOW = np.uint64(1 << 31)
WORD = np.uint64(32)


def scaled_frequencies(counts: np.ndarray, bits: int) -> np.ndarray:
    """``counts`` (all positive) scaled to sum to ``2**bits``, each at least 1."""
    scaled = np.maximum(1, counts * float(1 << bits) / counts.sum()).astype(np.int64)
    excess = int(scaled.sum()) - (1 << bits)
    order = np.argsort(-scaled, kind="stable")
    if excess < 0:
        scaled[order[0]] -= excess
    for i in order if excess > 0 else ():
        cut = min(excess, int(scaled[i]) - 1, max(1, int(scaled[i]) // 2))
        scaled[i] -= cut
        excess -= cut
        if not excess:
            break
    return scaled


def encode_segment(doc_ids: Sequence[int | None], lengths: Sequence[int], ids: np.ndarray) -> bytes:
    """A segment of documents with ``lengths`` tokens each, at least one in all."""
    n = len(ids)
    counts = np.bincount(ids)
    symbols = np.flatnonzero(counts)
    bits = max(12, int(len(symbols)).bit_length() + 3)
    frequencies = scaled_frequencies(counts[symbols], bits)
    starts = np.cumsum(frequencies) - frequencies
    places = np.zeros(len(counts), np.int64)
    places[symbols] = np.arange(len(symbols))

    blocks = -(-n // BLOCK)
    steps = BLOCK // WAYS
    padded = np.full(blocks * BLOCK, symbols[np.argmax(frequencies)], np.uint32)
    padded[:n] = ids
    # One row per step, one column per coder.
    coded = places[padded].reshape(blocks, steps, WAYS).transpose(1, 0, 2).reshape(steps, -1)
    states = np.full(blocks * WAYS, LOW, np.uint64)
    words = np.empty(coded.shape, np.uint32)
    written = np.empty(coded.shape, bool)
    f, c = frequencies.astype(np.uint64), starts.astype(np.uint64)
    limit, shift = np.uint64(63 - bits), np.uint64(bits)
    for step in range(steps - 1, -1, -1):  # the decoder runs the other way
        width, start = f[coded[step]], c[coded[step]]
        full = states >= width << limit
        words[step], written[step] = states.astype(np.uint32), full
        states = np.where(full, states >> WORD, states)
        whole = states // width
        states = (whole << shift) + (states - whole * width) + start

    by_block = (steps, blocks, WAYS)
    words, written = (x.reshape(by_block).transpose(1, 0, 2) for x in (words, written))
    arrays = {
        "doc_ids": np.array([x or 0 for x in doc_ids], "<i8"),
        "without_id": np.array([x is None for x in doc_ids], "u1"),
        "lengths": np.array(lengths, "<i8"),
        "symbols": symbols.astype("<u4"),
        "frequencies": frequencies.astype("<u4"),
        "states": states.astype("<u8"),
        "word_counts": written.sum(axis=(1, 2)).astype("<u4"),
        "checksums": np.array([zlib.crc32(ids[i : i + BLOCK].astype("<u4").tobytes()) for i in range(0, n, BLOCK)], "<u4"),
    }
    stream = words[written].astype("<u4").tobytes()
    tables = zlib.compress(b"".join(v.tobytes() for v in arrays.values()), 1)
    listed = [[k, v.dtype.str, len(v)] for k, v in arrays.items()]
    head = json.dumps({"tokens": n, "bits": bits, "tables": len(tables), "words": len(stream) // 4, "arrays": listed}).encode()
    return b"".join([MAGIC, len(head).to_bytes(4, "little"), head, tables, stream])


class Segment:
    """A segment opened for reading."""

    def __init__(self, data: bytes) -> None:
        if data[: len(MAGIC)] != MAGIC:
            raise ValueError("not a token segment")
        at = len(MAGIC) + 4
        end = at + int.from_bytes(data[at - 4 : at], "little")
        head = json.loads(data[at:end])
        self.tokens, self.bits, self.arrays = head["tokens"], head["bits"], {}
        tables, at = zlib.decompress(data[end : end + head["tables"]]), 0
        for name, kind, size in head["arrays"]:
            self.arrays[name] = np.frombuffer(tables, kind, size, at)
            at += self.arrays[name].nbytes
        self.stream = np.frombuffer(data, "<u4", head["words"], end + head["tables"])

    @property
    def blocks(self) -> int:
        return len(self.arrays["checksums"])

    def documents(self) -> list[tuple[int | None, int]]:
        """(doc_id, tokens) in order."""
        ids, without, lengths = (self.arrays[k].tolist() for k in ("doc_ids", "without_id", "lengths"))
        return [(None if w else i, n) for i, w, n in zip(ids, without, lengths)]

    def decode(self, first: int = 0, end: int | None = None) -> np.ndarray:
        """The ids of blocks ``first`` to ``end`` (exclusive), checked against their checksums."""
        end = self.blocks if end is None else end
        blocks, steps = end - first, BLOCK // WAYS
        symbols, frequencies = self.arrays["symbols"], self.arrays["frequencies"].astype(np.uint64)
        starts = np.cumsum(frequencies) - frequencies
        by_slot = np.repeat(np.arange(len(symbols)), frequencies.astype(np.int64))
        edges = np.concatenate([[0], np.cumsum(self.arrays["word_counts"], dtype=np.int64)])
        at = edges[first:end].copy()
        states = self.arrays["states"].reshape(-1, WAYS)[first:end].copy()
        out = np.empty((steps, blocks, WAYS), np.uint32)
        mask, shift = np.uint64((1 << self.bits) - 1), np.uint64(self.bits)
        for step in range(steps):
            slot = states & mask
            symbol = by_slot[slot.astype(np.int64)]
            out[step] = symbols[symbol]
            states = frequencies[symbol] * (states >> shift) + slot - starts[symbol]
            low = states < LOW
            taken = np.cumsum(low, axis=1)
            source = (at[:, None] + taken - 1)[low]
            states[low] = (states[low] << WORD) | self.stream.take(source, mode="clip")
            at += taken[:, -1]
        ids = out.transpose(1, 0, 2).reshape(-1)[: self.tokens - first * BLOCK]
        for i, checksum in enumerate(self.arrays["checksums"][first:end].tolist()):
            if zlib.crc32(ids[i * BLOCK : (i + 1) * BLOCK].astype("<u4").tobytes()) != checksum:
                raise ValueError(f"block {first + i} has a wrong checksum")
        return ids
