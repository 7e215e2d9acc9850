"""Removing byte strings that occur more than once in a corpus.

Every position of every text starts a suffix, and two suffixes with the same
first ``length`` bytes make a repeat.  The suffixes are ordered only that
deep, in most-significant-digit passes that drop whatever is alone in its
group, so the groups left at the end are exactly the repeated windows:

1. The first digit of a window is its *core*: the 32 bytes in it at the
   position that hashes lowest.  Equal windows have equal cores, and
   neighbouring windows mostly share one, so a run of windows is a single row.
2. The next digit is the whole *span* of such a run.  Equal spans repeat all
   their windows.
3. Of spans that share a core but differ, the suffixes are ordered by digits
   of eight bytes within a task.  Very large groups are instead counted window
   by window through another shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketlens.llm.rows import batches_of, packed_texts
from basketlens.operators.ordering import checkpointed

CORE = 32
# Bytes of spans whose suffixes are ordered together, if a group ends there.
SORTED_BYTES = 2_000_000
# Larger groups of differing spans are compared through a shuffle.
GROUP_SPANS = 50_000
RUN = "struct<first:long,end:long>"
_POSITION = np.uint64(0xFFFFFFFF)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    done = 1
    while 2 * done <= width:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    rest = width - done
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def window_runs(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring windows with one core: the core's position, first and last window.

    The core depends on nothing but the window's own bytes: it begins at the
    leftmost of the positions whose next eight bytes hash lowest.
    """
    if len(text) < length:
        none = np.empty(0, np.int64)
        return none, none, none
    data = np.frombuffer(text, np.uint8)
    grams = np.lib.stride_tricks.as_strided(data, (len(data) - CORE + 1, 8), (1, 1)).copy().view(np.uint64).ravel()
    grams *= np.uint64(0x9E3779B97F4A7C15)
    grams ^= grams >> np.uint64(31)
    grams *= np.uint64(0xBF58476D1CE4E5B9)
    # The position in the low half breaks ties and survives the minimum.
    grams &= ~_POSITION
    grams |= np.arange(len(grams), dtype=np.uint64)
    core = (_sliding_minimum(grams, length - CORE + 1) & _POSITION).astype(np.int64)
    ends = np.flatnonzero(core[1:] != core[:-1])
    first = np.concatenate([[0], ends + 1])
    return core[first], first, np.concatenate([ends, [len(core) - 1]])


def _digest(data: bytes) -> int:
    return xxhash.xxh3_64_intdigest(data) - 2**63


def _runs(docs: DataFrame, length: int) -> DataFrame:
    """One row per document and span of a run of windows, with the digests of core and span.

    ``firsts`` are the positions where the span begins; ``first`` and ``last``
    are the first and last window of the earliest one.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, text in enumerate(batch.column(2)):
                text = text.as_py() or b""
                at, first, last = window_runs(text, length)
                if len(at):
                    cores = np.array([_digest(text[a : a + CORE]) for a in at.tolist()])
                    spans = np.array([_digest(text[a : b + length]) for a, b in zip(first.tolist(), last.tolist())])
                    # A text that repeats itself has many runs with one span.
                    order = np.argsort(spans, kind="stable")
                    starts = np.flatnonzero(np.diff(spans[order], prepend=~spans[order[0]]))
                    firsts = pa.ListArray.from_arrays(pa.array([*starts, len(order)], pa.int32()), pa.array(first[order].astype(np.int32)))
                    own = order[starts]
                    same = pa.array(np.zeros(len(own), np.int32))
                    yield pa.RecordBatch.from_arrays(
                        [*(batch.column(c).slice(i, 1).take(same) for c in (0, 1)),
                         pa.array(cores[own], pa.int64()), pa.array(spans[own], pa.int64()),
                         pa.array(first[own].astype(np.int32)), pa.array(last[own].astype(np.int32)), firsts],
                        names=["doc_id", "text_hash", "core", "span", "first", "last", "firsts"],
                    )

    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.col("text").cast("binary"))
    return rows.mapInArrow(find, "doc_id long, text_hash long, core long, span long, first int, last int, firsts array<int>")


def _span_texts(docs: DataFrame, spans: DataFrame, length: int) -> DataFrame:
    """``spans`` (``core``, ``span``, ``n`` and one place each) with their bytes."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        schema = pa.schema([("core", pa.int64()), ("span", pa.int64()), ("n", pa.int64()), ("bytes", pa.binary())])

        def rows() -> Iterator[tuple]:
            for batch in batches:
                for packed, places in zip(batch.column(0), batch.column(1)):
                    text = unpack(packed.as_py())
                    for p in places.as_py():
                        yield p["core"], p["span"], p["n"], text[p["first"] : p["last"] + length]

        yield from batches_of(rows(), schema)

    places = spans.groupBy("doc_id", "text_hash").agg(F.collect_list(F.struct("core", "span", "n", "first", "last")).alias("places"))
    packed = packed_texts(docs.select("doc_id", "text"))
    same = packed["doc_id"].eqNullSafe(places["doc_id"]) & (packed["text_hash"] == places["text_hash"])
    return packed.join(places, same).select("packed", "places").mapInArrow(cut, "core long, span long, n long, bytes binary")


def _joined_runs(at: list[int]) -> list[dict[str, int]]:
    """Ascending window numbers as runs with exclusive ends."""
    out: list[dict[str, int]] = []
    for i in at:
        if out and out[-1]["end"] == i:
            out[-1]["end"] = i + 1
        else:
            out.append({"first": i, "end": i + 1})
    return out


def repeated_suffixes(data: bytes, at: np.ndarray, group: np.ndarray, length: int) -> np.ndarray:
    """Which suffixes share their first ``length`` bytes with another one of their group.

    The suffixes of ``data`` that begin at ``at`` are ordered by digits of
    eight bytes, most significant first, and no deeper than ``length``.  After
    each pass those alone with their digits are set aside; who is left at the
    end is repeated.
    """
    digits = np.lib.stride_tricks.as_strided(np.frombuffer(data, np.uint8), (len(data) - 7, 8), (1, 1)).copy().view(np.uint64).ravel()
    left = np.arange(len(at))
    for depth in [*range(0, length - 8, 8), length - 8]:
        digit = digits[at[left] + depth]
        order = np.lexsort((digit, group))
        left, digit, group = left[order], digit[order], group[order]
        first = np.ones(len(left) + 1, bool)
        first[1:-1] = (digit[1:] != digit[:-1]) | (group[1:] != group[:-1])
        together = ~(first[:-1] & first[1:])
        left, group = left[together], np.cumsum(first[:-1])[together]
    repeated = np.zeros(len(at), bool)
    repeated[left] = True
    return repeated


def _repeats_in_small_groups(spans: DataFrame, length: int) -> DataFrame:
    """Which windows of each span occur in another span of its core, many groups at a time."""
    schema = pa.schema([("core", pa.int64()), ("span", pa.int64()), ("runs", pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())])))])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(held: list[tuple[int, int, bytes]]) -> Iterator[tuple]:
            sizes = np.array([len(text) for _, _, text in held])
            windows = sizes - length + 1
            ends = np.cumsum(windows)
            at = np.arange(ends[-1]) + np.repeat(np.cumsum(sizes) - sizes - ends + windows, windows)
            group = np.repeat(np.array([core for core, _, _ in held]), windows)
            repeated = repeated_suffixes(b"".join(text for _, _, text in held), at, group, length)
            for (core, span, _), own in zip(held, np.split(repeated, ends[:-1])):
                if own.any():
                    yield core, span, _joined_runs(np.flatnonzero(own).tolist())

        def rows() -> Iterator[tuple]:
            held: list[tuple[int, int, bytes]] = []
            size = 0
            for batch in batches:
                for row in zip(*(c.to_pylist() for c in batch.columns)):
                    if held and row[:2] == held[-1][:2]:  # a repeated document brings its spans again
                        continue
                    if size >= SORTED_BYTES and row[0] != held[-1][0]:
                        yield from found(held)
                        held, size = [], 0
                    held.append(row)
                    size += len(row[2])
            yield from found(held) if held else ()

        yield from batches_of(rows(), schema)

    grouped = spans.select("core", "span", "bytes").repartition("core").sortWithinPartitions("core", "span")
    return grouped.mapInArrow(compare, f"core long, span long, runs array<{RUN}>")


def _repeats_in_large_groups(spans: DataFrame, length: int) -> DataFrame:
    """The same for groups too large for one task: equal windows are counted through a shuffle."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("core", pa.int64()), ("span", pa.int64()), ("at", pa.int64()), ("window", pa.binary())])
        rows = (
            (core, span, i, xxhash.xxh3_128_digest(text[i : i + length]))
            for batch in batches
            for core, span, text in zip(*(c.to_pylist() for c in batch.columns))
            for i in range(len(text) - length + 1)
        )
        yield from batches_of(rows, schema)

    once = spans.dropDuplicates(["core", "span"]).select("core", "span", "bytes")
    windows = once.mapInArrow(cut, "core long, span long, at long, window binary")
    repeated = checkpointed(windows.groupBy("window").count().where("count > 1").select("window"))
    run = F.struct(F.col("at").alias("first"), (F.col("at") + 1).alias("end"))
    return windows.join(repeated, "window").groupBy("core", "span").agg(F.collect_list(run).alias("runs"))


def find_repeats(docs: DataFrame, length: int = 200, group_spans: int = GROUP_SPANS) -> DataFrame:
    """The repeated windows of each document that has any.

    Returns ``doc_id``, ``text_hash`` (which together name a row of ``docs``)
    and ``repeats``: for each distinct run of windows the positions where it
    begins and the repeated windows in it, relative to these.  Groups of more than
    ``group_spans`` differing spans are compared through a shuffle; the result
    is the same.
    """
    runs = _runs(docs, length)
    cores = checkpointed(runs.groupBy("core").agg(F.sum(F.size("firsts")).alias("n")).where("n > 1").select("core"))
    left = checkpointed(runs.join(cores, "core"))
    place = F.min(F.struct("doc_id", "text_hash", "first", "last")).alias("place")
    spans = checkpointed(left.groupBy("core", "span").agg(F.sum(F.size("firsts")).alias("copies"), place).select("core", "span", "copies", "place.*"))
    mixed = spans.groupBy("core").agg(F.count(F.lit(1)).alias("n"), F.min("copies").alias("least")).where("n > 1 and least = 1")
    texts = checkpointed(_span_texts(docs, spans.join(checkpointed(mixed.select("core", "n")), "core"), length))

    whole = F.array(F.struct(F.lit(0).cast("long").alias("first"), (F.col("last") - F.col("first") + 1).cast("long").alias("end")))
    covers = (
        spans.where("copies > 1").select("core", "span", whole.alias("runs"))
        .unionByName(_repeats_in_small_groups(texts.where(F.col("n") <= group_spans), length))
        .unionByName(_repeats_in_large_groups(texts.where(F.col("n") > group_spans), length))
    )
    found = left.join(checkpointed(covers), ["core", "span"])
    return found.groupBy("doc_id", "text_hash").agg(F.collect_list(F.struct("firsts", "runs")).alias("repeats"))


def remove_repeats(docs: DataFrame, length: int = 200, as_text: bool = False) -> DataFrame:
    """Cut out every byte that a repeated string of ``length`` bytes covers.

    Texts (``text``, NULL as empty) count as UTF-8 bytes, and a string that
    starts at two places, in one document or two, is repeated; all its
    occurrences go.  Returns the other columns of ``docs`` with ``n_bytes``,
    the ``removed`` spans (merged, end exclusive) and the bytes ``kept``; with
    ``as_text`` these are a string, without characters that a cut has split.
    Repeated rows repeat all their text.  ``docs`` needs a ``doc_id``, which may be NULL or repeated.
    """
    docs = docs.drop("n_bytes", "removed", "kept", "repeats").withColumn("doc_id", F.col("doc_id").cast("long"))
    found = find_repeats(docs, length).withColumnsRenamed({"doc_id": "of_id", "text_hash": "of_hash"})
    packed = packed_texts(docs)
    same = packed["doc_id"].eqNullSafe(found["of_id"]) & (packed["text_hash"] == found["of_hash"])
    rows = packed.join(found, same, "left").drop("of_id", "of_hash", "text_hash")
    others = [f for f in rows.schema.fields if f.name not in ("packed", "repeats")]
    rows = rows.select(*[f"`{f.name}`" for f in others], "packed", "repeats")
    span = pa.struct([("first", pa.int64()), ("end", pa.int64())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            sizes, removed, kept = [], [], []
            for packed_text, repeats in zip(*(batch.column(i) for i in (len(others), len(others) + 1))):
                text, spans, parts, at = unpack(packed_text.as_py()), [], [], 0
                windows = sorted((at + w["first"], at + w["end"]) for r in repeats.as_py() or () for at in r["firsts"] for w in r["runs"])
                for first, end in windows:
                    end += length - 1
                    if spans and first <= spans[-1]["end"]:
                        spans[-1]["end"] = max(end, spans[-1]["end"])
                    else:
                        spans.append({"first": first, "end": end})
                for s in spans:
                    parts.append(text[at : s["first"]])
                    at = s["end"]
                sizes.append(len(text))
                removed.append(spans)
                rest = b"".join([*parts, text[at:]])
                kept.append(rest.decode(errors="ignore") if as_text else rest)
            new = [pa.array(sizes, pa.int64()), pa.array(removed, pa.list_(span)), pa.array(kept, pa.string() if as_text else pa.binary())]
            names = [*(f.name for f in others), "n_bytes", "removed", "kept"]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(others)], *new], names=names)

    made = T.StructType.fromDDL(f"n_bytes long, removed array<{RUN}>, kept {'string' if as_text else 'binary'}")
    return rows.mapInArrow(cut, T.StructType([*others, *made.fields]))
