"""Finding benchmark passages in documents by Wu-Manber search over words.

All test strings of one length are searched at once.  A shift table maps
every block of words that occurs in a test string to how far the search may
move on; any other block rules out all positions it could belong to, so most
words of a clean document are never looked at.  Where the shift is zero, the
bucket of that suffix block holds the few test strings to compare directly.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketlens.llm.rows import as_bytes, with_computed
from basketlens.operators.ordering import checkpointed

# Words are runs of digits, letters and non-ASCII characters; every other
# ASCII character separates them.  In UTF-8 all bytes from 0x80 are part of
# non-ASCII characters, so one table over bytes lower-cases and separates.
_FOLD = bytes(
    b if b >= 0x80 or 48 <= b <= 57 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256)
)

SPAN = T.StructType([T.StructField("first", T.LongType()), T.StructField("end", T.LongType())])
HIT_FIELDS = [
    ("n_words", T.LongType()),
    ("hits", T.ArrayType(SPAN)),
    ("items", T.ArrayType(T.StringType())),
]


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_FOLD).split()


class WindowSearch:
    """Wu-Manber tables for the word windows of some benchmark items."""

    def __init__(self, items: list[tuple[str | None, bytes]], window: int, block: int = 3) -> None:
        by_length: dict[int, dict[tuple[bytes, ...], set[str | None]]] = {}
        for item_id, text in items:
            words = words_of(text)
            size = min(window, len(words))
            for i in range(len(words) - size + 1 if size else 0):
                by_length.setdefault(size, {}).setdefault(tuple(words[i : i + size]), set()).add(item_id)
        self.tables = []
        for size, windows in by_length.items():
            width = min(block, size)
            shifts: dict[tuple[bytes, ...], int] = {}
            buckets: dict[tuple[bytes, ...], dict[tuple[bytes, ...], set[str | None]]] = {}
            for words, ids in windows.items():
                for end in range(width, size + 1):
                    part = words[end - width : end]
                    shifts[part] = min(shifts.get(part, size), size - end)
                buckets.setdefault(words[-width:], {})[words] = ids
            self.tables.append((size, width, shifts, buckets))

    def find(self, words: list[bytes]) -> Iterator[tuple[int, int, set[str | None]]]:
        """(first word, end, item ids) of every occurrence of a window."""
        for size, width, shifts, buckets in self.tables:
            unseen, end, n = size - width + 1, size, len(words)
            while end <= n:
                part = tuple(words[end - width : end])
                shift = shifts.get(part, unseen)
                if shift:
                    end += shift
                    continue
                ids = buckets[part].get(tuple(words[end - size : end]))
                if ids is not None:
                    yield end - size, end, ids
                end += 1


def _blocks(items: DataFrame, limit: int) -> Iterator[list[tuple[str | None, bytes]]]:
    """Benchmark items in blocks of at most ``limit`` bytes (or one item)."""
    held: list[tuple[str | None, bytes]] = []
    size = 0
    rows = items.select(F.col("item_id").cast("string"), F.col("text").cast("binary")).where(F.col("text").isNotNull())
    for item_id, text in rows.toLocalIterator():
        if held and size + len(text) > limit:
            yield held
            held, size = [], 0
        held.append((item_id, bytes(text)))
        size += len(text)
    yield held


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for first, end in sorted(spans):
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((first, end))
    return out


def find_contamination(docs: DataFrame, items: DataFrame, window: int = 10, block_bytes: int = 2_000_000) -> DataFrame:
    """Add to every document its ``n_words``, the word spans ``hits`` that
    benchmark windows cover (merged, end exclusive), and the sorted ``items``
    (ids as strings) with an occurring window.

    A window is ``window`` consecutive words of an item's ``text``; a shorter
    item is one window, an item without words none.  A NULL or empty document
    has no words and no hits.  Items without an ``item_id`` still mark words
    but are not listed; rows that share an id count as one item.

    The search tables go to every task, so their size is bounded: items are
    taken in blocks of ``block_bytes``, and each further block is one more
    pass over the documents.
    """
    spark = docs.sparkSession
    found = docs
    for number, block in enumerate(_blocks(items, block_bytes)):
        shared = spark.sparkContext.broadcast(block)

        def start(shared=shared):
            search = WindowSearch(shared.value, window)

            def compute(texts: pa.Array) -> list[pa.Array]:
                counts, hits, ids = [], [], []
                for text in as_bytes(texts):
                    words = words_of(text)
                    spans, names = [], set()
                    for first, end, of in search.find(words):
                        spans.append((first, end))
                        names |= of
                    counts.append(len(words))
                    hits.append([{"first": a, "end": b} for a, b in _merged(spans)])
                    ids.append(sorted(names - {None}))
                span = pa.struct([("first", pa.int64()), ("end", pa.int64())])
                return [pa.array(counts, pa.int64()), pa.array(hits, pa.list_(span)), pa.array(ids, pa.list_(pa.string()))]

            return compute

        if number:
            before = found.withColumnsRenamed({"hits": "hits_before", "items": "items_before"})
            found = with_computed(checkpointed(before), "text", HIT_FIELDS, start)
            found = found.withColumn("hits", _union_spans("hits_before", "hits")).withColumn(
                "items", F.array_sort(F.array_union("items_before", "items"))
            ).drop("hits_before", "items_before")
        else:
            found = with_computed(found, "text", HIT_FIELDS, start)
    return found


def _union_spans(a: str, b: str):
    """Merge two lists of spans into maximal runs, in order."""
    joined = F.array_sort(F.concat(a, b))
    kind = "array<struct<first:bigint,end:bigint>>"

    def add(runs, span):
        last = F.try_element_at(runs, F.lit(-1))
        longer = F.struct(last["first"].alias("first"), F.greatest(last["end"], span["end"]).alias("end"))
        head = F.slice(runs, F.lit(1), F.size(runs) - 1)
        touches = (F.size(runs) > 0) & (last["end"] >= span["first"])
        return F.when(touches, F.concat(head, F.array(longer))).otherwise(F.concat(runs, F.array(span)))

    return F.aggregate(joined, F.array().cast(kind), add)


def contamination_report(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """Per document how many words benchmark windows cover and of how many items.

    ``items_sha256`` is the digest of the items' ids, sorted as strings and
    joined by commas.
    """
    found = find_contamination(docs.select("doc_id", "text"), items, window)
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["first"])
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )
