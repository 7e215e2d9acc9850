"""Document fingerprints that can be subtracted.

A fingerprint is an invertible Bloom lookup sketch of a document's
paragraphs.  Subtracting two sketches cancels shared paragraphs; peeling the
rest lists the digests of those that differ.  If too many differ for the
sketch, both documents are sketched again with more cells.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketlens.llm.rows import batches_of

CELLS = 15
HASHES = 3
CELL = np.dtype([("count", "<i4"), ("keys", "<u8"), ("checks", "<u4")])
# A paragraph ends with its line or sentence; a longer one is cut every 160 bytes.
_PARAGRAPH = re.compile(rb"[^\n.!?]{0,160}[\n.!?]+ ?|[^\n.!?]{1,160}")
_SEEDS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)
_CHECK = np.uint64(0xD6E8FEB86659FD93)


def paragraph_digests(text: bytes) -> np.ndarray:
    """A distinct digest for each paragraph; repeated ones are told apart by how often they came before."""
    seen: defaultdict[bytes, int] = defaultdict(int)
    out = []
    for part in _PARAGRAPH.findall(text):
        before = seen[part]
        out.append(xxhash.xxh3_64_intdigest(part + b"\0%d" % before if before else part))
        seen[part] += 1
    # A digest that came twice would cancel itself out and never be peeled.
    return np.unique(np.array(out, np.uint64))


def _places(keys: np.ndarray, cells: int) -> np.ndarray:
    """The cell of each key in each of ``HASHES`` equal parts of the sketch."""
    part = cells // HASHES
    mixed = (keys[None, :] ^ (keys[None, :] >> np.uint64(31))) * _SEEDS[:, None]
    return ((mixed >> np.uint64(33)) % np.uint64(part)).astype(np.int64) + part * np.arange(HASHES)[:, None]


def _checks(keys: np.ndarray) -> np.ndarray:
    return ((keys * _CHECK) >> np.uint64(32)).astype(np.uint32)


def sketch(keys: np.ndarray, cells: int = CELLS) -> np.ndarray:
    """The sketch of a set of paragraph digests."""
    out = np.zeros(cells, CELL)
    places, checks = _places(keys, cells), _checks(keys)
    for at in places:
        out["count"] += np.bincount(at, minlength=cells).astype(np.int32)
        np.bitwise_xor.at(out["keys"], at, keys)
        np.bitwise_xor.at(out["checks"], at, checks)
    return out


def subtract(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    out = np.empty(len(a), CELL)
    out["count"] = a["count"] - b["count"]
    out["keys"], out["checks"] = a["keys"] ^ b["keys"], a["checks"] ^ b["checks"]
    return out


def peel(cells: np.ndarray) -> tuple[set[int], set[int]] | None:
    """Digests only in the first and only in the second document, or None if the sketch is too small."""
    cells, sides = cells.copy(), (set(), set())
    for _ in range(2 * len(cells)):  # a damaged cell could go round for ever
        pure = np.flatnonzero((np.abs(cells["count"]) == 1) & (cells["checks"] == _checks(cells["keys"])))
        if not len(pure):
            break
        keys, first = np.unique(cells["keys"][pure], return_index=True)
        signs = cells["count"][pure][first]
        for side, sign in zip(sides, (1, -1)):
            side.update(keys[signs == sign].tolist())
        for at in _places(keys, len(cells)):
            np.subtract.at(cells["count"], at, signs)
            np.bitwise_xor.at(cells["keys"], at, keys)
            np.bitwise_xor.at(cells["checks"], at, _checks(keys))
    return None if cells["count"].any() or cells["keys"].any() else sides


def differing(a: np.ndarray, b: np.ndarray, small: np.ndarray | None = None) -> tuple[set[int], set[int]]:
    """Paragraph digests only in ``a`` and only in ``b``.

    ``small`` is the difference of their smallest sketches, if known.  When
    that is too small, the next one has room for all paragraphs of both, and
    further ones double.
    """
    found = peel(subtract(sketch(a), sketch(b)) if small is None else small)
    part = (len(a) + len(b)) // 2 + CELLS
    while found is None:
        found = peel(subtract(sketch(a, HASHES * part), sketch(b, HASHES * part)))
        part *= 2
    return found


def likeness(a: np.ndarray, b: np.ndarray, small: np.ndarray | None = None) -> float:
    """Shared paragraphs over all paragraphs of both documents; 1 for two empty ones."""
    only = sum(map(len, differing(a, b, small)))
    total = len(a) + len(b)
    return (total - only) / (total + only) if total else 1.0


def fingerprint(cells: np.ndarray) -> str:
    """A sketch as text."""
    return base64.b64encode(cells.tobytes()).decode()


def with_next(docs: DataFrame, slices: int | None = None) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) in slices of ascending ids, ready for :func:`neighbours`.

    Slices begin at ids taken from the data.  The rows that begin a slice go
    to the slice before as well, flagged ``border``, since its last document
    is followed by them; the first slice follows the last.
    """
    spark = docs.sparkSession
    slices = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed = docs.select(
        F.col("doc_id").cast("long"), "text", F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("key")
    )
    shares = [i / slices for i in range(1, slices)] or [0.5]
    least, cuts = keyed.agg(F.min("key"), F.percentile_approx("key", shares, 10_000)).first()
    bounds = sorted({least, *(cuts or [])} - {None}) or [0]
    edges = np.array(bounds, np.int64)

    @F.pandas_udf("int")
    def slice_of(key):
        return pd.Series(np.searchsorted(edges, key.to_numpy(np.int64), side="right") - 1)

    own = keyed.withColumn("slice", slice_of("key"))
    before = F.when(F.col("slice") == 0, len(bounds) - 1).otherwise(F.col("slice") - 1)
    places = F.array(F.struct("slice", F.lit(False).alias("border")))
    border = F.array(F.struct(before.cast("int").alias("slice"), F.lit(True).alias("border")))
    begins = F.col("key").isin(bounds) if len(bounds) < 10 else F.array_contains(F.lit(bounds), F.col("key"))
    return (
        own.select("doc_id", "text", "key", F.explode(F.when(begins, F.concat(places, border)).otherwise(places)).alias("at"))
        .select("doc_id", "text", "key", "at.*")
        .repartitionById(len(bounds), F.col("slice"))
        .sortWithinPartitions("border", "key", "text")
    )


def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, tuple]]:
    """(document, next document) for every document of a slice, each as (doc_id, text)."""

    def rows() -> Iterator[tuple[int | None, str, bool]]:
        for batch in batches:
            for doc_id, text, border in zip(*batch.columns):
                yield doc_id.as_py(), text.as_py() or "", border.as_py()

    for one, following in pairwise(rows()):
        if one[2]:
            break
        yield one[:2], following[:2]


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint each document and an edit of it, and compare them.

    The edit replaces the last half of the characters (rounded down) by as
    many from the start of the next document in ascending ``doc_id``, or by
    all of a shorter one; the first document follows the last.  NULL ids come
    first, and rows that share an id are ordered by text.  A NULL text counts
    as empty.  One row per row of ``docs`` with both fingerprints and the
    likeness of the document to its edit and to the next document.
    """
    schema = pa.schema(
        [("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string()),
         ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64())]
    )
    kinds = T.StructType([T.StructField(f.name, {"int64": T.LongType(), "double": T.DoubleType()}.get(str(f.type), T.StringType())) for f in schema])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            def sketched(text: bytes) -> tuple[np.ndarray, np.ndarray]:
                keys = paragraph_digests(text)
                return keys, sketch(keys)

            coming: tuple[str, tuple] | None = None
            for (doc_id, text), (_, following) in neighbours(batches):
                keys, cells = coming[1] if coming and coming[0] == text else sketched(text.encode())
                half = len(text) // 2
                edited = (text[: len(text) - half] + following[:half]).encode()
                changed, changed_cells = sketched(edited)
                coming = following, sketched(following.encode())
                yield (
                    doc_id, len(text), hashlib.sha256(edited).hexdigest(), fingerprint(cells), fingerprint(changed_cells),
                    likeness(keys, changed, subtract(cells, changed_cells)),
                    likeness(keys, coming[1][0], subtract(cells, coming[1][1])),
                )

        yield from batches_of(rows(), schema)

    return with_next(docs).select("doc_id", "text", "border").mapInArrow(compare, kinds)
