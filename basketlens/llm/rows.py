"""Running Arrow-batch functions over documents without losing their columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Parts in which the first rows of a group are merged.
MERGES = 64


def with_computed(
    df: DataFrame,
    column: str,
    fields: Sequence[tuple[str, T.DataType]],
    start: Callable[[], Callable[[pa.Array], Sequence[pa.Array]]],
) -> DataFrame:
    """Add columns computed from ``column``, keeping all other columns.

    ``start`` runs once per task and returns a function from one Arrow array
    to one array for each of ``fields``.  A column of ``df`` that already has
    the name of a result is replaced, as ``withColumn`` would.  Rows never
    change places, so nothing is shuffled.
    """
    new = {name.lower() for name, _ in fields}
    kept = [c for c in df.columns if c.lower() not in new or c == column]
    packed = df.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"))
    schema = T.StructType([*packed.schema.fields, *[T.StructField(f"new_{n}", t) for n, t in fields]])
    at = kept.index(column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in batches:
            rows = batch.column(0)
            made = compute(rows.flatten()[at])
            yield pa.RecordBatch.from_arrays([rows, *made], names=schema.names)

    out = packed.mapInArrow(run, schema)
    return out.select(
        *[F.col(f"row.`{c}`") for c in kept if c.lower() not in new], *[F.col(f"new_{n}").alias(n) for n, _ in fields]
    )


def as_bytes(values: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text, NULL as empty."""
    kind = pa.large_binary() if pa.types.is_large_string(values.type) else pa.binary()
    return [x or b"" for x in values.cast(kind).to_pylist()]


def batches_of(rows: Iterator[tuple], schema: pa.Schema, size: int = 4096) -> Iterator[pa.RecordBatch]:
    """Collect row tuples into record batches of at most ``size`` rows."""
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def first_rows(df: DataFrame, by: Sequence[str], order: Sequence[Column], k: int, rank: str) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered from 1 in a column ``rank``.

    What the tasks leave of a group is merged in ``MERGES`` parts first, so no
    task gets the rows of all of them.
    """
    out = df.withColumn("merged_part", F.pmod(F.spark_partition_id(), F.lit(MERGES)))
    for keys in ([*by, "merged_part"], by):
        out = out.withColumn(rank, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col(rank) <= k)
    return out.drop("merged_part")


def packed_texts(docs: DataFrame) -> DataFrame:
    """``docs`` with ``text`` replaced by its hash (``text_hash``) and its compressed
    bytes (``packed``), for jobs that must send whole texts through a shuffle."""
    others = docs.drop("text", "text_hash", "packed")
    hashed = F.xxhash64("text").alias("text_hash")
    rows = docs.select(*others.columns, hashed, F.col("text").cast("binary").alias("packed"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        press = zstandard.ZstdCompressor(level=1).compress
        for batch in batches:
            packed = pa.array([press(x.as_py() or b"") for x in batch.column(batch.num_columns - 1)], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], packed], names=batch.schema.names)

    return rows.mapInArrow(pack, rows.schema)
