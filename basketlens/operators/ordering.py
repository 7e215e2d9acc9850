"""Positions and running totals in a global or per-group order.

A window with no partition, or one partitioned by a key that holds a third of
all rows, sends that whole order to one task.  ``with_running`` avoids both:

1. range-partition the rows on (group keys, order keys), which splits every
   group, however large, into contiguous slices of bounded size;
2. number the rows and accumulate within each (slice, group) with an
   ordinary window, which shuffles on (slice, group) and so stays balanced;
   The slice of each row is checkpointed once, so all branches agree;
3. total each (slice, group); a group that spans slices is the first or the
   last group of each slice it touches, so only those boundary totals, at
   most two per slice, need offsets.  That table is broadcast, with a size
   bound of twice the slice count, and added back.

The results are exact; split points only affect balance.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark import StorageLevel
from pyspark.sql import functions as F

from basketlens.session import checkpoint_root


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once for the several branches that read it.

    The rows are persisted in memory, spilling to disk.  A block lost with
    an executor is recomputed from the (deterministic) plan, so every reader
    sees the same rows.  Use ``checkpointed`` where the rows themselves are
    not a deterministic function of the input.  ``spark.catalog.clearCache()``
    releases them once the results are written.
    """
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def checkpointed(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint in
    the shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _slices(df: DataFrame, slices: int | None) -> int:
    if slices:
        return slices
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _sliced(df: DataFrame, n: int, sort_keys: Sequence[Column]) -> DataFrame:
    """Range-partition ``df`` into ``n`` ordered slices and record each row's slice.

    The slice numbers come from the range partitioner's sampled bounds, so
    they are written once with a reliable checkpoint: every later branch,
    and any task retried after an executor loss, sees the same slices.
    """
    return checkpointed(df.repartitionByRange(n, *sort_keys).withColumn("_slice", F.spark_partition_id()))


def with_running(
    df: DataFrame,
    order_by: Sequence[Column],
    by: Sequence[str] = (),
    sums: Mapping[str, Column] | None = None,
    position: str = "position",
    slices: int | None = None,
) -> DataFrame:
    """Add a 1-based ``position`` within each ``by`` group and inclusive running sums.

    ``order_by`` must order rows without ties (add a unique key last) for the
    positions to be deterministic.  ``sums`` maps output names to numeric
    columns; each output is the sum over rows up to and including the row.
    Group keys must not be NULL.
    """
    sums = dict(sums or {})
    by = list(by)
    n = _slices(df, slices)
    tmp = {name: f"_v_{i}" for i, name in enumerate(sums)}
    base = df
    for name, expr in sums.items():
        base = base.withColumn(tmp[name], expr)

    sort_keys = [F.col(c).asc() for c in by] + list(order_by)
    ranged = _sliced(base, n, sort_keys)

    w = Window.partitionBy("_slice", *by).orderBy(*order_by)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.withColumn("_pos", F.row_number().over(w))
    for name in sums:
        local = local.withColumn(f"_r_{tmp[name]}", F.sum(tmp[name]).over(running))

    totals = ranged.groupBy("_slice", *by).agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(tmp[name]).alias(f"_t_{tmp[name]}") for name in sums]
    )
    if by:
        key = F.struct(*[F.col(c) for c in by])
        edges = totals.groupBy("_slice").agg(F.min(key).alias("_lo"), F.max(key).alias("_hi"))
        totals = (
            totals.join(F.broadcast(edges), "_slice")
            .where((key == F.col("_lo")) | (key == F.col("_hi")))
            .drop("_lo", "_hi")
        )
    before = Window.partitionBy(*by).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_slice",
        *by,
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off_n"),
        *[F.sum(f"_t_{tmp[name]}").over(before).alias(f"_off_{tmp[name]}") for name in sums],
    )
    out = local.join(F.broadcast(offsets), ["_slice", *by], "left")
    cols = [c for c in df.columns]
    result = [*[F.col(c) for c in cols],
              (F.col("_pos") + F.coalesce(F.col("_off_n"), F.lit(0))).cast("long").alias(position)]
    for name in sums:
        run = F.col(f"_r_{tmp[name]}")
        off = F.col(f"_off_{tmp[name]}")
        result.append(F.when(off.isNull(), run).otherwise(run + off).alias(name))
    return out.select(*result)


def value_counts_running(
    df: DataFrame, value: str, by: Sequence[str] = (), slices: int | None = None
) -> DataFrame:
    """Distinct values of ``value`` per group with their count ``n``,
    ``below`` = rows of the group with a strictly smaller value, and
    ``group_rows`` = rows of the group.

    The counts are aggregated map-side first, so a value shared by a third
    of all rows costs one row per map task.
    """
    by = list(by)
    counts = df.groupBy(*by, value).agg(F.count(F.lit(1)).alias("n"))
    ranked = with_running(counts, [F.col(value).asc()], by=by,
                          sums={"cum": F.col("n")}, position="_rank", slices=slices)
    # The last running count of a group is its size.
    if by:
        sizes = ranked.groupBy(*by).agg(F.max("cum").alias("group_rows"))
        return ranked.join(sizes, by).select(*by, value, "n", (F.col("cum") - F.col("n")).alias("below"),
                                              "group_rows")
    sizes = ranked.agg(F.max("cum").alias("group_rows"))
    return ranked.crossJoin(F.broadcast(sizes)).select(value, "n", (F.col("cum") - F.col("n")).alias("below"),
                                                       "group_rows")


def with_previous(
    df: DataFrame, order_col: str, by: Sequence[str], name: str = "previous", slices: int | None = None
) -> DataFrame:
    """Add ``name`` = the value of ``order_col`` on the preceding row of the
    same ``by`` group (NULL on the group's first row).

    ``order_col`` must be unique within a group.  Like ``with_running`` this
    range-partitions the rows so a large group is split into slices; a
    slice's first row of a group takes the group's last value in the
    nearest earlier slice, found among the boundary groups (at most two per
    slice) and broadcast.
    """
    by = list(by)
    n = _slices(df, slices)
    ranged = _sliced(df, n, [F.col(c).asc() for c in by] + [F.col(order_col).asc()])
    w = Window.partitionBy("_slice", *by).orderBy(order_col)
    local = ranged.withColumn("_lag", F.lag(order_col).over(w))
    ends = ranged.groupBy("_slice", *by).agg(F.max(order_col).alias("_last"))
    key = F.struct(*[F.col(c) for c in by])
    edges = ends.groupBy("_slice").agg(F.min(key).alias("_lo"), F.max(key).alias("_hi"))
    boundary = (
        ends.join(F.broadcast(edges), "_slice")
        .where((key == F.col("_lo")) | (key == F.col("_hi")))
        .select("_slice", *by, F.lag("_last").over(Window.partitionBy(*by).orderBy("_slice")).alias("_carry"))
    )
    out = local.join(F.broadcast(boundary), ["_slice", *by], "left")
    return out.select(*df.columns, F.coalesce(F.col("_lag"), F.col("_carry")).alias(name))


def join_latest(
    events: DataFrame, history: DataFrame, by: Sequence[str], at: str, name: str, slices: int | None = None
) -> DataFrame:
    """Each row of ``events`` with the latest row of ``history`` at or before it.

    Both tables have the group keys ``by`` and the time ``at``.  The columns
    of the history row come as one struct ``name``, NULL when its group has no
    row that early; of several at the latest time, the greatest by its other
    columns is taken.  NULL keys match nothing.

    Both sides are merged in one order of keys and time, which is cut into
    slices, and the latest history row is carried forward.  So neither a large
    group nor a long history meets in one task, and no pairs are made.
    """
    keys = F.struct(*[F.col(c) for c in by])
    known = history.dropna(subset=[*by, at])
    others = [c for c in history.columns if c not in (*by, at)]
    entry = F.struct(at, *others)
    event = F.struct(*[F.col(c) for c in events.columns])
    merged = known.select(keys.alias("_key"), F.col(at).alias("_at"), F.lit(0).alias("_kind"), entry.alias("_entry")).unionByName(
        events.select(keys.alias("_key"), F.col(at).alias("_at"), F.lit(1).alias("_kind"), event.alias("_event")),
        allowMissingColumns=True,
    )
    order = [F.col("_at"), F.col("_kind")]
    ranged = _sliced(merged, _slices(events, slices), [F.col("_key"), *order])
    # Entries rise with the order, so the latest one is the greatest so far.
    so_far = Window.partitionBy("_slice", "_key").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.withColumn("_latest", F.max("_entry").over(so_far)).where("_kind = 1")
    # Only the first group of a slice can have begun in an earlier one, as the last group there.
    edges = ranged.groupBy("_slice").agg(F.min("_key").alias("_first"), F.max("_key").alias("_last"))
    lasts = ranged.join(F.broadcast(edges), "_slice").where(F.col("_key") == F.col("_last"))
    lasts = lasts.groupBy("_slice", "_key").agg(F.max("_entry").alias("_entry"))
    before = Window.partitionBy("_key").orderBy("_slice").rangeBetween(Window.unboundedPreceding, -1)
    carried = (
        edges.select("_slice", F.col("_first").alias("_key"), F.lit(True).alias("_begins"))
        .unionByName(lasts, allowMissingColumns=True)
        .withColumn("_carried", F.max("_entry").over(before))
        .where("_begins")
        .select("_slice", "_key", "_carried")
    )
    out = local.join(F.broadcast(carried), ["_slice", "_key"], "left")
    return out.select(*[F.col("_event")[c].alias(c) for c in events.columns], F.coalesce("_latest", "_carried").alias(name))
