"""The trie of conversation prefixes, with what sharing a prefix saves.

Conversations that begin with the same turns share nodes of one trie.  A node
is named by a digest of its turns that adds up along the conversation, so
even a very long conversation is read in slices.

Each distinct node belongs to its smallest conversation, which brings the
node's own counts into exactly one task.  A task keeps the nodes of its slice
in flat arrays: a minimal perfect hash gives every distinct digest a slot,
the counts are scattered into the slots, and every slot adds its total to its
parent's slot, deepest first.  The totals of all tasks add up.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.llm.rows import batches_of
from basketlens.operators.ordering import checkpointed, with_running

NODE = ["high", "low"]
# Conversation ids in one packed row.
PACKED_IDS = 1 << 16
NO_IDS = hashlib.sha256().hexdigest()


class NodeTable:
    """Slots 0 to n - 1 for n distinct 128-bit digests, by a minimal perfect hash.

    On each level the digests that fall on a place of their own keep it, and
    the others go on to the next level.  A slot keeps its digest, so digests
    that are not in the table are recognised.
    """

    def __init__(self, high: np.ndarray, low: np.ndarray) -> None:
        order = np.lexsort((low, high))
        high, low = high[order], low[order]
        new = np.ones(len(high), bool)
        new[1:] = (high[1:] != high[:-1]) | (low[1:] != low[:-1])
        self.high, self.low = left = high[new], low[new]
        self.levels: list[np.ndarray] = []
        used = 0
        while len(left[0]):
            at = self._places(*left, len(self.levels), 2 * len(left[0]) + 1)
            alone = np.bincount(at, minlength=2 * len(left[0]) + 1) == 1
            self.levels.append(np.where(alone, np.cumsum(alone) - 1 + used, -1))
            used += int(alone.sum())
            left = left[0][~alone[at]], left[1][~alone[at]]
        slots = self._slots(self.high, self.low)
        self.high[slots], self.low[slots] = self.high.copy(), self.low.copy()

    def __len__(self) -> int:
        return len(self.high)

    @staticmethod
    def _places(high: np.ndarray, low: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = (high ^ np.uint64(level)) * np.uint64(0x9E3779B97F4A7C15) ^ low
        mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)
        return ((mixed ^ (mixed >> np.uint64(29))) % np.uint64(size)).astype(np.int64)

    def _slots(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        found = np.full(len(high), -1)
        for level, places in enumerate(self.levels):
            left = np.flatnonzero(found < 0)
            found[left] = places[self._places(high[left], low[left], level, len(places))]
        return found

    def slots(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """The slot of each digest, -1 for those not in the table."""
        if not len(self):
            return np.full(len(high), -1)
        found = self._slots(high, low)
        return np.where((found >= 0) & (self.high[found] == high) & (self.low[found] == low), found, -1)


def subtree_totals(rows: dict[str, np.ndarray]) -> Iterator[tuple[int, int, int, int, int]]:
    """Per node of some paths its digest, and the leaves, saved tokens and children below it.

    ``rows`` are nodes of whole paths, or of the rest of one path: ``high``,
    ``low`` and ``depth`` of the node, ``above_high`` and ``above_low`` of its
    parent, and the ``leaves``, ``saved`` and ``own`` (1 or 0) that count here.
    """
    table = NodeTable(rows["high"], rows["low"])
    slot = table.slots(rows["high"], rows["low"])
    above = np.full(len(table), -1)
    above[slot] = table.slots(rows["above_high"], rows["above_low"])
    depth = np.zeros(len(table), np.int64)
    depth[slot] = rows["depth"]
    above[depth == 0] = -1
    leaves, saved, children = np.zeros((3, len(table)), np.int64)
    np.add.at(leaves, slot, rows["leaves"])
    np.add.at(saved, slot, rows["saved"])
    inside = above[slot] >= 0
    np.add.at(children, above[slot[inside]], rows["own"][inside])

    order = np.argsort(-depth, kind="stable")
    ends = np.flatnonzero(np.diff(depth[order])) + 1
    for first, end in zip([0, *ends], [*ends, len(order)]):
        level = order[first:end]
        level = level[above[level] >= 0]
        np.add.at(leaves, above[level], leaves[level])
        np.add.at(saved, above[level], saved[level])

    signed = table.high.view(np.int64), table.low.view(np.int64)
    yield from zip(*(x.tolist() for x in (*signed, leaves, saved, children)))
    # A parent in another slice only hears of its child here.
    for i in np.flatnonzero(~inside & (rows["depth"] > 0) & (rows["own"] > 0)):
        yield int(rows["above_high"][i].view(np.int64)), int(rows["above_low"][i].view(np.int64)), 0, 0, 1


def _digests(lanes: list[Column]) -> list[Column]:
    """Two 64-bit halves from four sums of 32-bit numbers."""
    return [F.shiftleft(lanes[i], 32).bitwiseXOR(lanes[i + 1]) for i in (0, 2)]


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """One row per conversation and depth, from 0, with the digests of the prefix and of its parent."""
    text, role = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("text", "role"))
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"),
        F.col("turn").cast("long").alias("turn"),
        F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256).alias("content"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"),
    )
    placed = with_running(rows, [F.col("turn").asc_nulls_first(), F.col("content")], by=["conv_id"], position="depth")
    hashes = [F.xxhash64(F.lit(i), "depth", "content") for i in (0, 1)]
    own = [part for h in hashes for part in (F.shiftrightunsigned(h, 32), h.bitwiseAND(F.lit(0xFFFFFFFF)))]
    lanes = placed.select("conv_id", "depth", "words", *[x.alias(f"own{i}") for i, x in enumerate(own)])
    summed = with_running(lanes, [F.col("depth")], by=["conv_id"], sums={f"sum{i}": F.col(f"own{i}") for i in range(4)}, position="place")
    here = _digests([F.col(f"sum{i}") for i in range(4)])
    above = _digests([F.col(f"sum{i}") - F.col(f"own{i}") for i in range(4)])
    names = [*NODE, "above_high", "above_low"]
    paths = summed.select("conv_id", "depth", "words", *[x.alias(n) for x, n in zip([*here, *above], names)])

    known = turns.select(F.col("conv_id").cast("long"))
    if conversations is not None:
        known = known.unionByName(conversations.select(F.col("conv_id").cast("long")))
    zero = F.lit(0).cast("long")
    roots = known.where("conv_id is not null").distinct()
    return paths.unionByName(roots.select("conv_id", *[zero.alias(n) for n in ("depth", "words", *names)]))


def _totals(paths: DataFrame, nodes: DataFrame) -> DataFrame:
    """Leaves, saved tokens and children of each node, from the rows of whole paths."""
    owned = nodes.select(
        "conv_id",
        "depth",
        (F.col("n_ends") == F.col("n_convs")).cast("long").alias("leaves"),
        ((F.col("n_convs") - 1) * F.col("words")).alias("saved"),
        F.lit(1).cast("long").alias("own"),
    )
    numbers = ["leaves", "saved", "own"]
    rows = paths.select("conv_id", "depth", *NODE, "above_high", "above_low").join(owned, ["conv_id", "depth"], "left")
    rows = rows.withColumns({c: F.coalesce(c, F.lit(0).cast("long")) for c in numbers})
    slices = int(paths.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = checkpointed(rows.repartitionByRange(slices, "conv_id", "depth").withColumn("slice", F.spark_partition_id()))

    # A conversation that goes on in later slices brings their counts to its last node here.
    parts = rows.groupBy("conv_id", "slice").agg(F.max("depth").alias("depth"), *[F.sum(c).alias(c) for c in numbers[:2]])
    later = Window.partitionBy("conv_id").orderBy("slice").rowsBetween(1, Window.unboundedFollowing)
    carried = parts.select("conv_id", "slice", "depth", *[F.sum(c).over(later).alias(f"later_{c}") for c in numbers[:2]])
    carried = carried.where("later_leaves is not null")  # one row per slice at most
    rows = rows.join(F.broadcast(carried), ["conv_id", "slice", "depth"], "left")
    rows = rows.withColumns({c: F.col(c) + F.coalesce(f"later_{c}", F.lit(0)) for c in numbers[:2]})
    digests = [*NODE, "above_high", "above_low"]
    columns = ["depth", *digests, *numbers]
    schema = pa.schema([(c, pa.int64()) for c in (*NODE, "n_leaves", "saved_tokens", "n_children")])

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [np.stack([c.to_numpy() for c in batch.columns]) for batch in batches]
        joined = np.concatenate(parts, axis=1) if parts else np.empty((len(columns), 0), np.int64)
        # The rest of a conversation from the slice before gets a table of its own.
        begins = np.flatnonzero(joined[0] == 0)
        tables = np.split(joined, begins[:1], axis=1)
        named = ({c: x.view(np.uint64) if c in digests else x for c, x in zip(columns, table)} for table in tables)
        yield from batches_of((row for table in named for row in subtree_totals(table)), schema)

    ordered = rows.sortWithinPartitions("conv_id", "depth").select(*columns)
    made = ordered.mapInArrow(total, ", ".join(f"{c} long" for c in schema.names))
    return made.groupBy(*NODE).agg(*[F.sum(c).alias(c) for c in schema.names[2:]])


def _end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending, comma-joined ids of the conversations that end at each node.

    Such a digest needs its input in order.  So the ids are sorted in slices
    and packed, and one task reads a node's packed rows one at a time.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([*[(c, pa.int64()) for c in (*NODE, "first")], ("ids", pa.binary())])

        def rows() -> Iterator[tuple]:
            for batch in batches:
                high, low, ids = (c.to_numpy() for c in batch.columns)
                cuts = np.flatnonzero((high[1:] != high[:-1]) | (low[1:] != low[:-1])) + 1
                for first, end in zip([0, *cuts], [*cuts, len(ids)]):
                    for at in range(first, end, PACKED_IDS):
                        steps = np.diff(ids[at : min(end, at + PACKED_IDS)], prepend=0)
                        yield int(high[at]), int(low[at]), int(ids[at]), zlib.compress(steps.tobytes(), 1)

        yield from batches_of(rows(), schema)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([*[(c, pa.int64()) for c in NODE], ("ends_sha256", pa.string())])

        def rows() -> Iterator[tuple]:
            node, done = None, None
            for batch in batches:
                for high, low, _, packed in zip(*(c.to_pylist() for c in batch.columns)):
                    ids = ",".join(map(str, np.cumsum(np.frombuffer(zlib.decompress(packed), np.int64)).tolist()))
                    if node != (high, low):
                        if node:
                            yield *node, done.hexdigest()
                        node, done = (high, low), hashlib.sha256()
                    else:
                        done.update(b",")
                    done.update(ids.encode())
            if node:
                yield *node, done.hexdigest()

        yield from batches_of(rows(), schema)

    slices = int(ends.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = [*NODE, "conv_id"]
    packed = ends.select(*keys).repartitionByRange(slices, *keys).sortWithinPartitions(*keys).mapInArrow(pack, "high long, low long, first long, ids binary")
    return packed.repartition(*NODE).sortWithinPartitions(*NODE, "first").mapInArrow(digest, "high long, low long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct prefix of the conversations in ``turns``.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored.  Turns are in order of ``turn``, NULL first, ties in a fixed order
    that depends on their contents only.  A NULL role or text counts as empty,
    repeated rows as repeated turns, and rows without ``conv_id`` don't count.
    ``conversations`` (``conv_id``) may name further ones without any turn.

    Returns ``conv_id``, the smallest of the ``n_convs`` conversations that
    begin with the prefix; its ``depth`` in turns, 0 for the empty one; the
    parent's ``conv_id``; ``n_children``; ``n_leaves``, the nodes without
    children among itself and those below; ``saved_tokens``, the words that
    needn't be read again if every prefix below is read once; and a digest of
    the conversations that end here.  Without conversations there are no rows.
    """
    paths = checkpointed(_paths(turns, conversations))
    lengths = paths.groupBy("conv_id").agg(F.max("depth").alias("depth")).withColumn("ends", F.lit(1))
    paths = checkpointed(paths.join(lengths, ["conv_id", "depth"], "left"))
    nodes = checkpointed(
        paths.groupBy(*NODE).agg(
            F.min("conv_id").alias("conv_id"),
            F.count(F.lit(1)).alias("n_convs"),
            F.count("ends").alias("n_ends"),
            *[F.min(c).alias(c) for c in ("depth", "words", "above_high", "above_low")],
        )
    )
    known = nodes.join(_totals(paths, nodes), NODE).join(_end_digests(paths.where("ends = 1")), NODE, "left")
    parents = nodes.select(F.col("high").alias("above_high"), F.col("low").alias("above_low"), F.col("conv_id").alias("parent_conv_id"))
    return checkpointed(known).join(parents, ["above_high", "above_low"]).select(
        "conv_id",
        "depth",
        F.when(F.col("depth") > 0, F.col("parent_conv_id")).alias("parent_conv_id"),
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        F.coalesce("ends_sha256", F.lit(NO_IDS)).alias("ends_sha256"),
    )
