"""Near-duplicate documents by MinHash with tensored banding.

Documents are compared as sets of word shingles.  Instead of separate
MinHashes for every hash table, two small collections of MinHash pairs are
computed, and each of the tables is keyed by one pair of either collection:
``COLLECTION`` squared tables from twice ``COLLECTION`` pairs.

Documents that meet in a table are candidates; the full sets decide.  First
every document is compared with the smallest one it meets, which joins most
of what belongs together.  After that, all documents that meet and are still
in different components are compared within tasks: by sketches, from which a
bound on their similarity follows, and where that leaves a pair possible by
their full sets.  Only links that join two components become rows, so a group
gives fewer rows than it has documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.llm.rows import batches_of, packed_texts
from basketlens.operators.ordering import checkpointed

COLLECTION = 8
TABLES = range(COLLECTION * COLLECTION)
# Groups with more shingles than this are compared block against block.
BLOCK = 2_000_000
# Widths of sketches in bits: powers of two, at least four times the shingles up to the last.
WIDTHS = 512, 131_072
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")
_SEEDS = np.random.default_rng(7).integers(1, 2**63, 4 * COLLECTION, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_set(text: bytes, size: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of ``size`` words.

    A-Z are lower-cased and white space separates words.  A text of fewer
    words is one shingle, a text without words has none.
    """
    words = _WORD.findall(text.translate(_LOWER))
    if len(words) < size:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words), len(words))] if words else [], np.uint64)
    hashed = np.array([xxhash.xxh3_64_intdigest(w) for w in words], np.uint64)
    n = len(words) - size + 1
    mixed = np.full(n, size, np.uint64)
    for i in range(size):
        mixed = (mixed ^ hashed[i : i + n]) * np.uint64(0x9FB21C651E98DF25)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def min_hash_pairs(shingles: np.ndarray) -> list[int]:
    """Both collections, one after the other: each value combines two MinHashes."""
    least = np.empty(len(_SEEDS), np.uint64)
    for i, seed in enumerate(_SEEDS):
        mixed = shingles * seed
        least[i] = (mixed ^ (mixed >> np.uint64(32))).min()
    pairs = least.reshape(-1, 2)
    return ((pairs[:, 0] * np.uint64(0x9E3779B97F4A7C15)) ^ pairs[:, 1]).view(np.int64).tolist()


def sketch(shingles: np.ndarray) -> bytes:
    """For each of a number of bits, whether an odd number of shingles falls on it.

    Two sketches differ in at most as many bits as there are shingles in only
    one of the sets.  That still holds when halves are laid over each other.
    """
    width = min(max(WIDTHS[0], 1 << (4 * len(shingles) - 1).bit_length()), WIDTHS[1])
    places = (shingles ^ (shingles >> np.uint64(32))) & np.uint64(width - 1)
    return np.packbits(np.bincount(places.astype(np.int64), minlength=width).astype(np.uint8) & 1).tobytes()


def _folded(bits: bytes, n_bytes: int) -> np.ndarray:
    """A sketch with its halves laid over each other until it has ``n_bytes``."""
    words = np.frombuffer(bits, np.uint64)
    while words.nbytes > n_bytes:
        words = words[: len(words) // 2] ^ words[len(words) // 2 :]
    return words


def _signatures(docs: DataFrame, size: int) -> DataFrame:
    """Per row its set's ``node`` (a digest), size and MinHash pairs, and the text's hash."""
    schema = pa.schema([("doc_id", pa.int64()), ("text_hash", pa.int64()), ("node", pa.int64()), ("n_shingles", pa.int64()), ("pairs", pa.list_(pa.int64()))])

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for batch in batches:
                for doc_id, text_hash, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                    shingles = shingle_set(text.as_py() or b"", size)
                    node = xxhash.xxh3_64_intdigest(shingles.tobytes()) - 2**63 if len(shingles) else None
                    yield doc_id, text_hash, node, len(shingles), min_hash_pairs(shingles) if len(shingles) else None

        yield from batches_of(rows(), schema)

    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), F.col("text").cast("binary"))
    return rows.mapInArrow(sign, "doc_id long, text_hash long, node long, n_shingles long, pairs array<long>")


def _table_rows(nodes: DataFrame) -> DataFrame:
    """One row per node and table, with the table's key.

    ``half`` is the part of the key that comes from the first collection, and
    ``place`` its position there.
    """
    rows = nodes.withColumn("table", F.explode(F.lit(list(TABLES)))).withColumn("place", F.floor(F.col("table") / COLLECTION).cast("int"))
    first = F.element_at("pairs", F.col("place") + 1)
    second = F.element_at("pairs", F.col("table") % COLLECTION + COLLECTION + 1)
    return rows.withColumn("half", F.xxhash64("place", first)).withColumn("key", F.xxhash64("table", first, second))


def _mixed(rows: DataFrame) -> DataFrame:
    """``rows`` (with ``key`` and ``component``) of table groups with several components."""
    groups = rows.groupBy("key").agg(F.min("component").alias("least"), F.max("component").alias("most"))
    return rows.join(groups.where("least != most").select("key"), "key")


def _sets(texts: DataFrame, size: int) -> DataFrame:
    """Each node's full set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            made = [shingle_set(unpack(x), size).tobytes() for x in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(made, pa.binary())], names=["node", "shingles"])

    return texts.select("node", "packed").mapInArrow(run, "node long, shingles binary")


def _part_links(columns: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Links between one part's nodes, each of which joins two components.

    All rows agree in one pair of the first collection, so two meet in a table
    if they agree in any of the second.  Nodes that agree in several pairs of
    the first are compared in the first of these parts only.
    """
    sets = [np.frombuffer(x, np.uint64) for x in columns[5]]
    size = np.array([len(x) for x in sets])
    order = np.argsort(size, kind="stable")
    across, block, node, component, place, _, pairs = (c[order] for c in columns)
    component = component.copy()
    sets, size = [sets[i] for i in order], size[order]
    first_pairs, second_pairs = pairs[:, :COLLECTION], pairs[:, COLLECTION:]
    # Rows are in order of size, so what a row can be similar to among the later ones ends here.
    end = np.searchsorted(size, 100 * size // percent, "right")
    sketches = [sketch(x) for x in sets]
    widths = np.array([len(x) for x in sketches])
    distinct, numbers = np.unique(np.concatenate(sets), return_inverse=True)
    numbered = np.split(numbers, np.cumsum(size)[:-1])
    held = np.zeros(len(distinct), bool)
    for width in np.unique(widths):
        first, last = np.searchsorted(widths, [width, width + 1])
        folded = np.stack([_folded(x, width) for x in sketches[first : end[last - 1]]])
        for a in range(first, last):
            b = np.arange(a + 1, end[a])
            b = b[(component[b] != component[a]) & (~across[a] | (block[b] != block[a]))]
            b = b[(second_pairs[b] == second_pairs[a]).any(axis=1)]
            b = b[(first_pairs[b] == first_pairs[a]).argmax(axis=1) == place[a]]
            differing = np.bitwise_count(folded[b - first] ^ folded[a - first]).sum(axis=1, dtype=np.int64)
            b = b[(100 + percent) * differing <= (100 - percent) * (size[a] + size[b])]
            held[numbered[a]] = True
            for other in b:
                if component[other] != component[a]:
                    shared = np.count_nonzero(held[numbered[other]])
                    if 100 * shared >= percent * (size[a] + size[other] - shared):
                        component[component == component[other]] = component[a]
                        yield int(node[a]), int(node[other])
            held[numbered[a]] = False


def _meeting_links(meeting: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between nodes that meet in a table, enough to join all components that belong together.

    The tables that share a pair of the first collection are compared together,
    so a node is sent once for each of these pairs and not for each table.
    These groups are cut into blocks, and each pair of blocks is one part that
    a single task compares.
    """
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
        held = None
        for batch in batches:
            own = [c.to_numpy(zero_copy_only=False) for c in batch.columns[:-1]]
            own.append(batch.columns[-1].flatten().to_numpy().reshape(-1, 2 * COLLECTION))
            columns = [np.concatenate(x) for x in zip(held, own)] if held else own
            ends = np.flatnonzero(columns[0][1:] != columns[0][:-1]) + 1
            for start, end in zip([0, *ends], ends):
                yield [c[start:end] for c in columns[1:]]
            held = [c[ends[-1] if len(ends) else 0 :] for c in columns]
        if held and len(held[0]):
            yield held[1:]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from batches_of((link for part in parts(batches) for link in _part_links(part, percent)), schema)

    rows = meeting.select("half", "place", "node", "component", "n_shingles").distinct()
    rows = rows.join(rows.groupBy("half").agg(F.sum("n_shingles").alias("n")), "half").join(sets, "node")
    blocks = F.ceil(F.col("n") / BLOCK)
    rows = rows.withColumn("block", F.pmod(F.xxhash64("node"), blocks)).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
    part = F.xxhash64("half", F.least("block", "other"), F.greatest("block", "other")).alias("part")
    across = (F.col("block") != F.col("other")).alias("across")
    rows = rows.select(part, across, "block", "node", "component", "place", "shingles", "pairs")
    return rows.repartition("part").sortWithinPartitions("part").mapInArrow(run, "a long, b long")


def _compared(pairs: DataFrame, texts: DataFrame, size: int) -> DataFrame:
    """The pairs (``a``, ``b``) with how many shingles of their full sets they share, and of how many."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        last: tuple[bytes, np.ndarray] = b"", np.empty(0, np.uint64)
        for batch in batches:
            shared, total = [], []
            for text_a, text_b in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                if last[0] != text_a:
                    last = text_a, shingle_set(unpack(text_a), size)
                other = shingle_set(unpack(text_b), size)
                shared.append(len(np.intersect1d(last[1], other, assume_unique=True)))
                total.append(len(last[1]) + len(other) - shared[-1])
            counts = [pa.array(x, pa.int64()) for x in (shared, total)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], *counts], names=["a", "b", "shared", "total"])

    first, second = (texts.withColumnsRenamed({"node": side, "packed": f"text_{side}"}) for side in "ab")
    met = pairs.join(second, "b").join(first, "a").select("a", "b", "text_a", "text_b")
    return met.mapInArrow(compare, "a long, b long, shared long, total long")


def _packed_texts(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """One compressed text for each of ``nodes`` (``node``, ``doc_id``, ``text_hash``)."""
    packed = packed_texts(docs.select(F.col("doc_id").cast("long"), "text"))
    same = packed["doc_id"].eqNullSafe(nodes["doc_id"]) & (packed["text_hash"] == nodes["text_hash"])
    return packed.join(nodes, same).select("node", "packed").dropDuplicates(["node"])


def components(links: DataFrame) -> DataFrame:
    """The smallest node (``component``) that each linked ``node`` reaches over ``links`` (``a``, ``b``).

    Every round a node takes the smallest component among its neighbours',
    then that component's own one, so paths halve; rounds end when none changes.
    """
    edges = checkpointed(links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    labels = checkpointed(edges.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component")))
    while True:
        heard = edges.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("component").alias("heard"))
        lower = labels.join(heard, "node").select("node", "component", F.least("component", "heard").alias("lower"))
        beyond = labels.select(F.col("node").alias("lower"), F.col("component").alias("beyond"))
        new = checkpointed(lower.join(beyond, "lower").select("node", "component", F.least("lower", "beyond").alias("new")))
        if new.where("new != component").isEmpty():
            return labels
        labels = new.select("node", F.col("new").alias("component"))


def _joined(found: DataFrame, links: DataFrame) -> DataFrame:
    """``found`` (``node``, ``component``) after ``links`` between nodes ``a`` and ``b``.

    Only components are linked, so their graph stays small.
    """
    first, second = (found.withColumnsRenamed({"node": side, "component": f"component_{side}"}) for side in "ab")
    links = links.join(first, "a").join(second, "b")
    lower = components(links.select(F.col("component_a").alias("a"), F.col("component_b").alias("b")))
    lower = lower.select(F.col("component").alias("lower"), F.col("node").alias("component"))
    return checkpointed(found.join(lower, "component", "left").select("node", F.coalesce("lower", "component").alias("component")))


def _roots(parents: DataFrame) -> DataFrame:
    """Per ``node`` the last node of its chain of parents (``component``).

    A node's parent is smaller than itself, or itself.  Every round halves
    the chains; rounds end when none changes.
    """
    while True:
        above = parents.select(F.col("node").alias("component"), F.col("component").alias("above"))
        new = checkpointed(parents.join(above, "component").select("node", "component", "above"))
        if new.where("above != component").isEmpty():
            return parents
        parents = new.select("node", F.col("above").alias("component"))


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets share at least ``percent`` of their union.

    Takes ``doc_id`` and ``text``; returns per row ``doc_id``, ``text_hash``
    (``xxhash64`` of the text), ``n_shingles``, ``component`` (a number for the
    group), ``component_id``, the smallest ``doc_id`` in it, and ``kept``, true
    for the document with that id.  Texts without words are linked with
    nothing: they are kept and have no ``component``.  NULL ids never name a
    component unless all its ids are NULL; such rows are kept.
    """
    signed = checkpointed(_signatures(docs, size))
    nodes = checkpointed(
        signed.where("node is not null")
        .groupBy("node")
        .agg(F.min(F.struct("doc_id", "text_hash", "n_shingles", "pairs")).alias("of"), F.min("doc_id").alias("least_id"))
        .select("node", "of.*", "least_id")
    )
    linked = F.col("shared") * 100 >= F.col("total") * percent

    rows = _table_rows(nodes.select("node", "pairs"))
    groups = checkpointed(rows.groupBy("key").agg(F.min("node").alias("a"), F.count(F.lit(1)).alias("n")).where("n > 1").select("key", "a"))
    # The smallest node that each node meets in any table, often itself.
    stars = checkpointed(rows.join(groups, "key").groupBy(F.col("node").alias("b")).agg(F.min("a").alias("a")))
    # Only nodes that meet others need their texts compared.
    active = nodes.join(stars.select(F.col("b").alias("node")), "node")
    texts = checkpointed(_packed_texts(docs, active.select("node", "doc_id", "text_hash")))
    compared = _compared(stars.where("a != b").select("a", "b"), texts, size)
    # A node has one link to a smaller node at most: the links are a forest.
    own = active.select("node").join(compared.where(linked).select(F.col("b").alias("node"), "a"), "node", "left")
    found = _roots(checkpointed(own.select("node", F.coalesce("a", "node").alias("component"))))

    rows = _table_rows(active.select("node", "n_shingles", "pairs").join(found, "node"))
    meeting = checkpointed(_mixed(rows.select("key", "half", "place", "node", "component", "n_shingles")))
    sets = _sets(texts.join(meeting.select("node").distinct(), "node", "left_semi"), size).join(active.select("node", "pairs"), "node")
    found = _joined(found, checkpointed(_meeting_links(meeting, sets, percent)))

    placed = nodes.join(found, "node", "left").select("node", "least_id", F.coalesce("component", "node").alias("component"))
    names = placed.groupBy("component").agg(F.min("least_id").alias("component_id"))
    named = checkpointed(placed.join(names, "component").select("node", "component", "component_id"))
    return signed.join(named, "node", "left").select(
        "doc_id",
        "text_hash",
        "n_shingles",
        "component",
        F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
    ).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def distinct_documents(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near duplicates.

    The one with the smallest ``doc_id`` stays (NULL last, ties by text hash);
    of exactly repeated rows one stays.  Documents without words all stay.
    """
    found = near_duplicates(docs, size, percent)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("without"), "doc_id", "text_hash")).alias("first")
    chosen = found.where("component is not null").groupBy("component").agg(first).select("first.doc_id", "first.text_hash")
    wordless = found.where("component is null").select("doc_id", "text_hash").distinct()
    # NULL ids are equal inside a struct.
    key = F.struct(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"))
    staying = checkpointed(chosen.unionByName(wordless).select(F.struct("doc_id", "text_hash").alias("row_key")))
    return docs.withColumn("row_key", key).join(staying, "row_key", "left_semi").dropDuplicates(["row_key"]).drop("row_key")
