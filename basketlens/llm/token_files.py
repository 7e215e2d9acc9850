"""Writing tokenised documents to compact segment files and reading them back.

Documents are range-partitioned by id; every task writes the segments of its
range.  A file's folder names its range, the position of its first token in
that range and its token count, so a listing alone tells where each segment
starts in the whole corpus.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.rows import batches_of
from basketlens.llm.token_codec import Segment, encode_segment
from basketlens.llm.tokens import encoder, share_tokenizer


def write_token_files(
    docs: DataFrame, folder: str, tokenizer: str | None = None, end_id: int = 2, segment_tokens: int = 2_000_000
) -> None:
    """Tokenise ``docs`` (``doc_id``, ``text``), add ``end_id`` to each and write them in ascending id order.

    NULL ids come first; rows that share an id are ordered by their texts'
    hashes.  A NULL or empty text is just the end id.  A segment closes once
    it holds ``segment_tokens``, so a task's memory follows that and the
    longest document.
    """
    shared = share_tokenizer(docs.sparkSession, tokenizer)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(shared).encode, end_id.to_bytes(4, "little")
        part, first = TaskContext.get().partitionId(), 0
        doc_ids, held, tokens = [], [], 0

        def closed() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(held), "<u4")
            data = encode_segment(doc_ids, [len(x) // 4 for x in held], ids)
            return pa.RecordBatch.from_pydict({"part": [part], "first": [first], "tokens": [tokens], "value": [data]})

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                doc_ids.append(doc_id)
                held.append(encode(text.as_py() or "") + end)
                tokens += len(held[-1]) // 4
                if tokens >= segment_tokens:
                    yield closed()
                    first, doc_ids, held, tokens = first + tokens, [], [], 0
        if held:
            yield closed()

    order = [F.col("doc_id").asc_nulls_first(), F.col("tie")]
    ranged = (
        docs.select(F.col("doc_id").cast("long"), "text")
        .withColumn("tie", F.xxhash64("text"))
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .select("doc_id", "text")
    )
    segments = ranged.mapInArrow(write, "part long, first long, tokens long, value binary")
    # The text writer ends a file with a separator, which readers ignore.
    segments.withColumn("value", F.col("value").cast("string")).write.partitionBy("part", "first", "tokens").text(folder)


def read_token_files(spark: SparkSession, folder: str, ids: bool = True) -> DataFrame:
    """One row per document of the files in ``folder``.

    ``start`` counts the tokens of all documents before it; ``ids`` are
    little-endian unsigned 32-bit integers (NULL unless asked for) and
    ``ids_crc32`` their checksum.  No rows if the folder holds no file.
    """
    schema = pa.schema([("part", pa.int64()), ("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()),
                        ("ids_crc32", pa.int64()), ("ids", pa.binary())])
    kinds = "part long, doc_id long, start long, n_tokens long, ids_crc32 long, ids binary"
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)
    if "part" not in files.columns:
        return spark.createDataFrame([], kinds).drop("part")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for batch in batches:
                for part, start, data in zip(*(c.to_pylist() for c in batch.columns)):
                    segment = Segment(data)
                    tokens, at = segment.decode().astype("<u4").tobytes(), 0
                    for doc_id, n in segment.documents():
                        own = tokens[4 * at : 4 * (at + n)]
                        yield part, doc_id, start + at, n, zlib.crc32(own), own if ids else None
                        at += n

        yield from batches_of(rows(), schema, 1024)

    # One row for each range of ids: as many as the writing job had tasks.
    sizes = files.groupBy("part").agg(F.sum(F.col("tokens").cast("long"))).orderBy("part").collect()
    before = accumulate((n for _, n in sizes), initial=0)
    offsets = spark.createDataFrame([(part, n) for (part, _), n in zip(sizes, before)], "part long, before long")
    docs = files.select(F.col("part").cast("long"), F.col("first").cast("long"), "content").mapInArrow(read, kinds)
    return docs.join(F.broadcast(offsets), "part").select(
        "doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32", "ids"
    )
