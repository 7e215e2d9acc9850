"""Ranked lexical search of whole texts, term at a time with limited accumulators.

Every task scores its own documents for all items of a group, so texts are
never shuffled.  An item's terms are taken rarest first.  Each document that
holds one gets an accumulator, until all remaining terms together could not
lift a new document to the k-th best score so far; from there on only
existing accumulators are updated.  What a task returns is exact for its
documents, so the best of all tasks are the best of all documents.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.llm.rows import batches_of, first_rows

# Bytes of items searched for in one pass over the documents; they are sent to every task.
GROUP_BYTES = 16_000_000
_SIGNS = bytes(range(0x30)) + bytes(range(0x3A, 0x41)) + bytes(range(0x5B, 0x61)) + bytes(range(0x7B, 0x80))
_LOWER = bytes(range(65, 91))
_TERMS = bytes.maketrans(_SIGNS + _LOWER, b" " * len(_SIGNS) + _LOWER.lower())


def terms(text: bytes) -> list[bytes]:
    """Runs of ASCII letters, digits and all other characters beyond ASCII; A-Z are lower-cased."""
    return text.translate(_TERMS).split()


class Statistics:
    """How many documents have terms, how many terms they have, and how many hold each searched one."""

    def __init__(self, documents: int, total: int, holders: dict[bytes, int]) -> None:
        self.documents, self.total = documents, total
        self.weights = {t: math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) for t, df in holders.items()}
        # Terms that add nothing to a score are left out.
        found = sorted((t for t, w in self.weights.items() if w > 0), key=lambda t: (holders[t], t))
        self.numbers = {t: i for i, t in enumerate(found)}

    def length_part(self, n: int) -> int:
        """Percent that a document's length counts: 100 for the average one."""
        return 50 + 50 * n * self.documents // self.total


def _texts(docs: DataFrame) -> DataFrame:
    return docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))


def _statistics(docs: DataFrame, vocabulary: set[bytes]) -> Statistics:
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    schema = pa.schema([("term", pa.binary()), ("documents", pa.int64()), ("total", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searched, holders, documents, total = shared.value, Counter(), 0, 0
        for batch in batches:
            for text in batch.column(1):
                found = terms(text.as_py() or b"")
                documents += bool(found)
                total += len(found)
                holders.update(searched.intersection(found))
        yield from batches_of(iter([(None, documents, total), *((t, n, 0) for t, n in holders.items())]), schema)

    counted = _texts(docs).mapInArrow(count, "term binary, documents long, total long")
    rows = counted.groupBy("term").agg(F.sum("documents"), F.sum("total")).collect()  # one for each searched term
    holders = {bytes(term): n for term, n, _ in rows if term is not None}
    documents, total = next(((n, total) for term, n, total in rows if term is None), (0, 0))
    return Statistics(documents, total, holders)


class Postings:
    """What each searched term adds to the scores of some documents."""

    def __init__(self, texts: list[bytes], stats: Statistics) -> None:
        numbers, held, counts, sizes, parts = stats.numbers, [], [], [], []
        for text in texts:
            found = terms(text)
            searched = Counter(map(numbers.get, found))
            searched.pop(None, None)
            held.extend(searched.keys())
            counts.extend(searched.values())
            sizes.append(len(searched))
            parts.append(stats.length_part(len(found)) if searched else 0)
        term, times = np.array(held, np.int64), np.array(counts, np.int64)
        document = np.repeat(np.arange(len(texts)), sizes)
        order = np.argsort(term, kind="stable")
        weights = np.array([stats.weights[t] for t in numbers], np.int64)
        added = 1_000_000_000 * times // (1000 * times + 20 * np.array(parts, np.int64)[document]) * weights[term]
        self.size, self.document, self.added = len(texts), document[order], added[order]
        self.starts = np.searchsorted(term[order], np.arange(len(numbers) + 1))
        present = np.flatnonzero(np.diff(self.starts))
        self.most = np.zeros(len(numbers), np.int64)
        if len(present):
            self.most[present] = np.maximum.reduceat(self.added, self.starts[present])

    def scores(self, item: np.ndarray, best: int, k: int) -> np.ndarray:
        """Scores of all documents for the terms ``item``, rarest first.

        A document that can reach neither ``best`` nor the k-th best of these
        documents may have none.
        """
        item = item[self.most[item] > 0]
        bounds = np.cumsum(self.most[item][::-1])[::-1]
        scores, creating = np.zeros(self.size, np.int64), True
        for term, bound in zip(item.tolist(), bounds.tolist()):
            document, added = (x[self.starts[term] : self.starts[term + 1]] for x in (self.document, self.added))
            if creating:
                if bound >= best and self.size > k and bound < scores.max():
                    best = max(best, int(np.partition(scores, -k)[-k]))
                creating = bound >= best
            if not creating:
                known = scores[document] > 0
                document, added = document[known], added[known]
            scores[document] += added  # a document is listed once for each term
        return scores


def _search_group(docs: DataFrame, items: dict[int, set[bytes]], k: int) -> DataFrame:
    """The best ``k`` documents of every task for each item."""
    stats = _statistics(docs, set().union(*items.values()))
    wanted = {i: np.array(sorted(stats.numbers[t] for t in found if t in stats.numbers), np.int64) for i, found in items.items()}
    shared = docs.sparkSession.sparkContext.broadcast((stats, wanted))
    schema = pa.schema([("item_id", pa.int64()), ("doc_id", pa.int64()), ("score", pa.int64())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stats, wanted = shared.value
        nothing = np.empty(0, np.int64)
        best = {i: (nothing, nothing) for i in wanted}  # scores and documents, best first
        for batch in batches:
            ids = batch.column(0).to_numpy()
            postings = Postings([x.as_py() or b"" for x in batch.column(1)], stats)
            for i, item in wanted.items():
                least = int(best[i][0][-1]) if len(best[i][0]) == k else 1
                scores = postings.scores(item, least, k)
                new = np.flatnonzero(scores >= least)
                score, document = (np.concatenate(x) for x in zip(best[i], (scores[new], ids[new])))
                order = np.lexsort((document, -score))[:k]
                best[i] = score[order], document[order]
        rows = ((i, d, s) for i, found in best.items() for s, d in zip(*(x.tolist() for x in found)))
        yield from batches_of(rows, schema)

    return _texts(docs).mapInArrow(search, "item_id long, doc_id long, score long")


def search_documents(docs: DataFrame, items: DataFrame, k: int = 50, group_bytes: int = GROUP_BYTES) -> DataFrame:
    """The ``k`` documents that match each item best, by the words they share.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and
    ``text``.  A rare term counts more than a common one, repeats count less
    and less, and long documents need more of them.  Scores are integers, so
    they don't depend on the order in which anything is added.

    Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``; equal
    scores are in ascending order of ``doc_id``.  Documents without a common
    term are not returned, so an item may have fewer rows, or none.  A NULL
    text has no terms; rows without an id don't count.  Repeated documents are
    ranked each, and rows with one ``item_id`` are one item.

    Items are searched for in groups of ``group_bytes`` bytes, each with two
    passes over the documents.
    """
    items = items.where("item_id is not null and text is not null")
    items = items.select(F.col("item_id").cast("long"), F.col("text").cast("binary"))
    groups = math.ceil((items.agg(F.sum(F.length("text"))).first()[0] or 1) / group_bytes)
    found = None
    for group in range(groups):
        searched: dict[int, set[bytes]] = {}
        for item_id, text in items.where(F.pmod(F.xxhash64("item_id"), F.lit(groups)) == group).toLocalIterator():
            searched.setdefault(item_id, set()).update(terms(bytes(text)))
        if searched:
            best = _search_group(docs, searched, k)
            found = best if found is None else found.unionByName(best)
    if found is None:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    order = [F.col("score").desc(), F.col("doc_id")]
    return first_rows(found, ["item_id"], order, k, "rank").select("item_id", "rank", "doc_id", "score")
