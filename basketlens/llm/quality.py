"""Scoring text quality with two compression dictionaries.

One zstandard dictionary is built from labelled good texts, one from bad
texts.  A text that compresses better with the good one resembles good
texts.  A logistic curve turns the difference of the two compressed sizes,
per byte of text, into the probability that a text is good.  Texts are
compressed in short blocks, as later parts of a long one would otherwise
refer to its own start instead of the dictionaries.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketlens.llm.rows import as_bytes, with_computed

LEVEL = 3
PIECE = 2_000
BLOCK = 1_500
FOLDS = 4
# Very short texts differ by much more per byte; beyond this it says no more.
LARGEST_DIFFERENCE = 0.2


@dataclass(frozen=True)
class QualityModel:
    """Both dictionaries, and the logistic curve over the size difference."""

    good: bytes
    bad: bytes
    slope: float
    intercept: float

    def scorer(self):
        """A function from a text to the probability that it is good."""
        difference = _size_difference(self.good, self.bad)
        return lambda text: float(_logistic(self.slope * difference(text) + self.intercept))


def _logistic(x):
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def _size_difference(good: bytes, bad: bytes):
    """How many bytes less a text takes with the good dictionary, per byte, within
    ``LARGEST_DIFFERENCE`` either way; 0 if empty."""
    packers = [
        zstandard.ZstdCompressor(level=LEVEL, dict_data=zstandard.ZstdCompressionDict(d), write_content_size=False, write_dict_id=False)
        for d in (good, bad)
    ]

    def difference(text: bytes) -> float:
        blocks = [text[i : i + BLOCK] for i in range(0, len(text), BLOCK)]
        good_size, bad_size = (sum(len(p.compress(b)) for b in blocks) for p in packers)
        return min(max((bad_size - good_size) / max(1, len(text)), -LARGEST_DIFFERENCE), LARGEST_DIFFERENCE)

    return difference


def _dictionary(texts: list[bytes], size: int) -> bytes:
    pieces = [t[i : i + PIECE] for t in texts for i in range(0, len(t), PIECE)]
    try:
        return zstandard.train_dictionary(size, pieces).as_bytes()
    except zstandard.ZstdError:  # too few texts to choose from: use them all
        return b"".join(pieces)[-size:] or b"\n" * 8


def _fit_curve(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Weighted logistic regression on one feature by Newton's method, with a slight ridge."""
    scale = float(np.std(x)) or 1.0
    rows = np.column_stack([x / scale, np.ones_like(x)])
    beta = np.zeros(2)
    for _ in range(50):
        p = _logistic(rows @ beta)
        gradient = rows.T @ (weight * (y - p)) - 1e-3 * beta
        hessian = (rows * (weight * p * (1 - p))[:, None]).T @ rows + 1e-3 * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        beta += step
        if np.abs(step).max() < 1e-9:
            break
    return float(beta[0] / scale), float(beta[1])


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = 1500, longest: int = 100_000, size: int = 32_768) -> QualityModel:
    """Fit the classifier on labelled documents.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad; NULL is
    unlabelled).  Of each class the ``sample`` labelled ids with the lowest
    hash are taken, one text each and none of over ``longest`` characters,
    which bounds what reaches the driver.  The curve is fitted to texts that the
    dictionaries have not seen: each quarter is measured with dictionaries of
    the others.  It is weighted to the classes' shares among all labels.  If a
    class has fewer than two texts, every score is the share of good labels.
    """
    known = labels.where("doc_id is not null and quality in (0, 1)").select("doc_id", F.col("quality").cast("int").alias("quality"))
    counts = {row["quality"]: row["count"] for row in known.groupBy("quality").count().collect()}
    picked = None
    for quality in (0, 1):
        part = known.where(F.col("quality") == quality).dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
        picked = part if picked is None else picked.unionByName(part)
    texts = docs.select("doc_id", F.col("text")).where(F.length("text").between(1, longest))
    texts = texts.join(F.broadcast(picked), "doc_id").groupBy("doc_id", "quality").agg(F.min("text").alias("text"))
    rows = texts.select("doc_id", "quality", F.col("text").cast("binary")).collect()
    rows.sort(key=lambda r: (r["doc_id"], r["text"]))
    texts_of = {q: [bytes(t) for _, quality, t in rows if quality == q] for q in (0, 1)}
    total = sum(counts.values())
    if min(map(len, texts_of.values())) < 2:
        share = (counts.get(1, 0) + 1) / (total + 2)
        return QualityModel(b"\n" * 8, b"\n" * 8, 0.0, float(np.log(share / (1 - share))))

    seen = []
    for fold in range(FOLDS):
        others = {q: [t for i, t in enumerate(x) if i % FOLDS != fold] for q, x in texts_of.items()}
        difference = _size_difference(_dictionary(others[1], size), _dictionary(others[0], size))
        for quality, own in texts_of.items():
            seen += [(difference(t), quality, counts[quality] / total / len(own)) for t in own[fold::FOLDS]]
    x, y, weight = (np.array(c, float) for c in zip(*seen))
    good, bad = (_dictionary(texts_of[q], size) for q in (1, 0))
    return QualityModel(good, bad, *_fit_curve(x, y, weight * len(seen)))


def score_quality(docs: DataFrame, model: QualityModel, threshold: float = 0.3) -> DataFrame:
    """Add ``score`` (0 to 1, higher is better) and ``predicted`` (1 if the
    score reaches ``threshold``) to every document.

    Only the ``text`` column counts.  NULL and empty texts get the curve's
    value for no difference.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        score = shared.value.scorer()
        return lambda texts: [pa.array([score(t) for t in as_bytes(texts)], pa.float64())]

    scored = with_computed(docs, "text", [("score", T.DoubleType())], start)
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def held_out(doc_id: Column) -> Column:
    """True for the fifth of ids kept from training, by their text's CRC-32."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))
