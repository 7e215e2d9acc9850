"""From raw documents to packed training sequences.

Five stages run one after the other; each result is written as Parquet and
read again, so a lost executor never repeats more than one stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm import decontamination, near_duplicates, packing, quality, repeated_text
from basketlens.session import work_folder
from basketlens.sources.tables import table_path


def _bare(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and all other columns as one, so that no name clashes with a stage's own."""
    others = F.struct(F.col("doc_id"), *[F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")])
    return docs.select("doc_id", "text", others.alias("carried_columns"))


def _whole(found: DataFrame, docs: DataFrame, **changed: Column) -> DataFrame:
    """``found`` with the columns of ``docs`` again, some of them ``changed``."""
    carried = {c: F.col("text") if c == "text" else F.col("carried_columns").getField(c) for c in docs.columns}
    return found.select(*[changed.get(c, own).alias(c) for c, own in carried.items()])


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier, trained on the labelled ones, does not reject."""
    labels = spark.read.parquet(table_path(sf_dir, "labels")).select("doc_id", "quality")
    scored = quality.score_quality(_bare(docs), quality.fit_quality(docs, labels))
    return _whole(scored.where("predicted = 1"), docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80 percent of its five-word shingles."""
    return _whole(near_duplicates.distinct_documents(_bare(docs)), docs)


def cut_repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the strings of 200 bytes that occur more than once.

    Those left without any text are dropped.
    """
    cut = repeated_text.remove_repeats(_bare(docs), as_text=True).where("n_bytes = 0 or kept != ''")
    return _whole(cut.withColumn("text", F.col("kept")), docs, n_chars=F.length("text").cast("long"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in which no window of a benchmark item occurs."""
    items = spark.read.parquet(table_path(sf_dir, "benchmark")).select("item_id", "text")
    return _whole(decontamination.find_contamination(_bare(docs), items).where("size(hits) = 0"), docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces of the remaining documents, placed in training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality", keep_good_text),
    ("near duplicates", keep_one_of_each),
    ("repeated text", cut_repeated_text),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``sf_dir``.

    Every stage keeps the columns of ``documents``, whatever their names, until
    the last one returns the packed pieces.  A NULL text is judged like an
    empty one; if it stays, the third stage makes it one.
    Of repeated rows one stays.  Among near duplicates the smallest ``doc_id``
    stays, NULL last.  Without documents there are no pieces.
    """
    folder = work_folder(spark, "corpus")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
