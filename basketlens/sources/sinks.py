"""Writers: Parquet tables that cut lineage, and CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when a finished table (with its _SUCCESS marker) is at ``path``."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/_SUCCESS")
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as Parquet and return a fresh read of it.

    Reading the written table back cuts the lineage: later steps, and any
    task retried after an executor loss, start from the shared files rather
    than recomputing the plan.
    """
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def cached_table(spark: SparkSession, path: str, build) -> DataFrame:
    """Return the finished table at ``path``, building it first if absent.

    ``build`` is a zero-argument callable returning the DataFrame to write.
    A rerun after a stop finds finished tables and does not redo them.
    """
    if not table_exists(spark, path):
        build().write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def export_csv(df: DataFrame, path: str) -> str:
    """Write ``df`` as CSV files with a header row and no index column.

    Arrays are joined with ``|`` since CSV has no list type.
    """
    from pyspark.sql import functions as F
    from pyspark.sql import types as T

    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, T.ArrayType):
            cols.append(F.array_join(F.col(field.name), "|").alias(field.name))
        else:
            cols.append(F.col(field.name))
    (
        df.select(*cols)
        .write.mode("overwrite")
        .option("header", True)
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
        .csv(path)
    )
    return path


def input_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A short hash of the paths with their sizes and modification times.

    Jobs that store expensive results (trained models, staged tables) key
    them by it, so a rerun over unchanged inputs finds them and changed
    inputs get fresh ones.
    """
    import hashlib

    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = []
    for p in paths:
        hp = jvm.org.apache.hadoop.fs.Path(p)
        fs = hp.getFileSystem(conf)
        status = fs.getFileStatus(hp)
        summary = fs.getContentSummary(hp)
        parts.append(f"{status.getPath().toString()}|{summary.getLength()}|{status.getModificationTime()}")
    return hashlib.sha1("\n".join(parts).encode()).hexdigest()[:16]
