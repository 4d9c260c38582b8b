"""Batch-keyed tables written by streaming queries, and how to read them."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

BATCH_COLUMN = "batch_id"
STREAM_COLUMN = "stream"


def file_stream_path(path: str) -> str:
    """A path the file stream source accepts: a single file is turned into a one-file glob."""
    head, _, last = path.rstrip("/").rpartition("/")
    if last.endswith(".parquet") and not any(ch in last for ch in "*?[{"):
        return f"{head}/{{{last}}}"
    return path


def stream_id(spark: SparkSession) -> str:
    """Inside a micro-batch: the id that the query's checkpoint gives it, the same after restarts."""
    return spark.sparkContext.getLocalProperty("sql.streaming.queryId")


def claim_table(spark: SparkSession, path: str) -> None:
    """Inside a micro-batch: refuse a table that was written with another checkpoint.

    Batches count from 0 in a new checkpoint, and running totals start anew,
    so they must not mix with those of another one.
    """
    jvm, own = spark.sparkContext._jvm, stream_id(spark)
    folder = jvm.org.apache.hadoop.fs.Path(f"{path}/_written_by")
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [f.getPath().getName() for f in fs.listStatus(folder)] if fs.exists(folder) else []
    if any(name != own for name in names):
        raise ValueError(f"{path} belongs to a stream with another checkpoint; use that one or a new table")
    if not names:
        fs.mkdirs(jvm.org.apache.hadoop.fs.Path(folder, own))


def batch_writer(path: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch function writing each micro-batch to its own replaceable folder.

    The table belongs to one checkpoint; a stream with another one is refused.
    """

    def write(df: DataFrame, batch_id: int) -> None:
        claim_table(df.sparkSession, path)
        df.write.mode("overwrite").parquet(f"{path}/{BATCH_COLUMN}={batch_id}")

    return write


def with_batch_schema(schema: StructType) -> StructType:
    return StructType(list(schema.fields) + [StructField(BATCH_COLUMN, LongType())])


def read_batches(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Every row written by a batch writer, with its ``batch_id``."""
    return spark.read.schema(with_batch_schema(schema)).parquet(path)


def read_appended(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Rows of an append-only table, of all batches and streams, without their columns."""
    fields = [*with_batch_schema(schema).fields, StructField(STREAM_COLUMN, StringType())]
    return spark.read.schema(StructType(fields)).parquet(path).drop(BATCH_COLUMN, STREAM_COLUMN)


def read_latest_per_key(
    spark: SparkSession, path: str, schema: StructType, keys: Sequence[str]
) -> DataFrame:
    """Current value of each key in a changelog of updated rows: its latest batch wins."""
    values = [f.name for f in schema.fields if f.name not in keys]
    log = read_batches(spark, path, schema)
    latest = log.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("v")
    )
    return latest.select(*keys, *[F.col(f"v.{v}").alias(v) for v in values])


__all__ = [
    "BATCH_COLUMN",
    "batch_writer",
    "claim_table",
    "file_stream_path",
    "read_appended",
    "read_batches",
    "read_latest_per_key",
    "stream_id",
]
