"""Continuous ingestion of delivered lines and continuous business upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from revlens.operators.feeds import parse_feed, quarantined_lines, valid_feed_rows
from revlens.schemas import BUSINESS_COLUMNS
from revlens.sources.workspace import path_exists
from revlens.streaming.tables import claim_table, stream_id

BATCH_PREFIX = "batch_id="
#: Businesses in a bucket of a new table, about; small tables have ``LEAST_BUCKETS``.
BUCKET_ROWS = 100_000
LEAST_BUCKETS = 8


def _start(stream: DataFrame, fn, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def ingest_feed(
    lines: DataFrame,
    kind: str,
    table_path: str,
    quarantine_path: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Parse a stream of delivered lines of one kind into a table and a quarantine.

    ``lines`` is a streaming DataFrame of (source_file, line_no, line). Each
    micro-batch is parsed like the batch loader; valid rows go to
    ``table_path`` and invalid lines, with their reason, to
    ``quarantine_path``, both in the batch's own folder. The checkpoint
    records which input each batch covered, so a restart neither loses nor
    repeats lines. Streams with other checkpoints can feed the same table;
    each has folders of its own.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_feed(batch, kind).persist()
        try:
            own = f"stream={stream_id(batch.sparkSession)}/{BATCH_PREFIX}{batch_id}"
            valid_feed_rows(parsed, kind).write.mode("overwrite").parquet(f"{table_path}/{own}")
            quarantined_lines(parsed).write.mode("overwrite").parquet(f"{quarantine_path}/{own}")
        finally:
            parsed.unpersist()

    return _start(lines, write, checkpoint, available_now)


def merge_business_versions(current: DataFrame, delivered: DataFrame) -> DataFrame:
    """Keep, per business_id, the row with the greatest (source_file, line_no).

    ``current`` and ``delivered`` both carry the business columns plus
    source_file and line_no; rows of the starting table have null
    provenance and so lose to any delivered version.
    """
    cols = list(BUSINESS_COLUMNS)
    both = current.select(*cols, "source_file", "line_no").unionByName(
        delivered.select(*cols, "source_file", "line_no")
    )
    best = both.groupBy("business_id").agg(
        F.max(F.struct("source_file", "line_no", F.struct(*cols).alias("row"))).alias("m")
    )
    return best.select("m.row.*", "m.source_file", "m.line_no")


def business_bucket(buckets: int):
    """Hash bucket of a business_id in the versioned business table."""
    return F.pmod(F.xxhash64(F.col("business_id")), F.lit(buckets)).cast("int")


def table_buckets(spark, table_path: str, businesses: DataFrame, buckets: int | None = None) -> int:
    """Bucket count of a versioned business table, fixed when the table is created.

    The count is kept in ``<table>/layout``. A new table takes ``buckets``,
    or else one for each ``BUCKET_ROWS`` of its starting ``businesses``, as every
    bucket that a batch touches costs a folder and a file. A table that starts small and is to
    grow large needs more; an existing table keeps its own.
    """
    layout = f"{table_path}/layout"
    if path_exists(spark, layout):
        return spark.read.schema("buckets int").parquet(layout).first()["buckets"]
    chosen = buckets or max(LEAST_BUCKETS, -(-businesses.count() // BUCKET_ROWS))
    spark.range(1).select(F.lit(chosen).cast("int").alias("buckets")).write.mode("overwrite").parquet(layout)
    return chosen


def _versions(spark, table_path: str, before: int | None = None) -> dict[int, int]:
    """Current version (batch id) of every bucket rewritten so far, at most one row per bucket."""
    manifest = f"{table_path}/manifest"
    if not path_exists(spark, manifest):
        return {}
    log = spark.read.schema("bucket int, batch_id bigint").parquet(manifest)
    if before is not None:
        log = log.where(F.col("batch_id") < before)
    latest = log.groupBy("bucket").agg(F.max("batch_id").alias("v"))
    return {r["bucket"]: r["v"] for r in latest.collect()}


def read_business_table(
    spark,
    table_path: str,
    businesses: DataFrame,
    before: int | None = None,
    only: list[int] | None = None,
) -> DataFrame:
    """The business table kept by ``upsert_business_stream``.

    Buckets never rewritten come from the starting ``businesses``; the
    others from their newest version folder. ``before`` reads the table as
    it was before that batch; ``only`` restricts it to some buckets.
    """
    buckets = table_buckets(spark, table_path, businesses)
    start = businesses.select(
        *BUSINESS_COLUMNS,
        F.lit(None).cast("string").alias("source_file"),
        F.lit(None).cast("bigint").alias("line_no"),
    ).withColumn("bucket", business_bucket(buckets))
    versions = _versions(spark, table_path, before)
    if only is not None:
        versions = {k: v for k, v in versions.items() if k in set(only)}
        start = start.where(F.col("bucket").isin(list(only)))
    current = start.where(~F.col("bucket").isin(list(versions)))
    if versions:
        paths = [f"{table_path}/data/bucket={k}/v={v}" for k, v in sorted(versions.items())]
        rewritten = (
            spark.read.schema(StructType(list(start.schema.fields) + [StructField("v", LongType())]))
            .option("basePath", f"{table_path}/data")
            .parquet(*paths)
            .drop("v")
        )
        current = current.unionByName(rewritten)
    return current


def upsert_business_stream(
    lines: DataFrame,
    businesses: DataFrame,
    table_path: str,
    quarantine_path: str,
    checkpoint: str,
    available_now: bool = True,
    buckets: int | None = None,
) -> StreamingQuery:
    """Merge a stream of delivered business lines into the business table.

    The table is split into hash buckets of business_id (``buckets``, fixed
    when the table is created; see ``table_buckets``), each kept as versions ``data/bucket=<k>/v=<batch id>``. Batch n merges its
    valid lines into the current rows of only the buckets they touch and
    writes those buckets as version n, so a batch costs the size of the
    buckets it changes, not of the table. The batch's touched buckets are
    then recorded in ``manifest/batch_id=<n>``; a bucket's current version
    is its newest recorded one. The latest version of a business is decided
    by (source_file, line_no), not by arrival, so the result does not depend
    on how lines were split into batches. A batch run again after a restart
    reads the table as it was before the batch and overwrites the same
    version folders, so replays change nothing. The table belongs to one
    checkpoint; a stream with another one is refused.
    """
    spark = lines.sparkSession
    buckets = table_buckets(spark, table_path, businesses, buckets)

    def write(batch: DataFrame, batch_id: int) -> None:
        claim_table(batch.sparkSession, table_path)
        parsed = parse_feed(batch, "businesses").persist()
        try:
            quarantined_lines(parsed).write.mode("overwrite").parquet(
                f"{quarantine_path}/{BATCH_PREFIX}{batch_id}"
            )
            valid = valid_feed_rows(parsed, "businesses").withColumn(
                "bucket", business_bucket(buckets)
            ).persist()
            # At most `buckets` distinct values reach the driver.
            touched = sorted(r["bucket"] for r in valid.select("bucket").distinct().collect())
            if touched:
                current = read_business_table(
                    spark, table_path, businesses, before=batch_id, only=touched
                )
                merged = merge_business_versions(current, valid).withColumn(
                    "bucket", business_bucket(buckets)
                )
                (
                    merged.withColumn("v", F.lit(batch_id).cast("bigint"))
                    .repartition(F.col("bucket"))
                    .write.mode("overwrite")
                    .option("partitionOverwriteMode", "dynamic")
                    .partitionBy("bucket", "v")
                    .parquet(f"{table_path}/data")
                )
            # The manifest is written last: a batch that stops before this
            # point leaves versions no reader looks at, and its rerun replaces them.
            valid.select("bucket").distinct().write.mode("overwrite").parquet(
                f"{table_path}/manifest/{BATCH_PREFIX}{batch_id}"
            )
            valid.unpersist()
        finally:
            parsed.unpersist()

    return _start(lines, write, checkpoint, available_now)
