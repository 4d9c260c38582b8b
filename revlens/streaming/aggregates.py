"""Running aggregates over streams of reviews and edges.

Counts are Structured Streaming aggregations whose state lives in the
query's checkpoint, partitioned by key across the cluster. Each micro-batch
emits only the keys it changed (update mode) and appends them to a changelog
table; the current count of a key is its row from the newest batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from revlens.functions import utc_year
from revlens.streaming.tables import batch_writer

#: Most state partitions of a new stream.
STATE_PARTITIONS = 64
_PARTITIONS = "spark.sql.shuffle.partitions"


def start_changelog(
    updates: DataFrame, path: str, checkpoint: str, mode: str = "update", available_now: bool = True,
    state_partitions: int = STATE_PARTITIONS,
) -> StreamingQuery:
    """Write a streaming aggregate's per-batch output to a batch-keyed table.

    A new checkpoint splits the state by key into as many partitions as the session shuffles
    into, but at most ``state_partitions``. Each batch runs a task for every one of them, and each
    task reports on all of them to the driver, so that traffic grows with the square of their
    number. State of many millions of keys may need more. An old checkpoint keeps its own number.
    """
    writer = (
        updates.writeStream.outputMode(mode)
        .foreachBatch(batch_writer(path))
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    conf = updates.sparkSession.conf
    before = conf.get(_PARTITIONS)
    conf.set(_PARTITIONS, min(int(before), state_partitions))  # the stream copies the session's settings as it starts
    try:
        return writer.start()
    finally:
        conf.set(_PARTITIONS, before)


def reviews_per_year_updates(reviews: DataFrame) -> DataFrame:
    """Streaming (year, n_reviews); late rows are never dropped."""
    return reviews.groupBy(utc_year("review_date").alias("year")).agg(
        F.count(F.lit(1)).alias("n_reviews")
    )


def reviews_per_business_updates(reviews: DataFrame) -> DataFrame:
    """Streaming (business_id, n_reviews)."""
    return reviews.groupBy("business_id").agg(F.count(F.lit(1)).alias("n_reviews"))


def node_degree_updates(edges: DataFrame) -> DataFrame:
    """Streaming (direction, node, degree) of arriving edges."""
    ends = edges.select(
        F.explode(
            F.array(
                F.struct(F.lit("out").alias("direction"), F.col("src_user_id").alias("node")),
                F.struct(F.lit("in").alias("direction"), F.col("dst_user_id").alias("node")),
            )
        ).alias("e")
    ).select("e.direction", "e.node")
    return ends.groupBy("direction", "node").agg(F.count(F.lit(1)).alias("degree"))


def first_seen_users(reviews: DataFrame) -> DataFrame:
    """Streaming user_id values, each emitted once, when first seen.

    The set of users already seen is the deduplication state, spread over
    the state store's partitions by user_id.
    """
    return reviews.select("user_id").dropDuplicates(["user_id"])


def daily_review_updates(reviews: DataFrame, lateness: str = "3 days") -> DataFrame:
    """Streaming (day, n_reviews) per UTC day with a lateness bound.

    The watermark trails the newest review time by ``lateness``; a review
    older than the watermark when it arrives is dropped, and days behind the
    watermark stop changing.
    """
    events = reviews.where(F.col("review_date").isNotNull()).select(
        F.timestamp_seconds("review_date").alias("event_time")
    )
    counts = (
        events.withWatermark("event_time", lateness)
        .groupBy(F.window("event_time", "1 day"))
        .agg(F.count(F.lit(1)).alias("n_reviews"))
    )
    day = F.date_from_unix_date(F.floor(F.unix_seconds(F.col("window.start")) / 86400).cast("int"))
    return counts.select(day.alias("day"), "n_reviews")
