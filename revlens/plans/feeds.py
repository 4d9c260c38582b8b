"""Delivered-file jobs: line counts, parsing with quarantine, and merges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revlens.operators import feeds as ops
from revlens.operators import history
from revlens.operators.summaries import business_summary
from revlens.schemas import SCHEMAS
from revlens.sources import append_table, load_table, run_folder, write_table
from revlens.sources.tables import table_path


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "feed_lines")


def raw_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered line counted per file."""
    return ops.raw_line_counts(_lines(spark, data_dir))


def feed_data_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered lines without headers and blank lines."""
    return ops.feed_data_lines(_lines(spark, data_dir))


def _load_kind(spark: SparkSession, data_dir: str, kind: str, job: str) -> DataFrame:
    """Parse one kind, write valid rows to staging and bad lines to quarantine."""
    folder = run_folder(spark, job)
    parsed = ops.parse_feed(_lines(spark, data_dir), kind)
    write_table(ops.quarantined_lines(parsed), f"{folder}/quarantine")
    write_table(ops.valid_feed_rows(parsed, kind), f"{folder}/staging")
    return spark.read.parquet(f"{folder}/staging")


def load_business_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed business rows from delivered business files."""
    return _load_kind(spark, data_dir, "businesses", "load_business_feed")


def load_review_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed review rows from delivered review files."""
    return _load_kind(spark, data_dir, "reviews", "load_review_feed")


def load_friendship_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed edges from delivered friendship files."""
    return _load_kind(spark, data_dir, "friendships", "load_friendship_feed")


def upsert_business_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the business table merged with its delivered versions and return it."""
    folder = run_folder(spark, "upsert_business_feed")
    parsed = ops.parse_feed(_lines(spark, data_dir), "businesses")
    write_table(ops.quarantined_lines(parsed), f"{folder}/quarantine")
    merged = ops.upsert_businesses(
        load_table(spark, data_dir, "businesses"), ops.valid_feed_rows(parsed, "businesses")
    )
    write_table(merged, f"{folder}/businesses")
    return spark.read.parquet(f"{folder}/businesses")


def business_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every version of every business listing and return the history.

    The history is made from the listed businesses and all deliveries, so the same
    deliveries give the same table again. Invalid lines are quarantined with a reason.
    """
    folder = run_folder(spark, "business_history")
    parsed = ops.parse_feed(_lines(spark, data_dir), "businesses")
    write_table(ops.quarantined_lines(parsed), f"{folder}/quarantine")
    versions = history.business_history(load_table(spark, data_dir, "businesses"), ops.valid_feed_rows(parsed, "businesses"))
    return spark.read.parquet(write_table(versions, f"{folder}/business_history"))


def append_review_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The review table with newly delivered reviews appended.

    Only the new rows are written (to the run folder); the returned table is
    the stored review table followed by them, so the large table is never
    copied. ``append_delivered_reviews`` appends into a table folder in place.
    """
    folder = run_folder(spark, "append_review_feed")
    parsed = ops.parse_feed(_lines(spark, data_dir), "reviews")
    write_table(ops.quarantined_lines(parsed), f"{folder}/quarantine")
    reviews = load_table(spark, data_dir, "reviews")
    write_table(ops.new_reviews(reviews, ops.valid_feed_rows(parsed, "reviews")), f"{folder}/new_reviews")
    return reviews.unionByName(spark.read.schema(reviews.schema).parquet(f"{folder}/new_reviews"))


def append_delivered_reviews(
    spark: SparkSession,
    table_path: str,
    feed_lines: DataFrame,
    quarantine_path: str,
    staging_path: str,
) -> int:
    """Append the valid, not yet known reviews of ``feed_lines`` to the table at ``table_path``.

    Invalid lines are written to ``quarantine_path`` and the new rows are
    first written to ``staging_path`` (both new folders), so the table is
    read once and receives only new files. Running it again with the same
    lines adds nothing. Returns the number of rows appended.
    """
    parsed = ops.parse_feed(feed_lines, "reviews")
    write_table(ops.quarantined_lines(parsed), quarantine_path)
    table = spark.read.schema(SCHEMAS["reviews"]).parquet(table_path)
    write_table(ops.new_reviews(table, ops.valid_feed_rows(parsed, "reviews")), staging_path)
    delta = spark.read.schema(SCHEMAS["reviews"]).parquet(staging_path)
    append_table(delta, table_path)
    return delta.count()


def refresh_business_summary(spark: SparkSession, data_dir: str, updated_dir: str | None = None) -> DataFrame:
    """Apply all delivered lines to businesses and reviews, then sum up each business.

    The updated tables and the summary form a new data folder, ``updated_dir`` (by
    default one in the workspace), whose tables take the place of the old ones.
    A failed run thus leaves the old tables whole, and the same deliveries change
    nothing when they are applied again. Invalid lines are quarantined with a reason.
    """
    folder = updated_dir or run_folder(spark, "refresh_business_summary")
    lines = _lines(spark, data_dir)
    delivered = {}
    for kind in ("businesses", "reviews"):
        parsed = ops.parse_feed(lines, kind)
        write_table(ops.quarantined_lines(parsed), f"{folder}/quarantine/{kind}")
        delivered[kind] = ops.valid_feed_rows(parsed, kind)
    write_table(ops.upsert_businesses(load_table(spark, data_dir, "businesses"), delivered["businesses"]), table_path(folder, "businesses"))
    write_table(ops.append_reviews(load_table(spark, data_dir, "reviews"), delivered["reviews"]).distinct(), table_path(folder, "reviews"))
    summary = business_summary(load_table(spark, folder, "businesses"), load_table(spark, folder, "reviews"))
    return spark.read.parquet(write_table(summary, table_path(folder, "business_summary")))
