"""Streaming jobs fed file by file from a landing folder, with stops and restarts.

All rows are invented for the test.
"""

from __future__ import annotations

import glob
import os

import pytest
from revlens.schemas import BUSINESS_SCHEMA, FEED_LINE_SCHEMA, REVIEW_SCHEMA, SCHEMAS
from revlens.streaming import aggregates, ingest
from revlens.streaming.tables import read_appended, read_latest_per_key

DAY = 86400.0


def drop(spark, folder: str, name: str, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, name))


def stream(spark, folder: str, name: str):
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", 1)
        .option("recursiveFileLookup", "true")
        .parquet(folder)
    )


def test_business_upsert_stream_is_order_independent(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    os.makedirs(landing)
    base = spark.createDataFrame(
        [("b1", "Old", None, None, None, None, None, None, 1.0, None, None)], BUSINESS_SCHEMA
    )
    # The newer file arrives first; the older one must not win afterwards.
    drop(spark, landing, "f1", [("businesses/z.tsv", 2, "b1\tNewest\t\t\t\t\t\t\t\t\t")], FEED_LINE_SCHEMA)
    drop(spark, landing, "f2", [("businesses/a.tsv", 2, "b1\tOlder\t\t\t\t\t\t\t\t\t"),
                                ("businesses/a.tsv", 3, "b2\tAdded\t\t\t\t\t\t\t\t\t")], FEED_LINE_SCHEMA)
    q = ingest.upsert_business_stream(
        stream(spark, landing, "feed_lines"), base, f"{out}/table", f"{out}/quarantine", f"{out}/ck",
        buckets=4,
    )
    q.awaitTermination()
    table = ingest.read_business_table(spark, f"{out}/table", base)
    assert {r.business_id: r.name for r in table.collect()} == {"b1": "Newest", "b2": "Added"}


def test_business_upsert_stream_rewrites_only_touched_buckets(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    os.makedirs(landing)
    names = [f"b{i:02d}" for i in range(40)]
    base = spark.createDataFrame(
        [(b, "Old", None, None, None, None, None, None, 1.0, None, None) for b in names], BUSINESS_SCHEMA
    )
    drop(spark, landing, "f1", [("businesses/a.tsv", 2, "b07\tFirst\t\t\t\t\t\t\t\t\t")], FEED_LINE_SCHEMA)

    def run():
        ingest.upsert_business_stream(
            stream(spark, landing, "feed_lines"), base, f"{out}/table", f"{out}/quarantine",
            f"{out}/ck", buckets=8,
        ).awaitTermination()

    run()
    written = [d for d in os.listdir(f"{out}/table/data") if d.startswith("bucket=")]
    assert len(written) == 1
    drop(spark, landing, "f2", [("businesses/b.tsv", 2, "b07\tSecond\t\t\t\t\t\t\t\t\t"),
                                ("businesses/b.tsv", 3, "new\tNew\t\t\t\t\t\t\t\t\t")], FEED_LINE_SCHEMA)
    run()
    run()
    table = {r.business_id: r.name for r in ingest.read_business_table(spark, f"{out}/table", base).collect()}
    assert len(table) == 41
    assert table["b07"] == "Second" and table["new"] == "New" and table["b08"] == "Old"


def test_running_counts_and_distinct_users(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    os.makedirs(landing)
    drop(spark, landing, "f1", [("1", "u1", "b1", "", 1514764799.0), ("2", "u2", "b1", "", None)], REVIEW_SCHEMA)
    drop(spark, landing, "f2", [("3", "u1", "b2", "", 1514764800.0), ("3", "u1", "b2", "", 1514764800.0)], REVIEW_SCHEMA)
    updates = aggregates.reviews_per_year_updates(stream(spark, landing, "reviews"))
    aggregates.start_changelog(updates, f"{out}/years", f"{out}/ck1").awaitTermination()
    years = read_latest_per_key(spark, f"{out}/years", updates.schema, ["year"])
    assert {r.year: r.n_reviews for r in years.collect()} == {2017: 1, None: 1, 2018: 2}
    users = aggregates.first_seen_users(stream(spark, landing, "reviews"))
    aggregates.start_changelog(users, f"{out}/users", f"{out}/ck2", mode="append").awaitTermination()
    assert read_appended(spark, f"{out}/users", users.schema).count() == 2


def test_watermark_drops_rows_later_than_the_bound(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    os.makedirs(landing)
    drop(spark, landing, "f1", [("1", "u", "b", "", 10 * DAY + 5)], REVIEW_SCHEMA)
    drop(spark, landing, "f2", [("2", "u", "b", "", 20 * DAY + 5)], REVIEW_SCHEMA)
    # Day 5 is far behind the watermark (day 17); day 18 is within three days.
    drop(spark, landing, "f3", [("3", "u", "b", "", 5 * DAY), ("4", "u", "b", "", 18 * DAY)], REVIEW_SCHEMA)
    updates = aggregates.daily_review_updates(stream(spark, landing, "reviews"), "3 days")
    aggregates.start_changelog(updates, f"{out}/days", f"{out}/ck").awaitTermination()
    days = read_latest_per_key(spark, f"{out}/days", updates.schema, ["day"])
    got = {r.day.toordinal() - 719163: r.n_reviews for r in days.collect()}
    assert got == {10: 1, 20: 1, 18: 1}


def test_running_counts_refuse_another_checkpoint(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    os.makedirs(landing)
    drop(spark, landing, "f", [("r1", "u", "b", None, DAY)], REVIEW_SCHEMA)

    def run(checkpoint):
        updates = aggregates.reviews_per_business_updates(stream(spark, landing, "reviews"))
        aggregates.start_changelog(updates, f"{out}/changes", f"{out}/{checkpoint}").awaitTermination()

    run("a")
    run("a")
    with pytest.raises(Exception, match="another checkpoint"):
        run("b")
