"""User sessions over arriving files, on reviews made up for the tests."""

from __future__ import annotations

import pytest

from revlens.streaming.aggregates import start_changelog
from revlens.streaming.sessions import GAP, joined_sessions, spell_updates
from revlens.streaming.tables import read_latest_per_key

SCHEMA = "review_id string, user_id string, review_date double"


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0)])
def test_late_reviews_join_sessions_in_any_order(spark, tmp_path, order):
    files = [
        [("r1", "u", 100.0), ("r2", "u", 100.0 + 2 * GAP), ("r3", "v", 5.0), ("r3", "v", 5.0)],
        [("r4", "u", 100.0 + GAP), ("r5", "v", 6.0 + GAP), ("r3", "v", 5.0)],
        [("r6", "u", None), ("r7", "u", 101.0 + 3 * GAP)],
    ]
    for k in order:  # each delivery continues the stream where the last one stopped
        spark.createDataFrame(files[k], SCHEMA).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
        updates = spell_updates(spark.readStream.schema(SCHEMA).parquet(str(tmp_path / "in")))
        start_changelog(updates, str(tmp_path / "out"), str(tmp_path / "checkpoint")).awaitTermination()
    found = joined_sessions(read_latest_per_key(spark, str(tmp_path / "out"), updates.schema, ["user_id", "part"]))
    assert sorted(map(tuple, found.collect())) == [
        ("u", 100.0, 100.0 + 2 * GAP, 3), ("u", 101.0 + 3 * GAP, 101.0 + 3 * GAP, 1), ("v", 5.0, 5.0, 1), ("v", 6.0 + GAP, 6.0 + GAP, 1),
    ]
