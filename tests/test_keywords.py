"""Keywords of reviews invented for the test."""

from __future__ import annotations

import base64
import math

import pytest

from revlens.operators import keywords


@pytest.mark.parametrize("common", [1, 4, 1000])
def test_common_and_rare_words_are_scored_alike(spark, monkeypatch, common):
    monkeypatch.setattr(keywords, "COMMON_WORDS", common)
    texts = {"a": "Good good soup", "b": "good bread", "c": "good", "d": "...", "e": None}
    rows = [(i, "u", base64.b64encode(t.encode()).decode() if t else "?") for i, t in texts.items()]
    found = keywords.review_keywords(spark.createDataFrame(rows + rows[:2], "review_id string, user_id string, review_text string"))
    rare, usual = round(math.log(4), 6), round(math.log(4 / 3), 6)
    expected = [("a", 1, "soup", rare), ("a", 2, "good", round(2 * math.log(4 / 3), 6)), ("b", 1, "bread", rare), ("b", 2, "good", usual), ("c", 1, "good", usual)]
    assert sorted(tuple(r) for r in found.collect()) == expected
    # Only what is left for rare words and the ranks is shuffled.
    assert "BroadcastHashJoin" in found._jdf.queryExecution().executedPlan().toString()
