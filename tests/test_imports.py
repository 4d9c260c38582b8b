"""Delimited files become the tables that they were written from."""

from __future__ import annotations

import os
from collections import Counter

from revlens.plans.imports import import_delimited_files
from revlens.schemas import SCHEMAS, SEPARATORS
from revlens.sources import write_csv

# Invented values that quoting has to protect.
ODD_TEXTS = ['say "hi"', "tab\there", "a,b", "back\\slash\\", "two\nlines", "dos\r\nlines", "old\rmac", "  spaces  ", "Zoë 🦊", '"', '""', "\\\"", None, "#", "\n"]


def test_any_text_survives_and_empty_text_becomes_null(spark, scratch_dir):
    businesses = [(f"b{i}", t, "", t, "S", None, 1.5 + i, -0.0, None, i, t) for i, t in enumerate(ODD_TEXTS)]
    reviews = [(t or "r", "u", "b1", "Z28=", 1.2345678901e9) for t in ODD_TEXTS] * 2
    rows = {"businesses": businesses, "reviews": reviews, "friendships": []}
    files = {
        name: write_csv(spark.createDataFrame(r, SCHEMAS[name]), f"{scratch_dir}/{name}", sep=SEPARATORS[name], quote_all=True)
        for name, r in rows.items()
    }
    tables = os.path.join(scratch_dir, "tables")
    profile = {(r["table_name"], r["column_name"]): tuple(r)[2:] for r in import_delimited_files(spark, files, tables).collect()}
    for name, given in rows.items():
        found = spark.read.parquet(f"{tables}/{name}.parquet").collect()
        assert Counter(map(tuple, found)) == Counter(tuple(None if v == "" else v for v in r) for r in given)
    assert profile["businesses", "address"] == (15, 0, 0, None)
    assert profile["businesses", "review_count"] == (15, 15, 15, 105.0)
    assert profile["businesses", "longitude"] == (15, 15, 1, 0.0)
    assert profile["reviews", "user_id"] == (30, 30, 1, 30.0)
    assert profile["friendships", "src_user_id"] == (0, 0, 0, None)


def test_keywords_are_frequent_here_and_rare_elsewhere(spark):
    import base64
    import math

    from revlens.operators.keywords import review_keywords

    texts = {"r1": "Soup soup, the noodle", "r2": "the cat", "r3": "the 12"}
    rows = [(i, "u", "b", base64.b64encode(t.encode()).decode(), 1.0) for i, t in texts.items()] * 2
    rows += [("r4", "u", "b", None, 1.0), ("r5", "u", "b", "not base64", 1.0)]
    found = review_keywords(spark.createDataFrame(rows, SCHEMAS["reviews"])).collect()
    one = round(math.log(3), 6)
    assert sorted(map(tuple, found)) == [
        ("r1", 1, "soup", round(2 * math.log(3), 6)), ("r1", 2, "noodle", one), ("r1", 3, "the", 0.0),
        ("r2", 1, "cat", one), ("r2", 2, "the", 0.0), ("r3", 1, "the", 0.0),
    ]
