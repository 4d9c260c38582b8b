"""Spread of reviews among friends, shared reviewers and listing history, on rows made up for the tests."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from revlens.operators.history import business_history
from revlens.schemas import BUSINESS_SCHEMA


def test_only_changes_are_versions(spark):
    def listing(name, city=None):
        return ("b1", name, None, city, None, None, None, None, None, None, None)

    delivered = [(*listing("old"), "f1", 2), (*listing("new"), "f1", 3), (*listing("new"), "f1", 4), (*listing("old"), "f2", 2), (*listing("old", "Ayr"), "f2", 10)]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in BUSINESS_SCHEMA) + ", source_file string, line_no long"
    found = business_history(spark.createDataFrame([listing("old")], BUSINESS_SCHEMA), spark.createDataFrame(delivered, schema))
    got = [(r["version"], r["name"], r["city"], r["source_file"], r["line_no"], r["is_current"]) for r in found.orderBy("version").collect()]
    assert got == [(1, "old", None, None, None, False), (2, "new", None, "f1", 3, False), (3, "old", None, "f2", 2, False), (4, "old", "Ayr", "f2", 10, True)]
