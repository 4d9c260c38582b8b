"""Intermediate tables of the corpus operators, on rows made up for the tests."""

from __future__ import annotations

import pytest
from revlens.llm.tables import saved, with_row_keys, without_leftovers, without_rows_of
from revlens.sources.workspace import delete_made, path_exists


def test_only_tables_that_the_result_reads_stay(spark):
    folders = []

    def step():
        first = saved(spark.range(10), "test-first")
        second = saved(first.where("id > 4"), "test-second")
        folders.extend(df.inputFiles()[0].rsplit("/", 1)[0] for df in (first, second))
        return second.where("id < 8")

    assert sorted(r["id"] for r in without_leftovers(step).collect()) == [5, 6, 7]
    assert [path_exists(spark, f) for f in folders] == [False, True]


def test_folders_of_others_are_never_deleted(spark, tmp_path):
    with pytest.raises(ValueError):
        delete_made(spark, str(tmp_path))
    assert tmp_path.exists()


def test_repeated_rows_are_dropped_one_by_one(spark):
    keyed = with_row_keys(spark.createDataFrame([(1, "a"), (1, "a"), (None, None)], "row_key long, row string"))
    one = keyed.where("row.row_key = 1").limit(1)
    assert sorted(map(tuple, without_rows_of(keyed, one).collect()), key=str) == [(1, "a"), (None, None)]
