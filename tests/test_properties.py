"""Laws that must hold for any input, checked on generated tables."""

from __future__ import annotations

import statistics

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from revlens.operators import graph as go
from revlens.operators import reviews as ro
from revlens.schemas import FRIENDSHIP_SCHEMA, REVIEW_SCHEMA

ids = st.sampled_from(["a", "b", "c", "d", "e", "A", "bb"])
edge_lists = st.lists(st.tuples(ids, ids), min_size=1, max_size=25)
dates = st.one_of(st.none(), st.floats(min_value=9e8, max_value=1.6e9, allow_nan=False))
bodies = st.sampled_from(["", "Z29vZA==", "aMOpbGxv", "!!!", "/w==", None])
review_lists = st.lists(st.tuples(ids, ids, bodies, dates), min_size=1, max_size=25)

SLOW = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SLOW
@given(edges=edge_lists)
def test_degree_laws(spark, edges):
    df = spark.createDataFrame(edges, FRIENDSHIP_SCHEMA)
    degrees = go.node_degrees(df).collect()
    for direction in ("out", "in"):
        assert sum(r.degree for r in degrees if r.direction == direction) == len(edges)
    medians = {r.direction: r.median_degree for r in go.median_degree(df).collect()}
    for direction in ("out", "in"):
        values = [r.degree for r in degrees if r.direction == direction]
        assert medians[direction] == statistics.median(values)
    again = {r.direction: r.median_degree for r in go.median_degree(df.repartition(3)).collect()}
    assert again == medians


@SLOW
@given(rows=review_lists)
def test_review_count_laws(spark, rows):
    data = [(f"r{i}", u, b, body, d) for i, (u, b, body, d) in enumerate(rows)]
    df = spark.createDataFrame(data, REVIEW_SCHEMA)
    n = len(data)
    assert sum(r.n_reviews for r in ro.reviews_per_business(df).collect()) == n
    assert sum(r.n_reviews for r in ro.reviews_per_user(df).collect()) == n
    assert sum(r.n_reviews for r in ro.reviews_per_year(df).collect()) == n
    profile = sorted(tuple(r) for r in ro.user_review_profile(df).collect())
    assert sorted(tuple(r) for r in ro.user_review_profile(df.repartition(4)).collect()) == profile
    (r,) = ro.activity_length_correlation(df).collect()
    assert r.r is None or -1.0 <= r.r <= 1.0


# Field text with the characters that need CSV quoting; generated for the test.
field_text = st.text(alphabet=st.sampled_from(list('ab "\t,é;x')), min_size=1, max_size=8)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(field_text, field_text), min_size=1, max_size=10))
def test_delimited_split_round_trips_csv_quoting(spark, rows):
    import csv
    import io

    from pyspark.sql import functions as F

    from revlens.functions import split_delimited

    lines = []
    for row in rows:
        buf = io.StringIO()
        csv.writer(buf, delimiter="\t", quotechar='"', lineterminator="").writerow(row)
        lines.append((buf.getvalue(),))
    df = spark.createDataFrame(lines, "line string")
    got = [tuple(r.f) for r in df.select(split_delimited(F.col("line"), "\t").alias("f")).collect()]
    assert got == [tuple(r) for r in rows]


# Number-like field values, valid and not, generated for the test.
number_text = st.one_of(
    st.from_regex(r"[+-]?[0-9]{1,4}(\.[0-9]{0,3})?", fullmatch=True),
    st.sampled_from(["", ".5", "1.", "four", "4,5", "yesterday", "1e5", "--1", "NaN", " 1"]),
)


def _is_decimal(text: str) -> bool:
    import re

    return text == "" or re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", text) is not None


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(number_text, min_size=1, max_size=12))
def test_review_date_validity_matches_plain_decimal_rule(spark, values):
    from revlens.operators import feeds
    from revlens.schemas import FEED_LINE_SCHEMA

    lines = [("reviews/x.tsv", i + 2, f"r{i}\tu\tb\t\t{v}") for i, v in enumerate(values)]
    parsed = feeds.parse_feed(spark.createDataFrame(lines, FEED_LINE_SCHEMA), "reviews")
    got = {r.line_no: r.reason for r in parsed.collect()}
    for i, v in enumerate(values):
        assert (got[i + 2] is None) == _is_decimal(v), v
    dates = {r.line_no: r.review_date for r in feeds.valid_feed_rows(parsed, "reviews").collect()}
    for i, v in enumerate(values):
        if _is_decimal(v):
            assert dates[i + 2] == (float(v) if v else None)
