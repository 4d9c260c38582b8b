"""Hand-checked answers on a tiny set of invented businesses, reviews and edges.

The rows are made up for the test. Bodies decode to 'good', 'héllo', 'ok',
'fine', 'very good', 'bad' and 'would not go again'.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest

from revlens.operators import businesses as bo
from revlens.operators import graph as go
from revlens.operators import reviews as ro
from revlens.schemas import BUSINESS_SCHEMA, FRIENDSHIP_SCHEMA, REVIEW_SCHEMA
from revlens.sources import (
    line_counts,
    read_businesses,
    read_friendships,
    read_reviews,
    write_csv,
)

BUSINESS_LINES = [
    '"business_id"\t"name"\t"address"\t"city"\t"state"\t"postal_code"\t"latitude"\t"longitude"\t"stars"\t"review_count"\t"categories"',
    "b1\tOne\t1 A St\tPhoenix\tAZ\t85001\t33.5\t-112.0\t3.0\t10\tFood, Bars",
    "b2\tTwo\t2 B St\tPhoenix\tAZ\t85001\t33.625\t-112.125\t3.5\t70\tBars, Food",
    "b3\tThree\t3 C St\tMontréal\tQC\tH2X 1Y4\t45.5\t-73.5\t4.0\t3\tFood, Cafes",
    "b4\tFour\t4 D St\tSpringfield\tMA\t01101\t42.0\t-72.5\t2.0\t1\tFood,Food,",
    "b5\tFive\t5 E St\tSpringfield\tIL\t\t39.75\t-89.5\t5.0\t0\t",
]
REVIEW_LINES = [
    '"review_id"\t"user_id"\t"business_id"\t"review_text"\t"review_date"',
    "r1\tu1\tb1\tZ29vZA==\t999999999.0",
    "r2\tu1\tb1\taMOpbGxv\t1514764799.0",
    "r3\tu1\tb2\tb2s=\t1514764800.0",
    "r4\tu1\tb3\tZmluZQ==\t1514764801.0",
    "r5\tu2\tb1\tdmVyeSBnb29k\t1483228800.0",
    "r6\tu2\tb2\tYmFk\t1530000000.5",
    "r7\tu3\tb9\td291bGQgbm90IGdvIGFnYWlu\t1500000000.0",
]
EDGE_LINES = [
    '"src_user_id","dst_user_id"',
    "u1,u1",
    "u1,u2",
    "u1,u2",
    "u1,u3",
    "u1,u4",
    "u3,u2",
    "u5,u2",
    "u5,u3",
]


def _write(folder: str, name: str, lines: list[str]) -> str:
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")
    return path


@pytest.fixture(scope="module")
def tiny(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tiny"))
    paths = {
        "businesses": _write(folder, "businesses.tsv", BUSINESS_LINES),
        "reviews": _write(folder, "reviews.tsv", REVIEW_LINES),
        "friendships": _write(folder, "friendships.csv", EDGE_LINES),
    }
    return {
        "paths": paths,
        "folder": folder,
        "b": read_businesses(spark, paths["businesses"]),
        "r": read_reviews(spark, paths["reviews"]),
        "e": read_friendships(spark, paths["friendships"]),
    }


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((v is not None, v) for v in t))


def one(df):
    (r,) = df.collect()
    return tuple(r)


def test_schemas_and_counts(tiny):
    assert tiny["b"].schema == BUSINESS_SCHEMA
    assert tiny["r"].schema == REVIEW_SCHEMA
    assert tiny["e"].schema == FRIENDSHIP_SCHEMA
    assert (tiny["b"].count(), tiny["r"].count(), tiny["e"].count()) == (5, 7, 8)


def test_line_counts_include_headers(spark, tiny):
    got = dict(rows(line_counts(spark, tiny["paths"])))
    assert got == {"businesses": 6, "reviews": 8, "friendships": 9}


def test_review_statistics(tiny):
    r = tiny["r"]
    assert one(ro.distinct_users(r)) == (3,)
    assert one(ro.avg_review_length(r))[0] == pytest.approx(46 / 7)
    assert one(ro.avg_review_length_chars(r))[0] == pytest.approx(45 / 7)
    assert rows(ro.reviews_per_year(r)) == [(2001, 1), (2017, 3), (2018, 3)]
    assert one(ro.review_time_range(r)) == (
        dt.datetime(2001, 9, 9, 1, 46, 39),
        dt.datetime(2018, 6, 26, 8, 0, 0, 500000),
    )
    assert rows(ro.reviews_per_user(r)) == [("u1", 4), ("u2", 2), ("u3", 1)]
    assert rows(ro.review_length_per_user(r)) == [("u1", 16), ("u2", 12), ("u3", 18)]
    assert one(ro.avg_reviews_per_user(r))[0] == pytest.approx(7 / 3)
    assert one(ro.activity_length_correlation(r))[0] == pytest.approx(-0.835766, abs=1e-6)
    assert one(ro.activity_length_correlation_legacy(r))[0] == pytest.approx(-0.588172, abs=1e-6)


def test_top_businesses_order(tiny):
    got = [tuple(x) for x in ro.top_businesses(tiny["r"]).collect()]
    assert got == [(1, "b1", 3), (2, "b2", 2), (3, "b3", 1), (4, "b9", 1)]


def test_business_statistics(tiny):
    b = tiny["b"]
    assert rows(bo.avg_rating_per_city(b)) == [("Montréal", 4.0), ("Phoenix", 3.3), ("Springfield", 3.5)]
    assert [tuple(x)[1:] for x in bo.top_categories(b).collect()] == [("Food", 5), ("Bars", 2), ("Cafes", 1)]
    raw = dict(rows(bo.category_counts_raw(b)))
    assert raw == {"Food": 4, "": 2, " Bars": 1, " Cafes": 1, " Food": 1, "Bars": 1}


def test_centroids_exact(tiny):
    got = {r[0]: (r[1], r[2]) for r in bo.postal_code_centroids(tiny["b"]).collect()}
    assert got == {
        None: (39.75, -89.5),
        "01101": (42.0, -72.5),
        "85001": (33.563, -112.063),
        "H2X 1Y4": (45.5, -73.5),
    }


def test_degrees(tiny):
    e = tiny["e"]
    deg = rows(go.node_degrees(e))
    assert [x for x in deg if x[0] == "out"] == [("out", "u1", 5), ("out", "u3", 1), ("out", "u5", 2)]
    assert [x for x in deg if x[0] == "in"] == [("in", "u1", 1), ("in", "u2", 4), ("in", "u3", 2), ("in", "u4", 1)]
    assert dict(rows(go.mean_degree(e))) == pytest.approx({"out": 8 / 3, "in": 2.0})
    assert dict(rows(go.median_degree(e))) == {"out": 2.0, "in": 1.5}
    assert dict(rows(go.median_degree_legacy(e))) == {"out": 3, "in": 2}
    pos = rows(go.degree_positions(e))
    assert [(d, f, l) for (di, d, n, f, l) in pos if di == "out"] == [(1, 0, 0), (2, 1, 1), (5, 2, 2)]
    assert [(d, f, l) for (di, d, n, f, l) in pos if di == "in"] == [(1, 0, 1), (2, 2, 2), (4, 3, 3)]
    assert dict(rows(go.degree_at_position(e, 1))) == {"out": 2, "in": 1}
    assert [tuple(x) for x in go.top_out_degree(e).collect()] == [(1, "u1", 5), (2, "u5", 2), (3, "u3", 1)]
    assert [tuple(x) for x in go.top_in_degree(e).collect()] == [
        (1, "u2", 4), (2, "u3", 2), (3, "u1", 1), (4, "u4", 1)
    ]


def test_degree_sequence_matches_sorted_degrees(tiny):
    seq = rows(go.degree_sequence(tiny["e"], buckets=3))
    for direction in ("out", "in"):
        got = [(p, d) for (di, p, d, n) in seq if di == direction]
        degs = sorted(d for (di, n, d) in rows(go.node_degrees(tiny["e"])) if di == direction)
        assert got == list(enumerate(degs))


def test_single_edge_medians(spark):
    e = spark.createDataFrame([("a", "b")], FRIENDSHIP_SCHEMA)
    assert dict(rows(go.median_degree(e))) == {"out": 1.0, "in": 1.0}
    assert dict(rows(go.median_degree_legacy(e))) == {"out": None, "in": None}


def test_body_edge_cases(spark):
    # Bodies invented to cover empty, non-base64 and non-UTF-8 input.
    r = spark.createDataFrame(
        [("a", "u", "b", "", 1.0), ("c", "u", "b", "!!!", 2.0), ("d", "u", "b", "/w==", None),
         ("e", "u", "b", "YQ", 3.0), ("f", "u", "b", None, 4.0)],
        REVIEW_SCHEMA,
    )
    got = {x.review_id: (x.n_bytes, x.text, x.n_chars) for x in ro.decode_reviews(r).collect()}
    assert got == {
        "a": (0, "", 0),
        "c": (None, None, None),
        "d": (1, None, None),
        "e": (None, None, None),
        "f": (None, None, None),
    }
    reasons = {x.review_id: x.reason for x in ro.invalid_review_bodies(r).collect()}
    assert reasons == {"c": "bad_base64", "d": "bad_utf8", "e": "bad_base64", "f": "null_body"}


def test_constant_activity_gives_null_correlation(spark):
    r = spark.createDataFrame(
        [("1", "u1", "b", "Z29vZA==", 1.0), ("2", "u2", "b", "b2s=", 2.0)], REVIEW_SCHEMA
    )
    assert one(ro.activity_length_correlation(r)) == (None,)


def test_empty_inputs(spark):
    r = spark.createDataFrame([], REVIEW_SCHEMA)
    e = spark.createDataFrame([], FRIENDSHIP_SCHEMA)
    assert one(ro.distinct_users(r)) == (0,)
    assert one(ro.avg_review_length(r)) == (None,)
    assert one(ro.avg_reviews_per_user(r)) == (None,)
    assert one(ro.review_time_range(r)) == (None, None)
    assert ro.reviews_per_year(r).count() == 0
    assert go.mean_degree(e).count() == 0
    assert go.median_degree(e).count() == 0


def test_quoted_fields_and_repeated_header(spark, tmp_path):
    lines = BUSINESS_LINES[:2] + [BUSINESS_LINES[0]] + [
        'b6\t"A ""x"" B"\t6 F St\tTempe\tAZ\t85281\tnorth\t-111.9\t4.5\t2\tBars'
    ]
    path = _write(str(tmp_path), "b.tsv", lines)
    b = read_businesses(spark, path)
    got = {r.business_id: (r.name, r.latitude) for r in b.collect()}
    assert got == {"b1": ("One", 33.5), "b6": ('A "x" B', None)}


def test_year_boundaries_ignore_session_time_zone(spark, tiny):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        assert rows(ro.reviews_per_year(tiny["r"])) == [(2001, 1), (2017, 3), (2018, 3)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_project_variants_as_options(spark, tiny):
    r, b, e = tiny["r"], tiny["b"], tiny["e"]
    assert one(ro.avg_review_length(r, truncate=True)) == (6.0,)
    assert one(ro.avg_review_length(r, unit="chars"))[0] == pytest.approx(45 / 7)
    assert one(ro.avg_reviews_per_user(r, truncate=True)) == (2.0,)
    assert one(ro.activity_length_correlation(r, center="reviews", truncate=True))[0] == pytest.approx(
        -0.588172, abs=1e-6
    )
    assert rows(ro.review_length_per_user(r, unit="chars")) == [("u1", 15), ("u2", 12), ("u3", 18)]
    assert dict(rows(go.mean_degree(e, truncate=True))) == {"out": 2.0, "in": 2.0}
    assert dict(rows(go.median_degree(e, method="positional"))) == {"out": 3, "in": 2}
    assert rows(go.degrees(e)) == rows(go.node_degrees(e))
    b4 = [(p, c) for (bid, p, c) in rows(bo.business_categories(b, trim=False)) if bid == "b4"]
    assert b4 == [(1, "Food"), (2, "Food"), (3, "")]
    assert [tuple(x)[1:] for x in bo.top_categories(b, trim=False).collect()][0] == ("Food", 4)
    lat = {k: v for k, v in rows(bo.mean_coordinate(b, "latitude"))}
    assert lat["85001"] == 33.563 and lat[None] == 39.75


def test_sql_over_the_original_view_names(spark, tiny):
    from revlens.sources import sql_over_views

    tables = {"businesses": tiny["b"], "reviews": tiny["r"], "friendships": tiny["e"]}
    for view, n in (("businesses", 5), ("reviewers", 7), ("friendshipGraph", 8)):
        assert one(sql_over_views(spark, tables, f"SELECT COUNT(*) FROM {view}")) == (n,)


def test_parquet_and_csv_round_trips(spark, tiny, tmp_path):
    from revlens.sources import row_counts, write_table

    path = str(tmp_path / "businesses")
    write_table(tiny["b"], path)
    assert rows(spark.read.parquet(path)) == rows(tiny["b"])
    quoted = spark.createDataFrame([("b1", 'A "x" B', "Tempe, AZ")], "business_id string, name string, city string")
    out = str(tmp_path / "quoted")
    write_csv(quoted, out)
    back = spark.read.option("header", True).option("escape", '"').csv(out)
    assert rows(back) == [("b1", 'A "x" B', "Tempe, AZ")]
    counts = dict(rows(row_counts({"businesses": tiny["b"], "empty": tiny["b"].limit(0)})))
    assert counts == {"businesses": 5, "empty": 0}
