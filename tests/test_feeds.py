"""Parsing delivered lines: quoting, headers, blanks and malformed lines.

Every line here is invented for the test, including the malformed ones.
"""

from __future__ import annotations

from revlens.functions import body_text, split_delimited
from revlens.operators import feeds as fo
from revlens.schemas import BUSINESS_SCHEMA, FEED_LINE_SCHEMA, REVIEW_SCHEMA, header_line

BIZ = "businesses/drop-1.tsv"
REV = "reviews/drop-1.tsv"
FR = "friendships/drop-1.csv"


def lines(spark, rows):
    return spark.createDataFrame(rows, FEED_LINE_SCHEMA)


def test_header_line_text():
    assert header_line("friendships") == '"src_user_id","dst_user_id"'
    assert header_line("reviews").split("\t")[3] == '"review_text"'


def test_business_lines(spark):
    good = "b1\tOne\t1 A St\tPhoenix\tAZ\t85001\t33.5\t-112.0\t3.0\t10\tFood, Bars"
    df = lines(
        spark,
        [
            (BIZ, 1, header_line("businesses")),
            (BIZ, 2, good),
            (BIZ, 3, good + "\r"),
            (BIZ, 4, ""),
            (BIZ, 5, header_line("businesses") + "\r"),
            (BIZ, 6, 'b2\t"A ""x"" B"\t\tTempe\tAZ\t\t\t\t\t\t'),
            (BIZ, 7, "b3\tThree\t3 C St\tX\tAZ\t1\tfour\t1.0\t3.0\t1\tFood"),
            (BIZ, 8, "b4\tFour\t4 D St\tX\tAZ\t1\t1.0\t1.0\t3.0\t4,5\tFood"),
            (BIZ, 9, "b5\tFive"),
            (BIZ, 10, good + "\textra"),
            (BIZ, 11, "\tNo id\t\t\t\t\t\t\t\t\t"),
            (BIZ, 12, 'b6\t"tab\tinside"\t\t\t\t\t\t\t\t\t'),
        ],
    )
    parsed = fo.parse_feed(df, "businesses")
    valid = {r.line_no: r for r in fo.valid_feed_rows(parsed, "businesses").collect()}
    assert sorted(valid) == [2, 3, 6, 12]
    assert valid[3].categories == "Food, Bars"
    assert valid[6].name == 'A "x" B' and valid[6].address is None and valid[6].stars is None
    assert valid[12].name == "tab\tinside"
    bad = {r.line_no: r.reason for r in fo.quarantined_lines(parsed).collect()}
    assert bad == {7: "bad_number", 8: "bad_number", 9: "field_count", 10: "field_count", 11: "missing_field"}
    kept = {r.line_no for r in fo.feed_data_lines(df).collect()}
    assert kept == {2, 3, 6, 7, 8, 9, 10, 11, 12}


def test_review_and_edge_lines(spark):
    df = lines(
        spark,
        [
            (REV, 1, header_line("reviews")),
            (REV, 2, "r1\tu1\tb1\tZ29vZA==\t1514764800.5"),
            (REV, 3, "r2\tu1\tb1\t\t"),
            (REV, 4, "r3\tu1\tb1\tZ29vZA==\tyesterday"),
            (REV, 5, "r4\t\tb1\tZ29vZA==\t1.0"),
            (FR, 1, header_line("friendships")),
            (FR, 2, "u1,u2"),
            (FR, 3, "u1,u1"),
            (FR, 4, "u1,"),
            (FR, 5, "u1,u2,u3"),
        ],
    )
    rev = fo.parse_feed(df, "reviews")
    got = {r.review_id: (r.review_text, r.review_date) for r in fo.valid_feed_rows(rev, "reviews").collect()}
    assert got == {"r1": ("Z29vZA==", 1514764800.5), "r2": (None, None)}
    assert {r.line_no: r.reason for r in fo.quarantined_lines(rev).collect()} == {
        4: "bad_number",
        5: "missing_field",
    }
    fr = fo.parse_feed(df, "friendships")
    edges = sorted((r.src_user_id, r.dst_user_id) for r in fo.valid_feed_rows(fr, "friendships").collect())
    assert edges == [("u1", "u1"), ("u1", "u2")]
    counts = {r.source_file: (r.kind, r.n_lines) for r in fo.raw_line_counts(df).collect()}
    assert counts == {REV: ("reviews", 5), FR: ("friendships", 5)}


def test_upsert_latest_version_wins_and_is_idempotent(spark):
    base = spark.createDataFrame(
        [("b1", "Old", None, None, None, None, None, None, 1.0, None, None),
         ("b2", "Keep", None, None, None, None, None, None, 2.0, None, None)],
        BUSINESS_SCHEMA,
    )
    df = lines(
        spark,
        [
            ("businesses/a.tsv", 2, "b1\tFirst\t\t\t\t\t\t\t\t\t"),
            ("businesses/b.tsv", 2, "b1\tLatest\t\t\t\t\t\t\t\t\t"),
            ("businesses/b.tsv", 1, "b1\tEarlier line\t\t\t\t\t\t\t\t\t"),
            ("businesses/a.tsv", 3, "b3\tNew\t\t\t\t\t\t\t\t\t"),
        ],
    )
    delivered = fo.load_business_feed(df)
    once = fo.upsert_businesses(base, delivered)
    got = {r.business_id: r.name for r in once.collect()}
    assert got == {"b1": "Latest", "b2": "Keep", "b3": "New"}
    twice = fo.upsert_businesses(once, delivered)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_append_skips_known_ids(spark):
    base = spark.createDataFrame(
        [("r1", "u", "b", "", 1.0), ("r1", "u", "b", "", 1.0)], REVIEW_SCHEMA
    )
    df = lines(
        spark,
        [
            ("reviews/b.tsv", 2, "r2\tu\tb\t\t2.0"),
            ("reviews/a.tsv", 9, "r2\tu\tb\t\t3.0"),
            ("reviews/a.tsv", 2, "r1\tu\tb\t\t4.0"),
        ],
    )
    out = fo.append_reviews(base, fo.load_review_feed(df))
    got = sorted((r.review_id, r.review_date) for r in out.collect())
    assert got == [("r1", 1.0), ("r1", 1.0), ("r2", 3.0)]
    again = fo.append_reviews(out, fo.load_review_feed(df))
    assert again.count() == out.count()


def test_append_into_a_table_folder_adds_only_new_rows(spark, tmp_path):
    from revlens.plans.feeds import append_delivered_reviews

    table = str(tmp_path / "reviews")
    spark.createDataFrame([("r1", "u", "b", "", 1.0)], REVIEW_SCHEMA).write.parquet(table)
    df = lines(spark, [("reviews/a.tsv", 2, "r2\tu\tb\t\t2.0"), ("reviews/a.tsv", 3, "r1\tu\tb\t\t9.0"),
                       ("reviews/a.tsv", 4, "bad line")])
    assert append_delivered_reviews(spark, table, df, str(tmp_path / "q1"), str(tmp_path / "s1")) == 1
    assert append_delivered_reviews(spark, table, df, str(tmp_path / "q2"), str(tmp_path / "s2")) == 0
    got = sorted((r.review_id, r.review_date) for r in spark.read.parquet(table).collect())
    assert got == [("r1", 1.0), ("r2", 2.0)]
    assert spark.read.parquet(str(tmp_path / "q1")).count() == 1


def test_very_many_doubled_quotes(spark):
    body = '""' * 20_000
    line = spark.createDataFrame([(f'a\t"{body}"\tb',)], "line string")
    fields = line.select(split_delimited("line", "\t").alias("f")).first()["f"]
    assert fields == ["a", '"' * 20_000, "b"]


def test_line_breaks_at_the_end_are_not_overlooked(spark):
    rows = spark.createDataFrame([("Z29\n",), ("Z28=",)], "body string")
    assert [r[0] for r in rows.select(body_text("body")).collect()] == [None, "go"]
    lines = [("reviews/a.tsv", 2, "r1\tu\tb\t\t1.5\r\r"), ("reviews/a.tsv", 3, "r2\tu\tb\t\t1.5\r")]
    parsed = fo.parse_feed(spark.createDataFrame(lines, FEED_LINE_SCHEMA), "reviews")
    assert [r.review_id for r in fo.valid_feed_rows(parsed, "reviews").collect()] == ["r2"]


def test_refreshing_again_with_the_same_deliveries_changes_nothing(spark, odd_dir, scratch_dir):
    from revlens.plans.feeds import refresh_business_summary

    once = refresh_business_summary(spark, odd_dir, f"{scratch_dir}/once")
    spark.read.parquet(f"{odd_dir}/feed_lines.parquet").write.parquet(f"{scratch_dir}/once/feed_lines.parquet")
    again = refresh_business_summary(spark, f"{scratch_dir}/once", f"{scratch_dir}/again")
    assert sorted(map(repr, once.collect())) == sorted(map(repr, again.collect()))
    for table in ("businesses", "reviews"):
        before, after = (spark.read.parquet(f"{scratch_dir}/{run}/{table}.parquet") for run in ("once", "again"))
        assert before.exceptAll(after).isEmpty() and after.exceptAll(before).isEmpty()
