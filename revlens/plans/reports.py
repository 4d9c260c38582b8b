"""The project's report jobs: each computes a set of answers and leaves them as tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators import businesses as business_ops
from revlens.operators import graph as graph_ops
from revlens.operators import joins, reports
from revlens.operators import reviews as review_ops
from revlens.operators.topk import top_k
from revlens.sources import row_counts as table_row_counts
from revlens.sources import (
    load_table,
    register_views,
    run_folder,
    view_row_counts,
    write_csv,
    write_table,
    write_tsv,
)


def review_statistics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users, mean length, first and last review and activity-length r.

    The review table is read once into a grouping-set rollup that is written
    to the run folder; the report, the ten most reviewed businesses and the
    reviews per year are all derived from it and written beside it.
    """
    folder = run_folder(spark, "review_statistics_report")
    write_table(reports.review_rollup(load_table(spark, data_dir, "reviews")), f"{folder}/rollup")
    rollup = spark.read.parquet(f"{folder}/rollup")
    write_table(reports.top_businesses_from_rollup(rollup), f"{folder}/top_businesses")
    write_table(reports.reviews_per_year_from_rollup(rollup), f"{folder}/reviews_per_year")
    write_table(reports.review_report_from_rollup(rollup), f"{folder}/report")
    return spark.read.parquet(f"{folder}/report")


def business_statistics_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write city ratings, top categories and postal centroids as headerless TSV folders.

    Returns (export_name, n_rows) with the number of lines found in each folder.
    """
    folder = run_folder(spark, "business_statistics_export")
    b = load_table(spark, data_dir, "businesses")
    exports = {
        "city_ratings": business_ops.avg_rating_per_city(b),
        "top_categories": business_ops.top_categories(b).select("category", "n"),
        "postal_centroids": business_ops.postal_code_centroids(b),
    }
    counts = None
    for name, df in exports.items():
        path = f"{folder}/{name}"
        write_tsv(df, path)
        n = spark.read.text(path).agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("export_name"), "n_rows"
        )
        counts = n if counts is None else counts.unionByName(n)
    return counts


def graph_degree_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per direction: nodes, edges, mean, median and largest degree.

    Degrees are computed once and written to the run folder; the summary and
    the ten highest out- and in-degree nodes are read from that table and
    written beside it.
    """
    folder = run_folder(spark, "graph_degree_report")
    edges = load_table(spark, data_dir, "friendships")
    write_table(graph_ops.node_degrees(edges), f"{folder}/degrees")
    degrees = spark.read.parquet(f"{folder}/degrees")
    for direction, name in (("out", "top_out_degree"), ("in", "top_in_degree")):
        side = degrees.where(F.col("direction") == direction).select("node", "degree")
        write_table(top_k(side, "degree", "node", 10), f"{folder}/{name}")
    write_table(graph_ops.degree_summary_from_degrees(degrees), f"{folder}/summary")
    return spark.read.parquet(f"{folder}/summary")


def register_views_and_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the tables' SQL views and count the rows seen through each."""
    tables = {t: load_table(spark, data_dir, t) for t in ("businesses", "reviews", "friendships")}
    return view_row_counts(spark, register_views(tables))


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the business, review and friendship tables."""
    return table_row_counts(
        {t: load_table(spark, data_dir, t) for t in ("businesses", "reviews", "friendships")}
    )


def join_and_top_reviewers_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the business-review join and the twenty top reviewers as delimited text.

    The written join is registered as the view ``business_reviews`` for
    later SQL. Returns (user_id, n_reviews) of the top reviewers.
    """
    folder = run_folder(spark, "join_and_top_reviewers_export")
    b = load_table(spark, data_dir, "businesses")
    r = load_table(spark, data_dir, "reviews")
    write_csv(joins.business_reviews(b, r), f"{folder}/business_reviews")
    top = review_ops.top_reviewers(r, 20).select("user_id", "n_reviews")
    write_csv(top, f"{folder}/top_reviewers")
    kept = (
        spark.read.option("header", True).option("escape", '"').option("multiLine", False)
        .schema(joins.joined_schema())
        .csv(f"{folder}/business_reviews")
    )
    kept.createOrReplaceTempView("business_reviews")
    return (
        spark.read.option("header", True)
        .schema("user_id string, n_reviews bigint")
        .csv(f"{folder}/top_reviewers")
    )
