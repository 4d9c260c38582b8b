"""Session SQL views over the three tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# View names and the table each one shows. The first three are the names the
# project's own SQL queries use; the last two are the tables' own names.
VIEW_NAMES = {
    "businesses": "businesses",
    "reviewers": "reviews",
    "friendshipGraph": "friendships",
    "reviews": "reviews",
    "friendships": "friendships",
}


def register_views(tables: Mapping[str, DataFrame]) -> list[str]:
    """Register every view of ``VIEW_NAMES`` whose table is given; returns their names."""
    names = []
    for view, table in VIEW_NAMES.items():
        if table in tables:
            tables[table].createOrReplaceTempView(view)
            names.append(view)
    return names


def view_row_counts(spark: SparkSession, views: list[str]) -> DataFrame:
    """(view_name, n_rows) for each registered view, counted through SQL."""
    sql = " UNION ALL ".join(
        f"SELECT '{v}' AS view_name, CAST(count(*) AS BIGINT) AS n_rows FROM `{v}`" for v in views
    )
    return spark.sql(sql)


def sql_over_views(spark: SparkSession, tables: Mapping[str, DataFrame], query: str) -> DataFrame:
    """Register the views of ``tables`` and run ``query`` against them."""
    register_views(tables)
    return spark.sql(query)


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, n_rows) for each named table; an empty table gives 0."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows")
        for name, df in tables.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
