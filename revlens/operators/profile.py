"""Column profiles: how full, varied and large the values of a table are."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, n_rows, n_filled, n_distinct, total) for text and number columns.

    ``total`` is the number of characters of a text column and the sum of a
    number column, null without values. Equal values are counted together
    first, so that exact distinct counts need no list of values. An empty table
    has a row per column too.
    """
    names = [(t, f.name) for t, df in tables.items() for f in df.schema.fields]
    spark = next(iter(tables.values())).sparkSession
    listed = spark.createDataFrame(names, "table_name string, column_name string")
    counts = reduce(DataFrame.unionByName, [_value_counts(t, df) for t, df in tables.items()])
    filled = F.col("value").isNotNull()
    profile = counts.groupBy("table_name", "column_name").agg(
        F.sum("n").alias("n_rows"),
        F.sum(F.when(filled, F.col("n")).otherwise(0)).alias("n_filled"),
        F.count("value").alias("n_distinct"),
        F.sum("amount").alias("total"),
    )
    return listed.join(profile, ["table_name", "column_name"], "left").fillna(0, ["n_rows", "n_filled", "n_distinct"])


def _value_counts(name: str, df: DataFrame) -> DataFrame:
    def cell(field):
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, StringType):
            value, amount = c, F.char_length(c)
        else:
            value, amount = (c + F.lit(0)).cast("string"), c  # adding zero makes -0.0 equal to 0.0
        return F.struct(F.lit(field.name).alias("column_name"), value.alias("value"), amount.cast("double").alias("amount"))

    cells = df.select(F.explode(F.array(*[cell(f) for f in df.schema.fields])).alias("cell")).select("cell.*")
    return cells.groupBy(F.lit(name).alias("table_name"), "column_name", "value").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount")
    )


def column_profile_sql(tables: dict[str, dict[str, bool]]) -> str:
    """Reference statement; ``tables`` tells for each table's columns whether they hold text."""
    parts = []
    for table, columns in tables.items():
        for column, is_text in columns.items():
            value = f"nullif({column}, '')" if is_text else column
            total = f"sum(length({value}))" if is_text else f"sum({value})"
            parts.append(
                f"SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS n_rows, count({value}) AS n_filled, "
                f"count(DISTINCT {value}) AS n_distinct, CAST({total} AS DOUBLE) AS total FROM {table}"
            )
    return "\nUNION ALL\n".join(parts)
