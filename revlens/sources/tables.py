"""Readers for the stored tables and for delivered delimited files."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from revlens.schemas import (
    BUSINESS_SCHEMA,
    FRIENDSHIP_SCHEMA,
    REVIEW_SCHEMA,
    SCHEMAS,
    SEPARATORS,
)


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` stored as Parquet under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a stored Parquet table and bind it to its schema.

    Only the schema's columns are selected, in schema order, so a projection
    later in the plan prunes the scan down to what it needs.
    """
    schema = SCHEMAS[name]
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_delimited_table(
    spark: SparkSession, path: str, schema: StructType, sep: str, line_breaks: bool = False
) -> DataFrame:
    """Read delimited text files with a header line into typed columns.

    Every field is read as text with CSV quoting (``"A ""x"" B"`` reads as
    ``A "x" B``), empty fields become null, header lines repeated inside a file
    are dropped, and numbers that do not parse become null. Columns bind by
    position, whatever the header calls them. With ``line_breaks``, quoted
    fields may hold line breaks, and each file is read by a single task.
    """
    text_schema = StructType([StructField(f.name, StringType()) for f in schema.fields])
    raw = (
        spark.read.schema(text_schema)
        .option("sep", sep)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .option("multiLine", line_breaks)
        .option("emptyValue", None)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return project_typed(drop_header_rows(raw, schema.fields[0].name), schema)


def drop_header_rows(raw: DataFrame, first_column: str) -> DataFrame:
    """Drop every row whose first field repeats the header name, wherever it occurs."""
    return raw.where(~F.col(first_column).eqNullSafe(F.lit(first_column)))


def rename_columns(raw: DataFrame, names: list[str] | tuple[str, ...]) -> DataFrame:
    """Name the columns by position, whatever the file's header called them."""
    return raw.toDF(*names)


def project_typed(raw: DataFrame, schema: StructType) -> DataFrame:
    """Bind text columns to ``schema`` by position; numbers that do not parse become null."""
    named = rename_columns(raw, [f.name for f in schema.fields])
    return named.select(
        [
            (F.col(f.name) if isinstance(f.dataType, StringType) else F.col(f.name).try_cast(f.dataType)).alias(f.name)
            for f in schema.fields
        ]
    )


def read_businesses(spark: SparkSession, path: str) -> DataFrame:
    """Business listings from tab-separated files."""
    return read_delimited_table(spark, path, BUSINESS_SCHEMA, SEPARATORS["businesses"])


def read_reviews(spark: SparkSession, path: str) -> DataFrame:
    """Reviews from tab-separated files."""
    return read_delimited_table(spark, path, REVIEW_SCHEMA, SEPARATORS["reviews"])


def read_friendships(spark: SparkSession, path: str) -> DataFrame:
    """Friendship edges from comma-separated files."""
    return read_delimited_table(spark, path, FRIENDSHIP_SCHEMA, SEPARATORS["friendships"])


def line_counts(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Raw line count of each named text input, header and blank lines included.

    Returns (table_name, n_lines). Each input is one distributed count.
    """
    parts = [
        spark.read.text(path).agg(F.count(F.lit(1)).alias("n_lines")).select(
            F.lit(name).alias("table_name"), "n_lines"
        )
        for name, path in paths.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
