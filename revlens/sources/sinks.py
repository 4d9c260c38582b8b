"""Writers. Every writer refuses to write into an existing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a Parquet table; fails if ``path`` exists."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def append_table(df: DataFrame, path: str) -> str:
    """Add the rows of ``df`` to the Parquet table at ``path`` as new files."""
    df.write.mode("append").parquet(path)
    return path


def write_tsv(df: DataFrame, path: str) -> str:
    """Headerless, tab-separated UTF-8 text.

    Text is written as it is; only a value holding a tab, a quote or a line
    break is quoted. A null is an empty field.
    """
    (
        df.write.mode("errorifexists")
        .option("sep", "\t")
        .option("header", False)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("encoding", "UTF-8")
        .csv(path)
    )
    return path


def write_csv(df: DataFrame, path: str, sep: str = ",", header: bool = True, quote_all: bool = False) -> str:
    """Delimited text with a header line and CSV quoting, of every field if ``quote_all``."""
    (
        df.write.mode("errorifexists")
        .option("sep", sep)
        .option("header", header)
        .option("quote", '"')
        .option("escape", '"')
        .option("quoteAll", quote_all)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("encoding", "UTF-8")
        .csv(path)
    )
    return path
