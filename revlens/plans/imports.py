"""Importing the three delimited files into Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType

from revlens.operators.profile import column_profile, column_profile_sql
from revlens.schemas import SCHEMAS, SEPARATORS
from revlens.sources import run_folder, write_table
from revlens.sources.tables import read_delimited_table, table_path

IMPORTED = ("businesses", "reviews", "friendships")


def import_delimited_files(spark: SparkSession, files: dict[str, str], tables_dir: str | None = None) -> DataFrame:
    """Import delimited files as typed tables and return a profile of every column.

    ``files`` names the file, or folder of files, of each table. The tables are
    written under ``tables_dir`` (by default a new folder of the workspace), from
    where all other jobs can read them. Quoted fields may hold line breaks, so a
    file is read by one task: deliver large tables as many files.
    """
    folder = tables_dir or run_folder(spark, "import_delimited_files")
    tables = {}
    for name in IMPORTED:
        rows = read_delimited_table(spark, files[name], SCHEMAS[name], SEPARATORS[name], line_breaks=True)
        tables[name] = spark.read.schema(SCHEMAS[name]).parquet(write_table(rows, table_path(folder, name)))
    return column_profile(tables)


IMPORT_DELIMITED_FILES_SQL = column_profile_sql(
    {name: {f.name: isinstance(f.dataType, StringType) for f in SCHEMAS[name].fields} for name in IMPORTED}
)
