"""Table readers, delimited-file readers, writers, SQL views and the workspace."""

from revlens.sources.catalog import (
    VIEW_NAMES,
    register_views,
    row_counts,
    sql_over_views,
    view_row_counts,
)
from revlens.sources.sinks import append_table, write_csv, write_table, write_tsv
from revlens.sources.tables import (
    drop_header_rows,
    line_counts,
    load_table,
    read_businesses,
    read_delimited_table,
    read_friendships,
    project_typed,
    read_reviews,
    rename_columns,
    table_path,
)
from revlens.sources.workspace import run_folder, workspace_root

__all__ = [
    "VIEW_NAMES",
    "append_table",
    "drop_header_rows",
    "line_counts",
    "load_table",
    "project_typed",
    "read_businesses",
    "read_delimited_table",
    "read_friendships",
    "read_reviews",
    "register_views",
    "rename_columns",
    "row_counts",
    "run_folder",
    "sql_over_views",
    "table_path",
    "view_row_counts",
    "workspace_root",
    "write_csv",
    "write_table",
    "write_tsv",
]
