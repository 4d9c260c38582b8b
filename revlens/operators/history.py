"""Every version of each business listing, as deliveries changed it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.operators.feeds import LOAD_BUSINESS_FEED_SQL
from revlens.schemas import BUSINESS_COLUMNS


def business_history(businesses: DataFrame, delivered: DataFrame) -> DataFrame:
    """The versions of each business: its columns, ``version``, ``source_file``, ``line_no``, ``is_current``.

    The listed row comes first, then the valid delivered rows by file and line. A delivery that
    changes nothing is no version; a return to older values is one.
    """
    listed = businesses.select(*BUSINESS_COLUMNS, F.lit(None).cast("string").alias("source_file"), F.lit(None).cast("long").alias("line_no"))
    rows = listed.unionByName(delivered.select(*BUSINESS_COLUMNS, "source_file", "line_no"))
    in_order = Window.partitionBy("business_id").orderBy(F.asc_nulls_first("source_file"), F.asc_nulls_first("line_no"))
    values = F.struct(*BUSINESS_COLUMNS)
    changed = rows.withColumn("same", F.lag(values).over(in_order).eqNullSafe(values)).where(~F.col("same"))
    return changed.select(
        *BUSINESS_COLUMNS, F.row_number().over(in_order).cast("long").alias("version"), "source_file", "line_no",
        F.lead(F.lit(1)).over(in_order).isNull().alias("is_current"),
    ).select("business_id", "version", *BUSINESS_COLUMNS[1:], "source_file", "line_no", "is_current")


_VALUES = ", ".join(BUSINESS_COLUMNS)
_ORDER = "(PARTITION BY business_id ORDER BY source_file NULLS FIRST, line_no NULLS FIRST)"
BUSINESS_HISTORY_SQL = f"""
WITH a AS (SELECT {_VALUES}, NULL AS source_file, NULL AS line_no FROM businesses
  UNION ALL SELECT {_VALUES}, source_file, line_no FROM ({LOAD_BUSINESS_FEED_SQL})),
l AS (SELECT *, row({_VALUES}) AS v, lag(row({_VALUES})) OVER {_ORDER} AS before, row_number() OVER {_ORDER} AS n FROM a),
c AS (SELECT * FROM l WHERE n = 1 OR v IS DISTINCT FROM before)
SELECT business_id, row_number() OVER {_ORDER} AS version, {", ".join(BUSINESS_COLUMNS[1:])}, source_file, line_no,
  lead(1) OVER {_ORDER} IS NULL AS is_current FROM c
"""
