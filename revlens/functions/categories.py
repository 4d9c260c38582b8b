"""Category lists: comma-separated labels stored in one string."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from revlens.functions._util import col

# ASCII white space removed around each label: space, tab, LF, CR, FF, VT.
LABEL_WHITESPACE = " \t\n\r\f\u000b"


def category_tokens(c: str | Column) -> Column:
    """Array of labels: split on commas, white space trimmed, empty labels dropped.

    Order and repeats are kept. A null list gives null (no labels).
    """
    trimmed = F.transform(F.split(col(c), ",", -1), lambda t: F.trim(t, F.lit(LABEL_WHITESPACE)))
    return F.filter(trimmed, lambda t: t != F.lit(""))


def raw_category_tokens(c: str | Column) -> Column:
    """Array of untrimmed tokens split on every comma; a null list reads as ''."""
    return F.split(F.coalesce(col(c), F.lit("")), ",", -1)
