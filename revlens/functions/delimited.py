"""Splitting delimited text lines into fields with CSV quoting.

A field wrapped in double quotes may contain the separator and doubled quotes;
the wrapping quotes are removed and ``""`` becomes ``"``. Any other field is
taken literally. Splitting is a single regular-expression scan per line that
runs inside the JVM, so it scales with the number of lines like any column
expression. The quoted-field pattern never gives back what it has read (``*+``), so that fields
with many doubled quotes do not deepen the regex stack.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from revlens.functions._util import col


def strip_carriage_return(c: str | Column) -> Column:
    """Remove one trailing carriage return."""
    c = col(c)
    return F.when(c.endswith("\r"), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)


def field_pattern(sep: str) -> str:
    """Regex matching one separator followed by one field (group 1)."""
    s = re.escape(sep)
    return rf'{s}("[^"]*+(?:""[^"]*+)*+"(?={s}|\z)|[^{s}]*)'


def _unquote(f: Column) -> Column:
    quoted = f.startswith('"') & f.endswith('"') & (F.length(f) >= 2)
    inner = f.substr(F.lit(2), F.length(f) - 2)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(f)


def split_delimited(line: str | Column, sep: str) -> Column:
    """Array of unquoted fields of ``line``; an empty line is one empty field."""
    prefixed = F.concat(F.lit(sep), col(line))
    raw = F.regexp_extract_all(prefixed, F.lit(field_pattern(sep)), 1)
    return F.transform(raw, _unquote)
