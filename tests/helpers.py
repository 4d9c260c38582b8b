"""Comparison helpers for tests: Spark results against DuckDB statements."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLES = ("businesses", "reviews", "friendships", "feed_lines", "rated_reviews")


def duckdb_rows(sql: str, data_dir: str) -> list[tuple]:
    """Run ``sql`` in DuckDB over views named after the tables in ``data_dir``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, bytes | bytearray):
        return bytes(v)
    return v


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(spark_rows, duck_rows, rel: float = 1e-9):
    """Order-insensitive comparison; floats compared with a relative tolerance."""
    a = sorted((tuple(r) for r in spark_rows), key=repr)
    b = sorted((tuple(r) for r in duck_rows), key=repr)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    if normalise(a) == normalise(b):
        return
    # Fall back to matching with tolerance on floats.
    def key(r):
        return tuple("" if isinstance(v, float) else repr(v) for v in r)

    a.sort(key=key)
    b.sort(key=key)
    for ra, rb in zip(a, b):
        assert len(ra) == len(rb)
        for va, vb in zip(ra, rb):
            if isinstance(va, float) or isinstance(vb, float):
                if va is None or vb is None:
                    assert va is None and vb is None, (ra, rb)
                else:
                    assert math.isclose(va, vb, rel_tol=rel, abs_tol=1e-9), (ra, rb)
            else:
                assert va == vb, (ra, rb)
