"""Where patterns match in texts, in code points, with DataFrame functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def matches(text: str, kind: str, pattern: str, around: int = 0) -> Column:
    """All matches in a text column: an array of ``kind``, ``start``, ``end`` (exclusive), ``found``, ``before``, ``after``.

    Matches are leftmost and don't overlap. ``before`` and ``after`` are up to ``around``
    characters next to the match, not reaching into the neighbouring matches. A null text has
    none. Cutting the text at its matches gives the pieces between them, whose lengths add up
    to the positions.
    """
    kinds = "array<struct<kind: string, start: int, end: int, found: string, before: string, after: string>>"
    pieces = F.split(text, pattern, -1)
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    steps = let(
        pieces,
        lambda p: F.transform(found, lambda m, i: F.struct(m.alias("found"), p[i].alias("piece"), F.left(p[i + 1], F.lit(around)).alias("after"))),
    )

    def add(sofar: Column, step: Column) -> Column:
        start = sofar["at"] + F.length(step["piece"])
        end = start + F.length(step["found"])
        span = F.struct(
            F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), step["found"].alias("found"),
            F.right(step["piece"], F.lit(around)).alias("before"), step["after"].alias("after"),
        )
        return F.struct(end.alias("at"), F.array_append(sofar["spans"], span).alias("spans"))

    none = F.array().cast(kinds)
    spans = F.aggregate(steps, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda sofar: sofar["spans"])
    return F.when(F.col(text).rlike(pattern), spans).otherwise(none)


def overlaps(span: Column, others: Column) -> Column:
    """Whether a span shares a character with any of ``others``."""
    return F.exists(others, lambda o: (o["start"] < span["end"]) & (span["start"] < o["end"]))


def count_of(spans: str, kind: str) -> Column:
    """How many spans are of a kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def listed(spans: Column, kinds: tuple[str, ...], by: tuple[str, ...]) -> Column:
    """Spans as comma-joined ``kind:start:end``, ordered by ``kind`` (as in ``kinds``) and ``start`` as ``by`` says."""
    places = F.array(*map(F.lit, kinds))
    keys = {"kind": lambda s: F.array_position(places, s["kind"]).alias("place"), "start": lambda s: s["start"].alias("start")}
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(*(keys[b](s) for b in by), s["end"].alias("end"), s["kind"].alias("kind"))))
    return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def digits(found: Column) -> Column:
    """The decimal digits of a match."""
    return F.regexp_replace(found, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Whether a string of digits ends in the check digit that payment cards have."""
    doubled = F.transform(
        F.split(F.reverse(number), ""),
        lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(2 * d.cast("int") - F.when(d.cast("int") > 4, 9).otherwise(0)),
    )
    return F.aggregate(doubled, F.lit(0), lambda a, x: a + x) % 10 == 0
