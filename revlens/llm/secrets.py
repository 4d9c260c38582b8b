"""Secrets in texts: known forms, and strings that are too random to be words.

Passwords and keys that follow a known form are found by pattern. Others are found by tests
of randomness. For each long string the alphabet it is written in is inferred; then its
characters are tested for even use of that alphabet (chi-squared), for the number of runs
above and below the alphabet's middle, and for correlation between neighbours. Random keys do
well in all three, words and numbers don't. How likely ordinary text is to do as well is the
evidence, and strings of similar length share one bound on false discoveries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.llm.spans import count_of, let, listed, matches, overlaps
from revlens.llm.tables import documents, saved

#: Known forms, in the order in which their spans are listed.
KNOWN = {
    "assign": r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+""",
    "access": r"AKIA[A-Z0-9]+",
    "hex": r"[0-9a-f]{32,}",
}
#: What an assignment assigns.
VALUE = r"""^(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
LONG_STRING = r"[A-Za-z0-9+/_-]{20,}"

#: Alphabets that keys are written in, from narrow to wide: name, its form, its characters in order of value.
ALPHABETS = (
    ("hex", "^[0-9a-f]+$", "0123456789abcdef"),
    ("upper hex", "^[0-9A-F]+$", "0123456789ABCDEF"),
    ("base32", "^[A-Z2-7]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
    ("base36", "^[0-9a-z]+$", "0123456789abcdefghijklmnopqrstuvwxyz"),
    ("base62", "^[0-9A-Za-z]+$", "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"),
    ("base64", "^[0-9A-Za-z+/_-]+$", "+-/0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ_abcdefghijklmnopqrstuvwxyz"),
)
#: Words, names and numbers: letters of one case, perhaps with a capital, or digits alone.
PLAIN = "^(?:[A-Z]?[a-z_/-]*|[A-Z_/-]*|[0-9+_/-]*)$"
#: How likely two characters of ordinary text are to be the same.
TEXT_REPEATS = 0.07
#: Share of false ones among the reported strings of a length class.
FALSE_DISCOVERIES = 0.01
#: Likelihoods are compared on a grid of so many steps per power of ten.
STEPS = 20


def _normal_below(z: Column) -> Column:
    """The normal distribution function, in a logistic form that is right to 0.0002."""
    return 1 / (1 + F.exp(-(0.07056 * z * z * z + 1.5976 * z)))


def alphabet_of(found: Column) -> Column:
    """The narrowest key alphabet that a string fits, by value; null for plain words and numbers."""
    out = F.lit(None).cast("string")
    for _, form, characters in reversed(ALPHABETS):
        out = F.when(found.rlike(form), F.lit(characters)).otherwise(out)
    return F.when(~found.rlike(PLAIN), out)


def likelihood_as_text(found: Column) -> Column:
    """How likely ordinary text is to look as random as this string; 1 for plain words and numbers."""

    def tested(s: Column) -> Column:
        values, k, n = s["values"], s["k"], s["n"]
        middle = (k + 1) / 2
        # Chi-squared statistic of even use, in standard deviations from its mean.
        squares = F.aggregate(F.array_distinct(values), F.lit(0.0), lambda a, v: a + F.pow(F.size(F.filter(values, lambda x: x == v)).cast("double"), F.lit(2.0)))
        uneven = (squares * k / n - n - (k - 1)) / F.sqrt(2 * (k - 1))
        pairs = F.zip_with(F.slice(values, F.lit(2), F.size(values)), F.slice(values, F.lit(1), F.size(values) - 1), lambda a, b: F.struct(a.alias("a"), b.alias("b")))
        serial = F.aggregate(pairs, F.lit(0.0), lambda a, p: a + (p["a"] - middle) * (p["b"] - middle)) / ((k * k - 1) / 12) / F.sqrt(n - 1)
        above = F.size(F.filter(values, lambda v: v > middle)).cast("double")
        changes = F.size(F.filter(pairs, lambda p: (p["a"] > middle) != (p["b"] > middle))).cast("double")
        expected = 2 * above * (n - above) / n
        runs = (changes - expected) / F.sqrt(F.greatest(expected * (expected - 1) / (n - 1), F.lit(0.25)))
        # Text uses an alphabet less evenly, which shows the better the longer it is.
        repeats = F.greatest(TEXT_REPEATS * k, F.lit(1.7))
        as_even = _normal_below((uneven - (repeats - 1) * (n - 1) / F.sqrt(2 * (k - 1))) / F.sqrt(repeats))
        # Runs or neighbours far from chance speak for text or for a pattern.
        doubt = F.exp(3 * (F.greatest(F.abs(runs), F.abs(serial), F.lit(2.0)) - 2))
        return F.least(F.lit(1.0), as_even * doubt)

    def measured(alphabet: Column) -> Column:
        values = F.transform(F.split(found, ""), lambda c: F.position(c, alphabet).cast("double"))
        return F.struct(values.alias("values"), F.length(alphabet).cast("double").alias("k"), F.length(found).cast("double").alias("n"))

    return let(alphabet_of(found), lambda a: F.when(a.isNull(), F.lit(1.0)).otherwise(let(measured(a), tested)))


def discovery_bounds(graded: DataFrame, share: float = FALSE_DISCOVERIES) -> dict[int, int]:
    """For each length class, the least grade at which at most ``share`` of the strings are false.

    ``graded`` has ``length_class`` and ``grade`` per string. This is Benjamini and Hochberg's
    rule with likelihoods rounded up to a grid, so counts per grade are enough and no step
    sorts all strings.
    """
    downwards = Window.partitionBy("length_class").orderBy(F.desc("grade")).rowsBetween(Window.unboundedPreceding, 0)
    counts = graded.groupBy("length_class", "grade").agg(F.count(F.lit(1)).alias("n"))
    bounds = (
        counts.withColumn("rank", F.sum("n").over(downwards))
        .withColumn("all", F.sum("n").over(Window.partitionBy("length_class")))
        .where(F.pow(F.lit(10.0), -F.col("grade") / STEPS) <= share * F.col("rank") / F.col("all"))
        .groupBy("length_class").agg(F.min("grade").alias("least"))
    )
    return {r["length_class"]: r["least"] for r in bounds.collect()}  # one row per power of two


def secret_spans(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The secrets of every document: ``n_assign``, ``n_access``, ``n_hex``, ``n_random``, ``base_sha256``, ``spans``.

    ``spans`` lists all as ``kind:start:end`` (code points, end exclusive) by start;
    ``base_sha256`` is over those of known form. A random string counts only where no known
    form overlaps it. Null and empty texts have none. Each row counts for itself, also if ids
    repeat.
    """
    conditions = {"assign": lambda s: F.length(F.regexp_extract(s["found"], VALUE, 1)) >= 8, "access": lambda s: F.length(s["found"]) >= 16}
    by_kind = [F.filter(matches("text", kind, form), conditions.get(kind, lambda s: F.lit(True))) for kind, form in KNOWN.items()]
    short = "array<struct<kind: string, start: int, end: int>>"
    known = F.transform(F.concat(*by_kind), lambda s: F.struct(s["kind"], s["start"], s["end"])).cast(short)
    strings = F.filter(matches("text", "random", LONG_STRING), lambda s: ~s["found"].rlike(PLAIN))
    graded = F.transform(strings, lambda s: F.struct(
        s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
        F.floor(F.log2((s["end"] - s["start"]).cast("double"))).cast("int").alias("length_class"),
        F.floor(-STEPS * F.log10(F.greatest(likelihood_as_text(s["found"]), F.lit(1e-30)))).cast("int").alias("grade"),
    ))
    found = saved(docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).select("id", known.alias("known"), graded.alias("strings")), "secret-spans")

    bounds = discovery_bounds(found.select(F.explode("strings").alias("s")).select("s.*"))

    def is_random(s: Column) -> Column:
        out = F.lit(False)
        for length_class, least in bounds.items():
            out |= (s["length_class"] == length_class) & (s["grade"] >= least)
        return out

    added = F.filter("strings", lambda s: is_random(s) & ~overlaps(s, F.col("known")))
    every = F.concat("known", F.transform(added, lambda s: F.struct(s["kind"], s["start"], s["end"])).cast(short))
    order = ((*KNOWN, "random"), ("start", "kind"))
    counts = [count_of("known", kind).alias(f"n_{kind}") for kind in KNOWN]
    return found.select(
        F.col("id").alias(doc_id), *counts, F.sha2(listed(F.col("known"), *order), 256).alias("base_sha256"),
        listed(every, *order).alias("spans"), F.size(added).cast("long").alias("n_random"),
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets in all documents."""
    return secret_spans(documents(spark, data_dir))
