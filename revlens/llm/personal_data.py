"""Personal data in texts: known forms, and others that weak labelers agree on.

E-mail and IP addresses, card and phone numbers of known form are found by pattern. Looser
candidates, such as numbers in groups and spelled-out addresses, are judged without labelled
data: a labeler by form, one by lists of codes and domains, and one by nearby words vote or
abstain. Expectation-maximisation estimates from their agreement how reliable each is. The
resulting probabilities train a naive Bayes classifier of the candidates' features, which
decides also where all labelers abstain.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.spans import count_of, digits, listed, matches, overlaps, passes_luhn
from revlens.llm.tables import documents, saved

#: Known forms, in the order in which their spans are listed. Possessive loops don't use the stack.
KNOWN = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_PART = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

#: Numbers in groups, and addresses with a spelled-out sign.
LOOSE = r"(?<![A-Za-z0-9._%+-])(?:[A-Za-z0-9._%+-]++\x20?(?:@|\(at\)|\[at\])\x20?[A-Za-z0-9.-]++|[+(]?[0-9][0-9\x20().-]{5,}[0-9])"
#: Beginnings of phone numbers with a country code, and of payment cards.
CODES = r"^(?:\+|00)(?:1|33|34|39|41|43|44|49)[^0-9]?|^(?:4|5[1-5]|34|37|6011)[0-9\x20-]{12,}$"
DOMAINS = r"(?i)\.\x20?(?:com|org|net|edu|gov|info|de|fr|es|it|uk)$"
NEARBY = r"(?i)\b(?:phone|tel|telephone|mobile|call|fax|contact|e-?mail|mail|card|visa|account|iban)\b"
ELSEWHERE = r"(?i)\b(?:version|isbn|page|pages|total|price|chapter|figure|section|order)\b"
LABELERS = ("form", "listing", "context")
ROUNDS = 12


def _votes(s: Column) -> list[Column]:
    """What each labeler says of a candidate: 1 for personal, 0 for not, null for no opinion."""
    number = digits(s["found"])
    dated = s["found"].rlike(r"^(?:[0-9]{4}[.-][0-9]{2}[.-][0-9]{2}|[0-9]{2}[.-][0-9]{2}[.-][0-9]{4}|[0-9]+\.[0-9]+)$")
    formed = s["found"].rlike("@|at[)\\]]") | s["found"].rlike(r"^\+|\([0-9]{3}\)") | ((F.length(number) >= 16) & (F.length(number) <= 19) & passes_luhn(number))
    form = F.when(dated, 0).when(formed, 1).when(F.length(number) > 19, 0)
    listing = F.when(s["found"].rlike(CODES) | s["found"].rlike(DOMAINS), 1).otherwise(0)
    near = F.concat(s["before"], F.lit(" "), s["after"])
    return [form, listing, F.when(near.rlike(NEARBY), 1).when(near.rlike(ELSEWHERE), 0)]


def _features(s: Column) -> Column:
    """What the classifier sees of a candidate: a few values for each feature."""
    number = F.length(digits(s["found"]))
    return F.array(
        F.concat(F.lit("digits "), F.when(number > 19, "many").when(number < 7, "few").otherwise(number.cast("string"))),
        F.concat(F.lit("opens with "), F.regexp_replace(F.regexp_replace(F.left(s["found"], F.lit(1)), "[0-9]", "digit"), "^[^d+(]$", "letter")),
        F.concat(F.lit("groups "), F.least(F.size(F.split(s["found"], "[^0-9]+")), F.lit(6)).cast("string")),
        F.concat(F.lit("dots "), F.least(F.length(F.regexp_replace(s["found"], "[^.]", "")), F.lit(4)).cast("string")),
        F.when(s["found"].rlike("@|at[)\\]]"), "address").otherwise("number"),
    )


def reliabilities(patterns: DataFrame, rounds: int = ROUNDS) -> tuple[float, dict[str, float]]:
    """The share of personal candidates, and how often each labeler is right when it votes.

    ``patterns`` has a row per combination of votes, with its count ``n``. A labeler is taken
    to be better than chance, which tells the two classes apart.
    """
    share, right = 0.5, dict.fromkeys(LABELERS, 0.8)
    for _ in range(rounds):
        p = probability(share, right)
        sums = [F.sum(F.col("n") * p), F.sum("n")]
        for name in LABELERS:
            sums += [F.sum(F.when(F.col(name) == 1, F.col("n") * p).when(F.col(name) == 0, F.col("n") * (1 - p))), F.sum(F.when(F.col(name).isNotNull(), F.col("n")))]
        positive, n, *each = patterns.agg(*(s.alias(f"s{i}") for i, s in enumerate(sums))).first()
        if not n:
            break
        share = min(0.99, max(0.01, positive / n))
        right = {name: min(0.99, max(0.55, each[2 * i] / each[2 * i + 1])) if each[2 * i + 1] else right[name] for i, name in enumerate(LABELERS)}
    return share, right


def probability(share: float, right: dict[str, float]) -> Column:
    """How likely a candidate is to be personal, given its votes."""
    logit = F.lit(math.log(share / (1 - share)))
    for name, r in right.items():
        weight = math.log(r / (1 - r))
        logit += F.when(F.col(name) == 1, weight).when(F.col(name) == 0, -weight).otherwise(0.0)
    return 1 / (1 + F.exp(-logit))


def feature_weights(patterns: DataFrame, p: Column) -> tuple[float, dict[str, float]]:
    """Naive Bayes: the log odds of the class, and what each feature value adds to them."""
    positive, n = patterns.agg(F.sum(F.col("n") * p), F.sum("n")).first()
    if not n:
        return 0.0, {}
    seen = patterns.select(F.explode("features").alias("feature"), (F.col("n") * p).alias("yes"), (F.col("n") * (1 - p)).alias("no"))
    rows = seen.groupBy("feature").agg(F.sum("yes").alias("yes"), F.sum("no").alias("no")).collect()  # a few values per feature
    yes, no = positive + 1, n - positive + 1
    return math.log(yes / no), {r["feature"]: math.log((r["yes"] + 0.5) / yes) - math.log((r["no"] + 0.5) / no) for r in rows}


def personal_spans(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The personal data of every document: ``n_email``, ``n_ip``, ``n_card``, ``n_phone``, ``base_sha256``, ``spans``, ``n_other``.

    ``spans`` lists all as ``kind:start:end`` (code points, end exclusive) by kind and start;
    ``base_sha256`` is over those of known form. What the classifier adds is of the kind
    ``other`` and overlaps no known form. Null and empty texts have none. Each row counts for
    itself, also if ids repeat.
    """
    conditions = {
        "email": lambda s: F.lit(True),
        "ip": lambda s: s["found"].rlike(rf"^{_PART}(?:\.{_PART}){{3}}$"),
        "card": lambda s: F.length(digits(s["found"])).between(16, 19) & passes_luhn(digits(s["found"])),
        "phone": lambda s: F.length(digits(s["found"])).between(8, 15),
    }
    short = "array<struct<kind: string, start: int, end: int>>"
    known = F.concat(*(F.filter(matches("text", kind, form), conditions[kind]) for kind, form in KNOWN.items()))
    candidates = F.transform(
        matches("text", "other", LOOSE, around=30),
        lambda s: F.struct(
            s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
            *(vote.alias(name) for name, vote in zip(LABELERS, _votes(s))), _features(s).alias("features"),
        ),
    )
    found = saved(
        docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).select(
            "id", F.transform(known, lambda s: F.struct(s["kind"], s["start"], s["end"])).cast(short).alias("known"), candidates.alias("candidates")
        ),
        "personal-spans",
    )
    # Votes and features have few values, so few combinations stand for all candidates.
    patterns = saved(found.select(F.explode("candidates").alias("c")).groupBy(*(f"c.{x}" for x in LABELERS), "c.features").agg(F.count(F.lit(1)).alias("n")), "personal-votes")
    share, right = reliabilities(patterns)
    start, weights = feature_weights(patterns, probability(share, right))
    table = F.create_map(*(F.lit(x) for pair in (weights or {"": 0.0}).items() for x in pair))
    added = F.filter(
        "candidates",
        lambda s: (F.aggregate(s["features"], F.lit(start), lambda a, f: a + F.coalesce(table[f], F.lit(0.0))) > 0) & ~overlaps(s, F.col("known")),
    )
    every = F.concat("known", F.transform(added, lambda s: F.struct(s["kind"], s["start"], s["end"])).cast(short))
    order = ((*KNOWN, "other"), ("kind", "start"))
    return found.select(
        F.col("id").alias(doc_id), *(count_of("known", kind).alias(f"n_{kind}") for kind in KNOWN),
        F.sha2(listed(F.col("known"), *order), 256).alias("base_sha256"), listed(every, *order).alias("spans"), F.size(added).cast("long").alias("n_other"),
    )


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """The personal data in all documents."""
    return personal_spans(documents(spark, data_dir))
