"""Mix sources to target weights by Pareto order sampling.

Every source gets a target in words. A document's expected number of copies is its
source's target share times the document's own weight. The whole part is certain; for the
rest, documents are ranked by the odds of a random number over the odds of the fraction,
and the first in that order are taken until the target is met. The decisions come down to
one small row per source, so texts are neither shuffled nor sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.llm.tables import documents, hashed_share, saved, small_side

#: Words are runs of anything but white space.
WORD = r"[^\x20\x09-\x0D]+"
#: Documents per rank bucket; only the bucket where a source meets its target is sorted.
BUCKET_ROWS = 1000


def source_targets(sources: DataFrame, budget: float, weights: tuple[float, ...], most_copies: int) -> DataFrame:
    """Add each source's ``target``: the budget's share by weight, at most ``most_copies`` times its words.

    ``sources`` has one row per source: ``source``, ``words``. Sources by code point, null
    last, take the ``weights`` in turn. What a full source leaves over goes to the others by
    weight. Filled in order of words per weight, the first source that isn't full sets the level,
    which is also the highest one of those that aren't.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    filling = Window.orderBy(F.col("full") / F.col("weight"), F.col("source"))
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    here_on = filling.rowsBetween(0, Window.unboundedFollowing)
    everywhere = Window.partitionBy()
    left = F.lit(budget) * F.sum("words").over(everywhere) - F.coalesce(F.sum("full").over(before), F.lit(0))
    return (
        sources.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (turn + 1).cast("int")))
        .withColumn("full", F.col("words") * F.lit(float(most_copies)))
        .withColumn("level", left / F.sum("weight").over(here_on))
        .withColumn("is_full", F.col("full") <= F.col("level") * F.col("weight"))
        .withColumn("level", F.max(F.when(~F.col("is_full"), F.col("level"))).over(everywhere))
        .withColumn("target", F.when(F.col("is_full"), F.col("full")).otherwise(F.col("level") * F.col("weight")))
        .drop("weight", "full", "level", "is_full")
    )


def _odds(share: Column) -> Column:
    return share / (F.lit(1.0) - share)


def _draw(most_copies: int, seed: int) -> list[tuple[str, Column]]:
    """Columns of the draw for rows with ``id``, ``preference`` and their source's ``plan``."""
    expected = F.least(F.lit(float(most_copies)), F.col("plan.rate") * F.col("preference"))
    fraction = F.col("expected") - F.col("certain")
    rank = _odds(hashed_share(F.col("id"), seed)) / _odds(fraction)
    # With equal preferences this is the random number itself, so buckets are even.
    place = F.col("rank") * _odds(F.col("plan.fraction"))
    return [
        ("expected", F.coalesce(expected, F.lit(0.0))),
        ("certain", F.floor("expected")),
        ("rank", F.when((fraction > 0) & (F.col("plan.fraction") > 0), rank)),
        ("bucket", F.floor(place / (1 + place) * F.col("plan.buckets"))),
    ]


def mix_plan(
    sized: DataFrame,
    budget: float = 1.5,
    weights: tuple[float, ...] = (3, 1, 2),
    most_copies: int = 2,
    seed: int = 17,
) -> DataFrame:
    """One row per source with all that decides its documents' copies.

    ``sized`` has ``id``, ``source``, ``size`` in words and ``preference`` (1 for an even
    draw; a document with 2 is expected twice as often). Columns: ``source``, ``words``,
    ``target``, ``rate``, ``fraction``, ``buckets``, ``last_bucket`` (all ranked documents of
    the buckets before it are taken) and ``taken_ids`` (those taken in it).
    """
    sources = sized.groupBy("source").agg(
        F.sum("size").alias("words"),
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.col("size") * F.col("preference")).alias("preferred"),
    )
    rates = saved(
        source_targets(sources, budget, weights, most_copies)
        .withColumn("rate", F.when(F.col("preferred") > 0, F.col("target") / F.col("preferred")).otherwise(F.lit(0.0)))
        .withColumn("share", F.when(F.col("words") > 0, F.col("target") / F.col("words")).otherwise(F.lit(0.0)))
        .withColumn("fraction", F.col("share") - F.floor("share"))
        .withColumn("buckets", F.ceil(F.col("rows") / BUCKET_ROWS)),
        "mix-rates",
    )
    plan = small_side(rates.select(F.struct("*").alias("plan")))
    drawn = sized.join(plan, sized["source"].eqNullSafe(F.col("plan.source")))
    for name, column in _draw(most_copies, seed):
        drawn = drawn.withColumn(name, column)
    drawn = drawn.select("source", "id", "size", "certain", "rank", "bucket", F.col("plan.target").alias("target"))

    buckets = drawn.groupBy("source", "bucket").agg(
        F.sum("size").alias("ranked"), F.sum(F.col("size") * F.col("certain")).alias("certain"), F.max("target").alias("target")
    )
    of_source = Window.partitionBy("source")
    in_order = of_source.orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)
    ranked = F.when(F.col("bucket").isNotNull(), F.col("ranked")).otherwise(F.lit(0))
    crossing = (
        buckets.withColumn("missing", F.col("target") - F.sum("certain").over(of_source))
        .withColumn("upto", F.sum(ranked).over(in_order))
        .where(F.col("bucket").isNotNull() & (F.col("upto") >= F.col("missing")))
        .groupBy("source")
        .agg(F.min_by(F.struct("bucket", (F.col("missing") - F.col("upto") + F.col("ranked")).alias("left")), "bucket").alias("last"))
    )
    crossing = saved(crossing.select(F.col("source").alias("name"), "last.*"), "mix-crossing")
    at_last = drawn.join(
        small_side(crossing.withColumnRenamed("bucket", "last_bucket")),
        F.col("source").eqNullSafe(F.col("name")) & (F.col("bucket") == F.col("last_bucket")),
    )
    # In rank order, each document is taken that brings the sum nearer to the target.
    fill = F.aggregate(
        F.array_sort(F.collect_list(F.struct("rank", "id", F.col("size").cast("double").alias("size")))),
        F.struct(F.first("left").cast("double").alias("left"), F.array().cast(f"array<{dict(sized.dtypes)['id']}>").alias("ids")),
        lambda a, x: F.when(
            x["size"] < 2 * a["left"],
            F.struct((a["left"] - x["size"]).alias("left"), F.array_append(a["ids"], x["id"]).alias("ids")),
        ).otherwise(a),
        lambda a: a["ids"],
    )
    taken = at_last.groupBy("name", "last_bucket").agg(fill.alias("taken_ids"))
    return saved(
        rates.join(taken, F.col("source").eqNullSafe(F.col("name")), "left").select(
            "source", "words", "target", "rate", "fraction", "buckets",
            # Without a crossing the ranked documents together don't reach the target: all are taken.
            F.coalesce("last_bucket", F.col("buckets") + 1).alias("last_bucket"), "taken_ids",
        ),
        "mix-plan",
    )


def _with_copies(rows: DataFrame, plan: DataFrame, most_copies: int, seed: int) -> DataFrame:
    """Add ``plan`` and ``copies`` to rows that have ``id``, ``source`` and ``preference``."""
    lookup = small_side(plan.select(F.struct("*").alias("plan")))
    out = rows.join(lookup, F.col("source").eqNullSafe(F.col("plan.source")))
    for name, column in _draw(most_copies, seed):
        out = out.withColumn(name, column)
    drawn = (F.col("bucket") < F.col("plan.last_bucket")) | F.array_contains("plan.taken_ids", F.col("id"))
    return out.withColumn("copies", F.col("certain") + F.coalesce(drawn, F.lit(False)).cast("long"))


def _sized(docs: DataFrame, doc_id: str, text: str, source: str, preference: Column | None) -> DataFrame:
    return saved(
        docs.select(
            F.col(doc_id).alias("id"),
            F.col(source).alias("source"),
            F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
            F.coalesce(F.lit(1.0) if preference is None else preference.cast("double"), F.lit(0.0)).alias("preference"),
        ),
        "mix-sizes",
    )


def mixed_words(
    docs: DataFrame, budget: float = 1.5, weights: tuple[float, ...] = (3, 1, 2), most_copies: int = 2,
    preference: Column | None = None, doc_id: str = "doc_id", text: str = "text", source: str = "source", seed: int = 17,
) -> DataFrame:
    """What the mix takes of each document, without its text.

    Columns: the id, ``size`` (words; a null text has none), ``source_size``, ``target`` (of
    its source, in words) and ``taken`` (words, repeats counted). A null source is a source of
    its own. Rows that repeat an id get the same decision. An empty table gives an empty one.
    """
    sized = _sized(docs, doc_id, text, source, preference)
    out = _with_copies(sized, mix_plan(sized, budget, weights, most_copies, seed), most_copies, seed)
    return out.select(
        F.col("id").alias(doc_id), "size", F.col("plan.words").alias("source_size"), F.col("plan.target").alias("target"),
        (F.col("size") * F.col("copies")).alias("taken"), "copies",
    )


def mixed_documents(
    docs: DataFrame, budget: float = 1.5, weights: tuple[float, ...] = (3, 1, 2), most_copies: int = 2,
    preference: Column | None = None, doc_id: str = "doc_id", text: str = "text", source: str = "source", seed: int = 17,
) -> DataFrame:
    """The mixed corpus: every document as often as the mix takes it, with all its columns."""
    plan = mix_plan(_sized(docs, doc_id, text, source, preference), budget, weights, most_copies, seed)
    rows = docs.select(
        F.struct("*").alias("row"), F.col(doc_id).alias("id"), F.col(source).alias("source"),
        F.coalesce(F.lit(1.0) if preference is None else preference.cast("double"), F.lit(0.0)).alias("preference"),
    )
    taken = _with_copies(rows, plan, most_copies, seed).where(F.col("copies") > 0)
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row.*")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents: 150 % of the corpus, sources weighing 3, 1, 2 in turn, two copies at most."""
    return mixed_words(documents(spark, data_dir))
