"""Near-duplicate documents by one-permutation MinHash.

A document is the set of its word shingles. One hash of each shingle gives the whole sketch:
the hash range is cut into bins, each keeping its smallest value, and an empty bin copies a
filled one that a fixed random sequence of bins leads to. Bands of the sketch put documents
into buckets. In a bucket everyone is first compared with two centres, on the full sets, and
documents that are linked, also through others, form a class. This joins most of a large group
with few pairs. Members of a bucket that are still in different classes are then compared with
each other, so no pair of a bucket is left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm import words
from revlens.llm.tables import documents, saved, small_side, with_row_keys, without_rows_of
from revlens.operators.graph_algorithms import friendship_components

#: Most documents whose ids and candidate centres are broadcast; beyond it the texts are shuffled.
BROADCAST_CANDIDATES = 500_000
#: About so many shingles are compared with each other in one place; larger buckets are split.
BLOCK_SHINGLES = 1 << 18


def _shingle_sets(part: pa.RecordBatch, size: int) -> Iterator[np.ndarray]:
    """Each text's different shingles as ascending hashes; a shorter text is one shingle."""
    terms, n_words = words.scan(part.column(1), words.NOT_SPACE)
    ends = np.cumsum(n_words)

    def folded(at: np.ndarray, n: int) -> np.ndarray:
        out = np.full(len(at), n, dtype=np.uint64)
        for k in range(n):
            out = words.mixed(out * np.uint64(3) + terms[at + k])
        return out

    all_shingles = folded(np.arange(max(0, len(terms) - size + 1)), size)
    for end, n in zip(ends, n_words):
        if n >= size:
            yield np.unique(all_shingles[end - n : end - size + 1])
        else:
            yield folded(np.array([end - n]), int(n)) if n else all_shingles[:0]


def _minima(sets: list[np.ndarray], bins: int) -> np.ndarray:
    """One sketch per set: the smallest hash of each bin, empty bins filled from others."""
    edges = (np.arange(bins, dtype=np.float64) * (2.0**64 / bins)).astype(np.uint64)
    sketch = np.zeros((len(sets), bins), dtype=np.uint64)
    filled = np.zeros((len(sets), bins), dtype=bool)
    for i, values in enumerate(sets):
        first = np.searchsorted(values, edges)
        filled[i] = np.diff(first, append=len(values)) > 0
        sketch[i, filled[i]] = values[first[filled[i]]]
    row, column = np.nonzero(~filled & filled.any(axis=1)[:, None])
    steps = np.random.default_rng(bins)  # the same sequence for every batch
    while len(row):
        source = steps.integers(0, bins, bins)[column]
        found = filled[row, source]
        sketch[row[found], column[found]] = sketch[row[found], source[found]]
        row, column = row[~found], column[~found]
    return sketch


def sketches(docs: DataFrame, size: int, bands: int, rows: int, doc_id: str, text: str) -> DataFrame:
    """``id``, ``n_shingles``, ``set_a`` and ``set_b`` (hashes of the whole set), ``bands``."""
    kind = docs.schema[doc_id].dataType.simpleString()

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch, 1):
                sets = list(_shingle_sets(part, size))
                minima = _minima(sets, bands * rows)
                keys = np.tile(np.arange(bands, dtype=np.uint64), (len(sets), 1))
                for k in range(rows):
                    keys = words.mixed(keys * np.uint64(3) + minima[:, k::rows])
                ends = pa.array(np.arange(len(sets) + 1, dtype=np.int32) * bands)
                wholes = [np.array([f(s) for s in sets], dtype=np.uint64) for f in (np.sum, lambda s: np.sum(words.mixed(s ^ np.uint64(size))))]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([len(s) for s in sets], pa.int64()), *(pa.array(w.view(np.int64)) for w in wholes),
                     pa.ListArray.from_arrays(ends, pa.array(keys.ravel().view(np.int64)))],
                    ["id", "n_shingles", "set_a", "set_b", "bands"],
                )

    return docs.select(doc_id, text).mapInArrow(sketch, f"id {kind}, n_shingles long, set_a long, set_b long, bands array<long>")


def _with_sets(docs: DataFrame, size: int, extra: str) -> DataFrame:
    """Replace the text (second column) by its shingle set; the other columns stay."""

    def shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch, 1):
                sets = list(_shingle_sets(part, size))
                ends = np.cumsum([0, *map(len, sets)]).astype(np.int32)
                values = np.concatenate(sets).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.ListArray.from_arrays(pa.array(ends), pa.array(values)), *part.columns[2:]],
                    ["id", "shingles", *part.schema.names[2:]],
                )

    return docs.mapInArrow(shingled, f"id {docs.dtypes[0][1]}, shingles array<long>{extra}")


def _buckets(nodes: DataFrame) -> DataFrame:
    """The members of each bucket (``id``, ``n_shingles``, ``bucket``) with its two ``centres``.

    One centre is the smallest id. The other is the most typical member, the one that meets most
    others in all of its buckets: copies that were edited in different places are often similar
    to the common original alone.
    """
    banded = nodes.select("id", "n_shingles", F.explode("bands").alias("bucket"))
    shared = saved(banded.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "near-shared")
    met = saved(
        banded.join(shared, "bucket").groupBy("id", "n_shingles")
        .agg(F.sum("n").alias("met"), F.collect_list("bucket").alias("buckets")),  # one per band at most
        "near-met",
    )
    members = met.select("id", "n_shingles", "met", F.explode("buckets").alias("bucket"))
    first, typical = F.struct("id", "n_shingles"), F.struct(-F.col("met"), "id", "n_shingles")
    centres = members.groupBy("bucket").agg(F.min(first).alias("first"), F.min(typical).alias("typical"))
    centres = centres.select("bucket", F.array_distinct(F.array("first", F.struct("typical.id", "typical.n_shingles"))).alias("centres"))
    return members.join(saved(centres, "near-buckets"), "bucket").select("id", "n_shingles", "bucket", "centres")


def _candidates(buckets: DataFrame, percent: int) -> DataFrame:
    """Pairs (``centre``, ``id``) to compare first: each bucket's members with its centres."""
    # Sets whose sizes differ too much can't be similar enough.
    n, m = F.col("n_shingles"), F.col("centre.n_shingles")
    return (
        buckets.select("id", "n_shingles", F.explode("centres").alias("centre"))
        .where((F.col("id") != F.col("centre.id")) & (100 * F.least(n, m) >= percent * F.greatest(n, m)))
        .select(F.col("centre.id").alias("centre"), "id").distinct()
    )


def _confirmed(docs: DataFrame, pairs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (``centre``, ``id``) of texts whose full sets are similar enough."""
    kind = pairs.schema["id"].dataType.simpleString()
    centres = pairs.groupBy("id").agg(F.collect_set("centre").alias("centres"))  # two per band at most
    sides = [
        docs.join(small_side(ids, BROADCAST_CANDIDATES), "id").dropDuplicates(["id"])
        for ids in (saved(centres, "near-members"), saved(pairs.select(F.col("centre").alias("id")).distinct(), "near-centres"))
    ]
    members = _with_sets(sides[0].select("id", "text", "centres"), size, f", centres array<{kind}>")
    members = members.select("id", "shingles", F.explode("centres").alias("centre"))
    centre_sets = _with_sets(sides[1].select("id", "text"), size, "").toDF("centre", "centre_shingles")
    both = members.join(centre_sets, "centre")
    common = F.size(F.array_intersect("shingles", "centre_shingles"))
    union = F.size("shingles") + F.size("centre_shingles") - common
    return both.where(100 * common >= percent * union).select("centre", "id")


def _still_apart(buckets: DataFrame, classes: DataFrame) -> DataFrame:
    """Where to compare the members that no centre has joined: ``id``, ``component`` and ``places``.

    Any two members of a bucket that are in different classes, and neither of them a centre, have
    a place in common. A large bucket is cut into groups, and each two groups meet in a place of
    their own. Small buckets share places.
    """
    others = buckets.where(~F.exists("centres", lambda c: c["id"] == F.col("id"))).join(classes, "id")
    alike = [F.count(F.lit(1)).alias("n"), *(F.bit_xor(F.xxhash64("id", F.lit(k))).alias(f"members_{k}") for k in range(2))]
    apart = others.groupBy("bucket").agg(
        *alike, F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("groups"), F.sum("n_shingles").alias("size"),
        F.min("component").alias("low"), F.max("component").alias("high"),
    ).where("low < high")
    # Buckets with the same members are compared once.
    apart = apart.groupBy("n", "members_0", "members_1").agg(F.min(F.struct("bucket", "groups", "size")).alias("first"))
    apart = saved(apart.select("first.*"), "near-apart")
    n_places = apart.agg(F.ceil(F.sum(F.col("size") * F.col("groups")) / BLOCK_SHINGLES)).first()[0] or 1
    own = F.pmod(F.xxhash64("id"), F.col("groups"))
    places = F.transform(
        F.sequence(F.lit(0).cast("long"), F.col("groups") - 1),
        lambda other: F.pmod(F.xxhash64("bucket", F.least(own, other), F.greatest(own, other)), F.lit(n_places)),
    )
    placed = others.join(apart, "bucket").select("id", "component", F.explode(places).alias("place"))
    return saved(placed.groupBy("id", "component").agg(F.collect_set("place").alias("places")), "near-places")


def _joined(sets: list[np.ndarray], classes: np.ndarray, percent: int) -> np.ndarray:
    """The classes (numbers from 0) after all pairs of sets in different ones were compared."""
    sizes, classes = np.array([len(s) for s in sets]), classes.copy()
    _, shingle, n_holders = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    holders = np.repeat(np.arange(len(sets)), sizes)[np.argsort(shingle, kind="stable")]
    first = np.cumsum(n_holders) - n_holders
    ends = np.cumsum(sizes)
    # Members of the largest class meet all others when it is the others' turn.
    for i in np.flatnonzero(classes != np.bincount(classes).argmax()):
        own = shingle[ends[i] - sizes[i] : ends[i]]
        n = n_holders[own]
        at = np.arange(n.sum()) + np.repeat(first[own] - np.cumsum(n) + n, n)
        common = np.bincount(holders[at], minlength=len(sets))
        similar = 100 * common >= percent * (sizes[i] + sizes - common)
        classes[np.isin(classes, classes[similar])] = classes[i]
    return classes


def _links_between_classes(docs: DataFrame, apart: DataFrame, size: int, percent: int) -> DataFrame:
    """Pairs of classes that similar texts join, found by comparing all texts of each place."""
    kind = apart.schema["component"].dataType.simpleString()

    def compared(table: pa.Table) -> pa.Table:
        sets = [s for batch in table.to_batches() for part in words.slices(batch, 1) for s in _shingle_sets(part, size)]
        names = table.column(2).combine_chunks().dictionary_encode()
        before = names.indices.to_numpy()
        after = _joined(sets, before, percent)
        pairs = np.unique(np.stack([before, after])[:, before != after], axis=1)
        return pa.table([names.dictionary.take(pa.array(side)) for side in pairs], ["component", "other"])

    texts = docs.join(small_side(apart, BROADCAST_CANDIDATES), "id").select(F.explode("places").alias("place"), "text", "component")
    return texts.groupBy("place").applyInArrow(compared, f"component {kind}, other {kind}")


def near_duplicate_classes(
    docs: DataFrame, percent: int = 80, size: int = 5, bands: int = 25, rows: int = 5, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per document: the id, ``n_shingles`` (different ones) and ``component_id``.

    Documents are linked if their sets of ``size``-word shingles share at least ``percent`` %
    of their union. ``component_id`` is the smallest id that links lead to, the document's own
    included. White space separates words and A-Z count as a-z. A text of fewer words is one
    shingle; null and empty texts have none and are linked with nothing. Documents without an
    id are in no class.
    """
    sketched = saved(sketches(docs, size, bands, rows, doc_id, text), "near-sketches")
    # Texts with equal sets are one node of the graph, represented by the smallest id.
    alike = ["set_a", "set_b", "n_shingles"]
    nodes = saved(
        sketched.where((F.col("n_shingles") > 0) & F.col("id").isNotNull())
        .groupBy(*alike).agg(F.min(F.struct("id", "bands")).alias("first")).select(*alike, "first.*"),
        "near-nodes",
    )
    buckets = _buckets(nodes)
    pairs = saved(_candidates(buckets, percent), "near-pairs")
    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    links = saved(_confirmed(texts, pairs, size, percent), "near-links")
    near_centres = friendship_components(links.toDF("src_user_id", "dst_user_id"))
    named = nodes.join(near_centres, nodes["id"] == near_centres["node"], "left").select(*alike, "id", F.coalesce("component", "id").alias("component"))
    named = saved(named, "near-centre-classes")

    apart = _still_apart(buckets, named.select("id", "component"))
    links = saved(_links_between_classes(texts, apart, size, percent), "near-class-links")
    joined = friendship_components(links.toDF("src_user_id", "dst_user_id")).toDF("component", "whole")
    named = named.join(joined, "component", "left").select(*alike, F.coalesce("whole", "component").alias("component"))
    named = saved(named, "near-classes")
    return sketched.join(named, alike, "left").select(
        F.col("id").alias(doc_id), "n_shingles", F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id")
    )


def first_of_each_class(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """One document of each near-duplicate class, the one with the smallest id, with all columns.

    Each row counts for itself: of rows that repeat an id and a text, one stays. Documents
    without an id are compared too, and stay if nothing in their class has one.
    """
    keyed = with_row_keys(docs)
    classes = saved(near_duplicate_classes(keyed.select("row_key", F.col("row")[text].alias("text")), doc_id="row_key", **options), "near-rows")
    ids = keyed.select("row_key", F.col("row")[doc_id].alias("id"))
    first = F.min(F.struct(F.col("id").isNull(), "id", "row_key"))["row_key"]
    kept = classes.join(ids, "row_key").groupBy("component_id").agg(first.alias("row_key"))
    return without_rows_of(keyed, classes.join(kept.select("row_key"), "row_key", "left_anti"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate classes of all documents: 3-word shingles, 85 % in common."""
    found = near_duplicate_classes(documents(spark, data_dir), percent=85, size=3)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
