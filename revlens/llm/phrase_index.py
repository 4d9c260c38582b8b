"""Benchmark decontamination with a positional inverted index of the training documents.

The index is a table: for each segment (a run of whole documents) and term, the positions of
the term in the segment. A phrase is found by starting from the positions of its rarest term
in a segment and intersecting them with the other terms' lists, each shifted by the term's
offset in the phrase. The documents are read once, to build the index; any number of test
sets can be looked up in it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.llm import words
from revlens.llm.tables import documents, saved, with_row_keys, without_rows_of

#: Phrases that are looked up at once; a larger test set takes several passes over the index.
PHRASES_AT_ONCE = 50_000
#: Bytes of text in a segment; more make a smaller index and take more memory.
SEGMENT_BYTES = 2 << 20


def build_index(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The positional index of all words of all texts, stored in the workspace.

    Two kinds of rows share the table. Postings: ``segment``, ``term`` (the word's hash) and
    ``positions``, ascending, counted in words from the segment's start. Documents: ``segment``,
    ``doc`` (its place in the segment), ``doc_id`` and ``n_words``, with a null term. A null
    text has no words.
    """
    kind = docs.schema[doc_id].dataType.simpleString()

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in words.slices(batch, 1, SEGMENT_BYTES):
                terms, n_words = words.scan(part.column(1), words.ALPHANUMERIC)
                order = np.argsort(terms, kind="stable").astype(np.int32)
                ordered = terms[order]
                first = np.flatnonzero(np.diff(ordered, prepend=ordered[:1] + np.uint64(1)))
                lists = pa.ListArray.from_arrays(pa.array(np.append(first, len(order)), pa.int32()), pa.array(order))
                yield _rows(segment, len(first), term=pa.array(ordered[first].view(np.int64)), positions=lists, ids=part.column(0).type)
                yield _rows(segment, len(n_words), doc=pa.array(np.arange(len(n_words), dtype=np.int32)), doc_id=part.column(0), n_words=pa.array(n_words), ids=part.column(0).type)
                segment += 1

    return saved(
        docs.select(doc_id, text).mapInArrow(
            segments, f"segment long, term long, positions array<int>, doc int, doc_id {kind}, n_words long"
        ),
        "phrase-index",
    )


def _rows(segment: int, n: int, ids: pa.DataType, **given: pa.Array) -> pa.RecordBatch:
    kinds = {"term": pa.int64(), "positions": pa.list_(pa.int32()), "doc": pa.int32(), "doc_id": ids, "n_words": pa.int64()}
    columns = {"segment": pa.array(np.full(n, segment, dtype=np.int64))}
    columns |= {name: given[name] if name in given else pa.nulls(n, kind) for name, kind in kinds.items()}
    return pa.RecordBatch.from_pydict(columns)


def windows(items: DataFrame, size: int = 13, item_id: str = "item_id", text: str = "text") -> DataFrame:
    """The phrases of test items: every run of ``size`` words, or all words of a shorter item.

    One row per different phrase: ``phrase`` (an id), ``terms`` and the ``items`` that hold it.
    Items without words have none.
    """
    kind = items.schema[item_id].dataType.simpleString()

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch, 1):
                terms, n_words = words.scan(part.column(1), words.ALPHANUMERIC)
                terms, ends = terms.view(np.int64), np.cumsum(n_words)
                at = [(row, i) for row, (end, n) in enumerate(zip(ends, n_words)) if n for i in range(end - n, max(end - n, end - size) + 1)]
                phrases = [terms[i : min(i + size, ends[row])] for row, i in at]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array([row for row, _ in at], pa.int64())), pa.array(phrases, pa.list_(pa.int64()))], ["item", "terms"]
                )

    found = items.select(item_id, text).mapInArrow(runs, f"item {kind}, terms array<long>")
    return saved(
        found.groupBy("terms").agg(F.collect_set("item").alias("items"))
        .select(F.xxhash64("terms").alias("phrase"), "terms", "items"),
        "phrases",
    )


def find_phrases(index: DataFrame, phrases: DataFrame, slop: int = 0) -> DataFrame:
    """Where the phrases occur: ``segment``, ``doc``, ``phrase``, ``start``, ``n_terms``, ``exact``.

    ``start`` is the phrase's first word, counted from the document's start. With ``slop``,
    documents also match where each term lies within that many words of its place in the
    phrase, once for each such start; ``exact`` tells the two apart. A phrase never crosses the end of a document.
    """
    spark = index.sparkSession
    most = phrases.count()
    parts = max(1, -(-most // PHRASES_AT_ONCE))
    found = None
    for part in range(parts):
        rows = phrases.where(F.pmod(F.col("phrase"), F.lit(parts)) == part).select("phrase", "terms").collect()
        lookup = spark.sparkContext.broadcast(_Phrases(rows))
        terms = spark.createDataFrame(pd.DataFrame({"term": lookup.value.vocabulary}), "term long")
        postings = index.join(F.broadcast(terms), "term", "left_semi").unionByName(index.where(F.col("term").isNull()))
        # pandas would read a nullable long as a float, so documents' rows get a term of 0.
        lists = postings.select("segment", F.coalesce("term", F.lit(0)).alias("term"), "positions", "doc", "n_words")
        hits = lists.groupBy("segment").applyInPandas(
            _searcher(lookup, slop), "segment long, doc int, phrase long, start long, n_terms int, exact boolean"
        )
        found = hits if found is None else found.unionByName(hits)
    return found


def _searcher(lookup: Broadcast, slop: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def searched(segment: pd.DataFrame) -> pd.DataFrame:
        found = lookup.value.search(segment, slop)
        words.give_back_memory()
        return found

    return searched


class _Phrases:
    """Phrases as one matrix of vocabulary places; -1 fills the rows of shorter phrases."""

    def __init__(self, rows: list):
        self.ids = np.array([r["phrase"] for r in rows], dtype=np.int64)
        self.n_terms = np.array([len(r["terms"]) for r in rows], dtype=np.int32)
        every = np.array([t for r in rows for t in r["terms"]], dtype=np.int64)
        self.vocabulary, places = np.unique(every, return_inverse=True)
        self.terms = np.full((len(rows), max(self.n_terms, default=1)), -1, dtype=np.int64)
        self.terms[np.arange(self.terms.shape[1]) < self.n_terms[:, None]] = places

    def search(self, segment: pd.DataFrame, slop: int) -> pd.DataFrame:
        """All matches in one segment, for all phrases at once."""
        docs = segment[segment["doc"].notna()].sort_values("doc")
        postings = segment[segment["doc"].isna()].sort_values("term")
        ends = docs["n_words"].to_numpy(np.int64).cumsum()
        places = np.searchsorted(self.vocabulary, postings["term"].to_numpy())
        counts = np.zeros(len(self.vocabulary) + 1, dtype=np.int64)  # the last one stands for -1
        counts[places] = [len(p) for p in postings["positions"]]
        counts[-1] = np.iinfo(np.int64).max
        rare_first = counts[self.terms]
        rows = np.flatnonzero(rare_first.min(axis=1) > 0) if len(postings) else np.zeros(0, np.int64)
        order = np.argsort(rare_first[rows], axis=1, kind="stable")

        # All lists in one sorted array: the term's place times the span, plus the position.
        span = int(ends[-1]) + 2 * (self.terms.shape[1] + slop) + 1 if len(ends) else 1
        positions = np.concatenate([*postings["positions"], np.zeros(0, np.int32)]).astype(np.int64)
        keys = np.append(np.repeat(places, counts[places]) * span + positions, np.iinfo(np.int64).max)
        begins = np.concatenate([[0], np.cumsum(counts[:-1])])

        rarest = self.terms[rows, order[:, 0]]
        n = counts[rarest] if len(rows) else np.zeros(0, np.int64)
        row = np.repeat(np.arange(len(rows)), n)
        nth = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
        at = positions[begins[rarest[row]] + nth]
        # All words of a match are in the rarest one's document, which may itself have moved.
        doc = np.searchsorted(ends, at, side="right")
        moved = np.tile(np.arange(-slop, slop + 1), len(row))
        row, at, doc = (np.repeat(x, 2 * slop + 1) for x in (row, at, doc))
        start, exact = at - order[row, 0] + moved, moved == 0
        begin = np.concatenate([[0], ends])
        for k in range(1, self.terms.shape[1]):
            offset = order[row, k]
            term = self.terms[rows[row], offset]
            wanted = start + offset
            low, high = np.maximum(wanted - slop, begin[doc]), np.minimum(wanted + slop, begin[doc + 1] - 1)
            near = (low <= high) & (keys[np.searchsorted(keys, term * span + low)] <= term * span + high)
            exact &= (term < 0) | (keys[np.searchsorted(keys, term * span + wanted)] == term * span + wanted)
            keep = (term < 0) | near
            row, start, exact, doc = row[keep], start[keep], exact[keep], doc[keep]
        phrase = rows[row]
        inside = (start >= begin[doc]) & (start + self.n_terms[phrase] <= begin[doc + 1])
        phrase, start, exact, doc = phrase[inside], start[inside], exact[inside], doc[inside]
        return pd.DataFrame({
            "segment": np.full(len(doc), segment["segment"].iloc[0]), "doc": docs["doc"].to_numpy()[doc].astype(np.int32),
            "phrase": self.ids[phrase], "start": start - begin[doc], "n_terms": self.n_terms[phrase], "exact": exact,
        })


def contamination(
    docs: DataFrame, items: DataFrame, size: int = 13, one_in: int = 20,
    doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id",
) -> DataFrame:
    """How much of each document is text of the test items.

    A word is hit if it lies in an occurrence of a window (``size`` consecutive words of an
    item, or a shorter item as a whole). One row per document: the id, ``n_words``, ``n_hit``,
    ``n_items`` (items with occurring windows), ``items_sha256`` (of their ids, sorted as
    strings and comma-joined) and ``contaminated``: some words are hit, and
    at least one in ``one_in``. Null and empty texts have no words and are clean. Each row counts for itself, also if
    ids repeat. Items with a null id count as none.
    """
    index = build_index(docs, doc_id, text)
    phrases = windows(items, size, item_id, text)
    hits = saved(find_phrases(index, phrases), "phrase-hits")

    in_order = Window.partitionBy("segment", "doc").orderBy("start", "n_terms").rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("start") + F.col("n_terms")
    new = end - F.greatest(F.col("start"), F.coalesce(F.max(end).over(in_order), F.lit(0)))
    covered = hits.withColumn("new", F.greatest(new, F.lit(0))).groupBy("segment", "doc").agg(F.sum("new").alias("n_hit"))
    held = (
        hits.select("segment", "doc", "phrase").distinct()
        .join(phrases.select("phrase", F.explode("items").alias("item")), "phrase")
        .groupBy("segment", "doc").agg(F.array_sort(F.collect_set(F.col("item").cast("string"))).alias("found"))
    )
    rows = index.where(F.col("term").isNull()).join(covered, ["segment", "doc"], "left").join(held, ["segment", "doc"], "left")
    n_hit, found = F.coalesce("n_hit", F.lit(0)), F.coalesce("found", F.array().cast("array<string>"))
    return rows.select(
        F.col("doc_id").alias(doc_id), "n_words", n_hit.alias("n_hit"), F.size(found).cast("long").alias("n_items"),
        F.sha2(F.array_join(found, ","), 256).alias("items_sha256"),
        ((n_hit > 0) & (one_in * n_hit >= F.col("n_words"))).alias("contaminated"),
    )


def without_contaminated(docs: DataFrame, items: DataFrame, text: str = "text", **options) -> DataFrame:
    """The documents that aren't contaminated, with all their columns. Each row counts for itself, also if ids repeat."""
    keyed = with_row_keys(docs)
    texts = keyed.select("row_key", F.col("row")[text].alias("text"))
    return without_rows_of(keyed, contamination(texts, items, doc_id="row_key", **options).where("contaminated"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats the benchmark's passages, in windows of 13 words."""
    return contamination(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
