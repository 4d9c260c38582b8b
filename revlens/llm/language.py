"""Language identification with hyperdimensional letter profiles.

Every letter has a fixed random vector of +1 and -1. Three letters in a row are bound into one
vector: the letters' vectors, rotated by their place, multiplied together. A text is the sum of
its trigram vectors, a language the sum of its texts, and a text belongs to the language whose
sum points in the most similar direction.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm import words
from revlens.llm.tables import documents, hashed_share

#: Length of the vectors; the noise of a comparison falls with its square root.
DIMENSIONS = 512
#: About so many labelled documents teach the prototypes, however many there are.
TRAINING_DOCUMENTS = 20_000
#: Bytes of text that are profiled at a time; one longer text is profiled as a whole.
PROFILED_BYTES = 1 << 20
#: Most trigram vectors that are held at a time.
TRIGRAMS_AT_ONCE = 20_000
#: Texts of a language that was never learnt score less than this; noise reaches about 0.12.
LEAST_SCORE = 0.15
#: Shorter texts have too few trigrams for a score to count against them.
LEAST_LETTERS = 40
UNKNOWN = "und"


@cache
def _letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.array([chr(c).isalpha() for c in range(0x110000)])


@cache
def _letter_vector(code: int) -> np.ndarray:
    """The vector of a code point; 0 stands for whatever separates words."""
    return np.random.default_rng([29, code]).integers(0, 2, DIMENSIONS, dtype=np.int8) * 2 - 1


def profiles(texts: list[str | None]) -> np.ndarray:
    """One row per text: the sum of its trigram vectors. Texts without a letter give zeros."""
    lowered = [(t or "").lower() for t in texts]
    # Every text begins with a separator, and the last one ends with one.
    codes = np.frombuffer(("\0" + "\0".join(lowered) + "\0").encode("utf-32-le", "replace"), dtype="<u4")
    codes = np.where(_letters()[codes], codes, 0)
    keep = np.ones(len(codes), dtype=bool)
    keep[1:] = (codes[1:] != 0) | (codes[:-1] != 0)  # separators in a row count as one
    starts = np.concatenate([[0], np.cumsum([len(t) + 1 for t in lowered])])
    ends = np.cumsum(keep)[starts]  # kept code points up to and with each text's first separator
    codes = codes[keep]

    symbols, places = np.unique(codes, return_inverse=True)
    n = len(symbols)
    pairs, pair = _numbered(places[:-1] * n + places[1:], n * n)
    seen, trigrams = _numbered(pair[:-1] * n + places[2:], len(pairs) * n)
    letters = np.array([_letter_vector(int(c)) for c in symbols])
    rotated = [np.roll(letters, k, axis=1) for k in range(3)]

    def bound(some: np.ndarray) -> np.ndarray:
        pair = pairs[some // n]
        return (rotated[0][pair // n] * rotated[1][pair % n] * rotated[2][some % n]).astype(np.float32)

    # Texts in odd scripts may have too many trigrams for one table of vectors.
    table = bound(seen) if len(seen) <= TRIGRAMS_AT_ONCE else None
    out = np.zeros((len(texts), DIMENSIONS), dtype=np.float32)
    for i in range(len(texts)):
        # A text's trigrams start at its first separator and end with the next text's.
        own = trigrams[max(0, ends[i] - 1) : max(0, ends[i + 1] - 2)]
        if table is not None and len(own):
            counts = np.bincount(own)
            present = np.flatnonzero(counts)
            out[i] = counts[present].astype(np.float32) @ table[present]
        elif len(own):
            present, counts = np.unique(own, return_counts=True)
            for first in range(0, len(present), TRIGRAMS_AT_ONCE):
                some = slice(first, first + TRIGRAMS_AT_ONCE)
                out[i] += counts[some].astype(np.float32) @ bound(seen[present[some]])
    return out


def _numbered(values: np.ndarray, bound: int) -> tuple[np.ndarray, np.ndarray]:
    """The different values in order, and each value's place among them; no sorting if they are small."""
    if bound > 1 << 22:
        return np.unique(values, return_inverse=True)
    present = np.zeros(bound, dtype=bool)
    present[values] = True
    return np.flatnonzero(present), (np.cumsum(present) - 1)[values]


def _directions(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def learn_prototypes(docs: DataFrame, text: str = "text", lang: str = "lang", doc_id: str = "doc_id") -> dict[str, list[float]]:
    """A vector for each language of the labelled documents, every document weighing the same.

    Of many documents, a fixed random choice of about ``TRAINING_DOCUMENTS`` is read. Null
    labels and texts teach nothing.
    """
    labelled = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    share = TRAINING_DOCUMENTS / max(1, docs.where(F.col(lang).isNotNull()).count())
    chosen = labelled.where(hashed_share(F.col(doc_id), 5) < share) if share < 1 else labelled

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in words.slices(batch, 1, PROFILED_BYTES):
                rows = _directions(profiles(part.column(1).to_pylist()))
                names = np.array(part.column(0).to_pylist(), dtype=object)
                for name in set(names):
                    sums[name] = sums.get(name, 0) + rows[names == name].sum(axis=0, dtype=np.float64)
        if sums:
            yield pa.RecordBatch.from_arrays([pa.array(list(sums)), pa.array(list(sums.values()), pa.list_(pa.float64()))], ["lang", "total"])

    partial = chosen.select(F.col(lang).cast("string"), text).mapInArrow(summed, "lang string, total array<double>")
    totals = partial.select("lang", F.posexplode("total")).groupBy("lang", "pos").agg(F.sum("col").alias("value"))
    rows = totals.groupBy("lang").agg(F.transform(F.array_sort(F.collect_list(F.struct("pos", "value"))), lambda x: x["value"]).alias("total")).collect()
    return {r["lang"]: r["total"] for r in sorted(rows, key=lambda r: r["lang"])}


def with_language(docs: DataFrame, prototypes: dict[str, list[float]], text: str = "text") -> DataFrame:
    """Each document's columns as ``row``, with ``lang_pred`` and ``score`` (the cosine, 0 at least).

    A null text or one without letters is of the language ``und``, with a score of 0, as is
    every text if there are no prototypes.
    """
    names = [*prototypes, UNKNOWN]
    at = [c.lower() for c in docs.columns].index(text.lower())
    columns = _directions(np.array([prototypes[n] for n in prototypes], dtype=np.float32).reshape(-1, DIMENSIONS)).T

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = batch.column(0)
            texts = pa.RecordBatch.from_arrays([row, row.field(at)], ["row", "text"])
            for part in words.slices(texts, 1, PROFILED_BYTES):
                rows = _directions(profiles(part.column(1).to_pylist()))
                cosines = np.hstack([rows @ columns, np.full((len(rows), 1), -2, np.float32)])
                cosines[~rows.any(axis=1), -1] = 2
                best = cosines.argmax(axis=1)
                scores = np.where(best == len(names) - 1, 0, np.clip(cosines.max(axis=1), 0, 1)).astype(np.float64)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array([names[b] for b in best]), pa.array(scores)], ["row", "lang_pred", "score"])

    rows = docs.select(F.struct("*").alias("row"))
    return rows.mapInArrow(predicted, f"row {rows.dtypes[0][1]}, lang_pred string, score double")


def in_known_language(docs: DataFrame, prototypes: dict[str, list[float]], text: str = "text", lang: str = "lang") -> DataFrame:
    """The documents in one of the learnt languages, with all their columns; a null ``lang`` becomes the prediction.

    Texts without letters go, and texts of ``LEAST_LETTERS`` letters or more that resemble no
    prototype by ``LEAST_SCORE``. Without prototypes, nothing is known and nothing stays.
    """
    found = with_language(docs, prototypes, text).where(F.col("lang_pred") != UNKNOWN)
    letters = F.length(F.regexp_replace(F.col("row")[text], r"\P{L}", ""))
    known = found.where((F.col("score") >= LEAST_SCORE) | (letters < LEAST_LETTERS))
    columns = [F.coalesce(F.col("row")[c], F.col("lang_pred")).alias(c) if c.lower() == lang.lower() else F.col("row")[c].alias(c) for c in docs.columns]
    return known.select(*columns)


def held_out(doc_id: str = "doc_id") -> Column:
    """The third of the documents that teaches nothing and is there to measure accuracy."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(3)) == 1


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from the labels of two thirds of them."""
    docs = documents(spark, data_dir).withColumn("held_out", held_out())
    prototypes = learn_prototypes(docs.where(~F.col("held_out")))
    found = with_language(docs.select("doc_id", "held_out", "text"), prototypes)
    return found.select("row.doc_id", "row.held_out", "lang_pred", "score")
