"""Toxicity scores from a weighted lexicon.

The lexicon holds word beginnings that labelled toxic documents use far more often than
others, so it also covers inflected forms. Texts are folded first: look-alike letters of other
scripts, accents and digits that stand for letters become plain letters. One automaton then
finds all entries in a single pass. The weights of the matches, relative to the length of the
text, give the score. Exception phrases cover harmless uses of an entry.
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm import words
from revlens.llm.tables import documents, hashed_share, saved

#: Digits and signs as the letters that they stand for.
SUBSTITUTES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a"}
#: Greek and Cyrillic letters that look like Latin ones.
LOOKALIKES = {
    "α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x",
    "а": "a", "в": "b", "е": "e", "і": "i", "к": "k", "м": "m", "н": "h", "о": "o", "р": "p", "с": "c", "т": "t", "у": "y", "х": "x", "ѕ": "s", "ј": "j",
}
#: Word beginnings of these lengths can be entries.
LENGTHS = range(3, 11)
#: About so many labelled documents teach the lexicon, however many there are.
TRAINING_DOCUMENTS = 20_000
#: Scores from here on mean toxic.
THRESHOLD = 0.3


class _Folds(dict):
    """What each character becomes; anything but a letter separates words."""

    def __missing__(self, code: int) -> str:
        letter = SUBSTITUTES.get(chr(code)) or LOOKALIKES.get(chr(code))
        if not letter:
            plain = "".join(c for c in unicodedata.normalize("NFKD", chr(code)) if not unicodedata.combining(c)).lower()
            letter = LOOKALIKES.get(plain, plain) if plain.isalpha() else " "
        self[code] = letter
        return letter


@cache
def _folds() -> _Folds:
    return _Folds()


def folded(text: str | None) -> str:
    """The text in plain letters, one space before and after each word."""
    return f" {' '.join((text or '').lower().translate(_folds()).split())} "


def learn_lexicon(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", toxic: str = "toxic") -> dict[str, float]:
    """Entries (a space and a word beginning) with their weights, from labelled documents.

    An entry occurs in at least five different toxic texts and 2 % of them, and at least
    twenty times as often there as in others; its weight is the logarithm of that ratio. Of
    entries that begin alike, the shortest that is about as telling stands for all. Equal texts
    count once. Of many labelled documents, a fixed random choice of about
    ``TRAINING_DOCUMENTS`` is read. Null labels teach nothing.
    """
    known = labels.where(F.col(toxic).isNotNull()).select(F.col(doc_id).alias("labelled"), F.col(toxic).cast("int").alias("toxic"))
    share = TRAINING_DOCUMENTS / max(1, known.count())
    chosen = known.where(hashed_share(F.col("labelled"), 7) < share) if share < 1 else known
    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).join(chosen, F.col("id") == F.col("labelled"))
    texts = saved(texts.where(F.col("text").isNotNull()).select("text", "toxic").dropDuplicates(["text"]), "toxicity-training")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch, 0):
                counts = (Counter(), Counter())
                for content, label in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    counts[label > 0].update({w[:n] for w in set(folded(content).split()) for n in LENGTHS if len(w) >= n})
                entries = list(counts[0].keys() | counts[1].keys())
                yield pa.RecordBatch.from_arrays([pa.array(entries, pa.string()), *(pa.array([c[e] for e in entries], pa.int64()) for c in counts)], ["entry", "clean", "toxic"])

    n = {r["is_toxic"]: r["n"] for r in texts.groupBy((F.col("toxic") > 0).alias("is_toxic")).agg(F.count(F.lit(1)).alias("n")).collect()}
    n_toxic, n_clean = n.get(True, 0), n.get(False, 0)
    ratio = (F.col("toxic") / (n_toxic + 1)) / ((F.col("clean") + 0.5) / (n_clean + 1))
    rows = (
        texts.mapInArrow(counted, "entry string, clean long, toxic long")
        .groupBy("entry").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .where((F.col("toxic") >= max(5, 0.02 * n_toxic)) & (ratio >= 20))
        .select("entry", F.log(ratio).alias("weight")).collect()
    )
    weights = {r["entry"]: r["weight"] for r in rows}
    covered = {e for e in weights if any(weights.get(e[:n], -1) >= weights[e] - 1.5 for n in range(LENGTHS[0], len(e)))}
    return {f" {e}": w for e, w in sorted(weights.items()) if e not in covered}


def with_toxicity(docs: DataFrame, lexicon: dict[str, float], exceptions: tuple[str, ...] = (), text: str = "text", half: float = 0.02) -> DataFrame:
    """Each document's columns as ``row``, with ``hits``, ``density`` and ``score``.

    ``density`` is the matches' weight per word. ``score`` rises from 0 for a text without
    matches towards 1 and is ``THRESHOLD`` at a density of ``half``. A match inside an
    exception phrase doesn't count. Null and empty texts score 0.
    """
    phrases = [folded(p).rstrip() for p in exceptions]

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import ahocorasick

        automaton = ahocorasick.Automaton()
        for entry, weight in lexicon.items():
            automaton.add_word(entry, (len(entry), weight))
        for phrase in phrases:
            automaton.add_word(phrase, (len(phrase), 0.0))
        automaton.make_automaton()
        for batch in batches:
            for part in words.slices(batch, 1):
                found = [_weigh(automaton, folded(t)) for t in part.column(1).to_pylist()]
                hits, densities = np.array(found, dtype=np.float64).reshape(-1, 2).T
                scores = densities / (densities + half * (1 - THRESHOLD) / THRESHOLD)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(hits.astype(np.int64)), pa.array(densities), pa.array(scores)], ["row", "hits", "density", "score"])

    rows = docs.select(F.struct("*").alias("row"), F.col(text).alias("text"))
    if not lexicon:
        return rows.select("row", F.lit(0).cast("long").alias("hits"), F.lit(0.0).alias("density"), F.lit(0.0).alias("score"))
    return rows.mapInArrow(scored, f"row {rows.dtypes[0][1]}, hits long, density double, score double")


def _weigh(automaton, content: str) -> tuple[int, float]:
    """The number of matches outside exceptions, and their weight per word."""
    hits, total, best = 0, 0.0, {}
    for end, (length, weight) in automaton.iter(content):
        best[end - length] = (end, weight)  # the longest match at a place comes last
    covered = -1
    for start, (end, weight) in sorted(best.items()):
        if weight == 0.0:
            covered = end
        elif start > covered or end > covered:
            hits, total = hits + 1, total + weight
    return hits, total / max(1, content.count(" ") - 1)


def held_out(doc_id: str = "doc_id") -> Column:
    """The quarter of the documents that teaches nothing and is there to measure accuracy."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(4)) == 2


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, learnt from the labels of three quarters of them."""
    docs = documents(spark, data_dir)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    lexicon = learn_lexicon(docs, labels.where(~held_out()))
    found = with_toxicity(docs.select("doc_id", "text"), lexicon)
    return found.select(
        "row.doc_id", held_out("row.doc_id").alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "hits"
    )
