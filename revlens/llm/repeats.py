"""Passages that repeat across documents, found with suffix arrays and removed.

Equal passages must meet in one place to be compared. Every string of ``length`` bytes holds a
gram with the smallest hash; strings that share it are neighbours in the text and travel as one
piece, named after the gram. Pieces whose gram occurs only once in all texts can't repeat and
stay where they are. All others are dealt out by their gram, and each shard sorts the suffixes
of its pieces by induced sorting. Strings repeat where neighbouring suffixes share enough.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm import words
from revlens.llm.suffixes import common_prefixes, suffix_array
from revlens.llm.tables import documents, saved, small_side

#: Bytes of a gram. Longer ones repeat less often by chance, shorter ones make longer pieces.
GRAM = 32
#: About so many bytes of pieces make a shard; a gram with more is divided by a second gram.
SHARD_BYTES = 1 << 20
_STEP = 0x9E3779B97F4A7C15


def _gram_hashes(data: np.ndarray, seed: int) -> np.ndarray:
    """A hash of the gram at each place."""
    hashes, size, factor = data.astype(np.uint64) + np.uint64(1), 1, _STEP
    while size < GRAM:
        hashes = hashes[:-size] * np.uint64(factor) + hashes[size:] if len(hashes) > size else hashes[:0]
        size, factor = 2 * size, (factor * _STEP + 2) % (1 << 64)
    return words.mixed(hashes ^ np.uint64(seed))


def _sliding(pick: np.ufunc, values: np.ndarray, reach: int) -> np.ndarray:
    """The least or greatest (``pick``) of every ``reach`` values in a row."""
    done = 1
    while done < reach:
        more = min(done, reach - done)
        values = pick(values[:-more], values[more:]) if len(values) > more else values[:0]
        done += more
    return values


def _pieces(data: np.ndarray, at: np.ndarray, length: int, seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Cut texts, given as bytes and offsets, by their grams: ``text``, ``begin``, ``end``, ``gram`` of each piece.

    A piece holds consecutive strings of ``length`` bytes with the same smallest gram, and each
    such string is in exactly one piece.
    """
    least = _sliding(np.minimum, _gram_hashes(data, seed), length - GRAM + 1)
    text = np.repeat(np.arange(len(at) - 1), np.diff(at))[: len(least)]
    new = np.arange(len(least)) + length <= at[text + 1]
    new[1:] &= (least[1:] != least[:-1]) | (text[1:] != text[:-1])
    begin = np.flatnonzero(new)
    end = np.minimum(np.append(begin[1:], len(least)) + length - 1, at[text[begin] + 1]) if len(begin) else begin
    return text[begin], begin, end, least[begin].view(np.int64)


def _grams(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The smallest grams of each document, once for each place (twice where one recurs on and on)."""

    def list_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch, 1, 1 << 20):
                data, at = words.text_buffers(part.column(1))
                hashes, strings = _gram_hashes(data, 0), length - GRAM + 1
                least = np.pad(_sliding(np.minimum, hashes, strings), strings - 1)
                # A gram is the smallest of some string if it equals the greatest of the least ones around it.
                place = np.flatnonzero(_sliding(np.maximum, least, strings) == hashes)
                gram = hashes[place].view(np.int64)
                keep = np.ones(len(gram), dtype=bool)
                keep[2:] = (gram[2:] != gram[1:-1]) | (gram[2:] != gram[:-2])
                ends = np.searchsorted(place[keep], at).astype(np.int32)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.ListArray.from_arrays(pa.array(ends), pa.array(gram[keep]))], ["doc", "grams"])

    return list_grams


def _cut(length: int, seed: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The pieces of texts (``doc``, ``text``, ``start``, ``gram``, ``grams``) whose gram is in ``grams``; null: all.

    The new gram is joined to the old one, and places count from ``start``.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch, 1, 1 << 20):
                data, at = words.text_buffers(part.column(1))
                text, begin, end, gram = _pieces(data, at, length, seed)
                if part.column(4).null_count == 0:
                    kept = np.isin(gram, part.column(4).flatten().to_numpy())
                    text, begin, end, gram = text[kept], begin[kept], end[kept], gram[kept]
                size = end - begin
                ends = np.cumsum(np.append(0, size))
                piece = data[np.arange(ends[-1]) + np.repeat(begin - ends[:-1], size)]
                pieces = pa.Array.from_buffers(pa.binary(), len(size), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(piece)])
                rows = pa.array(text)
                start = part.column(2).to_numpy()[text] + begin - at[text]
                gram = words.mixed(gram.view(np.uint64) ^ part.column(3).to_numpy()[text].view(np.uint64)).view(np.int64)
                yield pa.RecordBatch.from_arrays([part.column(0).take(rows), pa.array(start), pa.array(gram), pieces], ["doc", "start", "gram", "piece"])

    return cut


def _later_strings(pieces: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of bytes (piece, begin, end) in strings that occur in an earlier place, too."""
    # 0 ends the whole and 0 isn't a code otherwise; 255 is in no UTF-8 text and ends each piece.
    data = np.frombuffer(b"\xff".join(pieces) + b"\xff", dtype=np.uint8)
    codes = np.append(data + (data < 255).astype(np.uint8), np.uint8(0))
    ends = np.flatnonzero(data == 255)
    order = suffix_array(codes)
    places = np.arange(len(codes))
    shared = common_prefixes(codes, order)
    inside = np.append(ends, len(codes))[np.searchsorted(ends, places)] - places
    new = np.minimum(shared, inside)[order] < length
    new[0] = True
    first = np.minimum.reduceat(order, np.flatnonzero(new))[np.cumsum(new) - 1]
    later = np.zeros(len(codes) + 1, dtype=bool)
    later[order] = order != first
    begin = np.flatnonzero(later & ~np.append(False, later[:-1]))
    end = np.flatnonzero(later[:-1] & ~later[1:]) + length
    piece = np.searchsorted(ends, begin)
    before = np.append(0, ends + 1)[piece]
    return piece, begin - before, end - before


def repeated_spans(docs: DataFrame, length: int = 100, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc`` (id and text hash) and ``spans``: the bytes covered by strings that also occur earlier.

    Strings have ``length`` bytes (UTF-8). Earlier means in a document with a smaller id, or
    sooner in the same one; spans may overlap. Documents without repeats are absent. Texts with
    the same id are in the order of their hashes, and null ids come first.
    """
    doc = F.struct(F.col(doc_id).alias("id"), F.xxhash64(text).alias("hash")).alias("doc")
    texts = docs.where(F.octet_length(text) >= length).select(doc, F.col(text).cast("string").alias("text"))
    kind = texts.dtypes[0][1]
    found = saved(texts.mapInArrow(_grams(length), f"doc {kind}, grams array<long>"), "repeats-grams")
    each = found.select("doc", F.explode("grams").alias("gram"))
    shared = saved(each.groupBy("gram").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("gram"), "repeats-shared")
    marked = saved(each.join(shared, "gram", "left_semi").groupBy("doc").agg(F.collect_set("gram").alias("grams")), "repeats-marked")
    cut = f"doc {kind}, start long, gram long, piece binary"
    to_cut = texts.join(marked, "doc").select("doc", "text", F.lit(0).cast("long").alias("start"), F.lit(0).cast("long").alias("gram"), "grams")

    spans, shards, seed = None, None, 0
    while True:
        # Equal pieces are compared once; all but the first are repeats as a whole.
        pieces = saved(to_cut.mapInArrow(_cut(length, seed), cut), "repeats-pieces")
        pieces = pieces.withColumns({"same": F.xxhash64("piece"), "as": F.xxhash64("piece", F.lit(1))})
        firsts = pieces.groupBy("same", "as").agg(F.min(F.struct("doc", "start", "gram", "piece")).alias("first"))
        firsts = saved(firsts.select("same", "as", "first.*"), "repeats-firsts")
        origin = firsts.select("same", "as", F.struct("doc", "start").alias("origin"))
        copies = pieces.select("same", "as", "doc", "start", F.length("piece").alias("size")).join(origin, ["same", "as"])
        copies = copies.where(F.struct("doc", "start") != F.col("origin")).select("doc", F.col("start").alias("begin"), (F.col("start") + F.col("size")).alias("end"))
        copies = saved(copies, "repeats-copies")
        spans = copies if spans is None else spans.unionByName(copies)

        full = firsts.groupBy("gram").agg(F.sum(F.length("piece")).alias("size"), F.count(F.lit(1)).alias("n"), F.max(F.length("piece")).alias("longest"))
        # Text that repeats one gram over and over can't be cut by another.
        full = saved(full.where((F.col("size") > SHARD_BYTES) & (F.col("n") > 1) & (F.col("longest") < 4 * length)).select("gram"), "repeats-full")
        ready = firsts.join(small_side(full), "gram", "left_anti").select("doc", "start", "gram", "piece")
        shards = ready if shards is None else shards.unionByName(ready)
        if full.isEmpty():
            break
        seed += 1
        rest = firsts.join(small_side(full), "gram", "left_semi")
        to_cut = rest.select("doc", F.col("piece").cast("string").alias("text"), "start", "gram", F.lit(None).cast("array<long>").alias("grams"))

    n_shards = (shards.agg(F.sum(F.length("piece"))).first()[0] or 0) // SHARD_BYTES + 1

    def sorted_shard(table: pa.Table) -> pa.Table:
        table = table.select(["doc", "start", "piece"])
        flat = table.flatten()
        order = pa.compute.sort_indices(flat, [(c, "ascending") for c in flat.column_names[:3]], null_placement="at_start")
        table = table.take(order)
        piece, begin, end = _later_strings(table["piece"].to_pylist(), length)
        start = table["start"].to_numpy()[piece]
        return pa.table([table["doc"].take(pa.array(piece)), pa.array(start + begin), pa.array(start + end)], ["doc", "begin", "end"])

    dealt = shards.withColumn("shard", F.pmod(F.xxhash64("gram"), F.lit(n_shards)))
    inner = saved(dealt.groupBy("shard").applyInArrow(sorted_shard, f"doc {kind}, begin long, end long"), "repeats-inner")
    return saved(spans.unionByName(inner).groupBy("doc").agg(F.collect_set(F.struct("begin", "end")).alias("spans")), "repeats-spans")


def with_repeats(docs: DataFrame, length: int = 100, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's columns as ``row``, with ``removed`` (runs of repeated bytes) and ``kept`` (the other bytes).

    A byte is removed if a string of ``length`` bytes that covers it also occurs earlier, in the
    texts as they are. Runs don't touch. ``kept`` is binary, as a run may begin or end within a
    character. Null and empty texts keep nothing and lose nothing. Rows that repeat an id and
    its text are one document and get the same result.
    """
    spans = repeated_spans(docs, length, doc_id, text)
    at = [c.lower() for c in docs.columns].index(text.lower())
    doc = F.struct(F.col(doc_id).alias("id"), F.xxhash64(text).alias("hash")).alias("doc")
    rows = docs.select(F.struct("*").alias("row"), doc).join(spans, "doc", "left").select("row", "spans")

    def cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, kept = [], []
            for one, runs in zip(batch.column(0).field(at).cast(pa.binary()), batch.column(1).to_pylist()):
                data, last, joined, rest = one.as_py() or b"", 0, [], []
                for run in sorted(runs or [], key=lambda r: r["begin"]):
                    if joined and run["begin"] <= joined[-1]["end"]:
                        joined[-1]["end"] = max(joined[-1]["end"], run["end"])
                    else:
                        joined.append(run)
                for run in joined:
                    rest.append(data[last : run["begin"]])
                    last = run["end"]
                removed.append(joined)
                kept.append(b"".join([*rest, data[last:]]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(removed, pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))), pa.array(kept, pa.binary())], ["row", "removed", "kept"])

    return rows.mapInArrow(cleaned, f"row {rows.dtypes[0][1]}, removed array<struct<begin:long,end:long>>, kept binary")


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document loses if passages of 100 bytes may occur only once in the corpus."""
    found = with_repeats(documents(spark, data_dir).select("doc_id", "text"))
    n_bytes = F.coalesce(F.octet_length("row.text"), F.lit(0)).cast("long")
    return found.select(
        "row.doc_id", n_bytes.alias("n_bytes"), (n_bytes - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )
