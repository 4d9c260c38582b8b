"""Token-id output: one long array of ids, with document boundaries in Elias-Fano code.

Documents are written in ascending id order, as blocks. A block holds the ids of many
documents back to back, in 16 bits where the vocabulary allows it, and where each document
ends. These ends ascend, so their low bits are stored as they are and their high bits in
unary: about two bits and the low bits per document instead of a 64-bit offset.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.llm import words
from revlens.llm.tables import documents, saved

#: Token ids in a block, unless one document has more.
BLOCK_IDS = 2 << 20
#: Most pieces of text whose ids a worker remembers; the first ones seen hold nearly all common words.
REMEMBERED = 1_000_000
_SELECT_BYTES = 64


class EliasFano:
    """Ascending numbers below a known bound, in near-minimal space, with direct access."""

    def __init__(self, n: int, low_bits: int, low: bytes, high: bytes):
        self.n, self.low_bits, self.low, self.high = n, low_bits, low, high
        bits = np.frombuffer(high, dtype=np.uint8)
        #: Ones before every 64 bytes of the high part; select starts its search here.
        self._ones = np.cumsum(np.append(0, np.add.reduceat(np.bitwise_count(bits), np.arange(0, len(bits), _SELECT_BYTES), dtype=np.int64) if n else []))

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        """``values``: ascending, not negative; repeats are allowed."""
        values = np.asarray(values, dtype=np.int64)
        n = len(values)
        low_bits = max(0, (int(values[-1]) // n).bit_length() - 1) if n else 0
        low = (values[:, None] >> np.arange(low_bits)) & 1
        high = np.zeros((int(values[-1]) >> low_bits) + n if n else 0, dtype=np.uint8)
        high[(values >> low_bits) + np.arange(n)] = 1
        return cls(n, low_bits, np.packbits(low.astype(np.uint8)).tobytes(), np.packbits(high).tobytes())

    def select(self, i: int) -> int:
        """The ``i``-th number, from 0, without decoding the others."""
        block = int(np.searchsorted(self._ones, i, side="right")) - 1
        near = np.frombuffer(self.high, np.uint8)[block * _SELECT_BYTES : (block + 1) * _SELECT_BYTES]
        high = 8 * _SELECT_BYTES * block + int(np.flatnonzero(np.unpackbits(near))[i - int(self._ones[block])]) - i
        first = i * self.low_bits
        bits = np.unpackbits(np.frombuffer(self.low, np.uint8)[first // 8 : (first + self.low_bits) // 8 + 1])
        bits = bits[first % 8 : first % 8 + self.low_bits].astype(np.int64)
        return (high << self.low_bits) + int(bits @ (1 << np.arange(self.low_bits)))

    def values(self) -> np.ndarray:
        """All numbers in order."""
        ones = np.flatnonzero(np.unpackbits(np.frombuffer(self.high, np.uint8)))
        low = np.unpackbits(np.frombuffer(self.low, np.uint8), count=self.n * self.low_bits)
        low = low.reshape(self.n, self.low_bits).astype(np.int64) @ (1 << np.arange(self.low_bits))
        return ((ones - np.arange(self.n)) << self.low_bits) + low


@cache
def encoder(tokenizer_json: str, end_id: int, spaced: bool, remembered: int = REMEMBERED) -> tuple[Callable[[pa.Array], list[bytes]], int]:
    """A function from texts to their ids as bytes, each closed by ``end_id``, and an id's width in bytes.

    ``spaced`` says that the tokenizer drops white space, keeps words and punctuation apart and
    never joins what it separates. Then ids are looked up by piece of text, and each different
    piece is encoded once.
    """
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks use the cores already
    tokenizer = Tokenizer.from_str(tokenizer_json)
    width = 2 if max(tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else 4
    kind = f"<u{width}"
    end = np.array([end_id], dtype=kind).tobytes()
    known: dict[str, bytes] = {"": b""}
    lower = tokenizer.normalizer is not None and tokenizer.normalizer.normalize_str("AZ") == "az"

    def ids_of(texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, dtype=kind).tobytes() for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    known |= dict(zip(".,", ids_of([".", ","])))

    @cache
    def is_word(letter: str) -> bool:
        """Whether a letter ends in one, too, once the tokenizer has taken it apart; a mark joins the stop behind it."""
        return (tokenizer.normalizer.normalize_str(letter) if tokenizer.normalizer else letter)[-1:].isalnum()

    def core_and_stop(piece: str) -> tuple[str, str]:
        """A piece without a full stop or comma behind a word, which is a token of its own."""
        stop = piece[-1] if piece[-1] in ".," and is_word(piece[-2:-1]) else ""
        core = piece[: len(piece) - len(stop)]
        return core.lower() if lower and core.isascii() else core, stop

    def encode(texts: pa.Array) -> list[bytes]:
        texts = [t or "" for t in texts.to_pylist()]
        if not spaced:
            return [ids + end for ids in ids_of(texts)]
        pieces = [t.replace("\n", " ").split(" ") for t in texts]
        new = {p: core_and_stop(p) for p in set(chain.from_iterable(pieces)).difference(known)}
        cores = list({core for core, _ in new.values()}.difference(known))
        found = dict(zip(cores, ids_of(cores)))
        found |= {p: (found[core] if core in found else known[core]) + known[stop] for p, (core, stop) in new.items()}
        known.update(found)
        encoded = [b"".join(map(known.__getitem__, p)) + end for p in pieces]
        if len(known) > remembered:
            for piece in found:
                del known[piece]
        return encoded

    return encode, width


def write_token_blocks(
    docs: DataFrame, tokenizer_json: str, end_id: int = 1, spaced: bool = False, doc_id: str = "doc_id", text: str = "text",
    remembered: int = REMEMBERED, forget: bool = False,
) -> DataFrame:
    """Encode all texts and write them in ascending id order; returns the written table.

    One row per block: ``part`` and ``block`` (their order is the order of the documents),
    ``n_ids``, ``width``, ``ids``, ``doc_ids`` and the ends' ``low_bits``, ``low`` and ``high``.
    A null text counts as empty and becomes the end id alone. Rows that repeat an id follow
    each other; a null id comes first. Workers keep the ids of up to ``remembered`` pieces of text
    (about 200 bytes each) between tasks; fewer cost more time and less memory. With ``forget``,
    they drop these and the tokenizer after each task, and later steps have the memory.
    """
    kind = docs.schema[doc_id].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, width = encoder(shared.value, end_id, spaced, remembered)
        words.give_back_memory()  # reading the tokenizer takes more than the tokenizer itself
        part, block, size = TaskContext.get().partitionId(), 0, 0
        ids: list[bytes] = []
        keys: list = []

        def packed() -> pa.RecordBatch:
            ends = np.cumsum([len(x) for x in ids]) // width
            code = EliasFano.encode(ends)
            row = {"part": part, "block": block, "n_ids": int(ends[-1]), "width": width, "ids": b"".join(ids), "doc_ids": keys, "low_bits": code.low_bits, "low": code.low, "high": code.high}
            return pa.RecordBatch.from_pylist([row], schema)

        schema = None
        for batch in batches:
            schema = schema or pa.schema([
                ("part", pa.int32()), ("block", pa.int32()), ("n_ids", pa.int64()), ("width", pa.int32()), ("ids", pa.binary()),
                ("doc_ids", pa.list_(batch.column(0).type)), ("low_bits", pa.int32()), ("low", pa.binary()), ("high", pa.binary()),
            ])
            for some in words.slices(batch, 1):
                for key, encoded in zip(some.column(0).to_pylist(), encode(some.column(1))):
                    if ids and size + len(encoded) > BLOCK_IDS * width:
                        yield packed()
                        block, size, ids, keys = block + 1, 0, [], []
                    ids.append(encoded)
                    keys.append(key)
                    size += len(encoded)
        if forget:
            del encode
            encoder.cache_clear()
            words.give_back_memory()
        if ids:
            yield packed()

    ordered = docs.select(doc_id, text).repartitionByRange(doc_id).sortWithinPartitions(doc_id)
    return saved(
        ordered.mapInArrow(blocks, f"part int, block int, n_ids long, width int, ids binary, doc_ids array<{kind}>, low_bits int, low binary, high binary"),
        "token-blocks",
    )


def read_token_blocks(blocks: DataFrame) -> DataFrame:
    """What the written blocks hold: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids_crc32``.

    The checksum is over the document's ids as little-endian unsigned 32-bit integers.
    """
    kind = blocks.schema["doc_ids"].dataType.elementType.simpleString()

    def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                part, block, width, ids, low_bits, low, high = (batch.column(k)[i].as_py() for k in (0, 1, 2, 3, 5, 6, 7))
                keys = batch.column(4)[i].values
                ends = EliasFano(len(keys), low_bits, low, high).values()
                starts = np.concatenate([[0], ends[:-1]])
                ids = np.frombuffer(ids, dtype=f"<u{width}").astype("<u4")
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(starts, ends)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(keys), part, np.int32)), pa.array(np.full(len(keys), block, np.int32)), keys,
                     pa.array(starts), pa.array(ends - starts), pa.array(sums, pa.int64())],
                    ["part", "block", "doc_id", "inside", "n_tokens", "ids_crc32"],
                )

    rows = blocks.select("part", "block", "width", "ids", "doc_ids", "low_bits", "low", "high").mapInArrow(
        unpacked, f"part int, block int, doc_id {kind}, inside long, n_tokens long, ids_crc32 long"
    )
    before = Window.orderBy("part", "block").rowsBetween(Window.unboundedPreceding, -1)
    begins = blocks.select("part", "block", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("begin"))
    return rows.join(begins, ["part", "block"]).select("doc_id", (F.col("begin") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32")


def token_ids(blocks: DataFrame, wanted: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """The ids of some documents (``doc_id``, ``ids`` with the end id), each cut out of its block.

    ``wanted`` has the documents' ids. A document's ends are selected from the block's code,
    which isn't decoded as a whole.
    """
    kind = blocks.schema["doc_ids"].dataType.elementType.simpleString()
    places = blocks.select("part", "block", F.posexplode("doc_ids").alias("nth", "doc_id"))
    places = places.join(wanted.select(F.col(doc_id).alias("doc_id")).distinct(), "doc_id").groupBy("part", "block").agg(F.collect_list(F.struct("nth", "doc_id")).alias("places"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ends = EliasFano(row["n_docs"], row["low_bits"], row["low"], row["high"])
                ids = np.frombuffer(row["ids"], dtype=f"<u{row['width']}")
                found = [ids[ends.select(p["nth"] - 1) if p["nth"] else 0 : ends.select(p["nth"])].astype(np.int64) for p in row["places"]]
                keys = batch.column(0).values.field(1).type
                yield pa.RecordBatch.from_arrays([pa.array([p["doc_id"] for p in row["places"]], keys), pa.array(found, pa.list_(pa.int64()))], ["doc_id", "ids"])

    rows = blocks.join(places, ["part", "block"]).select("places", "width", "ids", F.size("doc_ids").alias("n_docs"), "low_bits", "low", "high")
    return rows.mapInArrow(cut, f"doc_id {kind}, ids array<long>")


def word_tokenizer(folder: str | None = None) -> str:
    """The word-level BPE tokenizer of a folder of tokenizers, by default ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token ids and read the files back."""
    return read_token_blocks(write_token_blocks(documents(spark, data_dir), word_tokenizer(), spaced=True))
