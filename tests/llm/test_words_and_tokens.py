"""Word scanning, token output and the scan of flat token files, on texts made up for the tests."""

from __future__ import annotations

import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from revlens.llm import token_output, token_scan, words

ODD_TEXTS = [None, "", "  \n\t", "One", "one TWO  one\nzwölf,zwölf", "x" * 3_000_000 + " one", "日本 語 one."]


def test_equal_words_have_equal_hashes_and_others_differ():
    hashes, n_words = words.scan(pa.array(ODD_TEXTS), words.NOT_SPACE)
    assert n_words.tolist() == [0, 0, 0, 1, 4, 2, 3]
    texts = [w.lower() for t in ODD_TEXTS for w in (t or "").split()]
    assert len(set(hashes.tolist())) == len(set(texts))
    assert hashes[0] == hashes[1] == hashes[3] == hashes[6]


def test_slices_keep_all_rows_in_order():
    batch = pa.RecordBatch.from_pydict({"id": range(7), "text": ODD_TEXTS})
    parts = list(words.slices(batch, 1, most=10))
    assert [i for p in parts for i in p.column(0).to_pylist()] == list(range(7)) and len(parts) > 2


def test_slices_give_freed_memory_back():
    def resident_mb():
        with open("/proc/self/statm") as f:
            return int(f.read().split()[1]) * 4096 / 1e6

    arrays = [np.ones(2_000) for _ in range(10_000)]  # 160 MB in small pieces
    held, last = resident_mb(), arrays[-1]
    del arrays
    list(words.slices(pa.RecordBatch.from_pydict({"text": ["one"]}), 0))
    assert resident_mb() < held - 100 and len(last)


def test_scanning_takes_little_more_memory_than_the_text():
    texts = pa.array(["some words " * 100] * 1_000)  # 1.1 MB
    held = words._UP.nbytes + words._DOWN.nbytes
    tracemalloc.start()
    try:
        words.scan(texts, words.NOT_SPACE)
        taken = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert held + taken < 16e6


@pytest.mark.parametrize("values", [[], [0], [5], [0, 0, 0], [1, 1, 2, 900, 900, 70_000], list(range(300)), [2**40]])
def test_elias_fano_round_trip(values):
    code = token_output.EliasFano.encode(np.array(values, dtype=np.int64))
    assert code.values().tolist() == values
    assert [code.select(i) for i in range(len(values))] == values


def test_boundaries_take_little_space():
    ends = np.cumsum(np.random.default_rng(0).integers(1, 1000, 10_000))
    code = token_output.EliasFano.encode(ends)
    assert 8 * (len(code.low) + len(code.high)) < 12 * len(ends)


def test_written_tokens_are_those_of_the_tokenizer(spark):
    from tokenizers import Tokenizer

    texts = [*ODD_TEXTS[:5], "Don't stop... it's 12.5%, OK?! <|endoftext|> naïvé \x1c,\x85 ΣΑΣ.", "The the THE. the, the.,"]
    rows = [(i, t, "extra") for i, t in enumerate(texts)] + [(3, "One", "repeated")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    blocks = token_output.write_token_blocks(docs.repartition(3), token_output.word_tokenizer(), spaced=True)
    found = sorted(tuple(r) for r in token_output.read_token_blocks(blocks).collect())
    tokenizer, start, expected = Tokenizer.from_str(token_output.word_tokenizer()), 0, []
    for doc_id, text, _ in sorted(rows):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], dtype="<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert found == sorted(expected)
    blocks = token_output.write_token_blocks(docs.repartition(3), token_output.word_tokenizer(), spaced=True, forget=True)
    assert sorted(tuple(r) for r in token_output.read_token_blocks(blocks).collect()) == found
    assert token_output.read_token_blocks(token_output.write_token_blocks(docs.limit(0), token_output.word_tokenizer())).count() == 0


@pytest.mark.parametrize("cut", [1, 2, 3, 100])
def test_documents_are_stitched_across_blocks(spark, cut):
    ids = [5, 6, 0, 0, 7, 8, 9, 9, 9, 0, 4]
    rows = [("a", i, np.array(ids[i : i + cut], "<u2").tobytes()) for i in range(0, len(ids), cut)] + [("b", 0, b""), ("c", 0, None), ("d", 4, b"\0\0")]
    blocks = spark.createDataFrame(rows, "file string, block int, ids binary")
    found = sorted(tuple(r) for r in token_scan.document_lengths(blocks, 0).collect())
    assert found == [("a", 0, 0, 3, True), ("a", 1, 3, 1, True), ("a", 2, 4, 6, True), ("a", 3, 10, 1, False), ("d", 0, 0, 1, True)]


def test_flat_files_are_read(spark, tmp_path):
    np.array([1, 2, 0, 3, 0], "<u2").tofile(tmp_path / "x.bin")
    found = token_scan.document_lengths(token_scan.token_files(spark, str(tmp_path)), 0)
    assert sorted(r["n_tokens"] for r in found.collect()) == [2, 3]


def test_the_pipeline_writes_documents_without_an_id_first(spark):
    import corpus_pipeline

    docs = spark.createDataFrame([(2, "a b"), (None, "c"), (1, "d"), (None, None)], "doc_id long, text string")
    found = corpus_pipeline.tokens(spark, docs, "").orderBy("start").collect()
    assert [r["doc_id"] for r in found] == [None, None, 1, 2]
