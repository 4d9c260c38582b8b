"""Single cases that corpus operators must get right, and the whole pipeline, on texts made up for the tests."""

from __future__ import annotations

import random
import sys

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from revlens.llm import mixing, phrase_index, token_output

COLUMNS = "doc_id long, text string, lang string, source string, score string"


def made_up(n: int, seed: int, letters: str = "abcdefgh") -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(letters, k=draw.randint(2, 6))) for _ in range(n))


def test_few_long_documents_come_near_their_target(spark):
    docs = spark.createDataFrame([(i, "w " * 1000, s) for i, s in enumerate(["a", "b", "c", "c", "c"])], "doc_id long, text string, source string")
    taken = {}
    for r, source in zip(mixing.mixed_words(docs).orderBy("doc_id").collect(), "abccc"):
        taken[source] = (taken.get(source, (0,))[0] + r["taken"], r["target"])
    assert all(abs(words - target) <= 500 for words, target in taken.values())


def test_letters_before_a_stop_are_encoded_as_by_the_tokenizer():
    from tokenizers import Tokenizer

    letters = [chr(c) for c in range(0x20, sys.maxunicode + 1) if chr(c).isalnum()]
    draw = random.Random(3)
    texts = [f"a{c}. {c}, {c}.b" for c in letters] + ["".join(draw.choices([*letters[:3000], *" .,.,  "], k=12)) for _ in range(5_000)]
    texts.append("ANKARA VALİSİ, İZMİR BELEDİYESİ.")
    encode, width = token_output.encoder(token_output.word_tokenizer(), 1, True)
    plain = Tokenizer.from_str(token_output.word_tokenizer()).encode_batch(texts, add_special_tokens=False)
    found = [np.frombuffer(ids, f"<u{width}").tolist() for ids in encode(pa.array(texts))]
    assert [t for t, a, b in zip(texts, found, plain) if a != [*b.ids, 1]] == []


def test_single_documents_are_cut_out_of_their_block(spark):
    docs = spark.createDataFrame([(i, made_up(i % 50, i)) for i in range(700)], "doc_id long, text string")
    blocks = token_output.write_token_blocks(docs, token_output.word_tokenizer())
    encode, width = token_output.encoder(token_output.word_tokenizer(), 1, False)
    found = {r["doc_id"]: r["ids"] for r in token_output.token_ids(blocks, docs.where("doc_id in (0, 1, 444, 699)")).collect()}
    expected = {i: np.frombuffer(encode(pa.array([made_up(i % 50, i)]))[0], f"<u{width}").tolist() for i in (0, 1, 444, 699)}
    assert found == expected


@pytest.mark.parametrize(("texts", "matches"), [(["a b x", "c y y"], 0), (["a x b x c"], 1), (["a x b x c", "b b", "a a"], 1), (["a x b x c", "c c c", "b b"], 1), (["c a b"], 0)])
def test_moved_words_are_found_within_one_document(spark, texts, matches):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    items = spark.createDataFrame([(1, "a b c")], "item_id long, text string")
    found = phrase_index.find_phrases(phrase_index.build_index(docs), phrase_index.windows(items), slop=1)
    assert found.select("segment", "doc").distinct().count() == matches


def test_the_whole_pipeline_keeps_what_it_should(spark, tmp_path):
    import corpus_pipeline

    rows = [(i, made_up(60, i, ("abcde", "vwxyz")[i % 2]), ("x1", "x2")[i % 2], "s", "1") for i in range(60)]
    rows += [(100, rows[3][1] + " more", None, "s", None), (101, made_up(60, 7, "жзийк"), None, "s", None), (102, "12 ... 9", "x1", "s", None), (103, made_up(60, 500, "abcde"), None, None, None), (104, None, None, None, None)]
    docs = spark.createDataFrame(rows, COLUMNS)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("1", rows[5][1])], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns
    kept = {r["doc_id"]: r["lang"] for r in kept.collect()}
    assert set(kept) == {*range(60), 103} - {5} and kept[103] == "x1"
    written = {r["doc_id"] for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert written and written <= set(kept)
    docs.limit(0).write.parquet(f"{tmp_path}/none/documents.parquet")
    spark.createDataFrame([], "item_id string, text string").write.parquet(f"{tmp_path}/none/benchmark.parquet")
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").count() == 0


def test_tasks_of_the_pipeline_hold_few_texts_at_a_time(spark, tmp_path):
    import corpus_pipeline

    text = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(100)), lambda k: F.sha2(F.concat_ws("-", "doc_id", k), 256)), " ")
    docs = spark.range(0, 3000, 1, 1).toDF("doc_id").select("doc_id", text.alias("text"), F.lit("s").alias("source"))
    corpus_pipeline.mixed(spark, docs, "").write.parquet(f"{tmp_path}/mixed")
    files = [pq.ParquetFile(p).metadata for p in tmp_path.glob("mixed/*.parquet")]
    groups = [m.row_group(i).total_byte_size for m in files for i in range(m.num_row_groups)]
    assert sum(groups) > 20_000_000 and max(groups) < 12_000_000
    assert int(spark.conf.get("spark.sql.parquet.columnarReaderBatchSize")) <= 1000
