"""Mixing, decontamination, near duplicates, languages and toxicity, on texts made up for the tests."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F
from revlens.llm import language, mixing, near_duplicates, phrase_index, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, size string"


def made_up(n: int, seed: int, letters: str = "abcdefgh") -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(letters, k=draw.randint(2, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Small documents with nulls, repeats, near copies and a column that operators also name."""
    rows = [(i, made_up(5 + i % 40, i), "en", f"s{i % 4}", "x") for i in range(200)]
    base = made_up(60, 999)
    rows += [(300 + i, base + f" tail{i}", "en", "s1", None) for i in range(12)]
    rows += [(400, None, None, None, None), (401, "", "en", None, "x"), (402, " \n ", "en", "s1", "x"), (403, made_up(5, 0), "en", "s0", "x"), (404, "one", "en", "s2", "x"), (405, "ONE", "en", "s2", "x")]
    return spark.createDataFrame(rows, SCHEMA)


def test_each_source_comes_near_its_target(docs):
    rows = mixing.mixed_words(docs).collect()
    assert len(rows) == docs.count()
    assert all(0 <= r["taken"] <= 2 * r["size"] for r in rows)
    by_source = {}
    for r, d in zip(sorted(rows), sorted(docs.collect())):
        by_source.setdefault(d["source"], []).append(r)
    for members in by_source.values():
        assert abs(sum(r["taken"] for r in members) - members[0]["target"]) <= 10
    assert sum(m[0]["target"] for m in by_source.values()) == pytest.approx(1.5 * sum(r["size"] for r in rows))
    assert sorted(mixing.mixed_words(docs).collect()) == sorted(rows)
    taken = mixing.mixed_documents(docs)
    assert taken.columns == docs.columns and taken.count() == sum(r["copies"] for r in rows)
    assert mixing.mixed_words(docs.limit(0)).count() == 0


def test_preferred_documents_are_drawn_more_often(spark):
    rows = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("a b c").alias("text"), F.lit("s").alias("source"))
    liked = F.when(F.col("doc_id") % 2 == 0, 3.0).otherwise(1.0)
    copies = mixing.mixed_words(rows, budget=0.4, preference=liked).groupBy((F.col("doc_id") % 2).alias("odd")).agg(F.sum("copies").alias("n")).collect()
    n = {r["odd"]: r["n"] for r in copies}
    assert n[0] + n[1] == pytest.approx(1600, abs=2) and 2.4 < n[0] / n[1] < 3.6


def test_phrases_are_found_exactly(spark, docs):
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    passages = [" ".join(texts[i].split()[2:20]) for i in (15, 30, 39)] + ["one", None, "...", made_up(20, 12345), texts[300]]
    items = spark.createDataFrame(list(enumerate(passages)), "item_id long, text string")
    found = {r["doc_id"]: r for r in phrase_index.contamination(docs, items).collect()}

    def in_words(t):
        return re.findall(r"[^\W_]+", (t or "").lower())

    for doc_id, text in texts.items():
        doc, hit, names = in_words(text), set(), set()
        for item, passage in enumerate(passages):
            phrase = in_words(passage)
            for k in range(max(1, len(phrase) - 12)) if phrase else ():
                window = phrase[k : k + 13]
                for at in range(len(doc) - len(window) + 1):
                    if doc[at : at + len(window)] == window:
                        hit.update(range(at, at + len(window)))
                        names.add(item)
        r = found[doc_id]
        assert (r["n_words"], r["n_hit"], r["n_items"], r["contaminated"]) == (len(doc), len(hit), len(names), bool(hit) and 20 * len(hit) >= len(doc))
    kept = phrase_index.without_contaminated(docs, items)
    assert kept.columns == docs.columns and kept.count() == sum(not r["contaminated"] for r in found.values())
    assert phrase_index.contamination(docs, items.limit(0)).where("n_hit > 0").count() == 0
    assert phrase_index.contamination(docs.limit(0), items).count() == 0


def test_slop_finds_words_that_moved(spark):
    docs = spark.createDataFrame([(1, "a b c d e"), (2, "a b x c d e"), (3, "e d c")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b c d")], "item_id long, text string")
    index, phrases = phrase_index.build_index(docs), phrase_index.windows(items)
    assert phrase_index.find_phrases(index, phrases).count() == 1
    near = phrase_index.find_phrases(index, phrases, slop=1).groupBy("segment", "doc").agg(F.max("exact").alias("exact")).collect()
    assert sorted(r["exact"] for r in near) == [False, True]


def classes_of_all_pairs(docs, size, percent):
    """Each document's number of shingles and class, from comparing every two documents."""
    sets, root = {}, {}
    for r in docs.collect():
        w = (r["text"] or "").lower().split()
        sets[r["doc_id"]] = {tuple(w[k : k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()
        root[r["doc_id"]] = r["doc_id"]

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((top(a), top(b)))
                root[high] = low
    return {i: (len(s), top(i)) for i, s in sets.items()}


@pytest.mark.parametrize(("size", "percent"), [(3, 85), (5, 80)])
def test_classes_are_those_of_all_pairs(docs, size, percent):
    expected = classes_of_all_pairs(docs, size, percent)
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates.near_duplicate_classes(docs, percent, size).collect()}
    assert found == expected
    kept = near_duplicates.first_of_each_class(docs, percent=percent, size=size)
    assert kept.columns == docs.columns and kept.count() == len({c for _, c in expected.values()})


@pytest.mark.parametrize("block", [near_duplicates.BLOCK_SHINGLES, 5_000])
def test_edited_copies_are_joined_without_their_original(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", block)
    original, draw, copies = made_up(200, 7).split(), random.Random(1), []
    for i in range(150):
        words = list(original)
        for at in draw.sample(range(200), 3):
            words[at] = f"edit{i}"
        copies.append((i, " ".join(words)))
    docs = spark.createDataFrame(copies, "doc_id long, text string")
    expected = classes_of_all_pairs(docs, 5, 80)
    assert 1 < len({c for _, c in expected.values()}) < 100
    found = near_duplicates.near_duplicate_classes(docs).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == expected


def test_copies_that_resemble_only_their_original_are_one_class(spark):
    original = made_up(200, 7).split()
    copies = []
    for i in range(40):
        words = list(original)
        for at in (i * 4, i * 4 + 20, (i * 4 + 100) % 200):
            words[at] = f"edit{i}"
        copies.append((i + 5, " ".join(words)))
    docs = spark.createDataFrame([*copies, (900, " ".join(original)), (1, made_up(200, 8))], "doc_id long, text string")
    found = {r["doc_id"]: r["component_id"] for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert found == {i: 1 if i == 1 else 5 for i in found} and len(found) == 42


def test_each_row_is_kept_or_dropped_for_itself(spark):
    texts = [made_up(30, i) for i in range(5)]
    rows = [(7, texts[0]), (7, texts[0]), (None, texts[1]), (None, texts[1]), (None, texts[2]), (3, texts[2]), (9, texts[3]), (9, texts[4]), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = {tuple(r) for r in near_duplicates.first_of_each_class(docs).collect()}
    assert kept == {(7, texts[0]), (None, texts[1]), (3, texts[2]), (9, texts[3]), (9, texts[4]), (None, None)}
    assert near_duplicates.first_of_each_class(docs).count() == len(kept)
    items = spark.createDataFrame([(1, texts[3])], "item_id long, text string")
    clean = phrase_index.without_contaminated(docs, items)
    assert sorted(map(str, clean.collect())) == sorted(map(str, docs.where(F.coalesce(F.col("text"), F.lit("")) != texts[3]).collect()))


def test_near_duplicates_of_nothing(docs):
    assert near_duplicates.near_duplicate_classes(docs.limit(0)).count() == 0
    assert near_duplicates.near_duplicate_classes(docs.where("text is null")).collect()[0]["component_id"] == 400


def test_languages_by_their_letters(spark):
    rows = [(i, made_up(30, i, letters), lang) for i in range(60) for letters, lang in [(("abcde", "vw")[i % 2], ("x1", "x2")[i % 2])]]
    prototypes = language.learn_prototypes(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    odd = [(1, "abad cab", "a"), (2, "VWVV wv", "b"), (3, None, "c"), (4, "12 ...", "d"), (5, "", "e")]
    found = language.with_language(spark.createDataFrame(odd, "doc_id long, text string, score string"), prototypes)
    result = {r["doc_id"]: (r["lang_pred"], r["score"] > 0) for r in found.select("row.doc_id", "lang_pred", "score").collect()}
    assert result == {1: ("x1", True), 2: ("x2", True), 3: ("und", False), 4: ("und", False), 5: ("und", False)}
    unlabelled = language.learn_prototypes(spark.createDataFrame([(1, "a", None)], "doc_id long, text string, lang string"))
    assert unlabelled == {}


def test_held_out_languages_and_toxicity(spark, sf001):
    known = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    found = language.document_languages(spark, sf001).where("held_out").join(known, "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    scored = toxicity.document_toxicity(spark, sf001).where("held_out").join(labels, "doc_id").collect()
    pairs = [(a["score"], b["score"]) for a in scored if a["toxic"] == 1 for b in scored if b["toxic"] == 0]
    assert sum((a > b) + 0.5 * (a == b) for a, b in pairs) / len(pairs) > 0.8


def test_toxic_words_in_disguise(spark):
    """The insults and their disguises are made up for the test."""
    lexicon = {" blargh": 5.0, " snork": 4.0}
    texts = ["you blargh", "you BL4RGHS!", "blаrgh", "blärgh", "a snork snork", "snork whale", "xblargh", "fine words", "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = toxicity.with_toxicity(docs, lexicon, exceptions=("snork whale",))
    assert [r["hits"] for r in found.orderBy("row.doc_id").collect()] == [1, 1, 1, 1, 2, 0, 0, 0, 0, 0]
    assert toxicity.with_toxicity(docs, {}).where("score > 0").count() == 0
