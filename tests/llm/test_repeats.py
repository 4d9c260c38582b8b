"""Suffix arrays and the removal of repeated passages, against plain search in texts made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from revlens.llm import repeats
from revlens.llm.suffixes import common_prefixes, suffix_array


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(1, 4), max_size=60) | st.lists(st.integers(1, 250), max_size=60))
def test_suffixes_are_in_order(codes):
    codes = [*codes, 0]
    order = suffix_array(np.array(codes)).tolist()
    assert order == sorted(range(len(codes)), key=lambda i: codes[i:])
    shared = common_prefixes(np.array(codes, dtype=np.uint8), np.array(order))
    for a, b in zip(order, order[1:]):
        n = shared[b]
        assert codes[a : a + n] == codes[b : b + n] and codes[a + n] != codes[b + n]


def test_long_runs_are_sorted():
    codes = np.append(np.ones(50_000, dtype=np.int64), 0)
    assert (suffix_array(codes) == np.arange(50_000, -1, -1)).all()


def removed_by_search(texts: list[bytes], length: int) -> list[bytes]:
    seen, kept = set(), []
    for text in texts:
        gone = set()
        for at in range(len(text) - length + 1):
            if text[at : at + length] in seen:
                gone.update(range(at, at + length))
            seen.add(text[at : at + length])
        kept.append(bytes(b for i, b in enumerate(text) if i not in gone))
    return kept


@pytest.mark.parametrize("shard", [repeats.SHARD_BYTES, 8_000])
def test_only_first_occurrences_stay(spark, monkeypatch, shard):
    monkeypatch.setattr(repeats, "SHARD_BYTES", shard)
    draw = random.Random(9)

    def made_up(n: int) -> str:
        return "".join(draw.choices("abcdefg hé\n", k=n))

    passage, texts = made_up(300), [made_up(draw.randint(0, 400)) for _ in range(20)]
    for i in range(40):  # near copies, each edited elsewhere
        at = draw.randint(0, 299)
        texts.append(made_up(i) + passage[:at] + str(i) + passage[at:] + made_up(20))
    texts += [texts[3], texts[25], passage[:98], "", None, "ab " * 400, "x" + "ab " * 300, passage * 3, "é" * 120, "\0" * 150]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    found = repeats.with_repeats(docs).orderBy("row.doc_id").collect()
    expected = removed_by_search([(t or "").encode() for t in texts], 100)
    assert [bytes(r["kept"]) for r in found] == expected
    for r, text in zip(found, texts):
        assert sum(s["end"] - s["begin"] for s in r["removed"]) == len((text or "").encode()) - len(r["kept"])


def test_repeated_rows_are_one_document(spark):
    text = "".join(random.Random(1).choices("abcdefgh", k=250))
    docs = spark.createDataFrame([(1, text), (1, text), (2, text), (None, text[:120])], "doc_id long, text string")
    found = sorted((r["row"]["doc_id"] or 0, len(r["kept"])) for r in repeats.with_repeats(docs).collect())
    assert found == [(0, 120), (1, 130), (1, 130), (2, 0)]
    assert repeats.with_repeats(docs.limit(0)).count() == 0
