"""Spelling variants against comparing every two words; all words are made up for the tests."""

from __future__ import annotations

import random
from itertools import combinations

import pytest
from revlens.llm import spelling

SCHEMA = "word string, n long"


def one_apart(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(b) - len(a) > 1 or a == b:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at + (len(a) == len(b)) :] == b[at + 1 :]


def variants_of_all_pairs(counts: dict[str, int], times: int = 5) -> set[tuple]:
    near = {w: [] for w in counts}
    for a, b in combinations(counts, 2):
        if one_apart(a, b):
            near[a].append(b)
            near[b].append(a)
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda o: (-counts[o], o), default=None)
        form[word] = best if best and counts[best] >= times * counts[word] else None
    rows = set()
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        rows.add((word, form[word], root, counts[word], len(near[word]), counts.get(form[word])))
    return rows


@pytest.mark.parametrize("most", [20_000, 25])
def test_variants_are_those_of_all_pairs(spark, monkeypatch, most):
    monkeypatch.setattr(spelling, "GROUP_WORDS", most)
    draw = random.Random(5)
    words = {"".join(draw.choices("abé", k=draw.randint(1, 8))) for _ in range(350)} | {"a", "x" * 300, "x" * 299 + "y", "x" * 299, "Ärger", "ärger"}
    counts = {w: 5 ** draw.randint(0, 4) + draw.randint(0, 2) for w in sorted(words)}
    found = spelling.spelling_variants(spark.createDataFrame(list(counts.items()), SCHEMA)).collect()
    assert {tuple(r) for r in found} == variants_of_all_pairs(counts) and len(found) == len(counts)


def test_forms_lead_to_a_root(spark):
    counts = {"colour": 1000, "colours": 100, "colourss": 10, "other": 7}
    rows = {r["word"]: r for r in spelling.spelling_variants(spark.createDataFrame(list(counts.items()), SCHEMA)).collect()}
    assert (rows["colourss"]["form"], rows["colourss"]["root"]) == ("colours", "colour")
    assert (rows["other"]["form"], rows["other"]["root"], rows["other"]["n_near"]) == (None, "other", 0)


def test_words_are_counted_in_whole_texts(spark):
    texts = ["Señora SEÑORA señora", None, "", "señora-señoraİseñora abc", "Éclairs " * 50_000 + "éclairs", "İstanbul"]
    docs = spark.createDataFrame([(t, "x") for t in texts], "text string, word string")
    found = {r["word"]: r["n"] for r in spelling.word_counts(docs, least_times=1).collect()}
    assert found == {"señora": 5, "seÑora": 1, "Éclairs": 50_000, "éclairs": 1, "stanbul": 1}
    assert spelling.word_counts(docs.limit(0)).count() == 0
    assert spelling.spelling_variants(spelling.word_counts(docs.limit(0))).count() == 0
