"""Spelling variants: words that differ by one letter, and the usual form of each.

The vocabulary is cut into groups: of two words that are one edit apart, either the first or
the last letters are the same, so both are in a group of words that share those letters. Each
group is a sorted list. A word is compared with the whole list at once by the rows of an edit
matrix, three cells wide: words that begin alike, as their common prefixes with their
neighbours in the list tell, share the rows of their beginning, and a range of the list is
skipped as soon as its shared beginning is more than one edit away.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.llm.tables import saved, small_side

#: Letters of words; only A-Z are lower-cased.
LETTERS = "a-zÀ-ÿ"
#: Different words that a task counts before it passes the counts on.
COUNTED_AT_ONCE = 200_000
#: Most words that are listed in one group; a fuller one is cut by more shared letters.
GROUP_WORDS = 20_000


def word_counts(docs: DataFrame, least_letters: int = 6, least_times: int = 5, text: str = "text") -> DataFrame:
    """``word`` and ``n`` for the words of all texts that are long and frequent enough.

    Words are longest runs of Latin letters; A-Z count as a-z. A null text has none.
    """
    run = re.compile(f"[{LETTERS}]{{{max(1, least_letters)},}}")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def listed() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for one in batch.column(0).cast(pa.binary()):
                # Lower-casing bytes changes ASCII letters alone.
                counts.update(run.findall((one.as_py() or b"").lower().decode()))
                if len(counts) > COUNTED_AT_ONCE:
                    yield listed()
                    counts.clear()
        yield listed()

    found = docs.select(F.col(text).cast("string")).mapInArrow(counted, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_times)


def _halved(rows: DataFrame) -> DataFrame:
    """Each group cut in two: by the first half of what its words don't share yet, and by the last."""
    start = F.length("first") + F.floor((F.col("letters") - F.length("first") - F.length("last")) / 2)
    rest = F.col("letters") - start
    first = F.struct(F.expr("left(word, start)").alias("first"), "last")
    last = F.struct("first", F.expr("right(word, rest)").alias("last"))
    both = rows.withColumn("start", start.cast("int")).withColumn("rest", rest.cast("int"))
    return both.select("word", "n", "letters", F.explode(F.array(first, last)).alias("shared")).select("word", "n", "letters", "shared.*")


def _grouped(words: DataFrame) -> DataFrame:
    """The words in groups (``letters``, ``first``, ``last``) of at most about ``GROUP_WORDS``.

    Groups are for words of ``letters`` letters and those with one more. Words of a group begin
    with ``first`` and end with ``last``; any two that are one edit apart share a group.
    """
    group = ["letters", "first", "last"]
    sizes = F.explode(F.array(F.length("word"), F.length("word") - 1)).alias("letters")
    rows = _halved(words.select("word", "n", sizes, F.lit("").alias("first"), F.lit("").alias("last")))
    done = None
    while True:
        rows = saved(rows, "spelling-groups")
        full = rows.groupBy(*group).agg(F.count(F.lit(1)).alias("size")).where(
            (F.col("size") > GROUP_WORDS) & (F.col("letters") - F.length("first") - F.length("last") > 1)
        )
        full = saved(full.select(*group), "spelling-full")
        fits = rows.join(small_side(full), group, "left_anti")
        done = fits if done is None else done.unionByName(fits)
        if full.isEmpty():
            return done
        rows = _halved(rows.join(small_side(full), group, "left_semi"))


class _SortedWords:
    """Words in order of group and letters, as one array of code points with a 0 behind each word."""

    def __init__(self, words: list[str], groups: np.ndarray):
        self.codes = np.frombuffer(("\0".join(words) + "\0").encode("utf-32-le"), dtype="<u4")
        self.lengths = np.array([len(w) for w in words])
        self.starts = np.cumsum(self.lengths + 1) - self.lengths - 1
        #: Letters that each word has in common with the one before it; -1 between groups.
        self.common = np.full(len(words), -1)
        alike = np.flatnonzero(groups[1:] == groups[:-1]) + 1
        while len(alike):
            self.common[alike] += 1
            at = self.common[alike]
            letter = self.letter(alike, at)
            alike = alike[(letter == self.letter(alike - 1, at)) & (letter > 0)]

    def letter(self, word: np.ndarray, at: np.ndarray | int) -> np.ndarray:
        """The letter of each word at a place from 0; 0 behind its end."""
        return self.codes[self.starts[word] + np.minimum(at, self.lengths[word])]

    def one_edit_apart(self, asked: np.ndarray, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (asked word, other word of its group) with one letter added, dropped or replaced.

        ``shared`` is the number of first letters that all words of a word's group have.
        """
        ends = np.append(np.flatnonzero(self.common < 0)[1:], len(self.common))
        group = np.cumsum(self.common < 0) - 1
        begins = np.flatnonzero(self.common < 0)
        # A state is an asked word, a range of the list whose words share `depth` letters, and the
        # cells of the matrix's row `depth` beside the diagonal: edits to turn one beginning into the other.
        word, low, high = np.zeros((3, 0), dtype=np.int64)
        cells = np.zeros((3, 0), dtype=np.int8)
        order = asked[np.argsort(shared[asked], kind="stable")]
        first = shared[order]
        found = []
        depth = int(first[0]) if len(order) else 0
        while len(word) or len(order):
            n = int(np.searchsorted(first, depth, side="right"))
            new, order, first = order[:n], order[n:], first[n:]
            word, low, high = np.append(word, new), np.append(low, begins[group[new]]), np.append(high, ends[group[new]])
            cells = np.hstack([cells, np.repeat(np.array([[1], [0], [1]], np.int8), n, axis=1)])
            # The parts of each range that share one letter more.
            parts = np.flatnonzero(self.common <= depth)
            i, j = np.searchsorted(parts, low), np.searchsorted(parts, high)
            state = np.repeat(np.arange(len(word)), j - i)
            part = np.arange(len(state)) - np.repeat(np.cumsum(j - i) - j + i, j - i) + i[state]
            low, high = parts[part], np.append(parts, len(self.common))[part + 1]
            word, old = word[state], cells[:, state]
            letter = self.letter(low, depth)
            over = letter == 0  # the range is one word, which ends here
            cell = self.lengths[word] - depth + 1
            hit = over & (cell >= 0) & (cell <= 2)
            hit[hit] = old[cell[hit], np.flatnonzero(hit)] == 1
            found.append((word[hit], low[hit]))
            differs = [(self.letter(word, depth + k) != letter).astype(np.int8) if depth + k >= 0 else np.int8(1) for k in (-1, 0, 1)]
            left = np.minimum(old[1] + 1, old[0] + differs[0])
            middle = np.minimum(np.minimum(old[2], left) + 1, old[1] + differs[1])
            right = np.minimum(middle + 1, old[2] + differs[2])
            near = ~over & (np.minimum(np.minimum(left, middle), right) <= 1)
            word, low, high, cells = word[near], low[near], high[near], np.minimum(np.stack([left, middle, right])[:, near], 2)
            depth += 1
        pairs = [np.concatenate(side) if found else np.zeros(0, np.int64) for side in zip(*found)] or [np.zeros(0, np.int64)] * 2
        return pairs[0], pairs[1]


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of different words that are one letter apart, each in both directions.

    ``words`` has different ``word`` and their counts ``n``; the result has ``word``, ``n``,
    ``other`` and ``other_n``. Null and empty words have no partners.
    """
    rows = saved(_grouped(words.where(F.length("word") > 0).select("word", F.col("n").cast("long").alias("n"))), "spelling-lists")
    n_places = rows.count() // GROUP_WORDS + 1
    backwards = F.length("last") > F.length("first")
    placed = rows.select(
        F.pmod(F.xxhash64("letters", "first", "last"), F.lit(n_places)).alias("place"),
        F.xxhash64("letters", "first", "last").alias("group"), "letters", F.greatest(F.length("first"), F.length("last")).alias("shared"),
        backwards.alias("backwards"), F.when(backwards, F.reverse("word")).otherwise(F.col("word")).alias("word"), "n",
    )

    def compared(table: pa.Table) -> pa.Table:
        # Spark's order of strings, by UTF-8 bytes, is that of code points.
        table = table.sort_by([("group", "ascending"), ("word", "ascending")])
        words = table["word"].to_pylist()
        groups, letters, shared, n, reverse = (table[c].to_numpy() for c in ("group", "letters", "shared", "n", "backwards"))
        lists = _SortedWords(words, groups)
        # The longer words of a group meet each other in the next one.
        one, other = lists.one_edit_apart(np.flatnonzero(lists.lengths == letters), shared)
        once = (lists.lengths[one] < lists.lengths[other]) | (one < other)
        one, other = one[once], other[once]
        sides = [[words[i][::-1] if reverse[i] else words[i] for i in side] for side in (one, other)]
        return pa.table([pa.array(sides[0], pa.string()), n[one], pa.array(sides[1], pa.string()), n[other]], ["word", "n", "other", "other_n"])

    pairs = placed.groupBy("place").applyInArrow(compared, "word string, n long, other string, other_n long")
    turned = F.struct(F.col("other").alias("word"), F.col("other_n").alias("n"), F.col("word").alias("other"), F.col("n").alias("other_n"))
    return pairs.select(F.explode(F.array(F.struct("word", "n", "other", "other_n"), turned)).alias("pair")).select("pair.*").distinct()


def spelling_variants(words: DataFrame, times: int = 5) -> DataFrame:
    """One row per word: ``word``, ``n``, ``n_near`` (words one letter apart), ``form``, ``form_n`` and ``root``.

    A word's ``form`` is the most frequent of its near words (ties: the first by code point), if
    it is at least ``times`` times as frequent, else null. ``root`` is where forms lead to in the end; a
    word without a form is its own. An empty table gives an empty one.
    """
    words = saved(words.select("word", "n"), "spelling-words")
    near = near_words(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("less"), F.col("other").alias("form"))).alias("best")
    )
    usual = -F.col("best.less") >= times * F.col("n")
    forms = saved(
        words.join(near, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(usual, F.col("best.form")).alias("form"), F.when(usual, -F.col("best.less")).alias("form_n"),
        ),
        "spelling-forms",
    )
    roots = _followed(forms.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root")))
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _followed(links: DataFrame) -> DataFrame:
    """``word`` and the last word (``root``) that its links lead to; each round doubles the steps taken."""
    links = saved(links, "spelling-roots")
    while True:
        onwards = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        stepped = saved(links.join(onwards, "root", "left").select("word", F.coalesce("further", "root").alias("root"), _is_new("further")), "spelling-roots")
        links = stepped.select("word", "root")
        if stepped.where("moved").isEmpty():
            return links


def _is_new(further: str) -> Column:
    return F.col(further).isNotNull().alias("moved")
