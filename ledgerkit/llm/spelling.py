"""Spelling variants: groups words under the frequent word that they are one letter away from.

One inserted, deleted or replaced letter changes a word's letter counts by two
at most. So words are points, one dimension for each letter, and those near a
word lie in a small range around it. Trees over these points (k-d trees) find
them: each node has a box around its points, and a search passes by the boxes that one
edit can't reach. What remains is compared letter by letter.

A tree holds words of one length. Its upper part comes from a bounded sample of
the words and only says how to deal them out: every word is searched for, in
the trees of its own length and of the next ones, cell by cell, in many tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerkit.llm.common import stored

#: Letters of a word: A to Z and Latin ones with marks.
LETTERS = r"[A-Za-zÀ-ÿ]"
#: Words that a cell should hold, and the points of a leaf, which are compared at once.
CELL, LEAF = 12_000, 200
#: The upper trees are made from about so many words, none longer than this.
SAMPLE, SAMPLE_LENGTH = 60_000, 40
#: A frequent word is the form of a near one if it occurs so many times as often.
RATIO = 10


def letters(words: list[str]) -> np.ndarray:
    """Code points of words of equal length, a row for each word."""
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), -1)


def letter_counts(codes: np.ndarray) -> np.ndarray:
    """The words as points. Letters that share their last five bits share a dimension, which keeps near words near."""
    points = np.zeros((len(codes), 32), np.int32)
    for column in (codes & 31).T:
        points[np.arange(len(codes)), column] += 1
    return points


@dataclass
class Box:
    """A node of a tree: the range that its points lie in, and either its parts or, for a leaf, its number and points."""

    low: np.ndarray
    high: np.ndarray
    parts: list[Box] = field(default_factory=list)
    number: int = 0
    rows: np.ndarray | None = None

    def leaves(self) -> Iterator[Box]:
        if not self.parts:
            yield self
        for part in self.parts:
            yield from part.leaves()

    def search(self, points: np.ndarray, rows: np.ndarray, gain: int, loss: int) -> Iterator[tuple[Box, np.ndarray]]:
        """The leaves that points can reach by ``gain`` letters more and ``loss`` letters less, with the rows of these points."""
        here = points[rows]
        near = (np.maximum(self.low - here, 0).sum(1) <= gain) & (np.maximum(here - self.high, 0).sum(1) <= loss)
        if near.any():
            if not self.parts:
                yield self, rows[near]
            for part in self.parts:
                yield from part.search(points, rows[near], gain, loss)


def grow(points: np.ndarray, size: float, rows: np.ndarray, around: tuple[np.ndarray, np.ndarray] | None = None) -> Box:
    """A tree with at most ``size`` points in a leaf, unless they are all equal.

    Halves the points at the letter whose counts vary most. Boxes fit their
    points; with a box ``around`` all, they fill it without a gap instead.
    """
    here = points[rows]
    box = Box(*(around or (here.min(0), here.max(0))), rows=rows)
    spread = here.var(0) if len(rows) > size else np.zeros(1)
    if spread.any():
        letter = int(spread.argmax())
        counts = here[:, letter]
        cut = min(int(np.median(counts)), int(counts.max()) - 1)
        low, high = box.low.copy(), box.high.copy()
        high[letter], low[letter] = cut, cut + 1
        for side, bounds in ((counts <= cut, (box.low, high)), (counts > cut, (low, box.high))):
            box.parts.append(grow(points, size, rows[side], bounds if around else None))
    return box


def one_edit_apart(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Whether words, given as letters, differ by exactly one replaced letter, or by one more in the longer ones."""
    if short.shape[1] == long.shape[1]:
        return (short != long).sum(1) == 1
    front = np.logical_and.accumulate(short == long[:, :-1], 1).sum(1)
    back = np.logical_and.accumulate((short == long[:, 1:])[:, ::-1], 1).sum(1)
    return front + back >= short.shape[1]


def near_pairs(asking: list[str], words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places in ``asking`` and ``words`` of all pairs that are one edit apart. Each list has words of one length."""
    ask, have = letters(asking), letters(words)
    length, other = ask.shape[1], have.shape[1]
    exact = np.float32 if length < 2000 else np.float64
    queries, points = letter_counts(ask), letter_counts(have)
    for leaf, rows in grow(points, LEAF, np.arange(len(words))).search(
            queries, np.arange(len(asking)), int(other >= length), int(other <= length)):
        a, b = queries[rows].astype(exact), points[leaf.rows].astype(exact)
        apart = (a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * (a @ b.T)
        left, right = np.nonzero(apart <= 2 - abs(length - other))
        left, right = rows[left], leaf.rows[right]
        step = max(10_000_000 // length, 1)
        for start in range(0, len(left), step):
            pair = left[start:start + step], right[start:start + step]
            sides = ask[pair[0]], have[pair[1]]
            good = one_edit_apart(*(sides if length <= other else sides[::-1]))
            yield pair[0][good], pair[1][good]


def upper_trees(words: DataFrame) -> dict[int, Box]:
    """For each length, how to deal its words out to cells of about ``CELL`` words.

    Made from about ``SAMPLE`` words, drawn by their hashes, so the result stays small. Lengths that the sample lacks have few words, or very
    long ones; they stay in one cell each.
    """
    total = words.count()
    drawn = F.pmod(F.xxhash64("word"), F.lit(max(total, 1))) < SAMPLE
    sample = words.select("word").where(drawn & (F.length("word") <= SAMPLE_LENGTH)).collect()
    by_length: dict[int, list[str]] = {}
    for row in sample:
        by_length.setdefault(len(row.word), []).append(row.word)
    trees = {}
    for length, own in by_length.items():
        everything = np.zeros(32, np.int32), np.full(32, length, np.int32)
        trees[length] = grow(letter_counts(letters(own)), CELL * len(sample) / total, np.arange(len(own)), everything)
        for number, leaf in enumerate(trees[length].leaves()):
            leaf.number, leaf.rows = number, None
    return trees


def dealt(words: DataFrame, trees: dict[int, Box]) -> DataFrame:
    """Each word once in its own cell, and once as a question in each cell that may hold a word one edit away."""
    shared = words.sparkSession.sparkContext.broadcast(trees)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while block := list(islice(batches, 64)):
            rows = pa.Table.from_batches(block).combine_chunks()
            lengths = np.array([len(w) for w in rows["word"].to_pylist()])
            for length in np.unique(lengths):
                own = rows.take(np.flatnonzero(lengths == length))
                points = letter_counts(letters(own["word"].to_pylist()))
                for tree, gain, loss, asks in ((length, 0, 0, False), (length, 1, 1, True), (length - 1, 0, 1, True), (length + 1, 1, 0, True)):
                    everything = np.arange(len(points))
                    box = shared.value.get(int(tree))
                    for number, found in [(b.number, r) for b, r in box.search(points, everything, gain, loss)] if box else [(0, everything)]:
                        part = own.take(found).combine_chunks()
                        same = [pa.array(np.full(len(found), v), t) for v, t in ((tree, pa.int32()), (number, pa.int32()), (asks, pa.bool_()))]
                        yield from pa.table([*same, part["word"], part["n"]], ["tree", "cell", "asks", "word", "n"]).to_batches()

    return words.select("word", "n").mapInArrow(each, "tree int, cell int, asks boolean, word string, n long")


def near_words(cells: DataFrame) -> DataFrame:
    """For each question of ``dealt`` that finds something in its cell: the number of near words and the most frequent one."""
    def each(cell: pa.Table) -> pa.Table:
        have = cell.filter(pc.invert(cell["asks"]))
        words, counts = have["word"].to_pylist(), have["n"].to_numpy()
        place = np.empty(len(words), np.int64)
        place[sorted(range(len(words)), key=words.__getitem__)] = np.arange(len(words))
        asking: dict[int, list[str]] = {}
        for word in cell.filter(cell["asks"])["word"].to_pylist():
            asking.setdefault(len(word), []).append(word)
        found = []
        for own in asking.values() if words else ():
            pairs = list(near_pairs(own, words))
            if pairs:
                ask, near = (np.concatenate(side) for side in zip(*pairs))
                order = np.lexsort((place[near], -counts[near], ask))
                ask, first, times = np.unique(ask[order], return_index=True, return_counts=True)
                best = near[order][first]
                found += zip([own[a] for a in ask], times.tolist(), counts[best].tolist(), [words[b] for b in best])
        return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found) if found else [[]] * 4, schema)], schema=schema)

    schema = pa.schema([("word", pa.string()), ("n_near", pa.int64()), ("near_n", pa.int64()), ("near", pa.string())])
    return cells.groupBy("tree", "cell").applyInArrow(each, "word string, n_near long, near_n long, near string")


def word_occurrences(docs: DataFrame, min_letters: int = 7) -> DataFrame:
    """(doc_id, word): every run of at least ``min_letters`` letters in the texts, with A to Z in lower case.

    Null texts have none; repeated rows each count.
    """
    runs = F.regexp_extract_all("text", F.lit(f"{LETTERS}{{{min_letters},}}"), F.lit(0))
    upper = "".join(map(chr, range(65, 91)))
    return docs.select("doc_id", F.explode(runs).alias("word")).withColumn("word", F.translate("word", upper, upper.lower()))


def spelling_variants(occurrences: DataFrame, min_letters: int = 7, min_count: int = 2) -> DataFrame:
    """Each distinct word with the frequent word that it may be a variant of.

    Takes a row for each occurrence of a ``word``; other columns don't matter, null words count as none. Words with fewer
    letters or occurrences are left out. Two words are near if one inserted, deleted or replaced letter
    tells them apart. Returns word, form (its most frequent near word, of equal ones the first by code points, if that
    occurs ``RATIO`` times as often; else null), root (the last form reached by going from form to form; the word itself without
    one), n (occurrences), n_near (near words) and form_n (the form's occurrences).
    """
    words = stored(occurrences.where(F.length("word") >= min_letters).groupBy("word").agg(F.count("*").alias("n"))
                   .where(F.col("n") >= min_count))
    found = near_words(dealt(words, upper_trees(words)))
    best = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
    is_form = -F.col("best.n") >= RATIO * F.col("n")
    forms = stored(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("best.near")).alias("form"),
        F.when(is_form, -F.col("best.n")).alias("form_n")))
    return (forms.join(_roots(forms), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) for words with a form. Each round doubles the forms gone through; counts grow tenfold from one to the next."""
    links = forms.where("form is not null").select("word", F.col("form").alias("root"))
    most = forms.agg(F.max("form_n")).first()[0] or 1
    for _ in range(math.ceil(math.log2(max(math.log(most, RATIO), 1)))):
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = stored(links.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")))
    return links
