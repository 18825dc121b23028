"""Toxic documents by a support vector machine over a subsequence string kernel.

The kernel counts the character triples that two words share, in order but not
necessarily side by side; gaps weigh less. So an insult with characters put in
or left out stays close to the plain one. The machine is trained on words with
the kernel reduced to a few hundred landmark words (Nyström). Since labels are
given per text, the words that mark toxic texts are found in turns with the
training. A text is as toxic as its most toxic word.
"""

from __future__ import annotations

import re
import string
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from ledgerkit.llm.common import learning_sample, texts

#: Distances from a triple's first character to the other two: at most two characters lie between.
OFFSETS = [(j, k) for k in range(2, 5) for j in range(1, k)]
DECAY = 0.6
LANDMARKS = 200
#: Texts to learn from, for each label, and their greatest length in characters.
SAMPLE, SAMPLE_CHARS = 3000, 20_000
REMEMBERED = 600_000
MARKS = string.punctuation + "¡¿«»„“”‘’…–—"
#: Four or more single characters with a space between each two are also read as one word.
SPELLED = re.compile(r"(?<!\S)\S(?: \S){3,}(?!\S)")


def text_words(text: str) -> set[str]:
    """The different words of a text in lower case, without marks at their ends, spelled-out ones included."""
    text = text.lower()
    words = set(text.split())
    words.update(m.replace(" ", "") for m in SPELLED.findall(text))
    return {w.strip(MARKS) for w in words} - {""}


def _triples(words: list[str]):
    """(word, triple, weight) arrays of all triples; a mark at both ends of a word counts as a character."""
    line = np.frombuffer("".join(f"\0{w}\0" for w in words).encode("utf-32-le"), np.uint32)
    chars = np.where(line < 128, line & 63, 32 + line % 31).astype(np.int32)
    chars[line == 0] = 63
    owner = np.repeat(np.arange(len(words)), [len(w) + 2 for w in words])
    n = len(line)
    for j, k in OFFSETS:
        same = np.nonzero(owner[:n - k] == owner[k:])[0] if n > k else np.zeros(0, int)
        yield owner[same], chars[same] << 12 | chars[same + j] << 6 | chars[same + k], DECAY ** (k - 2)


def word_scores(words: list[str], table: np.ndarray) -> np.ndarray:
    """Sum of the triples' entries in ``table`` (262,144), by the length of the word's triple vector."""
    total, square = np.zeros(len(words)), np.zeros(len(words))
    for owner, triple, weight in _triples(words):
        total += weight * np.bincount(owner, table[triple], len(words))
        square += weight ** 2 * np.bincount(owner, minlength=len(words))
    return total / np.sqrt(np.maximum(square, 1))


class Landmarks:
    """The triple vectors of some words, scaled to their lengths; only triples that occur have a row."""

    def __init__(self, words: list[str]):
        found, square = list(_triples(words)), np.zeros(len(words))
        self.triples = np.unique(np.concatenate([t for _, t, _ in found]))
        self.row = np.full(1 << 18, len(self.triples), np.int32)
        self.row[self.triples] = np.arange(len(self.triples))
        self.table = np.zeros((len(self.triples) + 1, len(words)), np.float32)
        for owner, triple, weight in found:
            np.add.at(self.table, (self.row[triple], owner), weight)
            square += weight ** 2 * np.bincount(owner, minlength=len(words))
        self.table /= np.sqrt(np.maximum(square, 1)).astype(np.float32)

    def kernel(self, words: list[str]) -> np.ndarray:
        """(words, landmarks): how many triples they share, gaps and lengths weighed."""
        out = np.zeros((len(words), self.table.shape[1]), np.float32)
        for at in range(0, len(words), 1000):
            part = words[at:at + 1000]
            square = np.zeros(len(part))
            for owner, triple, weight in _triples(part):
                known = self.row[triple] < len(self.triples)
                first = np.unique(owner[known], return_index=True)
                if len(first[0]):
                    out[at + first[0]] += np.float32(weight) * np.add.reduceat(self.table[self.row[triple[known]]], first[1], axis=0)
                square += weight ** 2 * np.bincount(owner, minlength=len(part))
            out[at:at + len(part)] /= np.sqrt(np.maximum(square, 1)).astype(np.float32)[:, None]
        return out

    def combined(self, weights: np.ndarray) -> np.ndarray:
        """The landmarks' weighted sum as one table of all triples."""
        table = np.zeros(1 << 18, np.float32)
        table[self.triples] = self.table[:-1] @ weights
        return table


def _separate(x: np.ndarray, y: np.ndarray, weight: np.ndarray, cost: float = 10.0) -> np.ndarray:
    """Weights of a linear support vector machine with squared hinge loss, by Newton steps; the last is the bias."""
    x = np.c_[x, np.ones(len(x))]
    w, ridge = np.zeros(x.shape[1]), np.eye(x.shape[1])
    ridge[-1, -1] = 1e-6
    active = np.ones(len(x), bool)
    for _ in range(30):
        a = x[active] * (cost * weight[active])[:, None]
        w = np.linalg.solve(ridge + a.T @ x[active], a.T @ y[active])
        now = y * (x @ w) < 1
        if (now == active).all():
            break
        active = now
    return w


class ToxicityModel:
    """Scores texts from 0 to 1; fitted on (text, label) rows with labels 0 and 1."""

    def __init__(self, table: np.ndarray, bias: float, slope: float):
        self.table, self.bias, self.slope = table, bias, slope
        self.known: dict[str, float] = {}

    def __reduce__(self):
        return ToxicityModel, (self.table, self.bias, self.slope)

    @classmethod
    def fit(cls, rows: list[tuple[str, int]]) -> ToxicityModel:
        """Without rows of both labels every text scores 0."""
        bags = [(sorted(text_words(t)), int(label)) for t, label in rows if t and t.strip()]
        toxic = Counter(w for words, label in bags if label for w in words)
        clean = Counter(w for words, label in bags if not label for w in words)
        if not toxic or not clean:
            return cls(np.zeros(1 << 18, np.float32), -1.0, np.inf)
        n_toxic = sum(label for _, label in bags)
        share = n_toxic / len(bags)
        # How far a word's toxic texts exceed what chance gives, in standard deviations.
        excess = {w: (n - share * (n + clean[w])) / ((n + clean[w]) * share * (1 - share) + 0.5) ** 0.5
                  for w, n in toxic.items()}
        calm = sorted(clean, key=lambda w: (-clean[w], w))
        pick = np.random.default_rng(0)
        negatives = set(calm[:2000]) | set(pick.choice(calm, min(len(calm), 4000), replace=False).tolist())
        positives = {max(words, key=lambda w: (excess[w], w)) for words, label in bags if label}
        positives = {w for w in positives if clean[w] == 0} or positives
        for turn in range(3):
            strong = sorted(positives, key=lambda w: (-toxic[w], w))
            landmarks = [*strong[:LANDMARKS // 2]]
            landmarks += pick.choice(sorted(negatives), min(len(negatives), LANDMARKS - len(landmarks)), replace=False).tolist()
            marks = Landmarks(landmarks)
            values, vectors = np.linalg.eigh(marks.kernel(landmarks))
            keep = values > 1e-4 * values[-1]
            project = vectors[:, keep] / np.sqrt(values[keep])
            words = [*strong, *sorted(negatives - positives)]
            y = np.where(np.arange(len(words)) < len(strong), 1.0, -1.0)
            n = np.array([toxic[w] for w in strong] + [1] * (len(words) - len(strong)), float)
            n[:len(strong)] *= (len(words) - len(strong)) / n[:len(strong)].sum() / 4
            w = _separate(marks.kernel(words) @ project, y, n)
            table, bias = marks.combined(project @ w[:-1]), w[-1]
            if turn < 2:  # next: each toxic text's most toxic word, and the clean words that are taken for toxic
                vocabulary = sorted(toxic.keys() | clean.keys())
                score = dict(zip(vocabulary, word_scores(vocabulary, table) + bias))
                best = Counter(max(words, key=lambda w: (score[w] + 0.2 * excess[w], w)) for words, label in bags if label)
                positives = {w for w in best if clean[w] == 0 and excess[w] > 2} or positives
                positives |= {w for w, e in excess.items() if e > 5 and clean[w] == 0}
                negatives |= set(sorted(clean, key=lambda w: (-score[w], w))[:2000])
        model = cls(table, float(bias), 1.0)
        found = model.margins([set(words) for words, _ in bags])
        marked = np.array([label for _, label in bags])
        cuts = np.unique(np.quantile(found, np.linspace(0, 1, 2001)))
        wrong = [((found >= c) & (marked == 0)).sum() + ((found < c) & (marked == 1)).sum() for c in cuts]
        lowest = np.nonzero(np.array(wrong) == min(wrong))[0]
        below = found[found < cuts[lowest[0]]].max(initial=cuts[lowest[0]] - 1)
        model.bias -= float((cuts[lowest[-1]] + below) / 2)
        model.slope = 4.0
        model.known = {}
        return model

    def margins(self, bags: list[set[str]]) -> np.ndarray:
        """The highest word score of each set of words; -9 for none."""
        if len(self.known) > REMEMBERED:
            self.known = {}
        new = list(set().union(*bags).difference(self.known))
        self.known.update(zip(new, (word_scores(new, self.table) + self.bias).tolist()))
        return np.array([max(map(self.known.__getitem__, words), default=-9.0) for words in bags])

    def scores(self, texts: list[str | None]) -> np.ndarray:
        return 1 / (1 + np.exp(-self.slope * self.margins([text_words(t or "") for t in texts])))


def learn(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from labelled documents, but for those kept for tests (one in five by doc_id)."""
    known = labels.where(~held_out()).select("doc_id", F.col("toxic").alias("label")).distinct()
    return ToxicityModel.fit(learning_sample(docs, known, SAMPLE, SAMPLE_CHARS))


def held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def scorer(spark: SparkSession, model: ToxicityModel):
    """A column function: text to its toxicity from 0 to 1. Null and empty texts get a score too."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf(DoubleType())
    def score(column: pa.Array) -> pa.Array:
        return pa.array(shared.value.scores(column.to_pylist()), pa.float64())

    return score


def without_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` without the rows that score 0.5 or more. Columns stay as they are; null texts stay."""
    return docs.where(scorer(docs.sparkSession, model)("text") < 0.5)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, held_out, score and predicted of every document."""
    docs = texts(spark, folder)
    score = scorer(spark, learn(docs, texts(spark, folder, "labels")))
    scored = docs.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
