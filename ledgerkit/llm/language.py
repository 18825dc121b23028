"""Language of texts by a bidirectional gated recurrent network over bytes.

The network reads the bytes of a word in both directions and gives each byte a
probability for each language. A text's probabilities are the means over all its
bytes. Its state starts anew with each word, so a word that comes again needs
no second run. It is trained here, in numpy, by backpropagation through time.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from ledgerkit.llm.common import learning_sample, texts

HIDDEN = 16
#: Longer words are read in pieces of so many bytes.
PIECE = 24
#: Texts to learn from, for each language, and their greatest length in characters.
SAMPLE, SAMPLE_CHARS = 400, 20_000
STEPS, BATCH, RATE = 700, 256, 0.01
REMEMBERED = 400_000
UNKNOWN = "und"


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def padded(pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, mask), both (length, pieces); short pieces end in zeros."""
    longest = max(map(len, pieces))
    line = np.frombuffer(b"".join(p.ljust(longest, b"\0") for p in pieces), np.uint8).reshape(len(pieces), longest)
    return line.T, (np.arange(longest)[:, None] < np.array([len(p) for p in pieces])).astype(np.float32)


class Network:
    """Weights by name: for each direction inputs ``in`` (256, 3 HIDDEN), recurrent ``re``, ``bias``; then ``out`` and ``out_bias``."""

    def __init__(self, languages: list[str], weights: dict[str, np.ndarray] | None = None):
        self.languages = languages
        draw = np.random.default_rng(1)
        self.w = weights or {k: (draw.normal(size=s) * 0.2).astype(np.float32) for k, s in {
            "in_f": (256, 3 * HIDDEN), "re_f": (HIDDEN, 3 * HIDDEN), "bias_f": (3 * HIDDEN,),
            "in_b": (256, 3 * HIDDEN), "re_b": (HIDDEN, 3 * HIDDEN), "bias_b": (3 * HIDDEN,),
            "out": (2 * HIDDEN, len(languages)), "out_bias": (len(languages),)}.items()}

    def _read(self, line: np.ndarray, mask: np.ndarray, way: str, steps: list | None = None) -> np.ndarray:
        """States (length, pieces, HIDDEN) of one direction. ``steps`` gets what the way back needs."""
        inputs, recurrent, bias = self.w[f"in_{way}"], self.w[f"re_{way}"], self.w[f"bias_{way}"]
        state, states = np.zeros((line.shape[1], HIDDEN), np.float32), np.empty((*line.shape, HIDDEN), np.float32)
        for t in range(len(line)) if way == "f" else reversed(range(len(line))):
            given, carried = inputs[line[t]] + bias, state @ recurrent
            gates = _sigmoid(given[:, :2 * HIDDEN] + carried[:, :2 * HIDDEN])
            reset, update = gates[:, :HIDDEN], gates[:, HIDDEN:]
            new = np.tanh(given[:, 2 * HIDDEN:] + reset * carried[:, 2 * HIDDEN:])
            after = (state + update * (new - state)) * mask[t][:, None]
            if steps is not None:
                steps.append((t, state, reset, update, new, carried[:, 2 * HIDDEN:]))
            states[t] = state = after
        return states

    def _probabilities(self, states: np.ndarray) -> np.ndarray:
        scores = states @ self.w["out"] + self.w["out_bias"]
        scores = np.exp(scores - scores.max(axis=-1, keepdims=True))
        return scores / scores.sum(axis=-1, keepdims=True)

    def label(self, line: np.ndarray, mask: np.ndarray) -> np.ndarray:
        """Probabilities (length, pieces, languages) of every byte."""
        return self._probabilities(np.concatenate([self._read(line, mask, "f"), self._read(line, mask, "b")], axis=2))

    def gradients(self, line: np.ndarray, mask: np.ndarray, truth: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean loss over the bytes, and its gradients; ``truth`` has the index of each piece's language."""
        steps = {"f": [], "b": []}
        states = np.concatenate([self._read(line, mask, way, steps[way]) for way in "fb"], axis=2)
        p = self._probabilities(states)
        loss = -(np.log(p[:, np.arange(len(truth)), truth] + 1e-9) * mask).sum() / mask.sum()
        p[:, np.arange(len(truth)), truth] -= 1
        d_scores = p * mask[:, :, None] / mask.sum()
        grads = {"out": np.tensordot(states, d_scores, ((0, 1), (0, 1))), "out_bias": d_scores.sum(axis=(0, 1))}
        d_states = d_scores @ self.w["out"].T
        for way, part in (("f", slice(0, HIDDEN)), ("b", slice(HIDDEN, None))):
            recurrent = self.w[f"re_{way}"]
            g_in, g_re = np.zeros_like(self.w[f"in_{way}"]), np.zeros_like(recurrent)
            carry = np.zeros((line.shape[1], HIDDEN), np.float32)
            for t, state, reset, update, new, carried in reversed(steps[way]):
                d = (d_states[t][:, part] + carry) * mask[t][:, None]
                d_new = d * update * (1 - new ** 2)
                d_gates = np.concatenate([d_new * carried * reset * (1 - reset), d * (new - state) * update * (1 - update)], axis=1)
                d_given = np.concatenate([d_gates, d_new], axis=1)
                d_carried = np.concatenate([d_gates, d_new * reset], axis=1)
                np.add.at(g_in, line[t], d_given)
                g_re += state.T @ d_carried
                carry = d * (1 - update) + d_carried @ recurrent.T
            grads |= {f"in_{way}": g_in, f"re_{way}": g_re, f"bias_{way}": g_in.sum(axis=0)}
        return float(loss), grads


def pieces_of(word: bytes) -> list[bytes]:
    """A space and the word, in pieces."""
    word = b" " + word
    return [word[i:i + PIECE] for i in range(0, len(word), PIECE)]


def train(rows: list[tuple[str, str]]) -> Network:
    """Fit a network to (text, language) rows; languages are drawn equally often."""
    languages = sorted({lang for _, lang in rows})
    network = Network(languages)
    words = [[p for text, lang in rows if lang == name for w in text.encode().split() for p in pieces_of(w)] for name in languages]
    words = [w for w in words if w]
    if len(words) < 2:
        return network
    draw = np.random.default_rng(2)
    first, second = ({k: np.zeros_like(v) for k, v in network.w.items()} for _ in range(2))
    for step in range(1, STEPS + 1):
        truth = draw.integers(len(words), size=BATCH)
        line, mask = padded([words[k][draw.integers(len(words[k]))] for k in truth])
        _, grads = network.gradients(line, mask, truth)
        for k, g in grads.items():  # Adam
            first[k] = 0.9 * first[k] + 0.1 * g
            second[k] = 0.99 * second[k] + 0.01 * g * g
            rate = RATE * min(1.0, 2 * (1 - step / (STEPS + 1)))
            network.w[k] -= (rate * (first[k] / (1 - 0.9 ** step)) / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)
    return network


class Labeller:
    """Pools a network's byte labels over texts; remembers words."""

    def __init__(self, languages: list[str], weights: dict[str, np.ndarray]):
        self.network, self.known = Network(languages, weights), {}
        self.sums = np.zeros((0, len(languages) + 1), np.float32)

    def __reduce__(self):
        return Labeller, (self.network.languages, self.network.w)

    def _learn(self, words: list[bytes]) -> None:
        """Remember each word's sums of probabilities and its length, at the place that ``known`` names."""
        cut = [pieces_of(w) for w in words]
        owner = np.repeat(np.arange(len(words)), [len(c) for c in cut])
        pieces = [p for c in cut for p in c]
        sums, order = np.zeros((len(words), self.sums.shape[1]), np.float32), np.argsort([len(p) for p in pieces], kind="stable")
        for at in range(0, len(order), 4096):
            chosen = order[at:at + 4096]
            line, mask = padded([pieces[i] for i in chosen])
            found = (self.network.label(line, mask) * mask[:, :, None]).sum(axis=0)
            np.add.at(sums, owner[chosen], np.c_[found, mask.sum(axis=0)])
        self.known.update(zip(words, range(len(self.sums), len(self.sums) + len(words))))
        self.sums = np.concatenate([self.sums, sums])

    def probabilities(self, texts: list[str]) -> np.ndarray:
        """(texts, languages): mean over all bytes of each text; zeros for one without words."""
        cut = [t.encode().split() for t in texts]
        if len(self.known) > REMEMBERED:
            self.known, self.sums = {}, self.sums[:0]
        new = list(set().union(*cut).difference(self.known))
        if new:
            self._learn(new)
        total = np.array([self.sums[list(map(self.known.__getitem__, c))].sum(axis=0, dtype=np.float64) for c in cut])
        return total[:, :-1] / np.maximum(total[:, -1:], 1)


def held_out() -> Column:
    """One document in four, by doc_id, is kept for tests."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def predicted(docs: DataFrame, network: Network) -> DataFrame:
    """Per row of ``docs``: doc_id, held_out, lang_pred and score, the pooled probability of that language.

    Only doc_id and text are read. Texts that are null or have no letter get ``und`` and 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Labeller(network.languages, network.w))

    @F.arrow_udf(StructType([StructField("lang", StringType()), StructField("score", DoubleType())]))
    def predict(column: pa.Array) -> pa.Array:
        found = shared.value.probabilities([t or "" for t in column.to_pylist()])
        best = found.argmax(axis=1)
        names = pa.array([shared.value.network.languages[b] for b in best], pa.string())
        return pa.StructArray.from_arrays([names, pa.array(found.max(axis=1).clip(0, 1))], ["lang", "score"])

    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    rows = docs.select("doc_id", held_out().alias("held_out"), letters.alias("letters"), predict("text").alias("p"))
    return rows.select("doc_id", "held_out", F.when(F.col("letters"), F.col("p.lang")).otherwise(UNKNOWN).alias("lang_pred"),
                       F.when(F.col("letters"), F.col("p.score")).otherwise(0.0).alias("score"))


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from those that are not held out."""
    docs = texts(spark, folder)
    known = docs.where(~held_out()).select("doc_id", F.col("lang").alias("label"))
    return predicted(docs, train(learning_sample(docs, known, SAMPLE, SAMPLE_CHARS)))
