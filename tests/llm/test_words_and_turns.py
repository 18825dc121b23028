"""Spelling variants, SentencePiece ids and repaired conversations on small made-up rows, against plain versions."""

import hashlib
import heapq
import os
import random
from array import array
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from ledgerkit.llm import pieces, repair, spelling

DOCS = "doc_id long, text string, n string, word string, place string"
TEXTS = [None, "", " ", "a", " a", "a ", "  a   b  ", "▁", "a▁b ▁ c", "\n x \t", "x\x00y", "中文" * 4000, "é" * 300, "<s> </s> <0x0A>", "ﬁ ½", "　 \xa0", "w " * 5000]


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL)


def test_pieces_equal_the_library(spark, model):
    draw = random.Random(4)
    made = TEXTS + ["".join(draw.choice(" ▁ab\n.é中") for _ in range(draw.randrange(25))) for _ in range(400)]
    docs = spark.createDataFrame([(i, t, "n", "w", "p") for i, t in enumerate(made)], DOCS)
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    ids = library.encode([t or "" for t in made], add_bos=True, add_eos=True, num_threads=1)
    want = [(i, len(x), hashlib.sha256(array("I", x).tobytes()).hexdigest(), hashlib.sha256(library.decode(x).encode()).hexdigest())
            for i, x in enumerate(ids)]
    assert sorted(map(tuple, pieces.piece_digests(docs, model).collect())) == want
    encoded = docs.select("text", pieces.encoder(spark, model)("text").alias("ids"))
    back = encoded.select("text", pieces.decoder(spark, model)("ids").alias("decoded")).collect()
    assert all(r.decoded == (r.text or "").replace("▁", " ") for r in back)
    assert pieces.piece_digests(docs.limit(0), model).count() == 0


def near(a, b):
    """Whether one inserted, deleted or replaced letter tells two words apart."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_spelling_variants_equal_a_comparison_of_all_words(spark, monkeypatch):
    monkeypatch.setattr(spelling, "CELL", 15)  # many small cells and leaves
    monkeypatch.setattr(spelling, "LEAF", 4)
    draw = random.Random(7)
    roots = ["".join(draw.choice("abcé") for _ in range(draw.randrange(7, 11))) for _ in range(12)] + ["z" * 400, "bananas"]
    counts = Counter()
    for root in roots:
        counts[root] += 1200
        for _ in range(14):
            word = root
            for _ in range(draw.randrange(1, 4)):
                at = draw.randrange(len(word))
                word = word[:at] + draw.choice(["", "a", "éb", "d"]) + word[at + 1:]
                counts[word] += draw.choice([1, 2, 5, 40, 200])
    rows = spark.createDataFrame(list(counts.items()), "word string, times int") \
        .withColumn("n", F.explode(F.array_repeat(F.lit("extra"), F.col("times")))).union(spark.createDataFrame([(None, 1, "x")], "a string, b int, c string"))
    words = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    forms, want = {}, []
    neighbours = {w: [v for v in words if near(w, v)] for w in words}
    for word, others in neighbours.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        if best and words[best] >= 10 * words[word]:
            forms[word] = best
    for word, n in words.items():
        root = word
        while root in forms:
            root = forms[root]
        want.append((word, forms.get(word), root, n, len(neighbours[word]), words.get(forms.get(word))))
    got = sorted(map(tuple, spelling.spelling_variants(rows).collect()))
    assert got == sorted(want)
    assert any(form != root for _, form, root, *_ in got if form)
    assert spelling.spelling_variants(rows.limit(0)).count() == 0


def test_words_are_whole_runs_of_letters(spark):
    docs = spark.createDataFrame([(1, "ABCdefÀÉ-xyz abcdefg1hijklmn", "", "", ""), (2, None, "", "", ""), (None, "short Ünicode", "", "", "")], DOCS)
    assert sorted(r.word for r in spelling.word_occurrences(docs).collect()) == ["abcdefg", "abcdefÀÉ", "hijklmn", "Ünicode"]


FOLLOWING = {"": "u", "s": "u", "u": "a", "a": "u"}


def cheapest(turns):
    """Cost and edits of the best repair, by searching all of them in order of cost and letters."""
    heap, seen = [(0, "", 0, "")], set()
    while True:
        cost, letters, at, last = heapq.heappop(heap)
        if at == len(turns) and last in ("", "a"):
            return cost, letters
        if (at, last) in seen:
            continue
        seen.add((at, last))
        heapq.heappush(heap, (cost + 3, letters + "I", at, FOLLOWING[last]))
        if at < len(turns):
            initial, fault = turns[at]
            heapq.heappush(heap, (cost + 4, letters + "D", at + 1, last))
            if fault not in ("blank", "duplicate"):
                extra = 3 * (fault == "truncated")
                heapq.heappush(heap, (cost + 3 + extra, letters + "R", at + 1, FOLLOWING[last]))
                if initial == FOLLOWING[last] or (initial == "s" and not last):
                    heapq.heappush(heap, (cost + extra, letters + "K", at + 1, initial))


def test_repairs_are_the_cheapest_and_first(spark):
    draw = random.Random(2)
    rows = []
    for conversation in range(150):
        for turn in range(draw.randrange(1, 14)):
            role = draw.choice(["user", "assistant", "user", "assistant", "system", "tool", None])
            rows.append((conversation, draw.choice([turn, turn, turn + 1, None]), role, draw.choice([f"text {turn}.", "same!", "cut off", " \t", None, f"why {turn}?\n"]), "extra"))
    turns = spark.createDataFrame([*rows, (None, 1, "user", "a.", "x")], "conv_id long, turn long, role string, text string, fault string")
    checked = repair.checked_turns(turns).checkpoint()
    edited = repair.repaired_turns(checked)
    reports = {r.conv_id: r for r in repair.repair_reports(edited).collect()}
    lines = {}
    for r in sorted(edited.where("edit <> 'D'").collect(), key=lambda r: (r.conv_id, r.place, r.step)):
        lines.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    given = {}
    for r in sorted(checked.collect(), key=lambda r: (r.conv_id, r.place)):
        given.setdefault(r.conv_id, []).append((r.role[:1], r.fault))
    assert given.keys() == reports.keys() == set(range(150))
    for conversation, own in given.items():
        report, kept = reports[conversation], lines.get(conversation, [])
        assert (report.cost, report.audit) == cheapest(own)
        initials = "".join(line[0] for line in kept).removeprefix("s")
        assert initials == "ua" * (len(initials) // 2) and (initials or not kept)
        assert report.repaired_sha256 == hashlib.sha256("\n".join(kept).encode()).hexdigest()
        faults = Counter(fault for _, fault in own)
        assert (report.blank, report.duplicate, report.truncated) == (faults["blank"], faults["duplicate"], faults["truncated"])


def test_long_and_empty_conversations(spark):
    codes = np.random.default_rng(1).choice([2, 3, 2, 3, 6, 8], 50_000).astype(np.uint8).tobytes()
    assert sum(letters[-1] != "I" for _, letters, _ in repair.edits(codes)) == len(codes)
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    report = repair.conversation_repairs(none, spark.createDataFrame([(5,), (5,)], "conv_id long")).collect()
    assert [tuple(r) for r in report] == [(5, 0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())]
