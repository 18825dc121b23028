"""The corpus operators on small made-up rows, against plain versions; odd rows included."""

import hashlib
import os
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from ledgerkit.llm import bpe, chat, language, mixing, pii, quality, simhash, toxicity, urls, vectors
from ledgerkit.llm.components import connected_components

DOCS = "doc_id long, text string, lang string, source string, size string, score string, component_id string"
PLAIN = " ".join(f"word{i}" for i in range(80))
# Made up: addresses, numbers and texts that look like personal data.
TEXTS = [PLAIN, PLAIN, PLAIN.upper(), PLAIN + " end", None, "", " \n\t", "one two", "a b c " * 400,
         "mail a@b.cx_d@e.f or +1 (234) 567-8901, 1.2.3.4.5.6.7.8 999.1.1.1", "é 4111 1111 1111 1111, 4111-1111-1111-1112",
         "1 2 3 4 " * 3000, "x@" + "y." * 5000, "9" * 50_000, "line one\nline one\n\nline two | 50%"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, [None, "en", "de"][i % 3], [None, "a", "b"][i % 3], "s", "s", "s") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[0]], DOCS)


@pytest.fixture(scope="module")
def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANKS)


def test_empty_tables_give_empty_results(spark, docs, ranks):
    none = docs.limit(0)
    network, model = language.train([]), toxicity.ToxicityModel.fit([])
    for result in (simhash.near_duplicates(none), simhash.one_of_each(none), mixing.mix_copies(mixing.sized(none)), mixing.mixed(none),
                   quality.judged(none), pii.without_personal_data(none), bpe.encoded_digests(none, ranks),
                   toxicity.without_toxic(none, model), language.predicted(none, network),
                   vectors.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")),
                   urls.judged_urls(spark.createDataFrame([], "page_id long, url string, html string"), urls.RULES)):
        assert result.count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(200)] + [(1000, i) for i in range(1001, 1100)] + [(5, 5), (None, 3)]
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {i: 0 for i in range(201)} | {i: 1000 for i in range(1000, 1100)}


def test_fuzzy_hashes_link_exactly_what_is_close(docs):
    rows = simhash.near_duplicates(docs).collect()
    prints = {r.doc_id: int(r.fingerprint, 16) for r in rows}
    component = {i: i for i in prints}
    for _ in prints:
        component = {i: min(component[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2) for i in prints}
    assert {r.doc_id: r.component_id for r in rows} == component
    assert prints[4] == prints[5] == prints[6] == 0 and component[2] == 0
    kept = simhash.one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(component.values()))


def test_rows_without_or_with_equal_ids_stay_if_their_texts_differ(spark):
    texts = [" ".join(f"{w}{i}" for i in range(60)) for w in ("red", "green", "blue", "grey", "pink")]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (None, texts[3]), (8, texts[4]), (9, texts[4])]
    kept = simhash.one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([rows[0], rows[1], rows[3], rows[4], rows[6]], key=str)


def test_crowded_keys_lose_no_link(spark):
    values = [0b1011 << 50 | sum(1 << b for b in range(k % 17)) << 3 for k in range(17)]
    found = simhash.close_links(spark.createDataFrame([(v, i) for i, v in enumerate(values)], "print long, node long"))
    assert {r.component for r in connected_components(found).collect()} == {0}


PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def valid(kind, text):
    digits = [int(c) for c in text if c.isascii() and c.isdigit()]
    luhn = sum(sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0
    return {"email": True, "ip": kind == "ip" and all(int(p) < 256 for p in text.split(".")),
            "card": 16 <= len(digits) <= 19 and luhn, "phone": 8 <= len(digits) <= 15}[kind]


def test_personal_data_matches_plain_patterns(docs):
    rows = docs.where(F.length("text") < 40_000).select("text", pii.find_personal_data(F.col("text")).alias("found")).collect()
    for r in rows:
        want = [(k, m.start(), m.end()) for k, p in PATTERNS.items() for m in re.finditer(p, r.text) if valid(k, m.group())]
        assert [(s.kind, s.start, s.end) for s in r.found if s.kind in PATTERNS] == want
    clean = {r.doc_id: r.text for r in pii.without_personal_data(docs).collect()}
    assert clean[4] is None and clean[0] == PLAIN and clean[10] == "é [CARD], 4111-1111-1111-1112"


def test_account_numbers_need_their_checksum_and_ids_their_context(spark):
    # Made-up numbers; the first is the usual example of a valid account number.
    texts = ["GB82 WEST 1234 5698 7654 32", "GB83 WEST 1234 5698 7654 32", "ssn 123-45-6789", "part 123-45-6789"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(pii.find_personal_data(F.col("t")).alias("f")).collect()
    assert [[s.kind for s in r.f] for r in rows] == [["iban"], [], ["national_id"], []]


def test_account_numbers_end_where_their_country_says(spark):
    # Made-up uses of the usual examples of valid account numbers.
    number = "GB82 WEST 1234 5698 7654 32"
    texts = [f"{number}{after}" for after in ("", " Please", " BIC ABCDEF", " 100 EUR", "0")]
    texts += [f"NO12 {number} A", "DE89370400440532013000 NO93 8601 1117 947 X"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    assert [r.text for r in pii.without_personal_data(rows).collect()] == [
        "[IBAN]", "[IBAN] Please", "[IBAN] BIC ABCDEF", "[IBAN] 100 EUR", texts[4], "NO12 [IBAN] A", "[IBAN] [IBAN] X"]


def test_targets_share_all_words_and_respect_limits(spark):
    sizes = [("a", 100), ("b", 1), ("c", 50), (None, 200)]
    got = {r.source: r.target for r in mixing.source_targets(spark.createDataFrame(sizes, "source string, size long")).collect()}
    assert got["b"] == 3 and abs(sum(got.values()) - 351) < 1e-9
    assert got["c"] == 150 and abs(got["a"] - 99) < 1e-9 and abs(got[None] - 99) < 1e-9


def test_mix_comes_near_its_targets(spark):
    rows = [(i, "a" if i % 3 else "b", i % 40, 1.0 + i % 2) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long, odds_weight double")
    got = mixing.mix_copies(docs).collect()
    assert sorted(got, key=str) == sorted(mixing.mix_copies(docs.repartition(7)).collect(), key=str)
    for source in "ab":
        own = [r for r in got if r.source == source]
        assert abs(sum(r.size * r.copies for r in own) - own[0].target) <= 40 and max(r.copies for r in own) <= 3


def test_quality_counts_match_a_plain_version(docs):
    word = re.compile(r"[^\x20\x09-\x0D]+")
    got = {r.doc_id: r for r in quality.judged(docs).collect()}
    for i, text in enumerate(TEXTS):
        words = word.findall(text or "")
        windows = list(zip(words, words[1:], words[2:]))
        seen = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if seen[w] > 1 for j in range(3)}
        lines = [x for x in (text or "").split("\n") if word.search(x)]
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words, r.base_failed) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated), failed)
        assert not (failed and r.kept)
    assert got[0].kept


def test_other_addresses_follow_a_rule_and_allowing_wins(spark):
    link = '<link rel="canonical" href="{}">'
    rows = [(1, "http://a.com/de/x", ""), (2, "http://other.net/p", link.format("https://www.a.com/de/x#top")), (3, None, None), (4, "x", link),
            (5, "http://third.net/q", link.format("http://other2.org/")), (6, "http://third.net/q/", link.format("http://a.com/de/y")), (7, "http://A.ORG", "")]
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in urls.judged_urls(
        spark.createDataFrame(rows, "page_id long, url string, html string").unionByName(
            spark.createDataFrame([(8, "http://other2.org/", ""), (9, "http://a.com/de/y", "")], "page_id long, url string, html string")), urls.RULES).collect()}
    assert got[1] == ("a.com", "/de/x", "com/de/", "block") and got[2] == ("other.net", "/p", None, "block")
    assert got[3] == ("", "", None, "allow") and got[7] == ("a.org", "", None, "allow")
    assert got[5][3] == got[6][3] == "allow" and got[9][3] == "block"


# Made up: texts that try to end a turn or to begin another.
@pytest.mark.parametrize("text", ["####", r"\### A: </turn>", "<|image 1|><//", "", "\\", r"#\#", "##\n# ", r"<\/"])
def test_turns_read_back_as_they_were(text):
    parts = [{"type": "text", "text": text}, {"type": "document", "reference": "f.pdf", "pages": 3}, {"type": "text", "text": text}]
    turn = chat.format_turn("assis:tant", parts)
    assert chat.read_turn(turn["formatted"]) == ("assis:tant", f"{text}<|document 1|>{text}")
    assert turn["attachment_tokens"] == 3 * chat.TOKENS["document"] and turn["attachments"][0]["reference"] == "f.pdf"


def test_conversation_digests(spark):
    rows = [(1, 1, "assistant", "b"), (1, 0, "user", "a"), (2, None, None, None), (1, 2, "assistant", "</turn>")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("parts", chat.text_part(F.col("text")))
    got = {r.conv_id: r for r in chat.conversation_digests(chat.format_turns(turns)).collect()}
    assert got[1].turns_sha256 == hashlib.sha256(b"user\na\nassistant\nb\nassistant\n</turn>\n").hexdigest()
    assert (got[1].loss_chars, got[1].loss_sha256) == (8, hashlib.sha256(b"b</turn>").hexdigest())
    assert (got[2].n_turns, got[2].turns_sha256) == (1, hashlib.sha256(b"\n\n").hexdigest())


def test_token_ids_match_the_reference_tokenizer(ranks):
    vocabulary = bpe.read_ranks(ranks)
    want = tiktoken.Encoding("own", pat_str=bpe.SPLIT, mergeable_ranks={t: i for i, t in enumerate(vocabulary)}, special_tokens={})
    codec = bpe.Codec(bpe.model_proto(vocabulary))
    texts = [*(t or "" for t in TEXTS[:11]), "a  b \n c  d\x1c e 　f", "don't 12三 ß\0 x", "👩‍🚀  🚀 "]
    for text, ids in zip(texts, codec.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == want.encode_ordinary(text)
        assert codec.decode(ids).decode() == text


def test_without_labels_of_both_kinds_no_text_is_toxic(docs):
    for rows in ([], [("some words", 0)], [("some words", 1)]):
        model = toxicity.ToxicityModel.fit(rows)
        assert model.scores(["some words", "", None]).tolist() == [0, 0, 0]
        assert toxicity.without_toxic(docs, model).count() == docs.count()


def test_toxicity_tolerates_gaps_and_inserted_characters():
    # Made up: sentences, some with a mild insult.
    draw = np.random.default_rng(0)
    words = ["".join(draw.choice(list("aeioubcdlmnrst"), 6)) for _ in range(300)]
    rows = [(" ".join([*draw.choice(words, 8), *(["blockhead"] if i % 4 == 0 else [])]), int(i % 4 == 0)) for i in range(400)]
    model = toxicity.ToxicityModel.fit(rows)
    unseen = [" ".join(draw.choice(words, 8)) for _ in range(50)]
    assert (model.scores(unseen) < 0.5).mean() > 0.9
    assert (model.scores([u + " Blockhead!!" for u in unseen]) >= 0.5).all()
    assert model.scores(["you block-head"])[0] > model.scores([None])[0]


def test_network_gradients_and_held_out_texts():
    network = language.Network(["x", "y"])
    network.w = {k: v.astype(float) for k, v in network.w.items()}
    line, mask = language.padded([b" ab", b" x", b" hello"])
    truth = np.array([0, 1, 1])
    for name, grad in network.gradients(line, mask, truth)[1].items():
        at = np.unravel_index(np.abs(grad).argmax(), grad.shape)
        losses = []
        for step in (1e-3, -2e-3):
            network.w[name][at] += step
            losses.append(network.gradients(line, mask, truth)[0])
        network.w[name][at] += 1e-3
        assert abs((losses[0] - losses[1]) / 2e-3 - grad[at]) < 1e-4
    draw = np.random.default_rng(0)
    text = {k: lambda s=s: " ".join("".join(draw.choice(s, 3)) for _ in range(12)) for k, s in
            {"x": ["the", "ing", "wh", "er"], "y": ["sch", "ung", "ü", "er"]}.items()}
    trained = language.train([(text[k](), k) for k in "xy" for _ in range(60)])
    labeller = language.Labeller(trained.languages, trained.w)
    assert labeller.probabilities([text["x"]() for _ in range(20)]).argmax(axis=1).tolist() == [0] * 20
    assert labeller.probabilities([text["y"](), ""])[0].argmax() == 1


def test_vector_links_match_brute_force(spark):
    draw = np.random.default_rng(3)
    base = draw.normal(size=(150, 16))
    x = np.concatenate([base, base[:60] + draw.normal(size=(60, 16)) * 0.05, base[0] + draw.normal(size=(90, 16)) * 0.03, base[:3]])
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(x)]
    odd = [(900, None, 0), (901, [0.0] * 16, 0), (902, [float("nan")] * 16, 0), (903, [None] * 16, 0), (904, x[0].tolist(), None), (905, [], 1), (906, [1.0], 1)]
    got = {r.vec_id: r for r in vectors.near_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    close = (unit @ unit.T >= 0.93) & (np.arange(len(x))[:, None] % 2 == np.arange(len(x)) % 2)
    want = close.sum(axis=1) - 1
    found = np.array([got[i].n_links for i in range(len(x))])
    assert found.tolist() == want.tolist()
    assert all(got[i].n_links == 0 and got[i].component_id == i and got[i].kept for i, *_ in odd)


def test_a_crowd_of_near_copies_loses_no_link(spark):
    # Made up: 10,000 vectors around one, some of them out of each other's range, and 2,000 elsewhere.
    draw = np.random.default_rng(5)
    x = np.concatenate([draw.normal(size=16) + draw.normal(size=(10_000, 16)) * 0.2, draw.normal(size=(2000, 16))])
    table = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(x)], "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: (r.n_links, r.component_id) for r in vectors.near_vectors(table).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    close = [np.nonzero(unit @ v >= 0.93)[0] for v in unit]
    assert [got[i][0] for i in range(len(x))] == [len(c) - 1 for c in close]
    assert all(got[j][1] == got[i][1] <= i for i, c in enumerate(close) for j in (c[0], c[-1]))
