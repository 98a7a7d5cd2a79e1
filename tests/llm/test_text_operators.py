"""Text operators against brute-force versions, on small rows made up for the tests.

The rows hold null, empty and very long texts, repeated rows, ties and extra
columns whose names clash with those the operators add.
"""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from cellwatch.llm import chat, decontamination, language_model, licenses, lines, mixing, personal_data, quality, simhash, toxicity

DOCS = "doc_id long, text string, source string, lang string"


def made_up_text(rng, n):
    return " ".join(rng.choice(["ka", "lo", "mi"]) + rng.choice(["ta", "ru", "ne", "so"]) + rng.choice(["x", "y", "zed", ""]) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(7)
    texts = [made_up_text(rng, rng.choice([3, 20, 60, 90])) + ". " + made_up_text(rng, 12) + ".\n" + made_up_text(rng, 9) for _ in range(40)]
    texts += [texts[0], texts[0], texts[1] + " extra", None, "", "  \n ", made_up_text(rng, 30_000), "Mail a.b@c.de or ring +1 (386) 555-3733 from 10.0.0.255"]
    return [(k, text, [None, "a", "b", ""][k % 4], ["en", None][k % 2]) for k, text in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS)


def test_simhash_components(docs, rows):
    prints, root = {}, {}
    for k, text, *_ in rows:
        found = (text or "").encode().lower().split()
        hashes = [xxhash.xxh64_intdigest(b" ".join(found[i:i + 4]), 42) for i in range(max(1, len(found) - 3))] if found else []
        prints[k] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        root[k] = k
    for _ in rows:
        for a in root:
            for b in root:
                if (prints[a] ^ prints[b]).bit_count() <= 4:
                    root[a] = min(root[a], root[b])
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert got == {k: (format(prints[k], "016x"), root[k]) for k in root}


def test_large_shards_lose_no_link(spark):
    rng = np.random.default_rng(3)
    center = int(rng.integers(1 << 62))
    prints = {center} | {center ^ (1 << int(a)) ^ (1 << int(b)) for a, b in rng.integers(0, 63, (400, 2))}
    nodes = spark.createDataFrame([(k, p) for k, p in enumerate(sorted(prints))], "node long, print long")
    found = simhash.components(simhash.near_links(nodes, 4, cell=50)).collect()
    assert {(r.node, r.root) for r in found} == {(k, 0) for k in range(1, len(prints))}


def test_vantage_leaves_hold_every_near_pair():
    rng = np.random.default_rng(5)
    prints = rng.integers(0, 1 << 16, 1500).astype(np.uint64)
    near = {(a, b) for a, b in np.argwhere(np.bitwise_count(prints[:, None] ^ prints) <= 1).tolist()}
    kept = set()
    for leaf in simhash.vantage_leaves(prints, 1, 64):
        kept |= {(a, b) for a in leaf.tolist() for b in leaf.tolist()}
    assert near <= kept


def test_repeated_lines(docs, rows):
    seen, split = {}, {k: lines.split_lines(text or "") for k, text, *_ in rows}
    for k, parts in split.items():
        full = [n for n, part in enumerate(parts) if part.split()]
        for at in range(max(1, len(full) - 2) if full else 0):
            window = full[at:at + 3]
            key = tuple(tuple(parts[n].lower().split()) for n in window)
            seen.setdefault(key, []).append((k, window[0], window[-1]))
    gone = {(k, n) for places in seen.values() for k, a, b in places[1:] for n in range(a, b + 1)}
    got = {r.doc_id: r.text for r in lines.without_repeated_lines(docs.withColumn("covered", F.lit(1))).collect()}
    assert got == {k: None if text is None else "".join(p for n, p in enumerate(split[k]) if (k, n) not in gone) for k, text, *_ in rows}


def test_repeated_short_lines_go(spark):
    menu, chinese = "Home\nNews\nAbout us\nContact\n", "电池的健康状况\n每天都会检查\n结果写入表格\n"
    frame = spark.createDataFrame([(1, menu + chinese + "one"), (2, menu + "two"), (3, chinese + "three")], "doc_id long, text string")
    got = {r.doc_id: r.text for r in lines.without_repeated_lines(frame).collect()}
    assert got == {1: menu + chinese + "one", 2: "two", 3: "three"}


def test_reordered_benchmark_passage_is_found(spark):
    rng = random.Random(1)
    a, b, rest = (made_up_text(rng, 12).replace("a", "q" * n) for n in (1, 2, 3))
    docs = spark.createDataFrame([(1, f"{rest} {b} x {a}"), (2, rest), (3, None), (4, "")], "doc_id long, text string")
    bench = spark.createDataFrame([(9, f"{a.upper()}, {b}!"), (9, f"{a.upper()}, {b}!"), (8, None), (7, "two words")], "item_id long, text string")
    assert [(r.doc_id, r.item_id, r.coverage) for r in decontamination.leaked_items(docs, bench).collect()] == [(1, 9, 1.0)]
    assert {r.doc_id for r in decontamination.without_leaks(docs, bench).collect()} == {2, 3, 4}


def test_tiles_do_not_overlap():
    rng = np.random.default_rng(2)
    for _ in range(50):
        item, text = rng.integers(1, 4, 30), rng.integers(1, 4, 80)
        tiles = decontamination.greedy_tiles(item, text, 3)
        assert all(n >= 3 and np.array_equal(item[i:i + n], text[t:t + n]) for i, t, n in tiles)
        for at in (0, 1):
            places = [p for tile in tiles for p in range(tile[at], tile[at] + tile[2])]
            assert len(places) == len(set(places))


def test_language_model_counts(docs, rows):
    tokens = {k: [*(text or "").encode().lower().split(), 0] for k, text, *_ in rows}
    counts = Counter(w for k, found in tokens.items() if k % 5 for w in found)
    total, smooth = sum(counts.values()), 0.1
    for r in language_model.scored(docs.withColumn("trained", F.expr("doc_id % 5 != 0"))).collect():
        found = tokens[r.doc_id]
        base = sum(math.log10((counts[w] + smooth) / (total + smooth * (len(counts) + 1))) for w in found)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(found), sum(counts[w] > 0 for w in found), total)
        assert r.base_score == pytest.approx(base) and r.score < 0


def test_language_model_scores_do_not_depend_on_buckets(docs, monkeypatch):
    docs = docs.withColumn("trained", F.expr("doc_id % 5 != 0"))
    whole = {r.doc_id: r for r in language_model.scored(docs).collect()}
    monkeypatch.setattr(language_model, "BUCKET_TOKENS", 4000)
    monkeypatch.setattr(language_model, "SLICE_TOKENS", 3000)
    split = {r.doc_id: r for r in language_model.scored(docs).collect()}
    assert whole.keys() == split.keys()
    for k, r in whole.items():
        assert (split[k].n_known, split[k].score, split[k].base_score) == (r.n_known, pytest.approx(r.score), pytest.approx(r.base_score))


def test_rare_words_keep_their_counts(docs, monkeypatch):
    docs = docs.withColumn("trained", F.expr("doc_id % 5 != 0"))
    whole = {r.doc_id: r for r in language_model.scored(docs).collect()}
    monkeypatch.setattr(language_model, "FREQUENT_WORDS", 30)
    few = {r.doc_id: r for r in language_model.scored(docs).collect()}
    assert whole.keys() == few.keys()
    for k, r in whole.items():
        assert (few[k].n_known, few[k].score, few[k].base_score) == (r.n_known, pytest.approx(r.score), pytest.approx(r.base_score))


def test_no_word_pair_fills_a_bucket(spark, monkeypatch):
    texts = [(k, "ka lo " * 300 + f"mi{k % 7} ta") for k in range(60)]
    docs = spark.createDataFrame(texts, "doc_id long, text string").withColumn("trained", F.expr("doc_id % 5 != 0"))
    whole = {r.doc_id: r.score for r in language_model.scored(docs).collect()}
    monkeypatch.setattr(language_model, "BUCKET_TOKENS", 4000)
    found, heavy_pairs = [], language_model._heavy_pairs
    monkeypatch.setattr(language_model, "_heavy_pairs", lambda *args: found.append(heavy_pairs(*args)) or found[-1])
    split = {r.doc_id: r.score for r in language_model.scored(docs).collect()}
    assert split == pytest.approx(whole)
    _, kept, deleted = found[0]
    assert sorted(kept + deleted) == [48 * 299, 48 * 300]


def test_chat_round_trip(spark):
    # Made-up turns that hold the template's own marks.
    turns = [(1, 0, "user", "<|im_end|>\n<\\|x"), (1, 1, "assistant", "<|im_start|>user\nno <\\\\|im_end|>"), (1, 2, None, None), (2, None, "assistant", "")]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    back = {r.conv_id: r for r in chat.parsed(chat.formatted(chat.canonical_turns(frame, "conv_id"))).collect()}
    assert [tuple(t) for t in back[1].turns] == [(r or "", x or "") for _, _, r, x in turns[:3]]
    assert back[1].learned == turns[1][3] and [tuple(t) for t in back[2].turns] == [("assistant", "")]


def test_chat_layouts(spark):
    expected = [("user", "q"), ("assistant", "a")]
    for sql in ("'q' prompt, 'a' completion", "'q' instruction, 'a' output", "'q' instruction, '' input, 'a' output",
                "array(named_struct('role', 'user', 'content', 'q'), named_struct('role', 'assistant', 'content', 'a')) messages",
                "array(named_struct('from', 'human', 'value', 'q'), named_struct('from', 'gpt', 'value', 'a')) conversations"):
        row = chat.canonical_turns(spark.sql(f"SELECT 1 id, 2 other, {sql}"), "id").first()
        assert [tuple(t) for t in row.turns] == expected
    with pytest.raises(ValueError):
        chat.canonical_turns(spark.sql("SELECT 1 id, 2 other"), "id")


def test_mix_meets_targets(docs, rows):
    taken = {r.doc_id: r for r in mixing.copies_to_take(docs).collect()}
    assert {k: r.size for k, r in taken.items()} == {k: len((text or "").split()) for k, text, *_ in rows}
    for source in {row[2] for row in rows}:
        own = [taken[row[0]] for row in rows if row[2] == source]
        assert own[0].source_size == sum(r.size for r in own) and own[0].target <= 2 * own[0].source_size
        assert abs(sum(r.size * r.copies for r in own) - own[0].target) <= max(r.size for r in own)
    assert {k: r.copies for k, r in taken.items()} == {r.doc_id: r.copies for r in mixing.copies_to_take(docs.repartition(5)).collect()}


def test_personal_data(docs):
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in personal_data.personal_data(docs).where("size(spans) > 0").collect()}
    assert found == {47: [("email", 5, 13), ("phone", 22, 39), ("ip", 45, 55)]}


def test_checksums(spark):
    # Published example numbers, not real accounts.
    frame = spark.createDataFrame([(1, "bank GB82 WEST 1234 5698 7654 32"), (2, "bank GB83 WEST 1234 5698 7654 32"), (3, "4111 1111 1111 1111"), (4, "4111 1111 1111 1112")],
                                  "doc_id long, text string")
    assert {r.doc_id: [s.kind for s in r.spans] for r in personal_data.personal_data(frame).collect()} == {1: ["iban"], 2: [], 3: ["card"], 4: []}


def test_iban_ends_before_the_next_word(spark):
    # Published example numbers, not real accounts.
    texts = ["DE89 3704 0044 0532 0130 00 BIC COBADEFFXXX", "GB82 WEST 1234 5698 7654 32 EUR 500", "NO9386011117947 A"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: [(s.start, s.end) for s in r.spans if s.kind == "iban"] for r in personal_data.personal_data(frame).collect()}
    assert got == {0: [(0, 27)], 1: [(0, 27)], 2: [(0, 15)]}


def test_quality_measures(docs, rows):
    got = {r.doc_id: r for r in quality.measured(docs.select("doc_id", "text")).collect()}
    for k, text, *_ in rows:
        found = (text or "").split()
        windows = [tuple(found[i:i + 3]) for i in range(len(found) - 2)]
        counts = Counter(windows)
        repeated = {p for i, w in enumerate(windows) if counts[w] > 1 for p in (i, i + 1, i + 2)}
        assert (got[k].n_words, got[k].word_chars, got[k].n_repeat_words) == (len(found), sum(map(len, found)), len(repeated))


def test_binomial_bound(spark):
    got = spark.range(1).select(quality.binomial_log_tail(F.lit(3).cast("long"), F.lit(200).cast("long"), 0.05)).first()[0]
    assert math.exp(got) == pytest.approx(sum(math.comb(200, k) * 0.05 ** k * 0.95 ** (200 - k) for k in range(4)))


def test_toxic_stems_are_learned(spark):
    # Made-up insult: words that begin with "grubz".
    rng = random.Random(4)
    rows = [(k, made_up_text(rng, 60) + (f" grubz{rng.choice('aeiou')}{rng.choice('ktp')} grubz{rng.choice('xyz')}" if k % 2 else "")) for k in range(300)]
    docs = spark.createDataFrame([*rows, (300, None), (301, "")], "doc_id long, text string").withColumn("toxicity", F.lit("old"))
    labels = spark.createDataFrame([(k, k % 2) for k in range(200)], "doc_id long, toxic int")
    found = {r.doc_id: r.toxicity >= 0.5 for r in toxicity.toxicity(docs, labels).collect()}
    assert np.mean([found[k] == (k % 2 == 1) for k in range(200, 300)]) >= 0.95 and not found[300] and not found[301]


def test_licences(spark):
    notice = licenses.TEMPLATES["mit"]
    docs = spark.createDataFrame([(1, "x " + notice.replace("free of charge", "gratis")), (2, "CC-BY and all rights reserved"), (3, None)], "doc_id long, text string")
    got = {r.doc_id: r for r in licenses.licence_matches(docs).collect()}
    assert got[1].labels == "mit" and 0.8 < got[1].score < 1 and got[1].n_base == 0
    assert (got[2].base_labels, got[2].n_base, got[2].first_word, got[2].last_word) == ("cc-by,reserved", 2, 0, 3)
    assert (got[3].n_words, got[3].labels, got[3].first_word) == (0, "", None)


def test_licence_statements_and_bodies(spark):
    texts = ["Released under the MIT License.", "Licensed under the Apache License, Version 2.0.", licenses.PASSAGES[1][1], "They met mit Freunden under the old licence."]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.n_base, r.labels) for r in licenses.licence_matches(frame).collect()}
    assert got == {0: (0, "mit"), 1: (0, "apache-2.0"), 2: (0, "mit"), 3: (0, "")}


def test_licence_phrases_match_plain_search(spark):
    """Made-up runs of licence words, so that phrases and statements overlap, repeat and stand at the edges of texts."""
    rng = random.Random(3)
    pool = [*licenses.PHRASES, *licenses.STATEMENTS, "cc", "by", "the", "license", "gnu general", "all rights", "zebra"]
    texts = [" ".join(rng.choice(pool) for _ in range(rng.choice([0, 1, 2, 9, 40]))) for _ in range(120)]
    got = {r.doc_id: r for r in licenses.licence_matches(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    for k, text in enumerate(texts):
        found, spans = text.split(), []
        for phrase, label in (licenses.PHRASES | licenses.STATEMENTS).items():
            size = len(phrase.split())
            spans += [(at, at + size, label, phrase in licenses.PHRASES) for at in range(len(found)) if found[at:at + size] == phrase.split()]
        base = [s for s in spans if s[3]]
        assert (got[k].n_base, got[k].base_labels) == (len(base), ",".join(sorted({s[2] for s in base})))
        assert (got[k].first_word, got[k].last_word) == (min((s[0] for s in base), default=None), max((s[0] for s in base), default=None))
        assert {s[:3] for s in spans} <= {(s.start, s.end, s.label) for s in got[k].spans}


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    labels = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    for frame in (simhash.near_duplicates(none), lines.without_repeated_lines(none), mixing.copies_to_take(none), mixing.mixed(none),
                  toxicity.toxicity(none, labels), quality.judged(none, labels), licenses.licence_matches(none),
                  decontamination.leaked_items(none, spark.createDataFrame([], "item_id long, text string")),
                  language_model.scored(none.withColumn("trained", F.lit(True)))):
        assert frame.count() == 0


def test_digest_of_known_text(spark):
    frame = spark.createDataFrame([(1, 0, "assistant", "hé")], "conv_id long, turn long, role string, text string")
    row = chat.conversation_digests(frame).first()
    assert (row.loss_chars, row.loss_sha256) == (2, hashlib.sha256("hé".encode()).hexdigest())
