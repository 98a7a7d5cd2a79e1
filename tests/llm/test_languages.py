"""The language model against brute force over all labellings, and on mixed texts made up for the tests."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellwatch.llm import languages as module
from cellwatch.llm.languages import languages, word_shares

WORDS = {"aa": ["lorka", "menka", "tirka", "solka"], "bb": ["dufoi", "rinoi", "paxoi", "vemoi"]}


def test_word_shares_equal_the_sum_over_all_labellings():
    rng = np.random.default_rng(1)
    scores, change = rng.normal(size=(9, 3)), rng.normal(size=(3, 3))
    first = np.array([1, 0, 0, 0, 1, 1, 0, 0, 0], bool)
    want, ends = np.zeros((9, 3)), [0, 4, 5, 9]
    for a, b in zip(ends, ends[1:]):
        for path in itertools.product(range(3), repeat=b - a):
            weight = np.exp(sum(scores[a + k, x] for k, x in enumerate(path)) + sum(change[x, y] for x, y in zip(path, path[1:])))
            for k, x in enumerate(path):
                want[a + k, x] += weight
    assert np.allclose(word_shares(scores, change, first), want / want.sum(axis=1, keepdims=True))


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(3)
    rows = [(k, " ".join(rng.choice(WORDS[lang]) for _ in range(30)), lang) for k in range(40) for lang in [["aa", "bb"][k % 2]]]
    return spark.createDataFrame(rows + [(90, None, "aa"), (91, "", "bb"), (92, "lorka", None)], "id long, text string, lang string")


def test_mixed_and_odd_texts(spark, labelled):
    texts = ["menka lorka, solka!", "dufoi RINOI vemoi", "lorka menka tirka solka lorka dufoi rinoi paxoi", None, "", " 12 34 ", "menka " * 300_000]
    docs = spark.createDataFrame([(k, t, "x", 1) for k, t in enumerate(texts + texts[:1])], "doc_id long, text string, lang_pred string, word int")
    got = {r.doc_id: r for r in languages(docs, labelled).collect()}
    assert [got[k].lang_pred for k in range(8)] == ["aa", "bb", "aa", "und", "und", "und", "aa", "aa"]
    assert [tuple(r) for r in got[2].lang_runs] == [("aa", 0, 5), ("bb", 5, 3)]
    assert [tuple(r) for r in got[6].lang_runs] == [("aa", 0, 300_000)]
    assert got[3].lang_score == 0 and 0.5 < got[2].lang_score < 0.75 and got[0].lang_score > 0.9


def test_slices_of_a_batch_do_not_matter(spark, labelled, monkeypatch):
    docs = spark.createDataFrame([(k, f"menka é{k} dufoi " * (k + 1)) for k in range(50)], "doc_id long, text string").coalesce(1)
    whole = {r.doc_id: r for r in languages(docs, labelled).collect()}
    monkeypatch.setattr(module, "SLICE_BYTES", 300)
    for r in languages(docs, labelled).collect():
        assert (r.text, r.lang_runs, r.lang_pred) == (whole[r.doc_id].text, whole[r.doc_id].lang_runs, whole[r.doc_id].lang_pred)
        assert r.lang_score == pytest.approx(whole[r.doc_id].lang_score)


def test_without_labels_or_documents(spark, labelled):
    docs = spark.createDataFrame([(1, "menka")], "doc_id long, text string")
    assert [r.lang_pred for r in languages(docs, labelled.limit(0)).collect()] == ["und"]
    assert languages(docs.limit(0), labelled).count() == 0
    one = languages(docs, labelled.where(F.col("lang") == "aa")).collect()
    assert [(r.lang_pred, r.lang_score) for r in one] == [("aa", 1.0)]
