"""Spelling variants against a brute-force comparison of all words, on words made up for the tests."""

import random

import pytest

from cellwatch.llm.spelling import letter_runs, spelling_forms


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def expected(counts):
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= 2 * counts[word] else None
    out = {}
    for word, n in counts.items():
        root = word
        while form[root]:
            root = form[root]
        out[word] = (form[word], root, n, len(near[word]), counts.get(form[word]))
    return out


@pytest.mark.parametrize("part_words", [20_000, 3])
def test_forms_equal_brute_force(spark, part_words):
    rng = random.Random(5)
    counts = {"".join(rng.choice("aabé") for _ in range(rng.choice([5, 5, 6, 7, 8]))): rng.choice([3, 3, 6, 7, 14, 40]) for _ in range(250)}
    counts |= {"aaaaa": 3, "aaaaaa": 6, "aaaaaaa": 12, "zebra𝒳": 3, "zebra": 9}
    rows = [(w, k) for w, n in counts.items() for k in range(n)] + [("rares", 1), ("rares", 2), ("tiny", 1), (None, 1), ("", 1)]
    got = spelling_forms(spark.createDataFrame(rows, "word string, n int"), part_words=part_words).collect()
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in got} == expected(counts)
    assert len(got) == len(counts)


def test_no_words(spark):
    assert spelling_forms(spark.createDataFrame([], "word string")).count() == 0


def test_letter_runs_keep_accents_and_repeats(spark):
    docs = spark.createDataFrame([(1, "Été d'ÉTÉ, Été2x"), (2, None), (3, " 12 ")], "doc_id long, text string")
    assert sorted(r.word for r in letter_runs(docs).collect()) == sorted(["Été", "d", "ÉtÉ", "Été", "x"])
