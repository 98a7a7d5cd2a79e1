"""Passages of long sentences, texts with very many findings, and clashing column names, on texts made up for the tests."""

import random
import time

from pyspark.sql import functions as F

from cellwatch.llm import lines, mixing, personal_data


def test_passages_without_sentence_ends_are_cut(spark):
    rng = random.Random(4)
    letters = "etaoinshrdlu"

    def prose(n):
        return " ".join("".join(rng.choices(letters, k=rng.randint(2, 9))) for _ in range(n))

    passages = [prose(80) for _ in range(40)]
    rows = [(k, f"{prose(rng.randrange(30))} {passages[k % 40]} {prose(12)}") for k in range(80)] + [(90, prose(200))]
    got = {r.doc_id: r.text for r in lines.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(got[k] == text for k, text in rows if k < 40 or k == 90)
    left = [len(got[k].split()) - (len(text.split()) - 80) for k, text in rows if 40 <= k < 80]
    assert sum(n < 80 for n in left) >= 38 and sum(left) / len(left) < 30


def test_lines_joined_are_the_text():
    for text in ("", "\n", "a\x1e\n\x1eb. c", "。x", "a  b " * 40, " " * 50, "word " * 100 + "? end"):
        assert "".join(lines.split_lines(text)) == text


def test_windows_ignore_spacing_and_case():
    text = "Open the É door. then wait here? Now go on\nand close it. last line"
    spread = text.replace(" the ", " \t THE  ").replace(" go ", "\x0b gO\r ").replace("\n", " \n ").replace("last", "  LAST")
    codes = lines.windows(text)[0].tolist()
    assert len(codes) == 3 and lines.windows(spread)[0].tolist() == codes
    assert lines.windows(text.replace("É", "é"))[0][0] != codes[0]
    assert lines.repeats(lines.windows("a\nb\nc\n" * 2)[0]).tolist() == [False, False, False, True]


def test_work_grows_with_the_findings(spark):
    def seconds(n):
        docs = spark.createDataFrame([(1, "host 10.0.0.1 up\n" * n)], "doc_id long, text string")
        start = time.time()
        assert personal_data.personal_data(docs).select(F.size("spans"), F.expr("spans[1].start"), F.expr("base_spans[0].score")).first()[:2] == (n, 22)
        return time.time() - start

    seconds(10)
    assert seconds(16_000) < 4 * seconds(8_000) + 2


def test_column_names_cannot_clash(spark):
    docs = spark.createDataFrame([(1, "mail a@b.cd", "x", 1, 2, 3, 4)], "doc_id long, text string, source string, more int, taken_id int, taken_copies int, hits_ip int")
    found = personal_data.personal_data(docs).first()
    assert (found.more, found.hits_ip, [s.kind for s in found.spans]) == (1, 4, ["email"])
    assert {(r.taken_id, r.taken_copies, r.more) for r in mixing.mixed(docs).collect()} == {(2, 3, 1)}
    assert personal_data.personal_data(docs.limit(0)).count() == 0
