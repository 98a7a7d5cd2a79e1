"""Spelling variants: words one edit apart, each led to its most frequent form.

The words form a minimised acceptor, a graph whose paths spell them. Composing it
with a transducer that makes one edit, and with the acceptor again, leaves just
the pairs of words that differ by one inserted, deleted or replaced character.

No task holds the whole graph. Two words one edit apart agree in their first or in
their last half, so the composition runs apart for every half: from the state that
a first half leads to, or back from the state that a last half leaves. Parts that
are still too large are halved again.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwatch.llm.text import saved

LETTERS = r"[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LEAST_LENGTH = 5
LEAST_COUNT = 3
PART_WORDS = 20_000
PART = ["short", "head", "tail", "at_end"]

State = dict[str, "State"]


class Composition:
    """Pairs of words one edit apart among words of one length and, as partners only, words one longer."""

    def __init__(self, short: list[str], long: list[str], at_end: bool):
        self.states: dict[tuple, State] = {}
        self.common: dict[tuple[int, int], list[str]] = {}
        self.at_end = at_end
        self.short, self.long = self.acceptor(short), self.acceptor(long)

    def acceptor(self, words: list[str]) -> State:
        """The state from which exactly ``words``, all of one length, are accepted; equal states are one."""
        arcs: dict[str, list[str]] = {}
        for word in words:
            if word:
                arcs.setdefault(word[0], []).append(word[1:])
        state = {letter: self.acceptor(rest) for letter, rest in arcs.items()}
        return self.states.setdefault(tuple((letter, id(state[letter])) for letter in sorted(state)), state)

    def both(self, one: State, other: State) -> list[str]:
        """The endings that both states accept."""
        key = (id(one), id(other))
        if key not in self.common:
            self.common[key] = [a + rest for a in one if a in other for rest in self.both(one[a], other[a])] if one or other else [""]
        return self.common[key]

    def replaced(self, state: State) -> Iterator[tuple[str, str]]:
        for a, b in combinations(state, 2):
            for rest in self.both(state[a], state[b]):
                yield a + rest, b + rest
        for a, after in state.items():
            for one, other in self.replaced(after):
                yield a + one, a + other

    def inserted(self, short: State, long: State) -> Iterator[tuple[str, str]]:
        """Pairs whose longer word has one more character, taken at the first place where they differ."""
        for b, after in long.items():
            for rest in self.both(short, after):
                if rest[:1] != b and (rest or self.at_end):
                    yield rest, b + rest
        for a in short:
            if a in long:
                for one, other in self.inserted(short[a], long[a]):
                    yield a + one, a + other

    def pairs(self) -> Iterator[tuple[str, str]]:
        yield from self.replaced(self.short)
        if self.short:
            yield from self.inserted(self.short, self.long)


def _halved(parts: DataFrame) -> DataFrame:
    """Every part as two: the words that agree in the first half of what is left, and those that agree in the second.

    A character added behind the first half of a part belongs to the first of the two, so no pair is found twice.
    """
    free = F.col("short") - F.length("head") - F.length("tail")
    first, second = F.floor(free / 2).cast("int"), (free - F.floor(free / 2)).cast("int")
    cut = F.length("rest") - second
    halves = F.array(
        F.struct(F.concat("head", F.substring("rest", F.lit(1), first)).alias("head"), F.col("tail"), F.col("at_end"),
                 F.substring("rest", first + 1, F.length("rest")).alias("rest")),
        F.struct(F.col("head"), F.concat(F.substring("rest", cut + 1, second), F.col("tail")).alias("tail"), F.lit(False).alias("at_end"),
                 F.substring("rest", F.lit(1), cut).alias("rest")))
    return parts.select("short", "n", F.explode(halves).alias("half")).select("short", "half.*", "n")


def _parts(words: DataFrame, part_words: int) -> DataFrame:
    """Every word in all parts in which it may have partners; none has more than ``part_words`` words unless one free character is left."""
    length = F.length("word")
    least = words.agg(F.min(length)).first()[0] or 0
    roles = F.when(length > least, F.array(length, length - 1)).otherwise(F.array(length))
    parts = _halved(words.select(F.explode(roles).alias("short"), F.lit("").alias("head"), F.lit("").alias("tail"),
                                 F.lit(True).alias("at_end"), F.col("word").alias("rest"), "n"))
    done = None
    while True:
        large = (parts.groupBy(*PART).count().where((F.col("count") > part_words) & (F.col("short") - F.length("head") - F.length("tail") > 1))
                 .select(*PART))
        large = saved(large)
        if large.isEmpty():
            return parts if done is None else done.unionByName(parts)
        small = parts.join(large, PART, "left_anti")
        done = small if done is None else done.unionByName(small)
        parts = _halved(parts.join(large, PART, "left_semi"))


def _near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each word of each part: its near words there, counted, and the most frequent of them."""
    for batch in batches:
        out: tuple[list, ...] = ([], [], [], [])
        for part in batch.to_pylist():
            head, tail, free = part["head"], part["tail"], part["short"] - len(part["head"]) - len(part["tail"])
            counts = {w["rest"]: w["n"] for w in part["words"]}
            if all(len(w) > free for w in counts):
                continue
            found: dict[str, list] = {}
            composed = Composition([w for w in counts if len(w) == free], [w for w in counts if len(w) > free], part["at_end"])
            for pair in composed.pairs():
                for word, other in (pair, pair[::-1]):
                    best = found.setdefault(word, [0, 0, ""])
                    best[0] += 1
                    if (n := counts[other]) > best[1] or n == best[1] and other + tail < best[2] + tail:
                        best[1:] = n, other
            for word, (near, n, other) in found.items():
                for column, value in zip(out, (head + word + tail, near, n, head + other + tail)):
                    column.append(value)
        yield pa.RecordBatch.from_arrays([pa.array(out[0], pa.string()), pa.array(out[1], pa.int64()), pa.array(out[2], pa.int64()),
                                          pa.array(out[3], pa.string())], names=["word", "near", "near_n", "near_word"])


def near_words(words: DataFrame, part_words: int = PART_WORDS) -> DataFrame:
    """For each of the distinct words (``word``, ``n``) with near ones: their number ``n_near``, and the one of largest ``n``."""
    parts = (_parts(words, part_words).groupBy(*PART).agg(F.collect_list(F.struct("rest", "n")).alias("words")).where(F.size("words") > 1))
    found = parts.mapInArrow(_near, "word string, near long, near_n long, near_word string")
    best = F.min(F.struct((-F.col("near_n")).alias("order"), F.col("near_word").alias("word")))
    return found.groupBy("word").agg(F.sum("near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", F.col("best.word").alias("near_word"), (-F.col("best.order")).alias("near_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and the last form that its ``form`` leads to. Each turn doubles the steps taken."""
    links = saved(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = saved(links.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        links = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return links


def letter_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with one row per run of letters in the text, in column ``word``, A-Z lower-cased; null and empty texts have none."""
    return docs.withColumn("word", F.explode(F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(LETTERS), F.lit(0))))


def spelling_forms(occurrences: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT,
                   part_words: int = PART_WORDS) -> DataFrame:
    """Every word with the more usual spelling it is a variant of.

    ``occurrences`` has one row per occurrence of a ``word``; other columns are
    ignored, and so are nulls. Words shorter than ``least_length`` characters or rarer
    than ``least_count`` are left out. Returns ``word``; ``n``, its occurrences;
    ``n_near``, the number of words one edit apart; ``form``, the most frequent of
    those (ties: the first in code-point order) if it occurs at least twice as often,
    else null; ``form_n``; and ``root``, where forms of forms end, the word itself if
    it has none.
    """
    counted = occurrences.where(F.length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n"))
    words = saved(counted.where(F.col("n") >= least_count))
    near = words.join(near_words(words, part_words), "word", "left")
    usual = F.col("near_n") >= 2 * F.col("n")
    forms = saved(near.select("word", F.when(usual, F.col("near_word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                              F.when(usual, F.col("near_n")).alias("form_n")))
    return (forms.join(_roots(forms.where("form is not null")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
