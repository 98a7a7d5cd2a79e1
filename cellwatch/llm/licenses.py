"""Licence scan: a generalised suffix automaton of licence texts, streamed over documents.

For each word the automaton gives the longest run ending there that also stands
in a licence text (matching statistics). Long runs are chained in order into the
part of the template that the document covers. Short phrases and statements are
sequences of the same automaton and count where they stand whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwatch.llm.text import codes_of, plain_words, read

LEAST_RUN = 5
COVERAGE = 0.5

# Short phrases that name a licence by themselves, with their labels.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# One-line statements that put a text under a licence, with the label of that licence.
STATEMENTS = {
    "the mit license": "mit", "under mit license": "mit", "mit licensed": "mit", "spdx license identifier mit": "mit",
    "the apache license": "apache-2.0", "apache license 2 0": "apache-2.0", "apache license version 2 0": "apache-2.0",
    "apache 2 0 license": "apache-2.0", "spdx license identifier apache 2 0": "apache-2.0",
    "the bsd license": "bsd", "bsd 2 clause": "bsd", "bsd 3 clause": "bsd", "2 clause bsd": "bsd", "3 clause bsd": "bsd", "bsd style license": "bsd",
    "the gnu gpl": "gpl-notice", "under the gpl": "gpl-notice", "spdx license identifier gpl": "gpl-notice",
    "mozilla public license": "mpl-2.0", "spdx license identifier mpl 2 0": "mpl-2.0",
    "creative commons attribution 4 0": "cc-by-notice",
}

# The standard notices of common licences, as their publishers word them.
TEMPLATES = {
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
           "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
           "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
           "to permit persons to whom the Software is furnished to do so",
    "apache-2.0": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                  "compliance with the License. You may obtain a copy of the License at",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
           "following conditions are met",
    "gpl-notice": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
                  "Public License as published by the Free Software Foundation",
    "mpl-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "cc-by-notice": "This work is licensed under a Creative Commons Attribution 4.0 International License",
}

# Further parts of the licence texts, each of which may stand without the opening.
PASSAGES = [
    ("mit", "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software"),
    ("mit", "The Software is provided \"as is\", without warranty of any kind, express or implied, including but not limited to the warranties "
            "of merchantability, fitness for a particular purpose and noninfringement. In no event shall the authors or copyright holders be "
            "liable for any claim, damages or other liability, whether in an action of contract, tort or otherwise, arising from, out of or in "
            "connection with the Software or the use or other dealings in the Software"),
    ("apache-2.0", "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "
                   "\"as is\" basis, without warranties or conditions of any kind, either express or implied"),
    ("apache-2.0", "Subject to the terms and conditions of this License, each Contributor hereby grants to You a perpetual, worldwide, "
                   "non-exclusive, no-charge, royalty-free, irrevocable copyright license to reproduce, prepare Derivative Works of, publicly "
                   "display, publicly perform, sublicense, and distribute the Work and such Derivative Works in Source or Object form"),
    ("bsd", "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer"),
    ("bsd", "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer "
            "in the documentation and/or other materials provided with the distribution"),
    ("bsd", "This software is provided by the copyright holders and contributors \"as is\" and any express or implied warranties, including, "
            "but not limited to, the implied warranties of merchantability and fitness for a particular purpose are disclaimed"),
    ("gpl-notice", "This program is distributed in the hope that it will be useful, but without any warranty; without even the implied warranty "
                   "of merchantability or fitness for a particular purpose. See the GNU General Public License for more details"),
]

MATCHES = ("doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
           "score double, spans array<struct<label:string,start:long,end:long>>")


class SuffixAutomaton:
    """All runs of words of several sequences.

    Each state keeps where its run first ends in every sequence, and which of the
    sequences named in ``short`` its run ends with.
    """

    def __init__(self, sequences: list[list[int]], short: range):
        self.next, self.link, self.length, self.ends = [{}], [-1], [0], [{}]
        for name, sequence in enumerate(sequences):
            last = 0
            for position, symbol in enumerate(sequence):
                last = self._append(last, symbol)
                self.ends[last].setdefault(name, position + 1)
        for state in sorted(range(1, len(self.next)), key=lambda s: -self.length[s]):
            for name, end in self.ends[state].items():
                above = self.ends[self.link[state]]
                above[name] = min(end, above.get(name, end))
        self.whole = [[] for _ in self.next]
        for name in short:
            state = 0
            for symbol in sequences[name]:
                state = self.next[state][symbol]
            self.whole[state].append((len(sequences[name]), name))
        for state in sorted(range(1, len(self.next)), key=lambda s: self.length[s]):
            self.whole[state] += self.whole[self.link[state]]

    def _state(self, length: int, following: dict, link: int) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        self.ends.append({})
        return len(self.next) - 1

    def _split(self, state: int, symbol: int) -> int:
        """The state of the run that extends ``state`` by ``symbol`` and nothing longer."""
        target = self.next[state][symbol]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._state(self.length[state] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = copy
        while state != -1 and self.next[state].get(symbol) == target:
            self.next[state][symbol] = copy
            state = self.link[state]
        return copy

    def _append(self, last: int, symbol: int) -> int:
        if symbol in self.next[last]:
            return self._split(last, symbol)
        new = self._state(self.length[last] + 1, {}, 0)
        while last != -1 and symbol not in self.next[last]:
            self.next[last][symbol] = new
            last = self.link[last]
        if last != -1:
            self.link[new] = self._split(last, symbol)
        return new

    def matches(self, words: list[int]) -> tuple[list[tuple[int, int, dict]], list[tuple[int, int]]]:
        """What of the sequences stands in ``words``.

        First (end, length, ends by sequence) of each run of ``LEAST_RUN`` words or
        more that the next word doesn't extend, then (end, sequence) of each short
        sequence that stands there whole.
        """
        runs, found = [], []
        state, length = 0, 0
        for at, word in enumerate(words):
            before = state, length
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            state = self.next[state].get(word, 0)
            length = length + 1 if state else 0
            if before[1] >= LEAST_RUN and length <= before[1]:
                runs.append((at, before[1], self.ends[before[0]]))
            found += [(at + 1, name) for size, name in self.whole[state] if size <= length]
        if length >= LEAST_RUN:
            runs.append((len(words), length, self.ends[state]))
        return runs, found


def chain(runs: list[tuple[int, int, int]], slack: int) -> tuple[int, int, int]:
    """(covered words, start, end) of the best chain of (end in text, length, end in template).

    A chain follows the template's order; between two runs the text may hold at
    most ``slack`` other words. Overlaps count once.
    """
    best = (0, 0, 0)
    covered = start = 0
    text_end = template_end = None
    for end, length, at in runs:
        if text_end is None or at <= template_end or end - length - text_end > slack:
            covered, start, text_end, template_end = 0, end - length, end - length, at - length
        covered += min(length, end - text_end, at - template_end)
        text_end, template_end = end, at
        best = max(best, (covered, -start, end))
    return best[0], -best[1], best[2]


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [*TEMPLATES, *(label for label, _ in PASSAGES), *PHRASES.values(), *STATEMENTS.values()]
    long = len(TEMPLATES) + len(PASSAGES)
    flat, offsets = plain_words(pa.array([*TEMPLATES.values(), *(text for _, text in PASSAGES), *PHRASES, *STATEMENTS]))
    vocabulary = flat.unique()
    templates = [codes.tolist() for codes in np.split(codes_of(flat, vocabulary), offsets[1:-1])]
    automaton = SuffixAutomaton(templates, range(long, len(templates)))
    neighbours = np.zeros((len(vocabulary) + 1, len(vocabulary) + 1), bool)
    for template in templates:
        neighbours[template[:-1], template[1:]] = True
    for batch in batches:
        flat, offsets = plain_words(batch["text"])
        codes = codes_of(flat, vocabulary)
        rows = [{"doc_id": i, "n_words": int(b - a), "n_base": 0, "base_labels": set(), "labels": set(), "score": 0.0, "spans": []}
                for i, a, b in zip(batch["doc_id"].to_pylist(), offsets, offsets[1:])]
        # Only stretches of one text in which every two neighbours are neighbours in a template can hold a match.
        joined = np.zeros(len(codes) + 1, np.int8)
        joined[1:-1] = neighbours[codes[:-1], codes[1:]]
        joined[offsets] = 0
        begins, ends = np.flatnonzero(np.diff(joined) == 1), np.flatnonzero(np.diff(joined) == -1) + 1
        matches = {}
        for a, b, d in zip(begins.tolist(), ends.tolist(), (np.searchsorted(offsets, begins, side="right") - 1).tolist()):
            row, first = rows[d], a - int(offsets[d])
            runs, found = automaton.matches(codes[a:b].tolist())
            for end, length, places in runs:
                for k, at in places.items():
                    if k < long:
                        matches.setdefault((d, k), []).append((first + end, length, at))
            for end, k in found:
                start = first + end - len(templates[k])
                if k < long + len(PHRASES):
                    row["n_base"] += 1
                    row["first_word"] = min(row.get("first_word", start), start)
                    row["last_word"] = max(row.get("last_word", start), start)
                    row["base_labels"].add(names[k])
                row["labels"].add(names[k])
                row["score"] = 1.0
                row["spans"].append((start, first + end, names[k]))
        for (d, k), runs in matches.items():
            covered, start, end = chain(runs, len(templates[k]) // 4)
            share = min(1.0, covered / len(templates[k]))
            rows[d]["score"] = max(rows[d]["score"], share)
            if share >= COVERAGE:
                rows[d]["labels"].add(names[k])
                rows[d]["spans"].append((start, end, names[k]))
        for row in rows:
            row["base_labels"], row["labels"] = ",".join(sorted(row["base_labels"])), ",".join(sorted(row["labels"]))
            row["spans"] = [{"label": label, "start": start, "end": end} for start, end, label in sorted(row["spans"])]
        yield pa.RecordBatch.from_pylist(rows, pa.schema([
            *[(n, pa.int64()) for n in ("doc_id", "n_words", "n_base", "first_word", "last_word")],
            ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64()),
            ("spans", pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))]))


def licence_matches(docs: DataFrame) -> DataFrame:
    """One row per document with the licence phrases and notices in its whole text.

    Words are runs of letters and digits, A-Z lower-cased, numbered from 0.
    ``n_base`` counts the places of ``PHRASES``, ``first_word`` and ``last_word``
    are their outer starts (null if none), and ``base_labels`` their labels.
    ``labels`` adds those of ``STATEMENTS`` and of every notice or passage of
    which ``COVERAGE`` is present. ``score`` is the largest covered share of a
    notice or passage, or 1 for a phrase or statement. ``spans`` gives
    the words that each label covers. Null and empty texts have no words and no
    labels; repeated rows are scanned each on its own.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_scan, MATCHES)


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices of every stored document."""
    return licence_matches(read(spark, data_dir, "documents", "doc_id", "text"))
