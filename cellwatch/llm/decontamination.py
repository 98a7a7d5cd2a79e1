"""Benchmark decontamination by greedy string tiling.

A document leaks a benchmark item when runs of words that both share cover most
of the item. The runs may stand in another order than in the item, so a passage
with reordered sentences is caught as well.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwatch.llm.text import codes_of, plain_words, read, saved

MATCH_WORDS = 5
COVERAGE = 0.6
BLOCK_WORDS = 2_000_000
BASE = np.uint64(0x9E3779B97F4A7C15)

LEAKS = "doc_id long, item_id long, item_words long, covered_words long, longest_match long, coverage double"


def rolling_codes(codes: np.ndarray, width: int) -> np.ndarray:
    """Karp-Rabin code of every run of ``width`` word codes (modulo 2^64)."""
    out = np.zeros(max(0, len(codes) - width + 1), np.uint64)
    for k in range(width):
        out = out * BASE + codes[k:k + len(out)].astype(np.uint64)
    return out


def greedy_tiles(item: np.ndarray, text: np.ndarray, least: int = MATCH_WORDS) -> list[tuple[int, int, int]]:
    """Non-overlapping common runs as (start in item, start in text, length), longest first, ties by position.

    Equal Karp-Rabin codes give the places where ``least`` words agree.
    Neighbouring places on one diagonal form a maximal match. The longest match
    is marked first; a match that meets marked words is cut to its free parts
    and waits for its new turn.
    """
    places = defaultdict(list)
    wanted = rolling_codes(item, least)
    found = rolling_codes(text, least)
    for t in np.flatnonzero(np.isin(found, wanted)).tolist():
        places[int(found[t])].append(t)
    pairs = [(t - i, i) for i, code in enumerate(wanted.tolist()) for t in places.get(code, ())
             if np.array_equal(item[i:i + least], text[t:t + least])]
    pairs.sort()
    heap = []
    for k, (shift, i) in enumerate(pairs):
        if k and pairs[k - 1] == (shift, i - 1):
            heap[-1][0] -= 1
        else:
            heap.append([-least, i, i + shift])
    heapq.heapify(heap)
    free_item, free_text = np.ones(len(item), bool), np.ones(len(text), bool)
    tiles = []
    while heap and free_item.any():
        length, i, t = heapq.heappop(heap)
        free = free_item[i:i - length] & free_text[t:t - length]
        if free.all():
            free_item[i:i - length] = free_text[t:t - length] = False
            tiles.append((i, t, -length))
            continue
        edges = np.flatnonzero(np.diff(np.concatenate([[0], free.view(np.int8), [0]])))
        for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()):
            if b - a >= least:
                heapq.heappush(heap, [a - b, i + a, t + a])
    return tiles


def _index(rows: pa.Table) -> tuple:
    """Vocabulary, items as word codes, and the items in which each run of ``MATCH_WORDS`` words stands."""
    flat, offsets = plain_words(rows["text"].combine_chunks())
    vocabulary = flat.unique()
    codes = codes_of(flat, vocabulary)
    items = [(i, codes[a:b]) for i, a, b in zip(rows["item_id"].to_pylist(), offsets, offsets[1:])]
    seeds = defaultdict(list)
    for k, (_, item) in enumerate(items):
        for code in np.unique(rolling_codes(item, MATCH_WORDS)).tolist():
            seeds[code].append(k)
    return vocabulary, items, dict(seeds), np.array(sorted(seeds), np.uint64)


def _scan(batches: Iterator[pa.RecordBatch], index, coverage: float) -> Iterator[pa.RecordBatch]:
    vocabulary, items, seeds, sorted_seeds = index.value
    for batch in batches:
        flat, offsets = plain_words(batch["text"])
        codes = codes_of(flat, vocabulary)
        known = np.concatenate([[0], np.cumsum(codes > 0)])
        starts = np.flatnonzero(known[MATCH_WORDS:] - known[:-MATCH_WORDS] == MATCH_WORDS) if len(codes) >= MATCH_WORDS else np.zeros(0, np.int64)
        runs = rolling_codes(codes, MATCH_WORDS)[starts]
        hit = np.isin(runs, sorted_seeds)
        starts, runs = starts[hit], runs[hit]
        doc = np.searchsorted(offsets, starts, side="right") - 1
        inside = starts + MATCH_WORDS <= offsets[doc + 1]
        candidates = defaultdict(set)
        for d, code in set(zip(doc[inside].tolist(), runs[inside].tolist())):
            candidates[d].update(seeds[code])
        ids, rows = batch["doc_id"], []
        for d in sorted(candidates):
            text = codes[offsets[d]:offsets[d + 1]]
            for k in sorted(candidates[d]):
                item_id, item = items[k]
                lengths = [n for _, _, n in greedy_tiles(item, text)]
                if lengths and sum(lengths) >= coverage * len(item):
                    rows.append((ids[d].as_py(), item_id, len(item), sum(lengths), max(lengths), sum(lengths) / len(item)))
        names = ["doc_id", "item_id", "item_words", "covered_words", "longest_match", "coverage"]
        types = [pa.int64()] * 5 + [pa.float64()]
        yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(types)], names=names)


def leaked_items(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """One row per document and benchmark item that the document covers by at least ``coverage``.

    Words are runs of letters and digits, A-Z lower-cased. Null texts hold no
    words. Items of fewer than ``MATCH_WORDS`` words are too short to tell and
    match nothing; equal benchmark rows count once. Documents are read in place
    and never shuffled. The benchmark goes to the tasks in blocks of about
    ``BLOCK_WORDS`` words; with several blocks, each block's leaks are saved
    before the next one is sent.
    """
    spark = docs.sparkSession
    items = benchmark.select("item_id", "text").where("text is not null").distinct()
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + total // (6 * BLOCK_WORDS)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = None
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        index = spark.sparkContext.broadcast(_index(part.toArrow()))
        leaks = texts.mapInArrow(lambda batches, index=index: _scan(batches, index, coverage), LEAKS)
        leaks = saved(leaks) if blocks > 1 else leaks
        found = leaks if found is None else found.unionByName(leaks)
    return found


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that repeats a benchmark item, with the item and how much of it is covered."""
    return leaked_items(read(spark, data_dir, "documents", "doc_id", "text"),
                        read(spark, data_dir, "benchmark", "item_id", "text"))


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that leak no benchmark item, unchanged."""
    return docs.join(leaked_items(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)
