"""Word-pair language model with deleted interpolation, fitted and applied in one exchange.

The probability of a word after another mixes the relative frequency of the pair
with that of the word alone. The mixture weight depends on how often the first
word occurs. Weights are learned by expectation-maximisation on documents whose
counts are deleted from the frequencies meanwhile.

Words are counted once. The frequent ones, a bounded number, then go to every
task. Word pairs are dealt into buckets as packed arrays; a bucket sees every
occurrence of its pairs, so it can count them and score them at once. Pairs with
one rare word lie in the bucket of that word, which therefore can count it too.
Pairs so frequent that they would fill a bucket are counted per task instead and
scored where they stand. The few pairs of two rare words are joined with the table of word counts. Every
word so keeps its own count, however large the corpus is.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwatch.llm.text import read, saved, training_row, words

FREQUENT_WORDS = 1 << 22
BUCKET_TOKENS = 500_000
HEAVY_PAIRS = 1 << 18
PARTITION_BUCKETS = 4
PENDING_SUMS = 1_000_000
SLICE_TOKENS = 5_000_000
DELETED_PARTS = 10
SMOOTHING = 0.1
BATCH_DOCS = 1000
MIX = np.uint64(0x9E3779B97F4A7C15)
RATIO_STEPS = 8
RATIO_BINS = 1024

KEPT, DELETED, UNSEEN = 0, 1, 2
PACKED = ("bucket int, ids binary, part binary, rare binary, rare_before binary, rare_doc binary, pair binary, pair_doc binary, "
          "after_rare binary, word binary, after_doc binary")
PACKED_TYPES = [np.int64, np.uint8, np.uint64, np.int32, np.uint16, np.uint64, np.uint16, np.uint64, np.int32, np.uint16]
#: Places, among the arrays dealt, of those that number documents.
DOC_ARRAYS = (2, 4, 7)
RARE_PAIRS = "doc_id long, part int, before long, word long"
SUMS = "doc_id long, known long, base double, score double"


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """64-bit hashes of the different words (first the end of a text, 0), each token's place among them, and where texts begin."""
    flat, offsets = words(texts)
    encoded = flat.dictionary_encode()
    hashes = np.array([0, *(xxhash.xxh64_intdigest(w) | 1 for w in encoded.dictionary.to_pylist())], np.uint64)
    ends = offsets + np.arange(len(offsets))
    tokens = np.zeros(ends[-1], np.int32)
    inside = np.ones(len(tokens), bool)
    inside[ends[1:] - 1] = False
    tokens[inside] = encoded.indices.to_numpy() + 1 if len(flat) else 0
    return hashes, tokens, ends


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches of few documents, which bound the memory of the arrays made from them."""
    return (batch.slice(at, BATCH_DOCS) for batch in batches for at in range(0, len(batch), BATCH_DOCS))


def _find(table: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each hash in the table of frequent words, and whether it is missing there."""
    place = np.minimum(np.searchsorted(table, hashes), len(table) - 1)
    return place, table[place] != hashes


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _slices(batches):
        hashes, tokens, ends = _tokens(batch["text"])
        part = np.repeat(batch["part"].to_numpy(), np.diff(ends))
        counts = [np.bincount(some, minlength=len(hashes)) for some in (tokens, tokens[part != UNSEEN], tokens[part == KEPT])]
        yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), *map(pa.array, counts)], names=["word", "seen", "n", "kept"])


def _rare_pairs(batches: Iterator[pa.RecordBatch], frequent) -> Iterator[pa.RecordBatch]:
    """Every place where two rare words meet."""
    table = frequent.value[0]
    for batch in _slices(batches):
        hashes, codes, ends = _tokens(batch["text"])
        rare = _find(table, hashes)[1][codes]
        at = np.flatnonzero(rare[1:] & rare[:-1]) + 1
        doc = pa.array(np.searchsorted(ends, at, side="right") - 1)
        yield pa.RecordBatch.from_arrays([batch["doc_id"].take(doc), batch["part"].take(doc), *(pa.array(hashes[codes[k]].view(np.int64)) for k in (at - 1, at))],
                                         names=["doc_id", "part", "before", "word"])


def _frequent_pairs(place: np.ndarray, rare: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where a frequent word follows another, and the numbers of both in one."""
    before = np.concatenate([codes[-1:], codes[:-1]])
    both = np.flatnonzero(~(rare[codes] | rare[before]))
    return both, place[before[both]].astype(np.uint64) << np.uint64(32) | place[codes[both]].astype(np.uint64)


def _heavy_candidates(batches: Iterator[pa.RecordBatch], frequent, leading, share: float) -> Iterator[pa.RecordBatch]:
    """The most frequent pairs of two leading words in a task, by Misra-Gries counters.

    Counts, added up over all tasks, are too low by less than half of ``share`` of all tokens.
    """
    table, lead, most = frequent.value[0], leading.value, 4 * HEAVY_PAIRS
    pending, waiting, total = [], 0, 0

    def merged():
        pairs, at = np.unique(np.concatenate([p for p, _ in pending]), return_inverse=True)
        counts = np.bincount(at, np.concatenate([n for _, n in pending]), len(pairs)).astype(np.int64)
        if len(pairs) > most:
            counts -= np.partition(counts, -most - 1)[-most - 1]
        return pairs[counts > 0], counts[counts > 0]

    for batch in _slices(batches):
        hashes, codes, _ = _tokens(batch["text"])
        place, rare = _find(table, hashes)
        pending.append(np.unique(_frequent_pairs(place, rare | ~lead[place], codes)[1], return_counts=True))
        total += len(codes)
        waiting += len(pending[-1][0])
        if waiting > 2 * most:
            pending = [merged()]
            waiting = len(pending[0][0])
    if pending:
        pairs, counts = merged()
        enough = counts >= share * total / 4
        yield pa.RecordBatch.from_arrays([pa.array(pairs[enough].view(np.int64)), pa.array(counts[enough])], names=["pair", "n"])


def _count_heavy(batches: Iterator[pa.RecordBatch], frequent, leading, pairs) -> Iterator[pa.RecordBatch]:
    """Exact counts of the given pairs in one task."""
    table, lead, heavy = frequent.value[0], leading.value, pairs.value
    counts = np.zeros((3, len(heavy)), np.int64)
    for batch in _slices(batches):
        hashes, codes, ends = _tokens(batch["text"])
        place, rare = _find(table, hashes)
        where, pair = _frequent_pairs(place, rare | ~lead[place], codes)
        at, other = _find(heavy, pair)
        part = np.repeat(batch["part"].to_numpy(), np.diff(ends))[where[~other]]
        for k in (KEPT, DELETED, UNSEEN):
            counts[k] += np.bincount(at[~other][part == k], minlength=len(heavy))
    found = np.flatnonzero(counts.any(0))
    yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[KEPT][found]), pa.array(counts[DELETED][found])], names=["at", "kept", "deleted"])


def _heavy_pairs(docs: DataFrame, frequent, seen: np.ndarray, tokens: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs, sorted, that hold a large part of a bucket, and how often they occur in kept and in deleted documents.

    ``seen`` counts the frequent words. A pair is no more frequent than either of its words, so only leading words can form one.
    """
    spark, least = docs.sparkSession, max(BUCKET_TOKENS / 8, tokens / HEAVY_PAIRS)
    pairs = np.zeros(0, np.uint64)
    if (seen >= least).any():
        leading = spark.sparkContext.broadcast(seen >= least)
        found = (docs.mapInArrow(lambda batches: _heavy_candidates(batches, frequent, leading, least / tokens), "pair long, n long")
                 .groupBy("pair").agg(F.sum("n").alias("n")).where(F.col("n") >= least / 2).toArrow())
        pairs = np.sort(found["pair"].to_numpy().view(np.uint64))
    if not len(pairs):
        # No two words have this number, so nothing matches it.
        return np.full(1, np.iinfo(np.uint64).max), np.zeros(1, np.int64), np.zeros(1, np.int64)
    sent = spark.sparkContext.broadcast(pairs)
    counted = (docs.mapInArrow(lambda batches: _count_heavy(batches, frequent, leading, sent), "at long, kept long, deleted long")
               .groupBy("at").agg(F.sum("kept").alias("kept"), F.sum("deleted").alias("deleted")).toArrow())
    counts = np.zeros((2, len(pairs)), np.int64)
    counts[:, counted["at"].to_numpy()] = counted["kept"].to_numpy(), counted["deleted"].to_numpy()
    return pairs, *counts


def _deal_batches(batches: Iterator[pa.RecordBatch], frequent, heavy, buckets: int) -> Iterator[pa.RecordBatch]:
    """One row per bucket with the rare words and what stands before them, the pairs of frequent words, and the frequent words after rare ones.

    Heavy pairs are left out.

    A row names only the documents whose tokens it holds, and buckets without
    tokens get none, so the rows grow with the tokens and not with the buckets.
    Ids are stored as differences, which compress well.
    """
    table = frequent.value[0]
    for batch in _slices(batches):
        hashes, codes, ends = _tokens(batch["text"])
        place, rare = _find(table, hashes)
        docs = np.repeat(np.arange(len(batch), dtype=np.uint16), np.diff(ends))
        codes_before = np.concatenate([codes[-1:], codes[:-1]])
        tokens, before = hashes[codes], hashes[codes_before]
        both, pair = _frequent_pairs(place, rare, codes)
        light = _find(heavy.value[0], pair)[1]
        both, pair = both[light], pair[light]
        own, own_before = place.astype(np.int32)[codes], np.where(rare, -1, place).astype(np.int32)[codes_before]
        rare, rare_before = rare[codes], rare[codes_before]
        after = ~rare & rare_before
        groups = [(tokens[rare], [tokens[rare], own_before[rare], docs[rare]]), (pair * MIX, [pair, docs[both]]),
                  (before[after], [before[after], own[after], docs[after]])]
        keys = [((key >> np.uint64(20)) % np.uint64(buckets)).astype(np.int32) for key, _ in groups]
        present = np.unique(np.concatenate(keys))
        dealt = []
        for bucket, (_, arrays) in zip(keys, groups):
            order = np.argsort(bucket, kind="stable")
            cuts = np.searchsorted(bucket[order], present[1:])
            dealt += [np.split(a[order], cuts) for a in arrays]
        ids, part = batch["doc_id"].to_numpy(zero_copy_only=False).astype(np.int64), batch["part"].to_numpy().astype(np.uint8)
        rows = []
        for k, arrays in zip(present.tolist(), map(list, zip(*dealt))):
            own = [arrays[at] for at in DOC_ARRAYS]
            held = np.unique(np.concatenate(own))
            for at, docs in zip(DOC_ARRAYS, own):
                arrays[at] = np.searchsorted(held, docs).astype(np.uint16)
            rows.append((k, *(a.tobytes() for a in (np.diff(ids[held], prepend=0), part[held], *arrays))))
            if len(rows) == 64 or k == present[-1]:
                columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), [pa.int32()] + [pa.binary()] * len(PACKED_TYPES))]
                yield pa.RecordBatch.from_arrays(columns, names=[field.split()[0] for field in PACKED.split(", ")])
                rows = []


class _Bucket:
    """All tokens of one bucket with their counts."""

    def __init__(self, rows, frequent):
        self.n, self.n_kept, self.total, self.total_kept = frequent[1:]
        columns, shift = [[] for _ in PACKED_TYPES], 0
        for row in rows:
            arrays = [np.frombuffer(value, kind) for value, kind in zip(row[1:], PACKED_TYPES)]
            arrays[0] = np.cumsum(arrays[0])
            for k in DOC_ARRAYS:
                arrays[k + 2] = arrays[k + 2].astype(np.uint32) + np.uint32(shift)
            shift += len(arrays[0])
            for column, array in zip(columns, arrays):
                column.append(array)
        self.ids, self.part, rare, rare_before, self.rare_doc, pair, pair_doc, before, after, after_doc = map(np.concatenate, columns)
        words, self.rare_of = np.unique(rare, return_inverse=True)
        scored = rare_before >= 0
        # Frequent words are numbered from 0, the bucket's rare words behind them.
        own, context = self.rare_of[scored] + len(self.n), np.searchsorted(words, before) + len(self.n)
        self.doc = np.concatenate([pair_doc, self.rare_doc[scored], after_doc])
        self.word = np.concatenate([(pair & np.uint64(0xFFFFFFFF)).astype(np.int64), own, after])
        self.before = np.concatenate([(pair >> np.uint64(32)).astype(np.int64), rare_before[scored], context])
        self.pair_of = np.unique(self.before << 32 | self.word, return_inverse=True)[1]

    def rare_counts(self, parts) -> np.ndarray:
        """How often each rare word of the bucket occurs in documents of ``parts``."""
        return np.bincount(self.rare_of, np.isin(self.part, parts)[self.rare_doc]) if len(self.rare_of) else np.zeros(0)

    def counts(self, parts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For every pair token, how often the pair, its first and its second word occur in documents of ``parts``."""
        pairs = np.bincount(self.pair_of, np.isin(self.part, parts)[self.doc])[self.pair_of] if len(self.doc) else np.zeros(0)
        known = np.concatenate([self.n if DELETED in parts else self.n_kept, self.rare_counts(parts)])
        return pairs, known[self.before], known[self.word]


def _by_bucket(rows, frequent) -> Iterator[_Bucket]:
    for _, own in groupby(rows, key=lambda row: row[0]):
        yield _Bucket(own, frequent.value)


def _level(counts: np.ndarray) -> np.ndarray:
    """Context-frequency group: 0 for unseen words, then one for each doubling."""
    return np.frexp(counts)[1].astype(np.int64)


def _ratios(pairs: np.ndarray, contexts: np.ndarray, words: np.ndarray, total: float, tokens: np.ndarray | int = 1) -> np.ndarray:
    """Tokens by context group and by pair frequency over word frequency, in fine steps."""
    out = np.zeros((64, RATIO_BINS), np.int64)
    ratio = pairs / np.maximum(contexts, 1) / ((words + SMOOTHING) / total)
    step = np.where(ratio > 0, np.clip(np.round(RATIO_STEPS * np.log2(np.maximum(ratio, 1e-30))) + RATIO_BINS // 2, 1, RATIO_BINS - 1), 0)
    np.add.at(out, (_level(contexts), step.astype(np.int64)), np.where(contexts > 0, tokens, 0))
    return out


def _ratio_counts(rows, frequent) -> Iterator[np.ndarray]:
    """``_ratios`` of the tokens of the deleted documents."""
    out = np.zeros((64, RATIO_BINS), np.int64)
    for bucket in _by_bucket(rows, frequent):
        held = (bucket.part == DELETED)[bucket.doc]
        out += _ratios(*(counts[held] for counts in bucket.counts([KEPT])), bucket.total_kept)
    yield out


def _rare_ratios(batches: Iterator[pa.RecordBatch], total: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = _ratios(*(batch[c].to_numpy() for c in ("pairs_kept", "contexts_kept", "words_kept")), total).ravel()
        at = np.flatnonzero(out)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(out[at])], names=["at", "n"])


def _logs(pairs: np.ndarray, contexts: np.ndarray, words: np.ndarray, total: float, weights: np.ndarray) -> np.ndarray:
    """log10 probability of words after others, from how often the pair, its first and its second word occur."""
    weight = np.where(contexts > 0, weights[_level(contexts)], 0.0)
    return np.log10(weight * pairs / np.maximum(contexts, 1) + (1 - weight) * (words + SMOOTHING) / total)


def _pair_words(pairs: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Counts of the first and the second word of pairs of frequent words."""
    return tuple(counts[np.minimum(places, len(counts) - 1).astype(np.int64)] for places in (pairs >> np.uint64(32), pairs & np.uint64(0xFFFFFFFF)))


def _rare_scores(batches: Iterator[pa.RecordBatch], total: float, weights: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        logs = _logs(*(batch[c].to_numpy() for c in ("pairs", "contexts", "words")), total, weights)
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(logs)], names=["doc_id", "score"])


def mixture_weights(counts: np.ndarray, rounds: int = 200) -> np.ndarray:
    """Weight of the pair frequency for each context group, by expectation-maximisation."""
    ratio = np.where(np.arange(RATIO_BINS) > 0, 2.0 ** ((np.arange(RATIO_BINS) - RATIO_BINS // 2) / RATIO_STEPS), 0.0)
    weights = np.full(len(counts), 0.5)
    for _ in range(rounds):
        share = weights[:, None] * ratio / (weights[:, None] * ratio + 1 - weights[:, None])
        weights = np.clip((counts * share).sum(1) / np.maximum(counts.sum(1), 1), 1e-6, 1 - 1e-6)
    return weights


def _added(parts: list[np.ndarray]) -> np.ndarray:
    """Sums by document: ids, known words and the two logarithm sums, each a row of 64-bit values."""
    ids, known, base, score = np.concatenate(parts, axis=1)
    ids, at = np.unique(ids, return_inverse=True)
    sums = (np.bincount(at, values, len(ids)) for values in (known, base.view(np.float64), score.view(np.float64)))
    return np.stack([ids, next(sums).astype(np.int64), *(values.view(np.int64) for values in sums)])


def _score(rows, frequent, weights, slices: int) -> Iterator[tuple[int, bytes]]:
    """Sums of each document's logarithms over the tokens of some buckets, packed by slices of documents."""
    pending, waiting = [], 0

    def packed():
        sums = _added(pending)
        own = (sums[0].view(np.uint64) * MIX >> np.uint64(20)) % np.uint64(slices)
        order = np.argsort(own, kind="stable")
        present, starts = np.unique(own[order], return_index=True)
        for k, part in zip(present.tolist(), np.split(sums[:, order], starts[1:], axis=1)):
            yield k, part.tobytes()

    for bucket in _by_bucket(rows, frequent):
        size = len(bucket.ids)
        score = np.bincount(bucket.doc, _logs(*bucket.counts([KEPT, DELETED]), bucket.total, weights), size)
        n = bucket.rare_counts([KEPT, DELETED])[bucket.rare_of]
        known, base = np.bincount(bucket.rare_doc, n > 0, size), np.bincount(bucket.rare_doc, np.log10(n + SMOOTHING), size)
        some = (score != 0) | (base != 0)
        pending.append(np.stack([bucket.ids[some], known[some].astype(np.int64), base[some].view(np.int64), score[some].view(np.int64)]))
        waiting += np.count_nonzero(some)
        if waiting >= PENDING_SUMS:
            yield from packed()
            pending, waiting = [], 0
    if pending:
        yield from packed()


def _add_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document from the packed sums of its slice, which follow one another."""
    now, pending, waiting = None, [], 0

    def rows():
        ids, known, base, score = _added(pending)
        return pa.RecordBatch.from_arrays([pa.array(ids), pa.array(known), pa.array(base.view(np.float64)), pa.array(score.view(np.float64))],
                                          names=["doc_id", "known", "base", "score"])

    for batch in batches:
        for own, packed in zip(batch["slice"].to_pylist(), batch["packed"]):
            if pending and own != now:
                yield rows()
                pending, waiting = [], 0
            now = own
            pending.append(np.frombuffer(packed.as_buffer(), np.int64).reshape(4, -1))
            waiting += pending[-1].shape[1]
            if waiting >= PENDING_SUMS:
                pending = [_added(pending)]
                waiting = 0
    if pending:
        yield rows()


def _frequent_sums(batches: Iterator[pa.RecordBatch], frequent, heavy, weights: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Token counts, and the part of the sums that frequent words and heavy pairs give."""
    table, n, _, total, _ = frequent.value
    heavy, kept, deleted = heavy.value
    before, word = _pair_words(heavy, n)
    heavy_logs = _logs(kept + deleted, before, word, total, weights)
    for batch in _slices(batches):
        hashes, tokens, ends = _tokens(batch["text"])
        place, rare = _find(table, hashes)
        logs, hit = np.where(rare, 0.0, np.log10(n[place] + SMOOTHING))[tokens], (~rare & (n[place] > 0))[tokens]
        where, pair = _frequent_pairs(place, rare, tokens)
        at, light = _find(heavy, pair)
        score = np.zeros(len(tokens))
        score[where] = np.where(light, 0.0, heavy_logs[at])
        sums = [pa.array(np.add.reduceat(values, ends[:-1])) for values in (hit.astype(np.int64), logs, score)]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(np.diff(ends)), *sums], names=["doc_id", "n_tokens", "known", "base", "score"])


def _counted_rare_pairs(docs: DataFrame, counts: DataFrame, frequent) -> DataFrame:
    """Every place where two rare words meet, with how often the pair, its first and its second word occur."""
    found = saved(docs.mapInArrow(lambda batches: _rare_pairs(batches, frequent), RARE_PAIRS))
    pairs = found.groupBy("before", "word").agg(F.count_if(F.col("part") != UNSEEN).alias("pairs"), F.count_if(F.col("part") == KEPT).alias("pairs_kept"))
    for key, name in (("before", "contexts"), ("word", "words")):
        pairs = pairs.join(counts.select(F.col("word").alias(key), F.col("n").alias(name), F.col("kept").alias(f"{name}_kept")), key)
    return saved(found.join(pairs, ["before", "word"]).drop("before", "word"))


def scored(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``trained``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score`` of every document.

    ``docs`` has ``doc_id``, ``text`` and ``trained``, true where the model may
    learn from the row. ``score`` is the model's log10 probability of the whole
    text, its end included; ``base_score`` that of smoothed single words. Null
    texts count as empty. Rows with a null ``doc_id`` are left out, and rows that
    share one are scored as one longer document.
    """
    spark = docs.sparkSession
    part = (F.when(~F.col("trained"), UNSEEN).when(F.pmod(F.xxhash64("doc_id"), F.lit(DELETED_PARTS)) == 0, DELETED).otherwise(KEPT))
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text", part.cast("int").alias("part"))
    counts = (docs.mapInArrow(_count_batches, "word long, seen long, n long, kept long")
              .groupBy("word").agg(*[F.sum(c).alias(c) for c in ("seen", "n", "kept")]).persist(StorageLevel.DISK_ONLY))
    everywhere, total, total_kept, distinct = counts.agg(
        *[F.coalesce(F.sum(c), F.lit(0)) for c in ("seen", "n", "kept")], F.count_if(F.col("n") > 0)).first()
    common = counts.where((F.col("seen") >= everywhere / FREQUENT_WORDS) & (F.col("seen") > 1) | (F.col("word") == 0)).toArrow()
    table, seen, n, kept = (np.concatenate([common[c].to_numpy(), np.zeros(0 if len(common) else 1, np.int64)]) for c in ("word", "seen", "n", "kept"))
    order = np.argsort(table.view(np.uint64))
    everything, everything_kept = total + SMOOTHING * (distinct + 1), total_kept + SMOOTHING * (distinct + 1)
    frequent = spark.sparkContext.broadcast((table.view(np.uint64)[order], n[order], kept[order], everything, everything_kept))
    rare = _counted_rare_pairs(docs, counts, frequent)
    counts.unpersist()
    pairs, pairs_kept, pairs_deleted = _heavy_pairs(docs, frequent, seen[order], everywhere)
    heavy = spark.sparkContext.broadcast((pairs, pairs_kept, pairs_deleted))
    buckets = 1 + total // BUCKET_TOKENS
    dealt = (docs.mapInArrow(lambda batches: _deal_batches(batches, frequent, heavy, buckets), PACKED)
             .repartition(-(-buckets // PARTITION_BUCKETS), "bucket").sortWithinPartitions("bucket").rdd)
    ratios = dealt.mapPartitions(lambda rows: _ratio_counts(rows, frequent)).fold(np.zeros((64, RATIO_BINS), np.int64), np.add)
    more = (rare.where(F.col("part") == DELETED).mapInArrow(lambda batches: _rare_ratios(batches, everything_kept), "at long, n long")
            .groupBy("at").agg(F.sum("n").alias("n")).toArrow())
    np.add.at(ratios.reshape(-1), more["at"].to_numpy(), more["n"].to_numpy())
    weights = mixture_weights(ratios + _ratios(pairs_kept, *_pair_words(pairs, kept[order]), everything_kept, pairs_deleted))
    slices = 1 + total // SLICE_TOKENS
    sums = (spark.createDataFrame(dealt.mapPartitions(lambda rows: _score(rows, frequent, weights, slices)), "slice long, packed binary")
            .repartition("slice").sortWithinPartitions("slice").mapInArrow(_add_slices, SUMS)
            .select("doc_id", F.lit(0).cast("long").alias("n_tokens"), "known", "base", "score"))
    own = docs.mapInArrow(lambda batches: _frequent_sums(batches, frequent, heavy, weights), "doc_id long, n_tokens long, known long, base double, score double")
    rare = rare.mapInArrow(lambda batches: _rare_scores(batches, everything, weights), "doc_id long, score double").select(
        "doc_id", *[F.lit(0).cast("long").alias(c) for c in ("n_tokens", "known")], F.lit(0.0).alias("base"), "score")
    both = own.unionByName(sums).unionByName(rare).groupBy("doc_id").agg(
        *[F.sum(c).alias(c) for c in ("n_tokens", "known", "base", "score")])
    return both.select("doc_id", "n_tokens", F.col("known").alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
                       (F.col("base") - F.col("n_tokens") * F.lit(float(np.log10(everything)))).alias("base_score"), "score")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of every stored document; a tenth of the ids is held out from training."""
    docs = read(spark, data_dir, "documents", "doc_id", "text").withColumn("trained", training_row("doc_id", 10))
    return scored(docs).select("doc_id", (~training_row("doc_id", 10)).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
