"""SimHash near-duplicates: documents whose 64-bit fingerprints differ in few bits.

Two fingerprints within the radius agree on all but ``radius`` of any more
segments. Each choice of the agreeing segments therefore deals the fingerprints
into shards that overlap where needed and together lose no pair. Inside a shard
a vantage-point tree finds the links.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwatch.llm.text import read, saved, words

SHINGLE_WORDS = 4
RADIUS = 4
SHARD_PRINTS = 2048
CELL_PRINTS = 8192
LEAF_PRINTS = 256
SALTS = 8
HASH_CHUNK = 250_000


def _fingerprint(hashes: np.ndarray) -> int:
    """The 64 majority bits of the hashes."""
    ones = np.zeros(64, np.int64)
    for part in np.array_split(hashes, 1 + len(hashes) // 65_536):
        ones += np.unpackbits(part.view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def _shingle_hashes(flat: pa.Array, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """XXH64 of every run of ``width`` words joined by spaces (a shorter text is one run), and each text's first run."""
    counts = np.diff(offsets)
    runs = np.where(counts > 0, np.maximum(counts - width + 1, 1), 0)
    firsts = np.concatenate([[0], np.cumsum(runs)])
    joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), flat), pa.scalar(" ", flat.type))
    data = memoryview(joined.buffers()[2] or b"")
    lengths = pc.binary_length(flat).to_numpy(zero_copy_only=False).astype(np.int64)
    begins = np.concatenate([[0], np.cumsum(lengths + 1)])[:-1]
    begins -= np.repeat(np.concatenate([[0], np.cumsum(counts > 0)])[:-1], counts)
    first_word = np.repeat(offsets[:-1] - firsts[:-1], runs) + np.arange(firsts[-1])
    last_word = first_word + np.repeat(np.minimum(counts, width), runs) - 1
    digest, hashes = xxhash.xxh64_intdigest, np.empty(firsts[-1], np.uint64)
    for at in range(0, len(hashes), HASH_CHUNK):
        a, b = first_word[at:at + HASH_CHUNK], last_word[at:at + HASH_CHUNK]
        spans = zip(begins[a].tolist(), (begins[b] + lengths[b]).tolist())
        hashes[at:at + HASH_CHUNK] = [digest(data[x:y], 42) for x, y in spans]
    return hashes, firsts


def _print_batches(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes, firsts = _shingle_hashes(*words(batch["text"]), width)
        prints = [_fingerprint(hashes[a:b]) if b > a else 0 for a, b in zip(firsts.tolist(), firsts[1:].tolist())]
        prints = np.array(prints, np.uint64).view(np.int64)
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(prints)], names=["doc_id", "print"])


def fingerprints(docs: DataFrame, width: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and the 64-bit SimHash of the text's runs of ``width`` words; a text without words has 0."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        lambda batches: _print_batches(batches, width), "doc_id long, print long")


def vantage_leaves(prints: np.ndarray, radius: int, leaf: int = LEAF_PRINTS) -> Iterator[np.ndarray]:
    """Index groups that together hold every pair within ``radius``.

    Each branch is split at the median distance from a vantage point. By the
    triangle inequality a near pair across the split lies within ``radius`` of
    it, so the outer side also takes that boundary. A branch whose boundary
    holds so much that a split saves nothing stays whole.
    """
    branches = [np.arange(len(prints))]
    while branches:
        members = branches.pop()
        if len(members) > leaf:
            distance = np.bitwise_count(prints[members] ^ prints[members[0]])
            cut = int(np.median(distance))
            inner, outer = members[distance <= cut], members[distance.astype(int) > cut - radius]
            if len(inner) ** 2 + len(outer) ** 2 < 0.9 * len(members) ** 2:
                branches += [inner, outer]
                continue
        yield members


def spanning_links(prints: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Index pairs that connect what chains of pairs within ``radius`` connect, one for each member but the first."""
    if len(prints) <= LEAF_PRINTS:
        near = np.bitwise_count(prints[:, None] ^ prints) <= radius
        if np.count_nonzero(near) == len(prints):
            return []
    left, links = np.arange(len(prints)), []
    while len(left):
        reached, left = [int(left[0])], left[1:]
        while reached and len(left):
            at = reached.pop()
            near = np.bitwise_count(prints[left] ^ prints[at]) <= radius
            links += [(at, other) for other in left[near].tolist()]
            reached += left[near].tolist()
            left = left[~near]
    return links


def _link_batches(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Links inside each run of equal ``cell``; a run may go on in the next batch."""
    cells, nodes, prints = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)

    def links_of(ends):
        a, b, start = [], [], 0
        for end in ends:
            if end - start > 1:
                for members in vantage_leaves(prints[start:end], radius):
                    own = nodes[start:end][members]
                    for x, y in spanning_links(prints[start:end][members], radius):
                        a.append(own[x])
                        b.append(own[y])
            start = end
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    for batch in batches:
        new = [batch[name].to_numpy() for name in ("cell", "node", "print")]
        cells, nodes = np.concatenate([cells, new[0]]), np.concatenate([nodes, new[1]])
        prints = np.concatenate([prints, new[2].view(np.uint64)])
        ends = np.flatnonzero(np.diff(cells)) + 1
        if len(ends):
            yield links_of(ends.tolist())
            cells, nodes, prints = cells[ends[-1]:], nodes[ends[-1]:], prints[ends[-1]:]
    yield links_of([len(cells)])


def segment_masks(count: int, radius: int, shard: int = SHARD_PRINTS) -> list[int]:
    """Bit masks of which every pair within ``radius`` agrees on one.

    The 64 bits are cut into more than ``radius`` segments, and a mask keeps all
    but ``radius`` of them. More segments mean longer keys and more masks; the
    number follows from ``count`` so that a shard of evenly spread fingerprints
    holds about ``shard`` of them at most.
    """
    parts = radius + 1
    while count / 2 ** (64 * (parts - radius) / parts) > shard and parts < 2 * radius:
        parts += 1
    edges = [round(64 * k / parts) for k in range(parts + 1)]
    segments = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [sum(keep) for keep in combinations(segments, parts - radius)]


def near_links(nodes: DataFrame, radius: int = RADIUS, cell: int = CELL_PRINTS) -> DataFrame:
    """Links ``a``, ``b`` between rows of ``nodes`` (``node``, ``print``, both unique) that connect all near ones.

    A shard of more than ``cell`` fingerprints is dealt into chunks, and each
    pair of its chunks is searched in a task group of its own, so no group grows
    with the data.
    """
    signed = [m - (1 << 64) if m >> 63 else m for m in segment_masks(nodes.count(), radius)]
    keys = F.array(*[F.xxhash64(F.lit(k), F.col("print").bitwiseAND(F.lit(m))) for k, m in enumerate(signed)])
    sharded = nodes.select("node", "print", F.explode(keys).alias("shard"))
    large = (sharded.groupBy("shard").count().where(F.col("count") > cell)
             .select("shard", F.ceil(2 * F.col("count") / cell).cast("int").alias("chunks")))
    own = F.pmod(F.xxhash64("node"), F.col("chunks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("chunks") - 1),
                        lambda k: F.xxhash64("shard", F.least(k, own), F.greatest(k, own)))
    cells = sharded.join(large, "shard", "left").select(
        "node", "print", F.explode(F.when(F.col("chunks").isNull(), F.array("shard")).otherwise(pairs)).alias("cell"))
    return cells.repartition("cell").sortWithinPartitions("cell").select("cell", "node", "print").mapInArrow(
        lambda batches: _link_batches(batches, radius), "a long, b long")


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that chains of links reach, for every linked node but the roots.

    Alternates two steps until nothing changes: each node's larger neighbours,
    then its smaller ones, are linked to the smallest neighbour. Every step
    keeps at most one row for each link.
    """
    salt = F.pmod(F.xxhash64("other"), F.lit(SALTS))

    def lowest(edges):
        low = edges.groupBy("node").agg(F.min("other").alias("low"))
        low = low.select("node", F.least("node", "low").alias("low"), F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
        return edges.withColumn("salt", salt.cast("int")).join(low, ["node", "salt"])

    edges = saved(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
                  .where("node != other").distinct())
    state = None
    while True:
        both = edges.union(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = lowest(both).where("other > node").select(F.col("other").alias("node"), F.col("low").alias("other")).distinct()
        joined = lowest(large)
        small = (joined.select(F.col("other").alias("node"), F.col("low").alias("other"))
                 .union(joined.select("node", F.col("low").alias("other"))).where("node != other").distinct())
        edges = saved(small)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select("node", F.col("other").alias("root"))
        state = now


def near_duplicates(docs: DataFrame, width: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id`` of every document.

    ``component_id`` is the smallest ``doc_id`` that links of at most ``radius``
    differing bits reach. Null and empty texts have fingerprint zero and are
    linked like any other. Rows with a null ``doc_id`` stay apart, with a null
    component. Equal fingerprints are searched once, so copies add no work.
    """
    prints = saved(fingerprints(docs, width))
    nodes = saved(prints.where("doc_id is not null").groupBy("print").agg(F.min("doc_id").alias("node")))
    roots = nodes.join(components(near_links(nodes, radius)), "node", "left").select(
        "print", F.coalesce("root", "node").alias("component_id"))
    return prints.join(saved(roots), "print", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every stored document."""
    return near_duplicates(read(spark, data_dir, "documents", "doc_id", "text"))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """The document with the smallest id of every near-duplicate group, unchanged."""
    copies = near_duplicates(docs).where("component_id != doc_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)
