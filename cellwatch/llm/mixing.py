"""Mixing sources to target weights by pivotal dependent rounding.

Every document of a source should be taken the same fractional number of times.
To make these numbers whole, documents meet in pairs: a random amount of words
moves from one to the other until one of them is whole, and the other goes on to
its next pair. The words of a source therefore stay on target up to its last
document. Long documents meet first, so that the last one tends to be short.
Pairs first meet inside small chunks; what a chunk leaves over goes up a
reduction tree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellwatch.llm.text import WORD, read, saved

WEIGHTS = (3, 1, 2)
TOTAL_SHARE = 1.5
MOST_COPIES = 2
CHUNK_DOCS = 64
MOST_BROADCAST_SOURCES = 100_000


def source_targets(sized: DataFrame, weights=WEIGHTS, share: float = TOTAL_SHARE, most: int = MOST_COPIES) -> DataFrame:
    """``source``, ``source_size``, ``docs`` and the ``target`` number of words of every source.

    Sources in code-point order, null last, take the ``weights`` in turn and
    split ``share`` of all words by them. No target exceeds ``most`` times its
    source; the excess goes to the others by weight. With sources ordered by the
    level at which they fill up, those before the final level are full.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_level = Window.orderBy("level", "place")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("place") % len(weights) + 1).cast("int"))
    sources = (sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("docs"))
               .withColumn("place", F.row_number().over(by_name) - 1).withColumn("weight", weight)
               .withColumn("cap", most * F.col("source_size")).withColumn("level", F.col("cap") / F.col("weight")))
    everything = Window.partitionBy()
    total = share * F.sum("source_size").over(everything)
    before = F.coalesce(F.sum("cap").over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    waiting = F.sum("weight").over(by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    filled = sources.withColumn("total", total).withColumn("full", before + F.col("level") * waiting <= F.col("total"))
    spare = F.col("total") - F.coalesce(F.sum(F.when(F.col("full"), F.col("cap"))).over(everything), F.lit(0))
    open_weight = F.sum(F.when(~F.col("full"), F.col("weight"))).over(everything)
    return filled.select("source", "place", "source_size", "docs",
                         F.when(F.col("full"), F.col("cap").cast("double")).otherwise(spare / open_weight * F.col("weight")).alias("target"))


def _pair(state: Column, doc: Column) -> Column:
    """Move words between the waiting document and the next one until one is whole; the other waits on."""
    held = state["waiting"]
    up = F.least((1 - held["part"]) * held["size"], doc["part"] * doc["size"])
    down = F.least(held["part"] * held["size"], (1 - doc["part"]) * doc["size"])
    chance = F.shiftrightunsigned(F.xxhash64(held["doc_id"], doc["doc_id"], F.lit("pair")), 11) / F.lit(float(2 ** 53))

    def settled(whole, copies, waiting, part):
        done = F.struct(whole["doc_id"].alias("doc_id"), whole["size"].alias("size"), F.lit(copies).alias("extra"))
        left = F.struct(waiting["mark"].alias("mark"), waiting["doc_id"].alias("doc_id"), waiting["size"].alias("size"),
                        F.least(F.greatest(part, F.lit(0.0)), F.lit(1.0)).alias("part"))
        return F.struct(left.alias("waiting"), F.concat(state["done"], F.array(done)).alias("done"))

    rise = F.when((1 - held["part"]) * held["size"] <= doc["part"] * doc["size"],
                  settled(held, 1, doc, doc["part"] - up / doc["size"])).otherwise(
                      settled(doc, 0, held, held["part"] + up / held["size"]))
    fall = F.when(held["part"] * held["size"] <= (1 - doc["part"]) * doc["size"],
                  settled(held, 0, doc, doc["part"] + down / doc["size"])).otherwise(
                      settled(doc, 1, held, held["part"] - down / held["size"]))
    return F.when(chance * (up + down) < down, rise).otherwise(fall)


def _round_chunks(rows: DataFrame, level: int, keys: list[str]) -> DataFrame:
    """One row per chunk of about ``CHUNK_DOCS`` documents of a source: those that became whole, and the one left over."""
    chunk = F.pmod(F.xxhash64("doc_id", F.lit(level)), F.col("chunks"))
    docs = F.sort_array(F.collect_list(F.struct((-F.col("size")).alias("mark"), "doc_id", "size", "part")))
    start = F.struct(F.element_at("members", 1).alias("waiting"),
                     F.array().cast("array<struct<doc_id:bigint,size:bigint,extra:int>>").alias("done"))
    return (rows.groupBy(*keys, "chunks", chunk.alias("chunk")).agg(docs.alias("members"))
            .select(*keys, "chunks", F.aggregate(F.slice("members", 2, F.size("members")), start, _pair).alias("state")))


def copies_to_take(docs: DataFrame, weights=WEIGHTS, share: float = TOTAL_SHARE, most: int = MOST_COPIES) -> DataFrame:
    """``doc_id``, ``size`` in words, ``source_size``, the source's ``target`` and the ``copies`` of every document to take.

    Null and empty texts have size 0 and are not taken. Null sources form one
    source, apart from the empty name. Rows that share a ``doc_id`` are rounded
    each on its own. The choice depends on ids, sizes and sources alone, so
    reruns agree.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = saved(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"), size.alias("size")))
    sources = saved(source_targets(sized, weights, share, most))
    count, largest = sources.agg(F.count("*"), F.max("docs")).first()
    small = sources.withColumnRenamed("source", "name")
    rate = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    keys = ["place", "source_size", "target", "whole"]
    rows = (sized.join(F.broadcast(small) if count <= MOST_BROADCAST_SOURCES else small, F.col("source").eqNullSafe(F.col("name")))
            .withColumn("rate", rate).withColumn("whole", F.floor("rate").cast("int")).withColumn("part", F.col("rate") - F.col("whole"))
            .withColumn("chunks", F.ceil(F.col("docs") / CHUNK_DOCS)))
    columns = ["doc_id", "size", "source_size", "target"]
    taken = rows.where("part = 0").select(*columns, F.col("whole").alias("copies"))
    rows, level, chunks = rows.where("part > 0"), 0, -(-(largest or 0) // CHUNK_DOCS)
    while True:
        rounded = saved(_round_chunks(rows.select(*keys, "chunks", "doc_id", "size", "part"), level, keys))
        taken = taken.union(rounded.select(*keys, F.inline("state.done")).select(*columns, F.col("whole") + F.col("extra")))
        left = rounded.select(*keys, "chunks", "state.waiting.*")
        if chunks <= 1:
            last = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit("last")), 11) / F.lit(float(2 ** 53)) < F.col("part")
            return taken.union(left.select(*columns, F.col("whole") + last.cast("int")))
        rows, level, chunks = left.withColumn("chunks", F.ceil(F.col("chunks") / CHUNK_DOCS)), level + 1, -(-chunks // CHUNK_DOCS)


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every stored document the mix takes."""
    return copies_to_take(read(spark, data_dir, "documents", "doc_id", "text", "source")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def mixed(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them, numbered from 1 in ``copy``.

    Rows that share a ``doc_id`` are all taken as often as the most wanted one.
    """
    copies = copies_to_take(docs).where("copies > 0").groupBy(F.col("doc_id").alias("taken_id")).agg(F.max("copies").alias("taken_copies"))
    # The caller's columns travel in a struct, so none of their names can clash.
    rows = docs.drop("copy").select(F.struct("*").alias("row"))
    return rows.join(copies, F.col("row.doc_id") == F.col("taken_id")).select("row.*", F.explode(F.sequence(F.lit(1), F.col("taken_copies"))).alias("copy"))
