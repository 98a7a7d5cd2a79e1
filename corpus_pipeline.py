"""Corpus preparation: from raw documents to a clean training mix, stage by stage.

Every stage's result is written as Parquet to the shared folder and read again
as the next stage's documents, so a lost executor never sends the run back to an
earlier stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwatch.llm.decontamination import without_leaks
from cellwatch.llm.lines import without_repeated_lines
from cellwatch.llm.mixing import mixed
from cellwatch.llm.simhash import without_near_duplicates
from cellwatch.llm.text import read
from cellwatch.llm.toxicity import without_toxic
from cellwatch.session import job_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model rejects go."""
    return without_toxic(docs, read(spark, data_dir, "labels", "doc_id", "toxic"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Passages that an earlier document holds are cut; a document of which nothing is left goes."""
    cut = without_repeated_lines(docs).where("removed_lines = 0 or trim(text) != ''")
    return cut.withColumn("n_chars", F.when(F.col("removed_lines") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate group stays."""
    return without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that repeat benchmark items go."""
    return without_leaks(docs, read(spark, data_dir, "benchmark", "item_id", "text"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents are taken as often as their source's target weight asks, numbered in ``copy``."""
    return mixed(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training mix of the stored documents."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    folder = job_dir(spark, "corpus_pipeline")
    for name, stage in STAGES:
        path = os.path.join(folder, name)
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
