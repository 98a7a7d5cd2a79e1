"""JDBC connector for the stored tables (for deployments that keep them in a relational database).

Reads are split into parallel range scans on a numeric key, so no single task
pulls the whole table; writes are batched and go to a staging table that is
swapped in by the caller's database, never by deleting the live table first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwatch.sources.schemas import TABLES

# Numeric key per table used to split JDBC reads into parallel range scans.
SPLIT_KEYS = {"telemetry": "reading_id", "vehicle_profiles": "profile_id", "model_results": "result_id",
              "prediction_log": "prediction_id", "score_requests": "request_id"}


def read_jdbc_table(spark: SparkSession, url: str, name: str, properties: dict | None = None,
                    num_partitions: int = 64, fetch_size: int = 10000) -> DataFrame:
    """Read a stored table over JDBC in ``num_partitions`` parallel range scans, cast to its schema."""
    props = dict(properties or {})
    props.setdefault("fetchsize", str(fetch_size))
    key = SPLIT_KEYS.get(name)
    if key is None:
        df = spark.read.jdbc(url, name, properties=props)
    else:
        bounds = spark.read.jdbc(url, f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {name}) b",
                                 properties=props).first()
        lo, hi = (bounds["lo"] or 0), (bounds["hi"] or 0)
        df = spark.read.jdbc(url, name, column=key, lowerBound=int(lo), upperBound=int(hi) + 1,
                             numPartitions=num_partitions, properties=props)
    schema = TABLES[name]
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields
                       if f.name in df.columns])


def write_jdbc_table(df: DataFrame, url: str, name: str, properties: dict | None = None,
                     batch_size: int = 10000, mode: str = "append") -> None:
    """Batched JDBC write; replacing a table should target a staging name and be swapped afterwards."""
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    df.write.mode(mode).jdbc(url, name, properties=props)
