"""Writers: exports and versioned tables below the shared folder.

A table that readers use is never overwritten in place and nothing is deleted.
Each write goes to a new version folder whose name sorts by time; a version
counts once Spark's commit marker (``_SUCCESS``) is in it, and readers take the
newest committed version. A failed write therefore leaves the previous version
readable.
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwatch.session import job_dir, shared_dir

COMMITTED = "_SUCCESS"


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(conf), jpath


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a new small text file (fails if it exists): written aside, then renamed."""
    fs, target = _hadoop_fs(spark, path)
    if fs.exists(target):
        raise FileExistsError(path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(path + f".{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    if not fs.rename(tmp, target):
        raise IOError(f"could not commit {path}")


def read_text(spark: SparkSession, path: str) -> str:
    """Content of a small text file on any Hadoop file system."""
    fs, target = _hadoop_fs(spark, path)
    stream = fs.open(target)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def list_names(spark: SparkSession, root: str, suffix: str = ".json") -> list[str]:
    """Names of the files in a folder that end in ``suffix``, sorted; none if there is no folder."""
    fs, path = _hadoop_fs(spark, root)
    if not fs.exists(path):
        return []
    return sorted(n for s in fs.listStatus(path) if (n := s.getPath().getName()).endswith(suffix))


def table_root(spark: SparkSession, name: str, source: str | None = None) -> str:
    """Stable location of a managed table below the shared folder.

    With ``source`` (the folder a job reads from) each source keeps its own copy,
    so reruns over one source are idempotent and never mix with another source.
    """
    root = os.path.join(shared_dir(spark), "cellwatch", "tables", name)
    if source:
        import hashlib
        root = os.path.join(root, hashlib.sha1(os.path.abspath(source).encode("utf-8")).hexdigest()[:16])
    return root


def write_version(spark: SparkSession, df: DataFrame, root: str, partition_by: list[str] | None = None,
                  fmt: str = "parquet") -> str:
    """Write ``df`` as a new, time-ordered version under ``root``; it becomes current on commit."""
    version = os.path.join(root, f"v-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}")
    writer = df.write.mode("errorifexists").format(fmt)
    if fmt == "parquet":
        writer = writer.option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(version)
    return version


def current_version(spark: SparkSession, root: str) -> str | None:
    """The newest version folder of ``root`` that carries the commit marker."""
    fs, path = _hadoop_fs(spark, root)
    if not fs.exists(path):
        return None
    names = sorted((s.getPath().getName() for s in fs.listStatus(path)
                    if s.isDirectory() and s.getPath().getName().startswith("v-")), reverse=True)
    for name in names:
        if fs.exists(_hadoop_fs(spark, os.path.join(root, name, COMMITTED))[1]):
            return os.path.join(root, name)
    return None


def read_current(spark: SparkSession, root: str, schema=None, fmt: str = "parquet") -> DataFrame | None:
    version = current_version(spark, root)
    if version is None:
        return None
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(version)


def write_csv(spark: SparkSession, df: DataFrame, job: str, out_dir: str | None = None, compression: str = "none") -> str:
    """CSV with a header line and no index column, in a new folder; text keeps its white space and times their microseconds."""
    path = out_dir or job_dir(spark, job)
    (df.write.mode("errorifexists").option("compression", compression).option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
     .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
     .csv(path))
    return path


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """What ``write_csv`` wrote, with line breaks, quotes and white space in texts unchanged.

    An empty field is null and a quoted empty one an empty text; Spark tells them
    apart only if its null marker is not empty itself.
    """
    return (spark.read.schema(schema).option("header", True).option("escape", '"').option("multiLine", True).option("nullValue", "\u0000")
            .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").csv(path))


def write_json_lines(spark: SparkSession, df: DataFrame, job: str, out_dir: str | None = None, compression: str = "none") -> str:
    """JSON Lines with ISO-8601 timestamps, in a new folder."""
    path = out_dir or job_dir(spark, job)
    (df.write.mode("errorifexists").option("compression", compression)
     .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
     .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
     .json(path))
    return path


def write_parquet(spark: SparkSession, df: DataFrame, job: str, out_dir: str | None = None,
                  partition_by: list[str] | None = None) -> str:
    path = out_dir or job_dir(spark, job)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, for any Hadoop file system URI."""
    fs, target = _hadoop_fs(spark, path)
    return bool(fs.exists(target))


def rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, s = _hadoop_fs(spark, src)
    _, d = _hadoop_fs(spark, dst)
    parent = d.getParent()
    if not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(s, d):
        raise IOError(f"could not move {src} to {dst}")


def list_dirs(spark: SparkSession, root: str, prefix: str) -> list[str]:
    fs, path = _hadoop_fs(spark, root)
    if not fs.exists(path):
        return []
    return sorted(s.getPath().toString() for s in fs.listStatus(path)
                  if s.isDirectory() and s.getPath().getName().startswith(prefix))


def append_part(spark: SparkSession, df: DataFrame, root: str, partition_by: list[str] | None = None,
                name: str | None = None) -> str:
    """Append ``df`` to an append-only table as one new part folder, ``name`` or a fresh one.

    The part is written under ``_staging`` (ignored by readers) and then renamed
    into place, so a failed run leaves no partial part visible.
    """
    fresh = f"part={uuid.uuid4().hex}"
    staging = os.path.join(root, "_staging", fresh)
    writer = df.write.mode("errorifexists").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(staging)
    final = os.path.join(root, name or fresh)
    rename(spark, staging, final)
    return final


def read_parts(spark: SparkSession, root: str, schema=None, dates: list | None = None,
               date_col: str = "event_date") -> DataFrame | None:
    """All committed parts of an append-only table; ``dates`` prunes to those partitions."""
    parts = list_dirs(spark, root, "part=")
    if not parts:
        return None
    reader = spark.read.option("basePath", root)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(*parts).drop("part")
    if dates is not None:
        df = df.filter(F.col(date_col).isin(dates))
    return df


def create_tables(spark: SparkSession, root: str | None = None) -> dict[str, str]:
    """Declare the six stored tables as empty first versions where none exists yet."""
    from cellwatch.sources.schemas import TABLES
    out = {}
    for name, schema in TABLES.items():
        table = os.path.join(root, name) if root else table_root(spark, name)
        if current_version(spark, table) is None:
            write_version(spark, spark.createDataFrame([], schema), table)
        out[name] = table
    return out
