"""Vectorised word splitting of Arrow text columns, and small table helpers."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwatch.session import shared_dir

WORD = r"[^ \t\n\x0B\f\r]+"
_ALNUM = bytes(c if 48 <= c < 58 or 97 <= c < 123 or c >= 128 else c + 32 if 65 <= c < 91 else 32 for c in range(256))


def read(spark: SparkSession, data_dir: str, name: str, *columns: str) -> DataFrame:
    """The named columns of a stored table."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet")).select(*columns)


def saved(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder, so that later steps and lost executors start from it."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def training_row(column: str, parts: int):
    """True where ``crc32`` of the id's text leaves a remainder by ``parts``; the other rows are held out."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % parts != 0


def words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words between ASCII white space, A-Z lower-cased, and the offsets at which each text's words begin and end."""
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    flat = lists.flatten()
    full = pc.binary_length(flat).to_numpy(zero_copy_only=False) > 0
    ends = np.concatenate([[0], np.cumsum(full)])
    offsets = lists.offsets.to_numpy()
    return flat.filter(pa.array(full)), ends[offsets - offsets[0]]


def plain_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Like ``words``, but any ASCII character other than a letter or digit separates."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    data = pa.py_buffer(data.to_pybytes().translate(_ALNUM) if data else b"")
    return words(pa.LargeStringArray.from_buffers(len(texts), offsets, data, None, 0, texts.offset))


def codes_of(flat: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Position of each word in ``vocabulary`` plus one, or 0 for other words."""
    encoded = flat.dictionary_encode()
    known = pc.index_in(encoded.dictionary, value_set=vocabulary.cast(encoded.dictionary.type))
    known = (known.fill_null(-1).to_numpy(zero_copy_only=False) + 1).astype(np.int64)
    return known[encoded.indices.to_numpy()] if len(flat) else np.zeros(0, np.int64)
