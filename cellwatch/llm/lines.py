"""Line deduplication by overlapping windows of three lines.

A passage that repeats across documents is found by the hashes of its windows of
consecutive lines. The first occurrence stays; in later ones, every line that a
repeated window covers goes. Prose is often stored with a whole paragraph or
more in one physical line, so a line ends at a line break or a sentence end, and
long sentences are cut further at words picked by their letters. A passage of
sixty words so mostly holds three whole lines, though one without any sentence end
may not.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwatch.llm.text import read, saved

WINDOW_LINES = 3
LINE_ENDS = ("\n", ". ", "? ", "! ", "。", "？", "！")
LONG_LINE = 16
LEAST_PIECE = 8
WHITE_SPACE = " \t\n\r\x0b\f"
UNEVEN_GAPS = ("  ", "\t", "\r", "\x0b", "\f")
MIX = np.uint64(0x9E3779B97F4A7C15)


def pieces(line: str) -> list[str]:
    """A long line cut behind words that their length and last letter pick, so that equal passages are soon cut alike wherever they stand."""
    words, start, found = line.split(" "), 0, []
    last = len(words) - 1
    while (at := start + LEAST_PIECE - 1) < last:
        while at < last and (not (word := words[at]) or (len(word) + (ord(word[-1]) | 32)) % 3):
            at += 1
        found.append(" ".join(words[start:at + 1]) + (" " if at < last else ""))
        start = at + 1
    if start <= last:
        found.append(" ".join(words[start:]))
    return found


def split_lines(text: str) -> list[str]:
    """The lines of a text with what ends them; joined they are the text."""
    mark = "\x1e"
    while mark in text:
        mark += "\x1e"
    for end in LINE_ENDS if not text.isascii() else LINE_ENDS[:4]:
        text = text.replace(end, end + mark)
    lines = []
    for line in text.split(mark):
        if len(line) > LONG_LINE and line.count(" ") > LONG_LINE:
            lines += pieces(line)
        else:
            lines.append(line)
    return lines


def windows(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first line and last line of every window of three lines with words, or of all such lines if there are fewer.

    White space around words and letter case of A-Z do not count. Short lines
    count like long ones, so menus, lists and text without spaces are found too.
    """
    hashes, places, digest = [], [], xxhash.xxh64_intdigest
    # Lines are cut alike in either case, so the text is lower-cased once. Where single spaces part all words, a line needs only its ends stripped.
    text = text.lower() if text.isascii() else text.encode().lower().decode()
    even = not any(gap in text for gap in UNEVEN_GAPS)
    for at, line in enumerate(split_lines(text)):
        if line := line.strip(WHITE_SPACE):
            hashes.append(digest(line if even else b" ".join(line.encode().split())))
            places.append(at)
    lines, at = np.array(hashes, np.uint64), np.array(places, np.int32)
    size = min(WINDOW_LINES, len(lines))
    count = len(lines) - size + 1 if size else 0
    codes = np.zeros(count, np.uint64)
    for k in range(size):
        codes = codes * MIX + lines[k:k + count]
    return codes, at[:count], at[size - 1:] if size else at


def repeats(codes: np.ndarray) -> np.ndarray:
    """True for windows that occur earlier in the same text."""
    if len(set(codes.tolist())) == len(codes):
        return np.zeros(len(codes), bool)
    again = np.ones(len(codes), bool)
    again[np.unique(codes, return_index=True)[1]] = False
    return again


def _window_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [windows(text.as_py() or "") if known else windows("") for text, known in zip(batch["text"], batch["doc_id"].is_valid().to_pylist())]
        if found:
            codes, start, stop = map(np.concatenate, zip(*found))
            again = np.concatenate([repeats(f[0]) for f in found])
            doc_ids = batch["doc_id"].take(pa.array(np.repeat(np.arange(len(found)), [len(f[0]) for f in found])))
            yield pa.RecordBatch.from_arrays([doc_ids, pa.array(codes.view(np.int64)), pa.array(start), pa.array(stop), pa.array(again)],
                                             names=["doc_id", "code", "start", "stop", "again"])


def _drop_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take the covered lines out of ``text``; texts without any are not looked into."""
    for batch in batches:
        at, cut, counts = batch.schema.get_field_index("text"), [], np.zeros(len(batch), np.int64)
        touched = batch["covered"].is_valid()
        for k in np.flatnonzero(touched.to_numpy(zero_copy_only=False)).tolist():
            covered = {line for span in batch["covered"][k].as_py() for line in range(span["start"], span["stop"] + 1)}
            text, counts[k] = batch["text"][k].as_py(), len(covered)
            cut.append(text and "".join(line for n, line in enumerate(split_lines(text)) if n not in covered))
        columns = batch.columns[:-1]
        columns[at] = pc.replace_with_mask(columns[at], touched, pa.array(cut, columns[at].type))
        yield pa.RecordBatch.from_arrays([*columns, pa.array(counts)], names=[*batch.schema.names[:-1], "removed_lines"])


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with repeated passages cut from ``text``, and ``removed_lines``, how many lines went.

    Of equal windows, the one in the smallest ``doc_id``, there the first, stays.
    Null texts stay null, and rows with a null ``doc_id`` stay as they are. Rows
    that share a ``doc_id`` each keep their first, and lose the same lines. Existing columns named
    ``covered`` or ``removed_lines`` are replaced.
    """
    docs = docs.drop("covered", "removed_lines")
    found = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _window_batches, "doc_id long, code long, start int, stop int, again boolean")
    repeated = saved(found.groupBy("code").agg(F.min("doc_id").alias("first"), F.count("*").alias("times"))
                     .where("times > 1").select("code", "first"))
    later = found.join(repeated, "code").where("again or doc_id != first")
    covered = later.groupBy("doc_id").agg(F.collect_set(F.struct("start", "stop")).alias("covered"))
    joined = docs.join(covered, "doc_id", "left").select(*docs.columns, "covered")
    types = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema] + ["removed_lines long"])
    return joined.mapInArrow(_drop_batches, types)


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored document without the passages that an earlier document already holds."""
    return without_repeated_lines(read(spark, data_dir, "documents", "doc_id", "text"))
