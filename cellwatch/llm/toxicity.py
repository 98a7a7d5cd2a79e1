"""Toxicity scores from class-conditional Kneser-Ney models.

Two letter models, one of toxic and one of ordinary words, are fitted on
labelled documents. Both fall back to the same shared counts, so an expression
that neither class knows well says little. Working on letters, they also know
inflected forms of an insult that never occurred in training. A document is
judged by its length-normalised log-likelihood ratio, over all its words and
over the most toxic sixtieth of them, so a few insults show in a long text.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwatch.llm.text import plain_words, read, training_row

ORDER = 6
DISCOUNT = 0.75
TOP_PART = 60
SAMPLE_DOCS = 3000
START, END = "\x02", "\x03"


def _grams(word: str) -> Iterator[str]:
    """Every letter of the word, and its end, behind the letters before it."""
    padded = START * (ORDER - 1) + word + END
    return (padded[k:k + ORDER] for k in range(len(padded) - ORDER + 1))


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Letter runs of all words by class and fold."""
    for batch in batches:
        flat, offsets = plain_words(batch["text"])
        group = np.repeat(batch["toxic"].to_numpy() * 2 + batch["fold"].to_numpy(), np.diff(offsets))
        for key in np.unique(group).tolist():
            counts = Counter()
            for entry in flat.filter(pa.array(group == key)).value_counts().to_pylist():
                for gram in _grams(entry["values"]):
                    counts[gram] += entry["counts"]
            yield pa.RecordBatch.from_arrays(
                [pa.array([key] * len(counts), pa.int32()), pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())],
                names=["key", "gram", "n"])


def log_ratios(toxic: Counter, ordinary: Counter) -> dict[str, float]:
    """log P(letter | letters before it) of the toxic model minus that of the ordinary one.

    Keys are full letter runs, and their contexts for letters that follow a
    context in neither class. Both models take the same lower orders: the share
    of different letters in front of a run, counted over both classes.
    """
    shared = [defaultdict(int) for _ in range(ORDER)]
    grams = set(toxic) | set(ordinary)
    for length in range(ORDER - 1, 0, -1):
        for gram in grams:
            shared[length][gram[1:]] += 1
        grams = set(shared[length])
    totals, kinds = defaultdict(int), defaultdict(int)
    for length in range(1, ORDER):
        for gram, n in shared[length].items():
            totals[length, gram[:-1]] += n
            kinds[length, gram[:-1]] += 1

    def lower(gram: str) -> float:
        if not gram:
            return 1 / (1 + len(shared[1]))
        total = totals.get((len(gram), gram[:-1]), 0)
        if not total:
            return lower(gram[1:])
        own = max(shared[len(gram)].get(gram, 0) - DISCOUNT, 0)
        return (own + DISCOUNT * kinds[len(gram), gram[:-1]] * lower(gram[1:])) / total

    classes = []
    for counts in (toxic, ordinary):
        total, kind = Counter(), Counter()
        for gram, n in counts.items():
            total[gram[:-1]] += n
            kind[gram[:-1]] += 1
        classes.append((counts, total, kind))
    ratios = {}
    for gram in set(toxic) | set(ordinary):
        back, logs, spare = lower(gram[1:]), [], []
        for counts, total, kind in classes:
            n = total[gram[:-1]]
            keep = DISCOUNT * kind[gram[:-1]] / n if n else 1.0
            logs.append(math.log((max(counts[gram] - DISCOUNT, 0) / n if n else 0.0) + keep * back))
            spare.append(math.log(keep))
        ratios[gram] = logs[0] - logs[1]
        ratios[gram[:-1]] = spare[0] - spare[1]
    return ratios


def _features(texts: pa.Array, ratios: dict[str, float]) -> np.ndarray:
    """Mean log-likelihood ratio per word: of the whole text and of the most toxic of every ``TOP_PART`` words."""
    flat, offsets = plain_words(texts)
    encoded = flat.dictionary_encode()
    by_word = np.array([sum(ratios.get(g) or ratios.get(g[:-1], 0.0) for g in _grams(w)) for w in encoded.dictionary.to_pylist()] or [0.0])
    values = by_word[encoded.indices.to_numpy()] if len(flat) else np.zeros(0)
    out = np.zeros((len(texts), 2))
    for d, (a, b) in enumerate(zip(offsets.tolist(), offsets[1:].tolist())):
        if b > a:
            top = max(1, (b - a) // TOP_PART)
            out[d] = values[a:b].mean(), np.partition(values[a:b], b - a - top)[-top:].mean()
    return out


def _logistic(x: np.ndarray, y: np.ndarray, steps: int = 50) -> np.ndarray:
    """Weights (last: constant) of a ridge logistic regression by Newton's method; both classes weigh the same."""
    x = np.column_stack([x, np.ones(len(x))])
    share = np.where(y == 1, 0.5 / max(1, (y == 1).sum()), 0.5 / max(1, (y == 0).sum())) * len(y)
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (share * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w))
        w = w - np.linalg.solve(hessian, x.T @ (share * (p - y)) + 0.1 * w)
    return w


def fit(labelled: DataFrame) -> tuple[dict[str, float], list[float]]:
    """Letter ratios and the weights that turn a document's features into a score.

    ``labelled`` holds ``text`` and ``toxic`` (0 or 1) of at most a few thousand
    documents. For the weights, each half of them is measured with ratios from
    the other half; the final ratios come from all.
    """
    labelled = labelled.select("text", F.col("toxic").cast("int").alias("toxic"),
                               F.pmod(F.xxhash64("text"), F.lit(2)).cast("int").alias("fold"))
    counted = (labelled.mapInArrow(_count_batches, "key int, gram string, n long")
               .groupBy("key", "gram").agg(F.sum("n").alias("n")).toArrow())
    counts = [Counter() for _ in range(4)]
    for key, gram, n in zip(*(counted[c].to_pylist() for c in ("key", "gram", "n"))):
        counts[key][gram] += n
    halves = labelled.sparkSession.sparkContext.broadcast([log_ratios(counts[2 + f], counts[f]) for f in (1, 0)])

    def measure(batches):
        for batch in batches:
            fold = batch["fold"].to_numpy()
            x = np.where(fold[:, None] == 0, *(_features(batch["text"], ratios) for ratios in halves.value))
            yield pa.RecordBatch.from_arrays([pa.array(x[:, 0]), pa.array(x[:, 1]), batch["toxic"]], names=["whole", "top", "toxic"])

    seen = labelled.mapInArrow(measure, "whole double, top double, toxic int").toPandas()
    weights = _logistic(seen[["whole", "top"]].to_numpy(), seen["toxic"].to_numpy())
    return log_ratios(counts[2] + counts[3], counts[0] + counts[1]), weights.tolist()


def training_sample(docs: DataFrame, labels: DataFrame, size: int = SAMPLE_DOCS) -> DataFrame:
    """Texts and labels of at most ``size`` training documents per class, picked by hash; a fifth of all ids is held out."""
    known = labels.where(F.col("toxic").isin(0, 1) & training_row("doc_id", 5)).select(F.col("doc_id").alias("id"), "toxic")
    picked = [known.where(F.col("toxic") == c).orderBy(F.xxhash64("id"), "id").limit(size) for c in (0, 1)]
    return docs.select("doc_id", "text").join(F.broadcast(picked[0].union(picked[1])), F.col("doc_id") == F.col("id")).select("text", "toxic")


def toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCS) -> DataFrame:
    """The rows of ``docs`` with a ``toxicity`` between 0 and 1; 0.5 and more means toxic.

    ``labels`` marks toxic documents with 1 and ordinary ones with 0; rows with
    another or no mark are left out. The model is fitted on at most ``sample``
    labelled documents per class and then reads every whole text. Null and empty
    texts get the score of a text without evidence. Without any usable label all
    scores are 0. An existing column ``toxicity`` is replaced.
    """
    ratios, weights = fit(training_sample(docs, labels, sample))
    model = docs.sparkSession.sparkContext.broadcast((ratios, np.array(weights)))
    docs = docs.drop("toxicity")

    def score(batches):
        ratios, weights = model.value
        for batch in batches:
            x = _features(batch["text"], ratios)
            p = 1 / (1 + np.exp(-np.clip(x @ weights[:-1] + weights[-1], -30, 30)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(p if len(ratios) else np.zeros(len(batch)))],
                                             names=[*batch.schema.names, "toxicity"])

    return docs.mapInArrow(score, _with_score(docs))


def _with_score(docs: DataFrame) -> str:
    return ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema] + ["toxicity double"])


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every stored document, with the label it predicts and whether its id was held out from training."""
    scored = toxicity(read(spark, data_dir, "documents", "doc_id", "text"), read(spark, data_dir, "labels", "doc_id", "toxic"))
    return scored.select("doc_id", (~training_row("doc_id", 5)).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents whose toxicity is below 0.5, unchanged."""
    return toxicity(docs, labels).where("toxicity < 0.5").select(docs.columns)
