"""Language of texts, word by word, from a linear-chain conditional random field.

Each word is judged by its letter groups, among them its first and last letters,
and by the languages in whose lexicon it stands. Learned transitions between
neighbouring words decide where a text changes its language. Forward-backward
gives every word the probability of each language, and a text gets the language
that holds most of its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellwatch.llm.text import codes_of, plain_words, read

SAMPLE_DOCS = 100
LEXICON_SHARE = 20_000
TABLE_BITS = 17
LONGEST_GROUP = 5
PIECE_WORDS = 20
STEPS = 50
STEP_WORDS = 20_000
SLICE_BYTES = 1 << 21
UNKNOWN = "und"


@dataclass
class Model:
    """Weights by hashed letter group, by lexicon and for each change from one language to another."""

    names: list[str]
    lexicon: pa.Array
    member: np.ndarray
    grams: np.ndarray
    lexical: np.ndarray
    change: np.ndarray


def _gram_cells(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Table cells of all letter groups of each word, with a blank before and behind it, and the words they belong to."""
    text = np.frombuffer((" " + "  ".join(words.to_pylist()) + " ").encode() if len(words) else b"", np.uint8)
    word = (np.cumsum(text == 32) - 1) // 2
    cells, owners, code = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], np.zeros(len(text), np.uint64)
    for size in range(1, min(LONGEST_GROUP, len(text)) + 1):
        code = (code[:len(text) - size + 1] << np.uint64(8)) | text[size - 1:]
        inside = word[:len(code)] == word[size - 1:]
        mixed = (code[inside] + np.uint64(size << 48)) * np.uint64(0x9E3779B97F4A7C15)
        cells.append((mixed >> np.uint64(64 - TABLE_BITS)).astype(np.int64))
        owners.append(word[:len(code)][inside])
    return np.concatenate(cells), np.concatenate(owners)


def _sum_by(owners: np.ndarray, values: np.ndarray, count: int) -> np.ndarray:
    """Rows of ``values`` added up by owner."""
    return np.column_stack([np.bincount(owners, values[:, k], count) for k in range(values.shape[1])])


def _chain(scores: np.ndarray, change: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward shares of every word of a row of texts, each scaled to sum to one.

    ``first`` marks the first word of each text, where the past is forgotten, so
    all texts form one chain. The chain is cut into about as many blocks as each
    has words; all blocks advance together. Products of their matrices carry the
    messages from block to block, so a long text costs no more a word than a short one.
    """
    total, kinds = scores.shape
    width = max(1, int(np.sqrt(total)))
    blocks = -(-total // width)
    likely = np.ones((blocks * width, kinds))
    likely[:total] = np.exp(scores - scores.max(axis=1, keepdims=True))
    likely = likely.reshape(blocks, width, kinds)
    fresh = np.ones(blocks * width, bool)
    fresh[:total] = first
    fresh = fresh.reshape(blocks, width)
    step = np.exp(change - change.max())

    def onward(shares: np.ndarray, matrix: np.ndarray, k: int) -> np.ndarray:
        """Shares moved across the border before word ``k`` of each block; a new text starts with equal ones."""
        again = fresh[:, k].reshape(-1, *[1] * (shares.ndim - 1))
        moved = (shares.reshape(-1, kinds) @ matrix).reshape(shares.shape)
        return np.where(again, shares.mean(axis=-1, keepdims=True), moved)

    product = np.broadcast_to(np.eye(kinds), (blocks, kinds, kinds)).copy()
    for k in range(width):
        product = onward(product, step, k) * likely[:, k, None, :]
        product /= product.sum(axis=(1, 2), keepdims=True)
    before, after = np.full((blocks, kinds), 1 / kinds), np.full((blocks, kinds), 1 / kinds)
    for b in range(1, blocks):
        before[b] = before[b - 1] @ product[b - 1]
        before[b] /= before[b].sum()
    for b in range(blocks - 2, -1, -1):
        after[b] = product[b + 1] @ after[b + 1]
        after[b] /= after[b].sum()

    forward, backward = np.empty_like(likely), np.empty_like(likely)
    for k in range(width):
        before = onward(before, step, k) * likely[:, k]
        before /= before.sum(axis=1, keepdims=True)
        forward[:, k] = before
    for k in range(width - 1, -1, -1):
        backward[:, k] = after
        after = onward(after * likely[:, k], step.T, k)
        after /= after.sum(axis=1, keepdims=True)
    return forward.reshape(-1, kinds)[:total], backward.reshape(-1, kinds)[:total]


def word_shares(scores: np.ndarray, change: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Probability of each language for each word, given the whole text around it."""
    forward, backward = _chain(scores, change, first)
    both = forward * backward
    return both / both.sum(axis=1, keepdims=True)


def _word_scores(model: Model, words: pa.Array) -> np.ndarray:
    """Score of each language for each word on its own."""
    cells, owners = _gram_cells(words)
    own = [np.bincount(owners, column[cells], len(words)) for column in model.grams.T]
    return np.column_stack(own) + model.member[codes_of(words, model.lexicon)] @ model.lexical


def _slopes(scores: np.ndarray, change: np.ndarray, truth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slopes of the log-likelihood of the true languages of one text: by the score of each word, and by the changes."""
    forward, backward = _chain(scores, change, np.arange(len(scores)) == 0)
    shares = forward * backward
    shares /= shares.sum(axis=1, keepdims=True)
    step = np.exp(change - change.max())
    onward = np.exp(scores[1:] - scores[1:].max(axis=1, keepdims=True)) * backward[1:]
    total = ((forward[:-1] @ step) * onward).sum(axis=1, keepdims=True)
    return truth - shares, truth[:-1].T @ truth[1:] - step * (forward[:-1].T @ (onward / total))


def train(texts: pa.Array, labels: np.ndarray, names: list[str], lexicon: pa.Array, member: np.ndarray) -> Model:
    """Weights fitted to texts of one language each, by adaptive gradient steps on the conditional log-likelihood.

    The texts are cut into pieces of some ``PIECE_WORDS`` words, shuffled into one
    text that keeps changing its language, so that transitions can be learned too.
    Each step looks at the next ``STEP_WORDS`` words of it.
    """
    kinds = len(names)
    model = Model(names, lexicon, member, np.zeros((1 << TABLE_BITS, kinds)), np.zeros((kinds, kinds)), np.zeros((kinds, kinds)))
    flat, offsets = plain_words(texts)
    if kinds < 2 or not len(flat):
        return model
    rng = np.random.default_rng(0)
    owner = np.repeat(labels, np.diff(offsets))
    piece = np.cumsum((rng.random(len(flat)) < 1 / PIECE_WORDS) | (np.diff(owner, prepend=-1) != 0))
    order = np.argsort(rng.permutation(piece[-1] + 1)[piece], kind="stable")
    flat, truth = flat.take(pa.array(order)), np.eye(kinds)[owner[order]]
    starts = range(0, len(flat), STEP_WORDS)
    weights = [model.grams, model.lexical, model.change]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    for turn in range(1, STEPS + 1):
        start = starts[turn % len(starts)]
        encoded, true = flat.slice(start, STEP_WORDS).dictionary_encode(), truth[start:start + STEP_WORDS]
        words, codes = encoded.dictionary, encoded.indices.to_numpy()
        cells, owners = _gram_cells(words)
        missing, changes = _slopes(_word_scores(model, words)[codes], model.change, true)
        missing = _sum_by(codes, missing, len(words))
        slopes = [_sum_by(cells, missing[owners], 1 << TABLE_BITS), member[codes_of(words, lexicon)].T @ missing, changes]
        for w, slope, (mean, square) in zip(weights, slopes, moments):
            mean += 0.1 * (slope / len(true) - mean)
            square += 0.01 * ((slope / len(true)) ** 2 - square)
            w += 0.1 * (mean / (1 - 0.9 ** turn)) / (np.sqrt(square / (1 - 0.99 ** turn)) + 1e-6)
    return model


def lexicons(labelled: DataFrame) -> DataFrame:
    """Words that make up at least one in ``LEXICON_SHARE`` of all words of a language, counted over every labelled text.

    ``labelled`` holds ``text`` and ``lang``. No language has more than ``LEXICON_SHARE`` such words, however large the corpus.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in pc.unique(batch["lang"]):
                flat, _ = plain_words(batch["text"].filter(pc.equal(batch["lang"], lang)))
                found = flat.value_counts()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang.as_py()] * len(found), pa.string()), found.field("values").cast(pa.string()), found.field("counts")],
                    names=["lang", "word", "n"])

    counts = labelled.select("text", "lang").mapInArrow(count, "lang string, word string, n long")
    words = counts.groupBy("lang", "word").agg(F.sum("n").alias("n"))
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    return words.join(F.broadcast(totals), "lang").where(F.col("n") * LEXICON_SHARE >= F.col("total")).select("lang", "word")


def fit(labelled: DataFrame, sample: int = SAMPLE_DOCS) -> Model | None:
    """The model of all languages in ``labelled`` (``id``, ``text``, ``lang``), or None if there are none.

    Lexicons are counted over all rows. Weights are fitted to at most ``sample`` whole texts per language, picked by hash.
    """
    labelled = labelled.where(F.col("lang").isNotNull())
    order = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    picked = labelled.select("id", "lang").withColumn("place", F.row_number().over(order)).where(F.col("place") <= sample).select("id")
    rows = labelled.join(F.broadcast(picked), "id", "left_semi").select("id", "text", "lang").toArrow().sort_by("id")
    names = sorted(set(rows["lang"].to_pylist()))
    if not names:
        return None
    place = {name: k for k, name in enumerate(names)}
    entries = lexicons(labelled).toArrow()
    words = pc.unique(entries["word"]).sort() if len(entries) else pa.array([], pa.string())
    member = np.zeros((len(words) + 1, len(names)))
    member[codes_of(entries["word"].combine_chunks(), words), [place[x] for x in entries["lang"].to_pylist()]] = 1
    member[0] = 0
    texts = rows["text"].combine_chunks()
    return train(texts, np.array([place[x] for x in rows["lang"].to_pylist()]), names, words, member)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches with about ``SLICE_BYTES`` of text, which bound the memory of the arrays made from them; no text is cut.

    Rows are copied: lower-casing goes wrong on texts that begin inside a larger buffer.
    """
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // SLICE_BYTES, prepend=0)).tolist()
        for start, end in zip([0, *cuts], [*cuts, len(batch)]):
            yield batch.take(pa.array(np.arange(start, end)))


def languages(docs: DataFrame, labelled: DataFrame, sample: int = SAMPLE_DOCS) -> DataFrame:
    """The rows of ``docs`` with the language of their ``text`` and of its parts.

    ``labelled`` holds ``id``, ``text`` and ``lang``. New columns, which replace
    existing ones of these names: ``lang_pred``, the language with most words;
    ``lang_score``, its expected share of the words (0 to 1); ``lang_runs``, the
    stretches of one language as (lang, first_word, n_words), words being runs of
    letters and digits. A text that is null or has no letter is ``und`` with score 0,
    and so is every text if nothing is labelled. Whole texts are read.
    """
    added = ["lang_pred", "lang_score", "lang_runs"]
    shared = docs.sparkSession.sparkContext.broadcast(fit(labelled, sample))
    docs = docs.drop(*added)
    run = pa.struct([("lang", pa.string()), ("first_word", pa.int64()), ("n_words", pa.int64())])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = pa.array((model.names if model else []) + [UNKNOWN], pa.string())
        for batch in _slices(batches):
            flat, offsets = plain_words(batch["text"])
            best, score, ends = np.full(len(batch), len(names) - 1), np.zeros(len(batch)), np.zeros(len(offsets), int)
            label = begin = length = np.zeros(0, np.int64)
            if model and len(flat):
                encoded = flat.dictionary_encode()
                filled, sizes = np.diff(offsets) > 0, np.diff(offsets)
                first = np.zeros(len(flat), bool)
                first[offsets[:-1][filled]] = True
                shares = word_shares(_word_scores(model, encoded.dictionary)[encoded.indices.to_numpy()], model.change, first)
                doc = np.repeat(np.arange(len(batch)), sizes)
                held = _sum_by(doc, shares, len(batch)) / np.maximum(sizes, 1)[:, None]
                best, score = np.where(filled, held.argmax(axis=1), best), np.clip(held.max(axis=1), 0, 1)
                label = shares.argmax(axis=1)
                starts = np.flatnonzero(first | (np.diff(label, prepend=-1) != 0))
                ends = np.searchsorted(starts, offsets)
                label, begin, length = label[starts], starts - offsets[doc[starts]], np.diff(np.append(starts, len(flat)))
            runs = pa.StructArray.from_arrays([names.take(pa.array(label)), pa.array(begin), pa.array(length)], fields=list(run))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, names.take(pa.array(best)), pa.array(score), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), runs)],
                names=[*batch.schema.names, *added])

    kinds = ["lang_pred string", "lang_score double", "lang_runs array<struct<lang:string,first_word:bigint,n_words:bigint>>"]
    out = docs.mapInArrow(judge, ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema] + kinds))
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return out.withColumns({"lang_pred": F.when(lettered, F.col("lang_pred")).otherwise(UNKNOWN),
                            "lang_score": F.when(lettered, F.col("lang_score")).otherwise(0.0)})


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every stored document; a quarter of the ids is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = read(spark, data_dir, "documents", "doc_id", "text", "lang")
    labelled = docs.where(~held_out).select(F.col("doc_id").alias("id"), "text", "lang")
    found = languages(docs.select("doc_id", "text"), labelled)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))
