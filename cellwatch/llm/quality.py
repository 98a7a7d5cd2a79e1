"""Quality rules with risk-controlled thresholds.

Fixed rules reject documents that are too short or repeat themselves. Further
cutoffs are learned for every language: of the documents labelled good, a cutoff
may reject a set share at most. An exact binomial bound on the labelled documents
must confirm this for each cutoff, corrected for the number of cutoffs tested.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellwatch.llm.text import read, saved

LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
RISK = 0.02
ERROR = 0.05
CUTOFFS = (0.01, 0.02, 0.05, 0.1, 0.2, 0.3, 0.5)
MOST_BROADCAST_STRATA = 100_000
SPACES = " \t\n\x0B\f\r"

# What each learned rule measures; a document above the cutoff is rejected.
RULES = {
    "symbols": "n_symbols / greatest(word_chars, 1)",
    "repeated_lines": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
}


def measured(docs: DataFrame) -> DataFrame:
    """``docs`` without ``text``, with its measures.

    Words stand between ASCII white space. ``n_repeat_words`` counts the words
    in three-word windows that occur twice or more. Sorting the windows by their
    64-bit hashes makes equal ones neighbours. Null texts have no words.
    """
    names = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]
    kept = [c for c in docs.columns if c not in ("text", *names)]
    text = F.coalesce("text", F.lit(""))
    bare = F.btrim(text, F.lit(SPACES))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    split = docs.select(*kept, F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, f"[{SPACES}]+")).alias("words"),
                        lines.alias("lines"), F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"))
    coded = split.select(
        *kept, F.size("words").cast("long").alias("n_words"), F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        "n_symbols", F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.expr("""sort_array(transform(slice(words, 1, greatest(size(words) - 2, 0)), (word, at) ->
            named_struct('hash', xxhash64(word, get(words, at + 1), get(words, at + 2)), 'at', bigint(at))))""").alias("codes"))
    places = F.expr("""sort_array(transform(filter(codes, (code, at) ->
        code.hash = get(codes, at - 1).hash or code.hash = get(codes, at + 1).hash), code -> code.at))""")
    covered = F.expr("""aggregate(places, named_struct('end', 0L, 'total', 0L), (state, place) ->
        named_struct('end', place + 3, 'total', state.total + place + 3 - greatest(state.end, place)), state -> state.total)""")
    return coded.withColumn("places", places).select(*kept, *names[:-1], covered.alias(names[-1]))


def binomial_log_tail(hits: Column, trials: Column, rate: float) -> Column:
    """Natural log of the chance of at most ``hits`` successes in ``trials`` with success rate ``rate``, exact.

    Steps from each probability to the next and keeps the sum in units of the latest.
    """
    odds = rate / (1 - rate)
    start = F.struct((trials * F.log1p(F.lit(-rate))).alias("log"), F.lit(1.0).alias("sum"))

    def step(state, k):
        ratio = (trials - k + 1) / k * odds
        return F.struct((state["log"] + F.log(ratio)).alias("log"), (1 + state["sum"] / ratio).alias("sum"))

    counts = F.when(hits > 0, F.sequence(F.lit(1).cast("long"), hits)).otherwise(F.array().cast("array<bigint>"))
    return F.aggregate(counts, start, step, lambda state: state["log"] + F.log(state["sum"]))


def learned_cutoffs(good: DataFrame, stratum: str, risk: float = RISK, error: float = ERROR) -> DataFrame:
    """The lowest safe cutoff of every rule per stratum; null where no cutoff is proven safe.

    ``good`` holds the measures of documents that should be kept. With
    probability 1 - ``error``, all cutoffs of all strata together keep their
    promise: the rules of a stratum reject at most ``risk`` of such documents.
    """
    tested = F.explode(F.array(*[F.struct(F.lit(rule).alias("rule"), F.lit(cut).alias("cutoff"), (F.expr(value) > cut).cast("long").alias("hit"))
                                 for rule, value in RULES.items() for cut in CUTOFFS]))
    counts = (good.select(F.col(stratum).alias("stratum"), tested.alias("test")).groupBy("stratum", "test.rule", "test.cutoff")
              .agg(F.count("*").alias("trials"), F.sum("test.hit").alias("hits")).withColumn("tests", F.count("*").over(Window.partitionBy())))
    share = risk / len(RULES)
    tail = F.when(F.col("hits") <= share * F.col("trials"), binomial_log_tail(F.col("hits"), F.col("trials"), share))
    safe = F.min(F.when(tail <= F.log(F.lit(error) / F.col("tests")), F.col("cutoff")))
    return counts.groupBy("stratum").pivot("rule", list(RULES)).agg(safe)


def judged(docs: DataFrame, labels: DataFrame, stratum: str = "lang") -> DataFrame:
    """Measures of every document, ``base_failed`` and ``kept``.

    ``labels`` marks good documents with ``quality`` 1. Documents of a stratum
    without enough labels meet the fixed rules only; a null stratum is one of
    its own. Rows that share a ``doc_id`` are judged each on its own.
    """
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    measures = saved(measured(docs.select("doc_id", "text", stratum)).withColumn("base_failed", failed))
    good = labels.where("quality = 1").select("doc_id").distinct()
    cutoffs = saved(learned_cutoffs(measures.where("not base_failed").join(good, "doc_id"), stratum))
    small = F.broadcast(cutoffs) if cutoffs.count() <= MOST_BROADCAST_STRATA else cutoffs
    above = reduce(lambda a, b: a | b, [F.coalesce(F.expr(value) > F.col(rule), F.lit(False)) for rule, value in RULES.items()])
    return (measures.join(small, F.col(stratum).eqNullSafe(F.col("stratum")), "left")
            .withColumn("kept", ~F.col("base_failed") & ~above).drop("stratum", *RULES))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict for every stored document."""
    return judged(read(spark, data_dir, "documents", "doc_id", "text", "lang"), read(spark, data_dir, "labels", "doc_id", "quality")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
