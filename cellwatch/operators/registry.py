"""Model registry: the latest run, scores, rankings and feature importances.

The registry holds a few rows per training run, so its per-model windows run
on tables the size of the model list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SCORE_COLUMNS = ["model_name", "model_type", "accuracy_percentage", "test_r2", "train_r2", "mae", "rmse"]
# Practicality score per model name; other names get DEFAULT_PRACTICAL.
PRACTICAL = {"Random Forest": 85.0, "XGBoost": 90.0, "LSTM": 70.0}
DEFAULT_PRACTICAL = 75.0
ACCURACY_TARGET = 95.0
# Feature categories by name fragment (case-sensitive, overlapping).
CATEGORY_RULES = [
    ("Rolling", ["rolling"]),
    ("Lag", ["lag"]),
    ("Interaction", ["_interaction", "_ratio"]),
    ("Derived", ["normalized", "zscore", "rate_of_change", "cumulative"]),
]
ORIGINAL_EXCLUDES = ["rolling", "lag", "_interaction", "normalized", "zscore", "rate_of_change"]


def latest_run(registry: DataFrame) -> DataFrame:
    """Rows of the greatest run_id, one per model_name (the smallest result_id)."""
    top = registry.agg(F.max("run_id").alias("_top"))
    newest = registry.crossJoin(F.broadcast(top)).filter(F.col("run_id") == F.col("_top")).drop("_top")
    others = [c for c in registry.columns if c != "model_name"]
    first = F.min_by(F.struct(*[F.col(c) for c in others]), F.col("result_id")).alias("_r")
    return newest.groupBy("model_name").agg(first).select("model_name", *[F.col(f"_r.{c}").alias(c) for c in others])


def active_models(registry: DataFrame) -> DataFrame:
    latest = latest_run(registry)
    exploded = latest.select("run_id", *SCORE_COLUMNS,
                             F.explode_outer("feature_importance").alias("feature", "importance"))
    return exploded.select("run_id", *SCORE_COLUMNS, "feature", "importance")


def _rank(order) -> F.Column:
    return F.row_number().over(Window.orderBy(*order)).cast("int")


def leaderboard(registry: DataFrame) -> DataFrame:
    m = latest_run(registry).select("model_name", "test_r2", "mae", "rmse",
                                    F.col("accuracy_percentage").alias("accuracy"))
    name = F.col("model_name").asc()
    return (m.withColumn("meets_target", F.col("accuracy") > ACCURACY_TARGET)
            .withColumn("rank_accuracy", _rank([F.col("accuracy").desc_nulls_last(), name]))
            .withColumn("rank_r2", _rank([F.col("test_r2").desc_nulls_last(), name]))
            .withColumn("rank_mae", _rank([F.col("mae").asc_nulls_last(), name]))
            .withColumn("rank_rmse", _rank([F.col("rmse").asc_nulls_last(), name])))


def best_models(registry: DataFrame) -> DataFrame:
    m = latest_run(registry)
    name = F.col("model_name")
    return m.agg(
        F.min_by(name, F.struct(-F.col("accuracy_percentage"), name)).alias("best_by_accuracy"),
        F.min_by(name, F.struct(-F.col("test_r2"), name)).alias("best_by_r2"),
        F.min_by(name, F.struct(F.col("mae"), name)).alias("best_by_mae"),
        F.count_if(F.col("accuracy_percentage") > ACCURACY_TARGET).alias("models_above_target"),
        F.avg("accuracy_percentage").alias("mean_accuracy"))


def overfitting(registry: DataFrame, limit: float = 0.1) -> DataFrame:
    m = latest_run(registry)
    gap = F.col("train_r2") - F.col("test_r2")
    return m.select("model_name", "train_r2", "test_r2", gap.alias("gap"), (gap > limit).alias("overfitting"))


def normalised_scores(registry: DataFrame) -> DataFrame:
    m = latest_run(registry)
    all_rows = Window.partitionBy()
    max_mae, max_rmse = F.max("mae").over(all_rows), F.max("rmse").over(all_rows)
    return m.select("model_name", F.col("accuracy_percentage").alias("accuracy_score"),
                    (100 * F.col("test_r2")).alias("r2_score"),
                    (100 - 100 * F.try_divide(F.col("mae"), F.when(max_mae != 0, max_mae))).alias("mae_score"),
                    (100 - 100 * F.try_divide(F.col("rmse"), F.when(max_rmse != 0, max_rmse))).alias("rmse_score"))


def practical_score(name_col: str = "model_name") -> F.Column:
    expr = F.lit(DEFAULT_PRACTICAL)
    for name, score in reversed(PRACTICAL.items()):
        expr = F.when(F.col(name_col) == name, F.lit(score)).otherwise(expr)
    return expr


def recommendation(registry: DataFrame) -> DataFrame:
    m = latest_run(registry)
    perf = (0.4 * F.least(F.lit(100.0), F.col("accuracy_percentage")) + 0.3 * 100 * F.col("test_r2")
            + 0.3 * F.greatest(F.lit(0.0), 100 - 10 * F.col("mae")))
    scored = m.select("model_name", perf.alias("performance"), practical_score().alias("practical"))
    scored = scored.withColumn("overall", 0.7 * F.col("performance") + 0.3 * F.col("practical"))
    scored = scored.withColumn("rank", _rank([F.col("overall").desc_nulls_last(), F.col("model_name").asc()]))
    return scored.withColumn("recommended", F.col("rank") == 1)


def top_features(registry: DataFrame, n: int = 10) -> DataFrame:
    m = latest_run(registry).select("model_name", F.explode("feature_importance").alias("feature", "importance"))
    w = Window.partitionBy("model_name").orderBy(F.col("importance").desc(), F.col("feature").asc())
    return (m.withColumn("position", F.row_number().over(w).cast("int")).filter(F.col("position") <= n)
            .select("model_name", "position", "feature", "importance"))


def _models_with_importances(registry: DataFrame) -> DataFrame:
    return latest_run(registry).filter(F.size(F.coalesce("feature_importance", F.create_map())) > 0) \
        .select("model_name")


def common_features(registry: DataFrame, n: int = 10) -> DataFrame:
    """Features in the top n of every active model that has importances."""
    tops = top_features(registry, n)
    models = _models_with_importances(registry).agg(F.count("*").alias("_m"))
    per = tops.groupBy("feature").agg(F.count_distinct("model_name").alias("_k"),
                                      F.avg("importance").alias("mean_importance"))
    return per.crossJoin(models).filter(F.col("_k") == F.col("_m")).select("feature", "mean_importance")


def importance_rank(registry: DataFrame, n: int = 10) -> DataFrame:
    tops = top_features(registry, n)
    w = Window.partitionBy("model_name").orderBy(F.col("importance").desc())
    ranked = tops.withColumn("rank", F.rank().over(w).cast("int"))
    return (ranked.join(common_features(registry, n).select("feature"), "feature", "left_semi")
            .select("model_name", "feature", "importance", "rank"))


def importance_matrix(registry: DataFrame, n: int = 10) -> DataFrame:
    common = common_features(registry, n).select("feature")
    models = _models_with_importances(registry)
    imp = latest_run(registry).select("model_name", F.explode("feature_importance").alias("feature", "importance"))
    cells = imp.join(models, "model_name", "left_semi").join(common, "feature", "left_semi")
    return cells.groupBy("feature").agg(
        F.map_from_entries(F.collect_list(F.struct("model_name", "importance"))).alias("importances"))


def importance_by_category(registry: DataFrame, n: int = 10) -> DataFrame:
    tops = top_features(registry, n)
    f = F.col("feature")
    cats = []
    for name, fragments in CATEGORY_RULES:
        hit = F.lit(False)
        for frag in fragments:
            hit = hit | f.contains(frag)
        cats.append(F.when(hit, F.lit(name)))
    original = F.lit(True)
    for frag in ORIGINAL_EXCLUDES:
        original = original & ~f.contains(frag)
    cats.append(F.when(original, F.lit("Original")))
    tagged = tops.select("model_name", "importance", F.explode(F.array_compact(F.array(*cats))).alias("category"))
    return tagged.groupBy("model_name", "category").agg(F.count("*").alias("features"),
                                                        F.sum("importance").alias("importance"))


def next_run_rows(registry: DataFrame) -> DataFrame:
    """New active rows: the latest run's models as run max+1, with fresh result ids."""
    latest = latest_run(registry)
    stats = registry.agg(F.max("run_id").alias("_run"), F.max("result_id").alias("_rid"))
    w = Window.orderBy("model_name")
    return (latest.crossJoin(F.broadcast(stats))
            .withColumn("result_id", F.col("_rid") + F.row_number().over(w))
            .withColumn("run_id", F.col("_run") + 1)
            .withColumn("model_type", F.regexp_replace(F.lower("model_name"), " ", "_"))
            .withColumn("created_at", F.localtimestamp())
            .withColumn("is_active", F.lit(True))
            .select(*registry.columns))


def with_active_flag(registry: DataFrame) -> DataFrame:
    """Recompute is_active: true exactly for rows of the greatest run_id."""
    top = registry.agg(F.max("run_id").alias("_top"))
    return (registry.crossJoin(F.broadcast(top))
            .withColumn("is_active", F.col("run_id") == F.col("_top")).drop("_top"))
