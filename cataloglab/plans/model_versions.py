"""Jobs over several saved or trained regressors: choose between two, compare
the newest two, and score a new listing with the newest."""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cataloglab.functions.network import SMALL_SPEC, NetworkSpec
from cataloglab.functions.text import digits_to_int
from cataloglab.operators import features, listing, mlp
from cataloglab.operators import model_data as md
from cataloglab.operators.ordering import number_rows
from cataloglab.operators.statistics import FeatureStatistics, fit_statistics
from cataloglab.plans.model import SPLIT_NAMES
from cataloglab.session import checkpointed, ensure_shipped, output_dir, run_concurrently
from cataloglab.sources import model_store
from cataloglab.sources.tables import episodes_raw, listing_lines, model_tensors, movies_raw, prepared_rows

# The networks to choose from, with their learning rates.
CANDIDATES = {"large": (NetworkSpec(), 1e-4), "small": (SMALL_SPEC, 1e-3)}
SHUFFLE_SEED = 42


def _splits(spark: SparkSession, data_dir: str) -> DataFrame:
    return md.train_val_test_split(md.features_and_label(prepared_rows(spark, data_dir)))


def _error_columns(name: str) -> list:
    error = F.col(name) - F.col("label")
    return [F.avg(error * error).alias(f"mse_{name}"), F.avg(F.abs(error)).alias(f"mae_{name}")]


def choose(val_losses: dict[str, float | None]) -> str:
    """The network with the lower validation error; the smaller one on a tie."""
    loss = {name: float("inf") if v is None or v != v else v for name, v in val_losses.items()}
    return min(loss, key=lambda name: (loss[name], CANDIDATES[name][0].n_values()))


def model_selection(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                    config: mlp.TrainConfig = mlp.TrainConfig()) -> DataFrame:
    """Train both networks on the same splits and save the one with the lower
    validation error under ``out_dir/model``.

    The test rows are scored once, after the choice. One row per network.
    """
    out_dir = out_dir or output_dir(spark, data_dir, "model_selection")
    splits = checkpointed(_splits(spark, data_dir))
    train, validation, test = (splits.where(F.col("split") == s) for s in SPLIT_NAMES)
    ensure_shipped(spark)
    # The two trainings are independent, so their jobs share the cluster.
    results = dict(zip(CANDIDATES, run_concurrently([
        lambda s=spec, r=rate: mlp.fit(train, validation, s, replace(config, learning_rate=r))
        for spec, rate in CANDIDATES.values()])))
    losses = {name: r.history[r.best_epoch - 1]["val_loss"] for name, r in results.items()}
    chosen = choose(losses)
    model_store.save_model(spark, os.path.join(out_dir, "model"), CANDIDATES[chosen][0],
                           results[chosen].params, results[chosen].history)
    scored = mlp.score_models(test, {name: (CANDIDATES[name][0], r.params) for name, r in results.items()},
                              keep=("label",))
    errors = scored.agg(*[c for name in results for c in _error_columns(name)]).first()
    rows = [(name, CANDIDATES[name][0].n_values(), r.epochs_run, losses[name], errors[f"mse_{name}"],
             errors[f"mae_{name}"], name == chosen) for name, r in results.items()]
    return spark.createDataFrame(rows, "network string, parameters bigint, epochs_run int, val_mse double, "
                                       "test_mse double, test_mae double, chosen boolean")


def error_drift(rows: DataFrame, old: dict, new: dict, spec: NetworkSpec = NetworkSpec()) -> DataFrame:
    """Errors of two models per split of ``rows`` and by how much the new one's differ.

    Both models score each row in one pass. A split without rows has n 0 and no errors.
    """
    found = mlp.score_models(rows.where(F.col("split").isin(*SPLIT_NAMES)), {"old": (spec, old), "new": (spec, new)},
                             keep=("split", "label")).groupBy("split").agg(
        F.count(F.lit(1)).alias("n"), *_error_columns("old"), *_error_columns("new"))
    names = rows.sparkSession.createDataFrame([(n,) for n in SPLIT_NAMES], "split string")
    return names.join(found, "split", "left").select(
        "split", F.coalesce("n", F.lit(0)).alias("n"), "mse_old", "mse_new",
        (F.col("mse_new") - F.col("mse_old")).alias("mse_diff"), "mae_old", "mae_new",
        (F.col("mae_new") - F.col("mae_old")).alias("mae_diff"))


def model_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    new, old = model_store.newest_models(model_tensors(spark, data_dir), 2)
    return error_drift(_splits(spark, data_dir), old, new)


def importance(rows: DataFrame, params: dict, names: Sequence[str] = md.FEATURES,
               spec: NetworkSpec = NetworkSpec(), seed: int = SHUFFLE_SEED) -> DataFrame:
    """Rise of a model's squared error when one feature's values change places.

    The complete rows stand in a circle in pseudo-random order; a shuffled
    feature takes the next row's value. So every value is used once, and one
    join of the rows with their neighbours serves all features.
    """
    order = F.xxhash64(F.lit(seed), "key", "features", "label")
    complete = checkpointed(rows.where(md.is_complete(F.col("features"))).withColumn("_order", order))
    n = complete.count()
    placed = checkpointed(number_rows(complete, [F.shiftright("_order", 48)], ["_order", "key"], {"_place": F.lit(True)}))
    following = placed.select(F.when(F.col("_place") == 1, n).otherwise(F.col("_place") - 1).alias("_place"),
                              F.col("features").alias("_next"))

    def shuffled(i: int):
        values = [F.col("_next" if i == k else "features")[k] for k in range(len(names))]
        return F.struct(F.lit(i).alias("changed"), F.array(*values).alias("features"))

    # Number len(names) is the row as it is.
    inputs = placed.join(following, "_place").select(
        "label", F.inline(F.array(*[shuffled(i) for i in range(len(names) + 1)])))
    error = F.col("prediction") - F.col("label")
    found = dict(mlp.score(inputs, spec, params, keep=("changed", "label")).groupBy("changed").agg(
        F.avg(error * error)).collect())
    plain = found.get(len(names))
    result = [(name, n, plain, found.get(i), None if plain is None else found[i] - plain)
              for i, name in enumerate(names)]
    return rows.sparkSession.createDataFrame(
        result, "feature string, n bigint, mse double, mse_shuffled double, importance double")


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much the newest saved model relies on each feature of the prepared rows."""
    params, = model_store.newest_models(model_tensors(spark, data_dir), 1)
    return importance(md.features_and_label(prepared_rows(spark, data_dir)), params)


def listed_episodes(classified: DataFrame) -> DataFrame:
    """Episodes of a parsed listing, dated by their line's tail, with the names
    that joined catalog rows have."""
    return classified.where("has_episode").select(
        "episode_id", "movie_id", "episode_title", "episode_number",
        digits_to_int(F.substring("tail", 1, 4)).alias("release_year_episode"),
        F.col("release_year").alias("release_year_movie"), "title")


def prepare_new(episodes: DataFrame, statistics: FeatureStatistics) -> DataFrame:
    """Model inputs of episodes without a label, prepared with fitted statistics."""
    staged = features.with_season_episode(episodes, dotted=True)
    return md.features_and_label(statistics.apply(staged).withColumn(md.LABEL, F.lit(None).cast("double")))


def new_episode_scoring(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Predict the age of every episode of the listing with the newest saved model.

    The catalog's own rows give all statistics, which are saved under ``out_dir``.
    """
    out_dir = out_dir or output_dir(spark, data_dir, "new_episode_scoring")
    catalog = checkpointed(features.with_season_episode(
        features.clean_and_join(movies_raw(spark, data_dir), episodes_raw(spark, data_dir)), dotted=True))
    statistics = fit_statistics(catalog, os.path.join(out_dir, f"statistics-{uuid.uuid4().hex}"))
    episodes = listed_episodes(listing.classify_lines(listing_lines(spark, data_dir)))
    params, = model_store.newest_models(model_tensors(spark, data_dir), 1)
    return mlp.score(prepare_new(episodes, statistics), NetworkSpec(), params).withColumnRenamed("key", "episode_id")
