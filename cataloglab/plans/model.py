"""Model jobs over the stored prepared feature rows: inputs and splits,
training with early stopping, saving, scoring and error metrics.

Training jobs always train. Scoring jobs use the model last saved for the
same rows under the shared folder, and train and save one when there is none.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cataloglab.functions.network import NetworkSpec
from cataloglab.operators import mlp
from cataloglab.operators import model_data as md
from cataloglab.operators import profiling
from cataloglab.session import checkpointed, output_dir, run_concurrently
from cataloglab.sources import model_store
from cataloglab.sources.tables import prepared_rows

SPLIT_NAMES = ("train", "validation", "test")


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return md.features_and_label(prepared_rows(spark, data_dir))


def model_dir(spark: SparkSession, data_dir: str) -> str:
    """Folder of the model for a data folder's present rows: its name holds a
    fingerprint of them, so changed rows never meet an old model."""
    rows = prepared_rows(spark, data_dir)
    mark = rows.agg(F.count("*"), F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)"))).first()
    tag = hashlib.sha1(f"{mark[0]} {mark[1]}".encode()).hexdigest()[:12]
    return os.path.join(output_dir(spark, data_dir, "models"), tag)


def features_and_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rows(spark, data_dir)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return md.train_test_split(_rows(spark, data_dir)).select("key", "split")


def train_val_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return md.train_val_test_split(_rows(spark, data_dir)).select("key", "split")


def _splits(spark: SparkSession, data_dir: str) -> DataFrame:
    return md.train_val_test_split(_rows(spark, data_dir))


def train_and_save(spark: SparkSession, data_dir: str, path: str,
                   config: mlp.TrainConfig = mlp.TrainConfig()) -> mlp.TrainResult:
    """Split, train with early stopping and save the best epoch's model."""
    splits = checkpointed(_splits(spark, data_dir))
    result = mlp.fit(splits.where(F.col("split") == "train"),
                     splits.where(F.col("split") == "validation"), NetworkSpec(), config)
    model_store.save_model(spark, path, NetworkSpec(), result.params, result.history)
    return result


def trained_model(spark: SparkSession, data_dir: str) -> tuple[NetworkSpec, dict, str]:
    """The model saved for ``data_dir``; trains and saves one when absent."""
    path = model_dir(spark, data_dir)
    if not model_store.model_exists(spark, path):
        train_and_save(spark, data_dir, path)
    spec, params = model_store.load_model(spark, path)
    return spec, params, path


def mlp_train(spark: SparkSession, data_dir: str) -> DataFrame:
    result = train_and_save(spark, data_dir, model_dir(spark, data_dir))
    return mlp.tensors_frame(spark, NetworkSpec(), result.params)


def training_history(spark: SparkSession, data_dir: str) -> DataFrame:
    path = model_dir(spark, data_dir)
    train_and_save(spark, data_dir, path)
    return model_store.read_history(spark, path).orderBy("epoch")


def model_persist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, write the model folder and return the tensors read back."""
    path = model_dir(spark, data_dir)
    train_and_save(spark, data_dir, path)
    return model_store.read_tensors(spark, path)


def batch_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    spec, params, _ = trained_model(spark, data_dir)
    return mlp.score(_rows(spark, data_dir), spec, params)


def _test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return md.train_test_split(_rows(spark, data_dir)).where(F.col("split") == "test")


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    spec, params, _ = trained_model(spark, data_dir)
    return metrics_of(mlp.score(_test_rows(spark, data_dir), spec, params, keep=("key", "label")))


def metrics_of(scored: DataFrame) -> DataFrame:
    """mse, mae, rmse and n_test over scored rows; NULL metrics when empty."""
    e = mlp.errors(scored)
    return e.select(F.col("mse").cast("double"), F.col("mae").cast("double"),
                    F.sqrt("mse").alias("rmse"), F.col("n").cast("long").alias("n_test"))


def prediction_sample(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` test rows in split order with actual and predicted age."""
    spec, params, _ = trained_model(spark, data_dir)
    first = _test_rows(spark, data_dir).orderBy(md.split_order(md.SPLIT_SEED)).limit(n)
    return mlp.score(first, spec, params, keep=("key", "label")).select(
        "key", F.col("label").alias("actual"), F.col("prediction").alias("predicted"))


def describe_target_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    splits = _splits(spark, data_dir).where(F.col("split").isin(*SPLIT_NAMES))
    found = profiling.describe(splits, "label", by="split")
    names = spark.createDataFrame([(n,) for n in SPLIT_NAMES], "split string")
    # A split without rows has count 0 and no other figures.
    return names.join(found, "split", "left").fillna(0, ["count"])


def model_training_run(spark: SparkSession, data_dir: str,
                       out_dir: str | None = None) -> DataFrame:
    """Profile the label per split, train with early stopping, save the
    model and its history, and evaluate it on the test split.

    Writes under ``out_dir``: label_by_split, label_histogram, model (with
    its history). Returns one row of split sizes, epochs and test errors.
    """
    out_dir = out_dir or output_dir(spark, data_dir, "model_training_run")
    splits = checkpointed(md.train_val_test_split(_rows(spark, data_dir)))
    by_split = profiling.describe(splits.where(F.col("split").isin(*SPLIT_NAMES)), "label",
                                  by="split")
    run_concurrently([
        lambda: by_split.write.mode("overwrite").parquet(os.path.join(out_dir, "label_by_split")),
        lambda: profiling.histogram(splits, "label").write.mode("overwrite").parquet(
            os.path.join(out_dir, "label_histogram"))])
    result = mlp.fit(splits.where(F.col("split") == "train"),
                     splits.where(F.col("split") == "validation"))
    path = os.path.join(out_dir, "model")
    model_store.save_model(spark, path, NetworkSpec(), result.params, result.history)
    spec, params = model_store.load_model(spark, path)
    test = splits.where(F.col("split") == "test")
    metrics = metrics_of(mlp.score(test, spec, params, keep=("key", "label"))).first()
    sizes = {r.split: r["count"] for r in splits.groupBy("split").count().collect()}
    row = (sizes.get("train", 0), sizes.get("validation", 0), sizes.get("test", 0),
           sizes.get("excluded", 0), result.epochs_run, result.best_epoch,
           metrics.mse, metrics.mae, metrics.rmse)
    return spark.createDataFrame([row], (
        "n_train bigint, n_val bigint, n_test bigint, n_excluded bigint, epochs_run int, "
        "best_epoch int, mse double, mae double, rmse double"))


def model_scoring_run(spark: SparkSession, data_dir: str,
                      out_dir: str | None = None, model_path: str | None = None) -> DataFrame:
    """Score every prepared row with a saved model and write the
    predictions table, replacing an earlier one; returns it read back."""
    out_dir = out_dir or output_dir(spark, data_dir, "model_scoring_run")
    if model_path is None:
        _, _, model_path = trained_model(spark, data_dir)
    spec, params = model_store.load_model(spark, model_path)
    target = os.path.join(out_dir, "predictions")
    mlp.score(_rows(spark, data_dir), spec, params).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


# Equivalent SQL (run by DuckDB in the tests) over the view prepared_rows.
DESCRIBE_TARGET_BY_SPLIT_SQL = f"""
WITH s AS ({md.TRAIN_VAL_TEST_SPLIT_SQL})
SELECT s.split, CAST(count(p.movie_age) AS BIGINT) AS count, avg(p.movie_age) AS mean,
       stddev_samp(p.movie_age) AS std, min(p.movie_age) AS min,
       quantile_cont(p.movie_age, 0.25) AS q25, quantile_cont(p.movie_age, 0.5) AS q50,
       quantile_cont(p.movie_age, 0.75) AS q75, max(p.movie_age) AS max
FROM s JOIN prepared_rows p ON p.episode_id = s.key
WHERE s.split IN ('train', 'validation', 'test')
GROUP BY s.split"""
