"""Feature statistics fitted on one table, saved, and applied to others.

A model expects features prepared as its training rows were: numbers scaled by
the same means and deviations, texts replaced by the same shares. The
statistics are written once; applying them never changes them.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cataloglab.operators.features import SCALED_COLUMNS
from cataloglab.operators.joins import spread_left_join

TEXT_COLUMNS = ("title", "episode_title")


@dataclass(frozen=True)
class FeatureStatistics:
    """``scales`` maps a column to its mean and population deviation (None without
    values); ``shares`` has a row (column, value, share) for each text."""
    scales: dict[str, tuple[float | None, float | None]]
    shares: DataFrame

    def apply(self, rows: DataFrame, suffix: str = "_freq_enc") -> DataFrame:
        """Scale the numbers of ``rows`` and add each text's share as a column.

        A constant column only loses its mean. A text that the fitted rows lack
        has share 0; a missing one stays missing. Texts compare exactly.
        """
        scaled = {}
        for name, (mean, deviation) in self.scales.items():
            scaled[name] = (F.col(name).cast("double") - F.lit(mean).cast("double")) / F.lit(deviation or 1.0)
        out = rows.withColumns(scaled)
        for name in [r.column for r in self.shares.select("column").distinct().collect()] or TEXT_COLUMNS:
            known = self.shares.where(F.col("column") == name).select(
                F.col("value").alias(name), F.col("share").alias("_share"))
            out = spread_left_join(out, known, name).withColumn(
                f"{name}{suffix}", F.when(F.col(name).isNotNull(), F.coalesce("_share", F.lit(0.0)))).drop("_share")
        return out


def fit_statistics(rows: DataFrame, path: str, scaled: Sequence[str] = SCALED_COLUMNS,
                   texts: Sequence[str] = TEXT_COLUMNS) -> FeatureStatistics:
    """Statistics over all of ``rows``, written to the new folder ``path``.

    Means and deviations leave NULLs out; shares divide by all rows.
    """
    spark = rows.sparkSession
    sums = rows.agg(*[f(F.col(c).cast("double")).alias(f"{kind} {c}") for c in scaled
                      for kind, f in (("mean", F.avg), ("deviation", F.stddev_pop))]).first()
    spark.createDataFrame([(c, sums[f"mean {c}"], sums[f"deviation {c}"]) for c in scaled],
                          "column string, mean double, deviation double").coalesce(1).write.parquet(
        os.path.join(path, "scales"))
    total = rows.select(F.count(F.lit(1)).cast("double")).scalar()
    counted = [rows.where(F.col(c).isNotNull()).groupBy(F.col(c).alias("value")).agg(
        (F.count(F.lit(1)) / total).alias("share")).select(F.lit(c).alias("column"), "value", "share") for c in texts]
    shares = counted[0]
    for more in counted[1:]:
        shares = shares.unionByName(more)
    shares.write.parquet(os.path.join(path, "shares"))
    return read_statistics(spark, path)


def read_statistics(spark: SparkSession, path: str) -> FeatureStatistics:
    scales = spark.read.parquet(os.path.join(path, "scales")).collect()
    return FeatureStatistics({r["column"]: (r.mean, r.deviation) for r in scales},
                             spark.read.parquet(os.path.join(path, "shares")))
