"""The loaded catalog: title and episode tables, published as one version.

Rows are written to folders of their own. One small row added to
``published`` then names the folders that make up both tables, so readers see
the earlier pair of tables until the new one is complete, and an append writes
only the new rows. Folders of earlier versions stay for readers that still
use them; remove them when no job runs.
"""

from __future__ import annotations

import os
import time
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cataloglab.sources.tables import EPISODES_RAW, MOVIES_RAW

CATALOG_TABLES = {"movies": MOVIES_RAW, "episodes": EPISODES_RAW}
PUBLISHED = "published_at bigint, movies array<string>, episodes array<string>"


def write_rows(df: DataFrame, root: str, name: str) -> str:
    """Write rows of a catalog table to a new folder, not yet part of any
    version; returns the folder's name under ``root``."""
    folder = f"{name}-{uuid.uuid4().hex}"
    df.select(*CATALOG_TABLES[name].names).write.parquet(os.path.join(root, folder))
    return folder


def publish(spark: SparkSession, root: str, movies: Sequence[str], episodes: Sequence[str]) -> None:
    """Make these folders the current tables, both at once."""
    row = (time.time_ns(), list(movies), list(episodes))
    spark.createDataFrame([row], PUBLISHED).coalesce(1).write.mode("append").json(
        os.path.join(root, "published"))


def published(spark: SparkSession, root: str) -> dict[str, list[str]]:
    """The folders of both current tables; raises when none were published."""
    try:
        last = spark.read.schema(PUBLISHED).json(os.path.join(root, "published")).orderBy(
            F.desc("published_at")).first()
    except AnalysisException:
        last = None
    if last is None:
        raise FileNotFoundError(f"no catalog under {root}")
    return {"movies": last.movies or [], "episodes": last.episodes or []}


def replace_tables(spark: SparkSession, root: str, movies: DataFrame, episodes: DataFrame) -> None:
    """Write new versions of both tables, titles first, and publish them."""
    folders = [write_rows(movies, root, "movies")], [write_rows(episodes, root, "episodes")]
    publish(spark, root, *folders)


def append_rows(spark: SparkSession, root: str, movies: DataFrame, episodes: DataFrame) -> None:
    """Add rows to both tables; the rows they hold already are not rewritten."""
    now = published(spark, root)
    new = {"movies": write_rows(movies, root, "movies"), "episodes": write_rows(episodes, root, "episodes")}
    publish(spark, root, *([*now[name], new[name]] for name in ("movies", "episodes")))


def reset_tables(spark: SparkSession, root: str) -> None:
    """Make both tables empty ones."""
    publish(spark, root, [], [])


def scan_table(spark: SparkSession, root: str, name: str,
               columns: Sequence[str] | None = None) -> DataFrame:
    """Read a current table with its fixed schema, optionally only some columns."""
    folders = published(spark, root)[name]
    schema = CATALOG_TABLES[name]
    df = (spark.read.schema(schema).parquet(*(os.path.join(root, f) for f in folders))
          if folders else spark.createDataFrame([], schema))
    return df.select(*columns) if columns else df
