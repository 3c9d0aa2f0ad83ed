"""Cleaning of title and episode rows: keep-first deduplication, dropping
rows without required text, and median filling of missing years.

Keep-first is an aggregate of the smallest (ord, row) struct per key rather
than a window partitioned by the key, so every partition combines its own
copies first and a key with very many copies never sorts in one task.
Medians are scalar subqueries: computed once, then used as a constant by
every task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def dedupe_keep_first(df: DataFrame, key: str, order: str = "ord") -> DataFrame:
    """Keep, for each key, the row with the smallest ``order`` value."""
    others = [c for c in df.columns if c not in (key, order)]
    first = F.min(F.struct(F.col(order), *[F.col(c) for c in others])).alias("_first")
    kept = df.groupBy(key).agg(first)
    return kept.select(*[F.col(key) if c == key else F.col(f"_first.{c}").alias(c)
                         for c in df.columns])


def drop_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows where any of ``columns`` is NULL; empty strings stay."""
    return df.dropna(how="any", subset=list(columns))


def median_of(df: DataFrame, column: str, approx: bool = False,
              accuracy: int = 10000) -> Column:
    """Scalar subquery: the median of the non-NULL values of ``column``.

    Exact by default (mean of the two middle values for an even count).
    ``approx`` uses a quantile sketch whose rank error is about
    1/``accuracy``; use it for columns with very many distinct values.
    """
    values = F.col(column).cast("double")
    if approx:
        return df.select(F.percentile_approx(values, 0.5, accuracy)).scalar()
    return df.select(F.median(values)).scalar()


def median_impute(df: DataFrame, column: str, approx: bool = False) -> DataFrame:
    """Replace NULLs of ``column`` by its median; the column becomes DOUBLE.

    When the column holds no value at all, NULLs stay NULL.
    """
    med = median_of(df, column, approx=approx)
    return df.withColumn(column, F.coalesce(F.col(column).cast("double"), med))


def clean_movies(movies: DataFrame) -> DataFrame:
    """Keep-first per movie_id, drop NULL titles, fill years with the
    survivors' median: (movie_id, title, release_year DOUBLE, additional_info)."""
    kept = drop_missing(dedupe_keep_first(movies, "movie_id"), ["title"])
    filled = median_impute(kept, "release_year")
    return filled.select("movie_id", "title", "release_year", "additional_info")


def clean_episodes(episodes: DataFrame) -> DataFrame:
    """Keep-first per episode_id, drop rows without title or number, fill
    years with the survivors' median. Orphans and NULL parents stay."""
    kept = drop_missing(dedupe_keep_first(episodes, "episode_id"),
                        ["episode_title", "episode_number"])
    filled = median_impute(kept, "release_year")
    return filled.select("episode_id", "movie_id", "episode_title",
                         "episode_number", "release_year")


def cleaning_audit(movies: DataFrame, episodes: DataFrame) -> DataFrame:
    """Per table: rows in, rows left after cleaning and rows removed."""
    def audit(name: str, raw: DataFrame, clean: DataFrame) -> DataFrame:
        rows_in = raw.select(F.count(F.lit(1))).scalar()
        rows_out = clean.select(F.count(F.lit(1))).scalar()
        return raw.sparkSession.range(1).select(
            F.lit(name).alias("table_name"), rows_in.alias("rows_in"),
            rows_out.alias("rows_out"), (rows_in - rows_out).alias("removed"))

    return audit("movies", movies, clean_movies(movies)).unionByName(
        audit("episodes", episodes, clean_episodes(episodes)))


# Equivalent SQL (run by DuckDB in the tests) over the views movies_raw and episodes_raw.
DEDUPE_KEEP_FIRST_SQL = """
SELECT ord, episode_id, movie_id, episode_title, episode_number, release_year
FROM (SELECT *, row_number() OVER (PARTITION BY episode_id ORDER BY ord) AS rn
      FROM episodes_raw) t
WHERE rn = 1
"""

DROP_MISSING_SQL = """
SELECT * FROM episodes_raw
WHERE episode_title IS NOT NULL AND episode_number IS NOT NULL
"""

MEDIAN_IMPUTE_SQL = """
SELECT ord, movie_id,
       coalesce(CAST(release_year AS DOUBLE),
                (SELECT CAST(median(release_year) AS DOUBLE) FROM movies_raw)) AS release_year
FROM movies_raw
"""

CLEAN_MOVIES_SQL = """
WITH kept AS (
  SELECT movie_id, title, release_year, additional_info
  FROM (SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY ord) AS rn
        FROM movies_raw) t
  WHERE rn = 1 AND title IS NOT NULL)
SELECT movie_id, title,
       coalesce(CAST(release_year AS DOUBLE),
                (SELECT CAST(median(release_year) AS DOUBLE) FROM kept)) AS release_year,
       additional_info
FROM kept
"""

CLEAN_EPISODES_SQL = """
WITH kept AS (
  SELECT episode_id, movie_id, episode_title, episode_number, release_year
  FROM (SELECT *, row_number() OVER (PARTITION BY episode_id ORDER BY ord) AS rn
        FROM episodes_raw) t
  WHERE rn = 1 AND episode_title IS NOT NULL AND episode_number IS NOT NULL)
SELECT episode_id, movie_id, episode_title, episode_number,
       coalesce(CAST(release_year AS DOUBLE),
                (SELECT CAST(median(release_year) AS DOUBLE) FROM kept)) AS release_year
FROM kept
"""

CLEANING_AUDIT_SQL = f"""
WITH cm AS ({CLEAN_MOVIES_SQL}), ce AS ({CLEAN_EPISODES_SQL})
SELECT 'movies' AS table_name,
       (SELECT CAST(count(*) AS BIGINT) FROM movies_raw) AS rows_in,
       (SELECT CAST(count(*) AS BIGINT) FROM cm) AS rows_out,
       (SELECT CAST(count(*) AS BIGINT) FROM movies_raw) - (SELECT CAST(count(*) AS BIGINT) FROM cm) AS removed
UNION ALL
SELECT 'episodes',
       (SELECT CAST(count(*) AS BIGINT) FROM episodes_raw),
       (SELECT CAST(count(*) AS BIGINT) FROM ce),
       (SELECT CAST(count(*) AS BIGINT) FROM episodes_raw) - (SELECT CAST(count(*) AS BIGINT) FROM ce)
"""
