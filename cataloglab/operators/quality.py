"""Checks on the title and episode tables before they are loaded.

Key counts are partial aggregates, so a key repeated on a large share of the
rows costs one small row per partition before the shuffle. Rows are matched
back to their repeated keys with a join that adaptive execution turns into
a broadcast when the set of repeated keys is small, and splits when a key
is skewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_TITLE_CHARS = 255
MAX_EPISODE_NUMBER_CHARS = 10


def repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """Keys occurring on more than one row, NULL counting as one key:
    (key, copies)."""
    return (df.groupBy(key).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def duplicate_key_rows(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Every row whose key repeats, all copies included:
    (table_name, ord, id, copies)."""
    rep = repeated_keys(df, key).withColumnRenamed(key, "_key")
    rows = df.select("ord", F.col(key).alias("id"))
    joined = rows.join(rep, rows["id"].eqNullSafe(rep["_key"]), "inner")
    return joined.select(F.lit(table_name).alias("table_name"), "ord", "id",
                         F.col("copies").cast("long").alias("copies"))


def duplicate_rows(movies: DataFrame, episodes: DataFrame) -> DataFrame:
    """Rows of either table whose id occurs more than once."""
    return duplicate_key_rows(movies, "movie_id", "movies").unionByName(
        duplicate_key_rows(episodes, "episode_id", "episodes"))


def _duplicate_row_count(df: DataFrame, key: str) -> DataFrame:
    return repeated_keys(df, key).agg(
        F.coalesce(F.sum("copies"), F.lit(0)).cast("long").alias("n"))


def orphan_episodes(episodes: DataFrame, movies: DataFrame) -> DataFrame:
    """Episode rows with a NULL movie_id or one that no title row has.

    An anti join keeps rows whose key matches nothing, and a NULL key
    matches nothing, so NULL parents are returned as orphans.
    """
    parents = movies.select("movie_id").where(F.col("movie_id").isNotNull())
    return (episodes.join(parents, "movie_id", "left_anti")
            .select("ord", "episode_id", "movie_id"))


def constraint_violations(movies: DataFrame, episodes: DataFrame) -> DataFrame:
    """Rows breaking each key, not-null, length and parent rule.

    Eight rows (table_name, rule, violations), zeros included. A NULL
    movie_id in an episode passes the parent rule. Each table is summarised
    by one aggregate (plus one key count), then unpivoted into rule rows.
    """
    parents = movies.select("movie_id").where(F.col("movie_id").isNotNull())
    missing = (episodes.where(F.col("movie_id").isNotNull())
               .join(parents, "movie_id", "left_anti")
               .select(F.count(F.lit(1))).scalar())
    movie_dups = _duplicate_row_count(movies, "movie_id").select("n").scalar()
    episode_dups = _duplicate_row_count(episodes, "episode_id").select("n").scalar()
    m = movies.agg(
        movie_dups.cast("long").alias("duplicate_key"),
        F.count_if(F.col("movie_id").isNull()).cast("long").alias("null_key"),
        F.count_if(F.col("title").isNull()).cast("long").alias("null_title"),
        F.count_if(F.char_length("title") > MAX_TITLE_CHARS).cast("long").alias("long_title"),
    )
    e = episodes.agg(
        episode_dups.cast("long").alias("duplicate_key"),
        F.count_if(F.col("episode_id").isNull()).cast("long").alias("null_key"),
        F.count_if(F.char_length("episode_number") > MAX_EPISODE_NUMBER_CHARS)
        .cast("long").alias("long_episode_number"),
        missing.cast("long").alias("missing_parent"),
    )

    def rules(table: str, summary: DataFrame) -> DataFrame:
        return summary.unpivot([], summary.columns, "rule", "violations").select(
            F.lit(table).alias("table_name"), "rule", "violations")

    return rules("movies", m).unionByName(rules("episodes", e))


def table_preview(df: DataFrame, n: int = 5, order: str = "ord") -> DataFrame:
    """The ``n`` rows first in file order, every column unchanged."""
    return df.orderBy(F.asc_nulls_last(order)).limit(n)


def load_report(movies: DataFrame, episodes: DataFrame) -> DataFrame:
    """One row: title rows, episode rows and orphan episode rows."""
    n_movies = movies.select(F.count(F.lit(1))).scalar()
    n_episodes = episodes.select(F.count(F.lit(1))).scalar()
    n_orphans = orphan_episodes(episodes, movies).select(F.count(F.lit(1))).scalar()
    return movies.sparkSession.range(1).select(
        n_movies.cast("long").alias("total_movies"),
        n_episodes.cast("long").alias("total_episodes"),
        n_orphans.cast("long").alias("orphan_episodes"))


# Equivalent SQL (run by DuckDB in the tests) over the views movies_raw and episodes_raw.
DUPLICATE_ROWS_SQL = """
SELECT 'movies' AS table_name, m.ord, m.movie_id AS id, CAST(c.copies AS BIGINT) AS copies
FROM movies_raw m JOIN (SELECT movie_id, count(*) AS copies FROM movies_raw
                        GROUP BY movie_id HAVING count(*) > 1) c
  ON m.movie_id IS NOT DISTINCT FROM c.movie_id
UNION ALL
SELECT 'episodes', e.ord, e.episode_id, CAST(c.copies AS BIGINT)
FROM episodes_raw e JOIN (SELECT episode_id, count(*) AS copies FROM episodes_raw
                          GROUP BY episode_id HAVING count(*) > 1) c
  ON e.episode_id IS NOT DISTINCT FROM c.episode_id
"""

ORPHAN_EPISODES_SQL = """
SELECT e.ord, e.episode_id, e.movie_id FROM episodes_raw e
WHERE e.movie_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM movies_raw m WHERE m.movie_id = e.movie_id)
"""

CONSTRAINT_VIOLATIONS_SQL = """
SELECT 'movies' AS table_name, 'duplicate_key' AS rule,
       CAST(coalesce(sum(c), 0) AS BIGINT) AS violations
FROM (SELECT count(*) AS c FROM movies_raw GROUP BY movie_id HAVING count(*) > 1) d
UNION ALL SELECT 'movies', 'null_key', CAST(count(*) FILTER (WHERE movie_id IS NULL) AS BIGINT) FROM movies_raw
UNION ALL SELECT 'movies', 'null_title', CAST(count(*) FILTER (WHERE title IS NULL) AS BIGINT) FROM movies_raw
UNION ALL SELECT 'movies', 'long_title', CAST(count(*) FILTER (WHERE length(title) > 255) AS BIGINT) FROM movies_raw
UNION ALL
SELECT 'episodes', 'duplicate_key', CAST(coalesce(sum(c), 0) AS BIGINT)
FROM (SELECT count(*) AS c FROM episodes_raw GROUP BY episode_id HAVING count(*) > 1) d
UNION ALL SELECT 'episodes', 'null_key', CAST(count(*) FILTER (WHERE episode_id IS NULL) AS BIGINT) FROM episodes_raw
UNION ALL SELECT 'episodes', 'long_episode_number',
       CAST(count(*) FILTER (WHERE length(episode_number) > 10) AS BIGINT) FROM episodes_raw
UNION ALL SELECT 'episodes', 'missing_parent', CAST(count(*) AS BIGINT) FROM episodes_raw e
  WHERE e.movie_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM movies_raw m WHERE m.movie_id = e.movie_id)
"""

TABLE_PREVIEW_SQL = "SELECT * FROM movies_raw ORDER BY ord LIMIT 5"

LOAD_REPORT_SQL = """
SELECT (SELECT CAST(count(*) AS BIGINT) FROM movies_raw) AS total_movies,
       (SELECT CAST(count(*) AS BIGINT) FROM episodes_raw) AS total_episodes,
       (SELECT CAST(count(*) AS BIGINT) FROM episodes_raw e
         WHERE e.movie_id IS NULL
            OR NOT EXISTS (SELECT 1 FROM movies_raw m WHERE m.movie_id = e.movie_id))
         AS orphan_episodes
"""
