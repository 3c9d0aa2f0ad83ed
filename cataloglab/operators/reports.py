"""The seven catalog reports over title rows and episode rows.

Episodes are counted per movie_id first (a partial aggregate on each
partition, then one shuffle of small per-id counts), and only those counts
meet the title rows. A movie_id holding a large share of the episodes thus
never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def episode_counts(episodes: DataFrame) -> DataFrame:
    """Episodes per non-NULL movie_id: (movie_id, n_episodes)."""
    return (episodes.where(F.col("movie_id").isNotNull())
            .groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_episodes")))


def total_movies(movies: DataFrame) -> DataFrame:
    """One row: the number of title rows, repeats and NULLs included."""
    return movies.agg(F.count(F.lit(1)).alias("total_movies"))


def total_episodes(episodes: DataFrame) -> DataFrame:
    """One row: the number of episode rows, repeats and NULLs included."""
    return episodes.agg(F.count(F.lit(1)).alias("total_episodes"))


def _pairs_per_title(movies: DataFrame, counts: DataFrame, keep_zero: bool) -> DataFrame:
    how = "left" if keep_zero else "inner"
    joined = movies.select("movie_id", "title").join(counts, "movie_id", how)
    return joined.groupBy("title").agg(
        F.coalesce(F.sum("n_episodes"), F.lit(0)).cast("long").alias("episode_count"))


def episodes_per_movie(movies: DataFrame, episodes: DataFrame,
                       counts: DataFrame | None = None) -> DataFrame:
    """Episodes per title, largest first; titles without episodes count 0.

    Every title row pairs with every episode row of its movie_id, so a
    repeated movie_id counts its episodes once per copy, and ids sharing a
    title merge into one group (NULL titles form one group).
    """
    counts = episode_counts(episodes) if counts is None else counts
    return _pairs_per_title(movies, counts, keep_zero=True).orderBy(
        F.desc("episode_count"))


def movies_by_release_year(movies: DataFrame) -> DataFrame:
    """Title rows per release year, ascending, NULL year last."""
    return (movies.groupBy("release_year")
            .agg(F.count(F.lit(1)).alias("movie_count"))
            .orderBy(F.asc_nulls_last("release_year")))


def episodes_by_release_year(episodes: DataFrame) -> DataFrame:
    """Episode rows per release year, ascending, NULL year last."""
    return (episodes.groupBy("release_year")
            .agg(F.count(F.lit(1)).alias("episode_count"))
            .orderBy(F.asc_nulls_last("release_year")))


def top_movies_with_most_episodes(movies: DataFrame, episodes: DataFrame,
                                  n: int = 10,
                                  counts: DataFrame | None = None) -> DataFrame:
    """The ``n`` titles with most episodes; ties by title, NULL title last.

    Only titles with at least one episode appear. The sort and limit run as
    a per-partition top-k followed by one small merge.
    """
    counts = episode_counts(episodes) if counts is None else counts
    return (_pairs_per_title(movies, counts, keep_zero=False)
            .orderBy(F.desc("episode_count"), F.asc_nulls_last("title"))
            .limit(n))


def average_episodes_per_movie(movies: DataFrame, episodes: DataFrame,
                               counts: DataFrame | None = None) -> DataFrame:
    """Mean episodes per distinct movie_id, ids without episodes as 0.

    An id on k title rows with e episodes counts k * e, as in a join of the
    two tables. NULL when there are no title rows.
    """
    counts = episode_counts(episodes) if counts is None else counts
    per_id = movies.groupBy("movie_id").agg(F.count(F.lit(1)).alias("copies"))
    joined = per_id.join(counts, "movie_id", "left")
    return joined.agg(
        F.avg(F.col("copies") * F.coalesce(F.col("n_episodes"), F.lit(0)))
        .cast("double").alias("average_episodes"))


# Equivalent SQL (run by DuckDB in the tests) for the reports over the views movies_raw and episodes_raw.
TOTAL_MOVIES_SQL = "SELECT CAST(count(*) AS BIGINT) AS total_movies FROM movies_raw"

TOTAL_EPISODES_SQL = "SELECT CAST(count(*) AS BIGINT) AS total_episodes FROM episodes_raw"

MOVIES_BY_RELEASE_YEAR_SQL = """
SELECT release_year, CAST(count(*) AS BIGINT) AS movie_count
FROM movies_raw GROUP BY release_year ORDER BY release_year ASC NULLS LAST
"""

EPISODES_BY_RELEASE_YEAR_SQL = """
SELECT release_year, CAST(count(*) AS BIGINT) AS episode_count
FROM episodes_raw GROUP BY release_year ORDER BY release_year ASC NULLS LAST
"""

