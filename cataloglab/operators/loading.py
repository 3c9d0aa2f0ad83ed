"""Loading titles and episodes row by row: which rows a catalog refuses, and
which series and episodes of a new listing it lacks.

Keys are aggregated before they meet rows, and small sets of keys are stored
first, so that their size is known when a join is planned: few are sent to all
rows, many are joined by key, with crowded keys split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cataloglab.operators.joins import left_join
from cataloglab.operators.listing import DEFAULT_BLOCK_LINES
from cataloglab.operators.ordering import number_rows
from cataloglab.operators.quality import MAX_EPISODE_NUMBER_CHARS, MAX_TITLE_CHARS
from cataloglab.session import checkpointed


def _is_later_copy(df: DataFrame, key: str) -> tuple[DataFrame, Column]:
    """``df`` with the first ``ord`` of each repeated key, and whether a row comes after it."""
    first = checkpointed(df.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.min("ord").alias("_first"), F.count(F.lit(1)).alias("_n")).where("_n > 1").select(key, "_first"))
    return left_join(df, first, key), F.col("ord") > F.col("_first")


def movie_refusals(movies: DataFrame) -> DataFrame:
    """``movies`` with ``rule``, the first that a row breaks; NULL for a valid row.

    'null_key' (no id), 'duplicate_key' (an earlier row has the id, valid or
    not), 'null_title', 'long_title' (over 255 characters).
    """
    marked, copy = _is_later_copy(movies, "movie_id")
    rule = (F.when(F.col("movie_id").isNull(), "null_key").when(copy, "duplicate_key")
            .when(F.col("title").isNull(), "null_title")
            .when(F.char_length("title") > MAX_TITLE_CHARS, "long_title"))
    return marked.select(*movies.columns, rule.alias("rule"))


def episode_refusals(episodes: DataFrame, loaded_movies: DataFrame) -> DataFrame:
    """``episodes`` with ``rule``, the first that a row breaks; NULL for a valid row.

    'null_key', 'duplicate_key', 'long_episode_number' (over 10 characters),
    'missing_parent' (a movie_id that no loaded title has; none at all is valid).
    """
    marked, copy = _is_later_copy(episodes, "episode_id")
    parents = loaded_movies.select("movie_id", F.lit(True).alias("_parent"))
    marked = left_join(marked, parents, "movie_id")
    rule = (F.when(F.col("episode_id").isNull(), "null_key").when(copy, "duplicate_key")
            .when(F.char_length("episode_number") > MAX_EPISODE_NUMBER_CHARS, "long_episode_number")
            .when(F.col("movie_id").isNotNull() & F.col("_parent").isNull(), "missing_parent"))
    return marked.select(*episodes.columns, rule.alias("rule"))


def _numbered(rows: DataFrame, loaded: DataFrame, key: str) -> DataFrame:
    """Number rows by ``first``, their first listing line, on from the largest
    loaded ``key`` and, for their place in the table, ``ord``."""
    place = F.col("first")
    numbered = number_rows(rows, [place.file_name, F.floor(place.line_no / F.lit(DEFAULT_BLOCK_LINES))],
                           [place.line_no, place.line_key], {"_n": F.lit(True)})
    last = {c: F.coalesce(loaded.agg(F.max(c)).scalar(), F.lit(0)) for c in (key, "ord")}
    return numbered.withColumns({c: last[c] + F.col("_n") for c in last})


def new_rows(lines: DataFrame, movies: DataFrame, episodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Title and episode rows that ``movies`` and ``episodes`` lack.

    ``lines`` are parsed listing lines. A series is known when a loaded title
    has its title and year; an episode is known when its series has one with its
    title and number. Texts compare exactly. Lines with a title or episode
    number too long for the tables are left out. New rows are numbered in
    listing order, on from the largest ids.
    """
    fits = (F.char_length("title") <= MAX_TITLE_CHARS) & (
        F.coalesce(F.char_length("episode_number"), F.lit(0)) <= MAX_EPISODE_NUMBER_CHARS)
    accepted = lines.where(F.col("accepted") & fits)
    line = F.struct("file_name", "line_no", "line_key", "tail")
    key = ["title", "release_year"]
    listed = accepted.groupBy(*key).agg(F.min(line).alias("first"))
    known = movies.dropna(subset=key).groupBy(*key).agg(F.min("movie_id").alias("known_id"))
    series = checkpointed(listed.join(known, key, "left"))
    # Stored: its ids link the new episodes too.
    added = checkpointed(_numbered(series.where("known_id is null").drop("known_id"), movies, "movie_id").select(
        "ord", "movie_id", "title", "release_year", F.col("first.tail").alias("additional_info")))
    ids = checkpointed(series.where("known_id is not null").select(F.col("known_id").alias("movie_id"), *key)
                       .unionByName(added.select("movie_id", *key)))

    named = accepted.where("has_episode").groupBy(*key, "episode_title", "episode_number").agg(F.min(line).alias("first"))
    own = ["movie_id", "episode_title", "episode_number"]
    lacking = named.join(ids, key).join(episodes.dropna(subset=own).select(*own).distinct(), own, "left_anti")
    return added, _numbered(checkpointed(lacking), episodes, "episode_id").select(
        "ord", "episode_id", *own, "release_year")
