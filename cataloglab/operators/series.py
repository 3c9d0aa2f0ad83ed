"""Series across a catalog: the same one spelt differently, titles one character
apart, and the episode numbers that a listed season lacks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cataloglab.functions.text import EPISODE_CODE, digits_to_int, plain_form
from cataloglab.operators.joins import left_join
from cataloglab.session import checkpointed, ensure_shipped

MAX_NUMBER = 10 ** 18       # larger season and episode numbers are no numbers of episodes
BLOCK_EPISODES = 1 << 20    # episode numbers of a season that one task puts in order


def merge_series(movies: DataFrame, episodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Titles and episodes after merging titles that are the same series.

    Two titles are when their years are equal and their plain forms too; one
    without a year or a plain form matches none. The row with the smallest
    movie_id stays, as it is, with ``plain`` and ``merged_movies``, the number
    of titles it stands for. Episodes of the others move to it.
    """
    ensure_shipped(movies.sparkSession)
    # Stored, so that the plain forms are made once.
    named = checkpointed(movies.withColumn("plain", F.nullif(plain_form(F.col("title")), F.lit(""))))
    key = ["release_year", "plain"]
    repeated = checkpointed(named.dropna(subset=key).groupBy(*key).agg(
        F.min("movie_id").alias("kept_id"), F.count(F.lit(1)).alias("merged_movies")).where("merged_movies > 1"))
    marked = named.join(repeated, key, "left")
    moved = checkpointed(marked.where("movie_id <> kept_id").select("movie_id", "kept_id"))
    kept = marked.where("kept_id is null or movie_id = kept_id").select(
        *movies.columns, "plain", F.coalesce("merged_movies", F.lit(1)).alias("merged_movies"))
    rehomed = left_join(episodes, moved, "movie_id").withColumn("movie_id", F.coalesce("kept_id", "movie_id"))
    return kept, rehomed.select(*episodes.columns)


def _halves(text: Column, length: Column) -> list[Column]:
    """Keys of the start and the end that a title of ``length`` characters keeps
    when one in its other half is replaced or, from the longer title, left out."""
    middle = F.floor(length / F.lit(2)).cast("int")
    end = length - middle
    return [F.xxhash64("release_year", length, F.lit(0), F.substring(text, F.lit(1), middle)),
            F.xxhash64("release_year", length, F.lit(1), F.substring(text, F.char_length(text) - end + 1, end))]


def sharing_a_half(named: DataFrame) -> DataFrame:
    """Titles that agree with another in one half, with the variants they need:
    ``replaced`` and ``longer``, each the halves (0 the first, 1 the second) that may
    hold the different character, and ``shorter``, whether a longer title may match."""
    plain, size = F.col("plain"), F.char_length("plain")
    own, less = _halves(plain, size), _halves(plain, size + 1)
    halves = named.select("movie_id", F.inline(F.array(*[
        F.struct(key.alias("key"), F.lit(1 - side).alias("other"), F.lit(shorter).alias("shorter"))
        for shorter, keys in ((False, own), (True, less)) for side, key in enumerate(keys)])))
    met = halves.groupBy("key").agg(F.count_if(~F.col("shorter")).alias("n_own"), F.count_if("shorter").alias("n_less"))
    # Stored, so that the size of what is left is known when it is joined.
    shared = checkpointed(met.where("n_own > 1 or (n_own > 0 and n_less > 0)"))
    return halves.join(shared, "key").where("not shorter or n_own > 0").groupBy("movie_id").agg(
        F.collect_set(F.when(~F.col("shorter") & (F.col("n_own") > 1), F.col("other"))).alias("replaced"),
        F.collect_set(F.when(~F.col("shorter") & (F.col("n_less") > 0), F.col("other"))).alias("longer"),
        F.max("shorter").alias("shorter"))


def _variants(of: Column, halves: str, position: bool) -> Column:
    """Hashes of a text without one of the characters in its ``halves``; with
    ``position`` equal hashes also mean the same place."""
    size = F.char_length(of)
    middle = F.floor(size / F.lit(2)).cast("int")

    def without(i: Column) -> Column:
        rest = F.concat(F.substring(of, F.lit(1), i - 1), F.substring(of, i + 1, size))
        return F.xxhash64("release_year", rest, *([i] if position else []))

    places = F.filter(F.sequence(F.lit(1), size), lambda i: F.array_contains(halves, (i > middle).cast("int")))
    return F.transform(places, without)


def one_character_apart(series: DataFrame) -> DataFrame:
    """Pairs of series of one year whose plain forms differ by one character.

    ``series`` has movie_id, release_year and ``plain``, no two rows with the
    same year and form. Two such titles agree in one half, so only titles that
    share a half go on. They meet where they agree after leaving out one
    character of the other half: at the same place in both for a replaced one,
    in the longer title for an added one. So every pair that meets is a result,
    apart from equal hashes of different texts, which a last comparison removes.
    """
    named = series.dropna(subset=["release_year", "plain"]).select("movie_id", "release_year", "plain")
    plain = F.col("plain")
    near = checkpointed(named.join(sharing_a_half(named), "movie_id"))
    replaced = near.select("movie_id", F.explode(_variants(plain, "replaced", True)).alias("key"))
    shorter = near.where("shorter").select(F.col("movie_id").alias("other_id"),
                                           F.xxhash64("release_year", "plain").alias("key"))
    longer = near.select("movie_id", F.explode(F.array_distinct(_variants(plain, "longer", False))).alias("key"))
    # Both sides are the same rows under the same names, so Spark shuffles them once.
    same_place = replaced.alias("one").join(replaced.alias("two"), F.col("one.key") == F.col("two.key")).where(
        "one.movie_id < two.movie_id").select("one.movie_id", F.col("two.movie_id").alias("other_id"))
    met = same_place.unionByName(longer.join(shorter, "key").select("movie_id", "other_id"))
    pairs = checkpointed(met.select(F.least("movie_id", "other_id").alias("movie_id"),
                                    F.greatest("movie_id", "other_id").alias("similar_id")).distinct())
    other = named.select(*[F.col(c).alias(f"_{c}") for c in named.columns])
    return (pairs.join(named, "movie_id").join(other, F.col("similar_id") == F.col("_movie_id"))
            .where((F.col("release_year") == F.col("_release_year")) & (F.levenshtein("plain", "_plain") == 1))
            .select("movie_id", "similar_id"))


def missing_episodes(lines: DataFrame, series: DataFrame, block: int = BLOCK_EPISODES) -> DataFrame:
    """Runs of episode numbers that a season of a listed series lacks, from 1 to
    its highest listed one.

    ``lines`` are parsed listing lines, ``series`` the numbered series. A season's
    numbers are put in order in blocks; gaps between blocks follow from the
    first and last number of each.
    """
    season = ["title", "release_year", "season"]
    number = [digits_to_int(F.regexp_extract("episode_info", EPISODE_CODE, i), "bigint") for i in (1, 2)]
    listed = (lines.where(F.col("accepted") & F.col("episode_info").isNotNull())
              .select("title", "release_year", number[0].alias("season"), number[1].alias("episode"))
              .where(f"season <= {MAX_NUMBER} and episode between 1 and {MAX_NUMBER}").distinct()
              .withColumn("block", F.floor(F.col("episode") / F.lit(block))))
    inside = Window.partitionBy(*season, "block").orderBy("episode")
    between = Window.partitionBy(*season).orderBy("block")
    ends = listed.groupBy(*season, "block").agg(F.min("episode").alias("episode"), F.max("episode").alias("last"))
    gaps = listed.select(*season, "episode", F.lag("episode").over(inside).alias("before")).dropna(
        subset="before").unionByName(
        ends.select(*season, "episode", F.lag("last", 1, 0).over(between).alias("before")))
    runs = gaps.where("episode > before + 1").select(
        *season, (F.col("before") + 1).alias("first_missing"), (F.col("episode") - 1).alias("last_missing"))
    return runs.join(series.select("movie_id", "title", "release_year"), ["title", "release_year"]).select(
        "movie_id", *season, "first_missing", "last_missing",
        (F.col("last_missing") - F.col("first_missing") + 1).alias("missing"))
