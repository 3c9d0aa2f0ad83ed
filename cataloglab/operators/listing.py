"""Listing lines to title and episode tables.

A line is stripped, dropped when blank or a header, link or separator,
then matched against the listing grammar; accepted lines become title rows
and, when their brace text names an episode, episode rows. Ids are dense in
listing order (file name, then line number) and are assigned by blocks of
line numbers, so a file holding most of the listing still spreads over many
tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cataloglab.functions.text import (EPISODE_PATTERN, LINE_PATTERN, digits_to_int,
                                       is_skipped_line, strip_ws)
from cataloglab.operators.ordering import number_rows
from cataloglab.session import checkpointed
from cataloglab.sources.listing import decode_lines

# Lines per numbering block: bounds the rows one window task sorts.
DEFAULT_BLOCK_LINES = 1 << 18


def filter_lines(decoded: DataFrame) -> DataFrame:
    """Stripped lines without blank, header, link and separator lines:
    (line_key, file_name, line_no, line)."""
    stripped = decoded.select("line_key", "file_name", "line_no",
                              strip_ws(F.col("value")).alias("line"))
    return stripped.where(~is_skipped_line(F.col("line")))


PARSED_FIELDS = ("accepted", "title", "release_year", "episode_info", "tail",
                 "has_episode", "episode_title", "episode_number")


def parse_lines(df: DataFrame, line: str = "line") -> DataFrame:
    """Add the grammar fields of the stripped text in column ``line``:
    accepted, title, release_year, episode_info, tail, has_episode,
    episode_title and episode_number (NULL when not accepted, or when no
    episode is named).

    The line pattern runs once per line that starts with a quote: a
    replacement writes its groups after a leading line feed, separated by
    line feeds. No group can hold a line feed (their '.' stops there) and a
    stripped line never starts with one, so the leading line feed marks a
    match and splitting on line feeds recovers the groups. The brace text
    is matched the same way. Each match result is its own column, so the
    pattern is evaluated once per line and not once per field.
    """
    text = F.col(line)
    staged = df.withColumn("_marked", F.when(
        text.startswith('"'), F.regexp_replace(text, LINE_PATTERN, "\n$1\n$2\n$3\n$4")))
    staged = staged.withColumn("_parts", F.when(
        F.col("_marked").startswith("\n"), F.split(F.col("_marked"), "\n")))
    info = F.nullif(F.col("_parts")[3], F.lit(""))
    staged = staged.withColumn("_ep_marked", F.when(
        info.isNotNull(), F.regexp_replace(info, EPISODE_PATTERN, "\n$1\n$2\n")))
    staged = staged.withColumn("_ep_parts", F.when(
        F.col("_ep_marked").startswith("\n"), F.split(F.col("_ep_marked"), "\n")))
    parts, ep = F.col("_parts"), F.col("_ep_parts")
    return staged.select(
        *df.columns,
        parts.isNotNull().alias("accepted"),
        parts[1].alias("title"),
        digits_to_int(parts[2]).alias("release_year"),
        info.alias("episode_info"),
        parts[4].alias("tail"),
        ep.isNotNull().alias("has_episode"),
        ep[1].alias("episode_title"),
        ep[2].alias("episode_number"))


def sort_lines(lines: DataFrame) -> DataFrame:
    """Every listing row with its fate and fields, without ids.

    Columns: line_key, file_name, line_no, skipped, line (stripped, NULL when
    skipped), accepted, title, release_year, episode_info, tail, has_episode,
    episode_title and episode_number.
    """
    decoded = decode_lines(lines)
    stripped = strip_ws(F.col("value"))
    staged = decoded.select("line_key", "file_name", "line_no",
                            stripped.alias("_stripped"),
                            is_skipped_line(stripped).alias("skipped"))
    staged = staged.withColumn("line", F.when(~F.col("skipped"), F.col("_stripped")))
    return parse_lines(staged.drop("_stripped"), "line")


def classify_lines(lines: DataFrame, block_lines: int = DEFAULT_BLOCK_LINES) -> DataFrame:
    """The rows of ``sort_lines`` with the dense movie_id and episode_id of
    accepted and episode lines."""
    # Numbering reads the parsed lines twice (block sizes, then numbers);
    # a reliable checkpoint in the shared folder makes the decode and match
    # run once and cuts the lineage.
    parsed = checkpointed(sort_lines(lines))
    return number_rows(
        parsed,
        blocks=[F.col("file_name"), F.floor(F.col("line_no") / F.lit(block_lines))],
        order=[F.col("line_no"), F.col("line_key")],
        counters={"movie_id": F.col("accepted"), "episode_id": F.col("has_episode")})


def line_filter(classified: DataFrame) -> DataFrame:
    return (classified.where(~F.col("skipped"))
            .select("line_key", "file_name", "line_no", "line"))


def title_extract(classified: DataFrame) -> DataFrame:
    return (classified.where(F.col("accepted"))
            .select("line_key", "title", "release_year", "episode_info", "tail"))


def rejected_lines(classified: DataFrame) -> DataFrame:
    """Lines kept by the filter that the grammar does not accept."""
    return (classified.where(~F.col("skipped") & ~F.col("accepted"))
            .select("line_key", "file_name", "line_no", "line"))


def dense_ids(classified: DataFrame) -> DataFrame:
    return (classified.where(F.col("accepted"))
            .select("line_key", "movie_id", "episode_id"))


def movies_build(classified: DataFrame) -> DataFrame:
    """One title row per accepted line, episode lines included."""
    return (classified.where(F.col("accepted"))
            .select("movie_id", "title", "release_year",
                    F.coalesce(F.col("tail"), F.lit("")).alias("additional_info")))


def episodes_build(classified: DataFrame) -> DataFrame:
    """One episode row per accepted line whose brace text names an episode;
    its year is the series year of the same line."""
    return (classified.where(F.col("has_episode"))
            .select("episode_id", "movie_id", "episode_title", "episode_number",
                    "release_year"))


def parse_audit(classified: DataFrame) -> DataFrame:
    """Per file: lines, skipped, accepted, rejected and episode lines."""
    return classified.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("skipped")).alias("skipped"),
        F.count_if(F.col("accepted")).alias("accepted"),
        F.count_if(~F.col("skipped") & ~F.col("accepted")).alias("rejected"),
        F.count_if(F.col("has_episode")).alias("episodes"))


def movie_age_tail_year(classified: DataFrame) -> DataFrame:
    """Episode age from the line's own trailing year: the first four
    characters of the tail minus the series year, negatives as 0."""
    age = digits_to_int(F.substring("tail", 1, 4)) - F.col("release_year")
    return (classified.where(F.col("has_episode"))
            .select("episode_id",
                    F.greatest(age, F.lit(0)).cast("double").alias("movie_age")))


def movies_build_series_link(classified: DataFrame,
                             block_lines: int = DEFAULT_BLOCK_LINES) -> DataFrame:
    """One title row per distinct (title, release_year), numbered by the
    series' first line in listing order, with its episode count."""
    first = F.min(F.struct("file_name", "line_no", "line_key", "tail")).alias("first")
    series = (classified.where(F.col("accepted"))
              .groupBy("title", "release_year")
              .agg(first, F.count_if(F.col("has_episode")).alias("episode_count")))
    numbered = number_rows(
        series,
        blocks=[F.col("first.file_name"),
                F.floor(F.col("first.line_no") / F.lit(block_lines))],
        order=[F.col("first.line_no"), F.col("first.line_key")],
        counters={"movie_id": F.lit(True)})
    return numbered.select("movie_id", "title", "release_year",
                           F.col("first.tail").alias("additional_info"),
                           F.col("episode_count").cast("long"))


def series_episodes(classified: DataFrame, series: DataFrame) -> DataFrame:
    """Episode rows linked to their series row, dated by the line's own
    trailing year rather than the series year.

    Columns: ord, episode_id, movie_id (the series id), episode_title,
    episode_number, release_year (first four characters of the tail).
    """
    eps = classified.where(F.col("has_episode")).select(
        "episode_id", "title", "release_year", "episode_title", "episode_number",
        digits_to_int(F.substring("tail", 1, 4)).alias("tail_year"))
    ids = series.select(F.col("movie_id"), "title", "release_year")
    joined = eps.join(ids, ["title", "release_year"], "left")
    return joined.select(F.col("episode_id").alias("ord"), "episode_id", "movie_id",
                         "episode_title", "episode_number",
                         F.col("tail_year").alias("release_year"))


def series_profile(classified: DataFrame, block_lines: int = DEFAULT_BLOCK_LINES) -> DataFrame:
    """Per series of the listing (numbered as in movies_build_series_link):
    its episode lines, the distinct seasons they name, and the first and
    last trailing year of those lines, with the span in years from the
    series year to the last one. Series without episode lines keep zero
    counts and NULL years.

    Aggregates per series are partial, so a series holding a large share of
    the lines is combined on every partition before the shuffle.
    """
    series = movies_build_series_link(classified, block_lines)
    eps = classified.where(F.col("has_episode")).select(
        "title", "release_year",
        digits_to_int(F.split(F.col("episode_number"), r"\.")[0]).alias("season"),
        digits_to_int(F.substring("tail", 1, 4)).alias("tail_year"))
    per_series = eps.groupBy("title", "release_year").agg(
        F.count_distinct("season").alias("seasons"),
        F.min("tail_year").alias("first_episode_year"),
        F.max("tail_year").alias("last_episode_year"))
    joined = series.join(per_series, ["title", "release_year"], "left")
    return joined.select(
        "movie_id", "title", "release_year", "episode_count",
        F.coalesce(F.col("seasons"), F.lit(0)).cast("long").alias("seasons"),
        "first_episode_year", "last_episode_year",
        (F.col("last_episode_year") - F.col("release_year")).alias("span_years"))
