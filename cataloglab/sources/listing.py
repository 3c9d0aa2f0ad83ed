"""Listing files as bytes: encoding detection per file and decoding.

Lines arrive as raw bytes with their file name and line number (a text
reader splits files on newline bytes, which is safe for ASCII, UTF-8 and
Latin-1). Detection is one aggregate per file; each line is then decoded
with its file's encoding through a join on the small per-file table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cataloglab.functions.text import (decode_latin1, decode_utf8_replacing,
                                       has_non_ascii_byte, is_valid_utf8_bytes)
from cataloglab.session import checkpointed

ASCII, UTF8, LATIN1 = "ascii", "utf-8", "latin-1"


def encoding_of(non_ascii: Column, valid: Column) -> Column:
    """A file's encoding from its lines with non-ASCII bytes and those of them
    that are well-formed UTF-8."""
    return (F.when(non_ascii == 0, F.lit(ASCII)).when(valid * 2 > non_ascii, F.lit(UTF8))
            .otherwise(F.lit(LATIN1)))


def encoding_profile(lines: DataFrame) -> DataFrame:
    """One row per file: its encoding and the evidence.

    lines counts rows, non_ascii_lines those with a byte of 0x80 or above,
    utf8_share the fraction of those that are well-formed UTF-8 (NULL when
    there are none). A file is 'ascii' without non-ASCII lines, 'utf-8'
    when more than half of them are valid UTF-8, else 'latin-1'.
    """
    flagged = lines.select(
        "file_name",
        has_non_ascii_byte(F.col("raw")).alias("_non_ascii"),
        is_valid_utf8_bytes(F.col("raw")).alias("_valid"))
    counts = flagged.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("_non_ascii")).alias("non_ascii_lines"),
        F.count_if(F.col("_non_ascii") & F.col("_valid")).alias("_valid_non_ascii"))
    share = F.when(F.col("non_ascii_lines") > 0,
                   F.col("_valid_non_ascii") / F.col("non_ascii_lines"))
    encoding = encoding_of(F.col("non_ascii_lines"), F.col("_valid_non_ascii"))
    return counts.select("file_name", encoding.alias("encoding"),
                         F.col("lines").cast("long"),
                         F.col("non_ascii_lines").cast("long"),
                         share.cast("double").alias("utf8_share"))


def decode_with(raw: Column, encoding: Column) -> Column:
    """Decode bytes as Latin-1 when ``encoding`` says so, else as UTF-8
    with each maximal ill-formed byte run replaced by U+FFFD."""
    return F.when(encoding == F.lit(LATIN1), decode_latin1(raw)).otherwise(
        decode_utf8_replacing(raw))


def decode_lines(lines: DataFrame, profile: DataFrame | None = None) -> DataFrame:
    """Every line decoded in its file's encoding:
    (line_key, file_name, line_no, value). Nothing is trimmed."""
    profile = encoding_profile(lines) if profile is None else profile
    # Stored, so that its true size is known: while the per-file table is small
    # it is sent to the lines, which then need no shuffle.
    per_file = checkpointed(profile.select("file_name", "encoding"))
    joined = lines.join(per_file, "file_name", "left")
    return joined.select("line_key", "file_name", "line_no",
                         decode_with(F.col("raw"), F.col("encoding")).alias("value"))


def late_arrivals(lines: DataFrame, late_after_days: float = 1.0) -> DataFrame:
    """Per file: how long after the file's first line its lines arrived.

    A line is late when it arrives more than ``late_after_days`` after the
    earliest line of its file. One row per file: lines, late_lines,
    max_delay_days and p99_delay_days (approximate). Sizes how long a
    stream must wait for a file to be complete. The first arrival per file
    is one small aggregate, joined back to the lines.
    """
    first = lines.groupBy("file_name").agg(F.min("received_at").alias("_first"))
    delay_days = ((F.unix_micros(F.col("received_at")) - F.unix_micros(F.col("_first")))
                  / F.lit(86400.0 * 1e6))
    staged = lines.select("file_name", "received_at").join(first, "file_name").select(
        "file_name", delay_days.alias("_delay"))
    return staged.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("_delay") > late_after_days).alias("late_lines"),
        F.max("_delay").alias("max_delay_days"),
        F.percentile_approx("_delay", 0.99, 10000).alias("p99_delay_days"))
