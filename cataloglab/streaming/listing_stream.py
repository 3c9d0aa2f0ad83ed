"""Continuous parsing of listing lines as they arrive.

How a line reads depends on its file's encoding, which its other lines decide,
also those that arrive a month later. A line with non-ASCII bytes is therefore
parsed both ways, as UTF-8 and as Latin-1, and the stream appends both readings
along with whether the bytes are well-formed UTF-8. Readers of the output count
that evidence per file and take the reading it supports. So a late line can
change how its whole file is read, yet no output is ever rewritten, no line is
dropped for arriving late, and no state grows with the stream.

Exactly-once output comes from the checkpointed file source and the file sink:
after a stop, a restart resumes at the first uncommitted batch, and readers of
the sink folder see only committed files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cataloglab.functions.text import (decode_latin1, decode_utf8_replacing, has_non_ascii_byte,
                                       is_valid_utf8_bytes, strip_ws)
from cataloglab.operators.listing import parse_lines
from cataloglab.sources.listing import LATIN1, UTF8, encoding_of
from cataloglab.sources.tables import LISTING_LINES

# ``encoding`` is NULL for a line that reads the same in any; ``valid`` is set
# on the UTF-8 reading of every other line, accepted or not.
READING = T.StructType([
    T.StructField("line_key", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("encoding", T.StringType()),
    T.StructField("valid", T.BooleanType()),
    T.StructField("accepted", T.BooleanType()),
    T.StructField("title", T.StringType()),
    T.StructField("release_year", T.IntegerType()),
    T.StructField("episode_title", T.StringType()),
    T.StructField("episode_number", T.StringType()),
    T.StructField("tail", T.StringType()),
])


def parse_arrivals(lines: DataFrame) -> DataFrame:
    """The possible readings of each line; works on a stream or a table."""
    raw = F.col("raw")

    def reading(encoding: str | None, valid, text):
        return F.struct(F.lit(encoding).cast("string").alias("encoding"), valid.cast("boolean").alias("valid"),
                        strip_ws(text).alias("line"))

    both = F.array(reading(UTF8, is_valid_utf8_bytes(raw), decode_utf8_replacing(raw)),
                   reading(LATIN1, F.lit(None), decode_latin1(raw)))
    readings = F.when(has_non_ascii_byte(raw), both).otherwise(
        F.array(reading(None, F.lit(None), decode_latin1(raw))))
    staged = lines.select("line_key", "file_name", F.explode(readings).alias("r")).select(
        "line_key", "file_name", "r.*")
    return parse_lines(staged).where(F.col("accepted") | F.col("valid").isNotNull()).select(*READING.names)


def settle_readings(readings: DataFrame) -> DataFrame:
    """Accepted lines as their files' encodings read them: line_key, title,
    release_year, episode_title, episode_number and tail."""
    files = readings.where("valid is not null").groupBy("file_name").agg(
        encoding_of(F.count(F.lit(1)), F.count_if("valid")).alias("found"))
    fields = ["line_key", "title", "release_year", "episode_title", "episode_number", "tail"]
    accepted = readings.where("accepted")
    return accepted.where("encoding is null").select(*fields).unionByName(
        accepted.where("encoding is not null").join(files, "file_name")
        .where(F.col("encoding") == F.col("found")).select(*fields))


def start_listing_stream(spark: SparkSession, source_dir: str, checkpoint_dir: str,
                         output_dir: str, files_per_batch: int | None = None,
                         available_now: bool = True,
                         processing_time: str | None = None) -> StreamingQuery:
    """Start parsing the listing files that land in ``source_dir``.

    Files are read with the fixed listing schema; results are appended as
    Parquet to ``output_dir``; progress is kept in ``checkpoint_dir``.
    ``available_now`` processes what has landed and stops; otherwise the
    query runs on ``processing_time`` triggers until stopped.
    """
    reader = spark.readStream.schema(LISTING_LINES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(source_dir)
    writer = (parse_arrivals(stream).writeStream.format("parquet")
              .option("checkpointLocation", checkpoint_dir)
              .option("path", output_dir).outputMode("append"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_parsed(spark: SparkSession, output_dir: str) -> DataFrame:
    """The lines parsed so far, from the committed output of the stream."""
    return settle_readings(spark.read.schema(READING).parquet(output_dir))


def run_listing_stream(spark: SparkSession, source_dir: str, checkpoint_dir: str,
                       output_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Process everything that has landed, then return the parsed lines."""
    query = start_listing_stream(spark, source_dir, checkpoint_dir, output_dir,
                                 files_per_batch=files_per_batch)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return read_parsed(spark, output_dir)
