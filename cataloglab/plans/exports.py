"""Export and ad-hoc query jobs over the stored catalog tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cataloglab.session import output_dir
from cataloglab.sources.csv_files import read_csv, write_csv
from cataloglab.sources.tables import EPISODES_RAW, episodes_raw, movies_raw


def csv_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the episode rows as headered CSV, replacing an earlier export,
    and return them read back with the table's schema."""
    target = os.path.join(out_dir or output_dir(spark, data_dir, "csv_export"), "episodes")
    write_csv(episodes_raw(spark, data_dir), target)
    return read_csv(spark, target, EPISODES_RAW)


def run_sql(spark: SparkSession, movies: DataFrame, episodes: DataFrame, text: str,
            args: dict | None = None) -> DataFrame:
    """Run SQL text with named parameters (``:name``) against the views
    ``movies`` and ``episodes``. Errors are raised, not hidden."""
    movies.createOrReplaceTempView("movies")
    episodes.createOrReplaceTempView("episodes")
    return spark.sql(text, args=args or {})


# Episodes and titles per year from a given year on: a caller's parametrised
# query over the two catalog tables.
EPISODES_SINCE_YEAR_SQL = """
SELECT e.release_year, count(*) AS episodes, count(DISTINCT m.title) AS titles
FROM episodes e JOIN movies m ON e.movie_id = m.movie_id
WHERE e.release_year >= :first_year
GROUP BY e.release_year
ORDER BY e.release_year
"""


def sql_query(spark: SparkSession, data_dir: str, text: str = EPISODES_SINCE_YEAR_SQL,
              args: dict | None = None) -> DataFrame:
    return run_sql(spark, movies_raw(spark, data_dir), episodes_raw(spark, data_dir), text,
                   args if args is not None else {"first_year": 2000})
