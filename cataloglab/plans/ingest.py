"""Ingest jobs: listing files to stored tables, and the checked load of
title and episode rows."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cataloglab.operators import listing as ops
from cataloglab.operators.quality import constraint_violations
from cataloglab.session import output_dir, run_concurrently
from cataloglab.sources.catalog import replace_tables
from cataloglab.sources.csv_files import write_csv
from cataloglab.sources.tables import episodes_raw, listing_lines, movies_raw

LISTING_OUTPUTS = ("movies", "episodes", "rejected_lines")


def listing_to_tables(spark: SparkSession, data_dir: str,
                      out_dir: str | None = None) -> DataFrame:
    """Parse the listing into movies, episodes and rejected lines.

    Writes the three tables as Parquet under ``out_dir`` (replacing earlier
    versions, so a rerun never appends twice) and movies and episodes also
    as headered CSV under ``out_dir/csv``. Returns (table_name, row_count)
    counted from the written tables.
    """
    out_dir = out_dir or output_dir(spark, data_dir, "listing_to_tables")
    classified = ops.classify_lines(listing_lines(spark, data_dir))
    tables = {"movies": ops.movies_build(classified),
              "episodes": ops.episodes_build(classified),
              "rejected_lines": ops.rejected_lines(classified)}
    # The parsed lines are stored once; each table numbers only the columns it
    # needs. The writes run side by side, and the CSV copies read the tables.
    run_concurrently([lambda n=name, d=df: d.write.mode("overwrite").parquet(
        os.path.join(out_dir, n)) for name, df in tables.items()])
    run_concurrently([lambda n=name: write_csv(spark.read.parquet(os.path.join(out_dir, n)),
                                               os.path.join(out_dir, "csv", n))
                      for name in ("movies", "episodes")])
    counts = [spark.read.parquet(os.path.join(out_dir, name)).select(
        F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
        .groupBy("table_name").agg(F.sum("row_count").cast("long").alias("row_count"))
        for name in LISTING_OUTPUTS]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def import_tables(spark: SparkSession, movies: DataFrame, episodes: DataFrame,
                  out_dir: str) -> DataFrame:
    """Validate both tables, then write both or neither.

    Every rule of ``constraint_violations`` must count 0 for a table to
    pass. When both pass, movies is written before episodes, and both are then
    published at once: after a stop in between, readers still see the earlier
    pair of tables and a rerun ends with the new one. When either fails nothing
    is written. Returns one row per table: rows_in, duplicate_rows, violations,
    loaded.
    """
    checks = constraint_violations(movies, episodes).collect()
    by_table = {"movies": 0, "episodes": 0}
    duplicates = {"movies": 0, "episodes": 0}
    for r in checks:
        by_table[r.table_name] += r.violations
        if r.rule == "duplicate_key":
            duplicates[r.table_name] = r.violations
    loaded = all(v == 0 for v in by_table.values())
    if loaded:
        replace_tables(spark, out_dir, movies, episodes)
    sizes = {"movies": movies.count(), "episodes": episodes.count()}
    rows = [(name, sizes[name], duplicates[name], by_table[name], loaded)
            for name in ("movies", "episodes")]
    return spark.createDataFrame(rows, "table_name string, rows_in bigint, "
                                       "duplicate_rows bigint, violations bigint, loaded boolean")


def catalog_import(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or output_dir(spark, data_dir, "catalog_import")
    return import_tables(spark, movies_raw(spark, data_dir), episodes_raw(spark, data_dir),
                         out_dir)
