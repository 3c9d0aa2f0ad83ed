"""Profiles of the age label: summary statistics, distinct values,
equal-width histogram and a Gaussian density curve.

Statistics are single aggregates with partial aggregation; bins and curve
points are fixed in number (50 and 200), so what reaches the final merge
does not grow with the data.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUARTILES = (0.25, 0.5, 0.75)
N_BINS = 50
N_POINTS = 200
STAT_COLUMNS = ("count", "mean", "std", "min", "q25", "q50", "q75", "max")


def _stats(x: Column, approx: bool, accuracy: int) -> list[Column]:
    if approx:
        q = F.percentile_approx(x, list(QUARTILES), accuracy)
    else:
        q = F.percentile(x, F.array(*[F.lit(p) for p in QUARTILES]))
    return [F.count(x).alias("count"), F.avg(x).alias("mean"),
            F.stddev_samp(x).alias("std"), F.min(x).alias("min"),
            q[0].alias("q25"), q[1].alias("q50"), q[2].alias("q75"),
            F.max(x).alias("max")]


def describe(df: DataFrame, column: str, approx: bool = False,
             accuracy: int = 10000, by: str | None = None) -> DataFrame:
    """count, mean, sample deviation, min, quartiles and max of ``column``.

    Quartiles interpolate linearly between the values at 0-based rank
    p (count - 1). ``approx`` takes them from a quantile sketch with rank
    error about 1/``accuracy`` instead of holding every distinct value.
    ``by`` gives one row per group.
    """
    x = F.col(column).cast("double")
    aggs = _stats(x, approx, accuracy)
    if by is None:
        out = df.agg(*aggs)
        keys = []
    else:
        out = df.groupBy(by).agg(*aggs)
        keys = [by]
    return out.select(*keys, F.col("count").cast("long").alias("count"),
                      *[F.col(c).cast("double").alias(c) for c in STAT_COLUMNS[1:]])


def describe_positive(df: DataFrame, column: str = "movie_age") -> DataFrame:
    return describe(df.where(F.col(column) > 0), column)


def zero_share(df: DataFrame, column: str = "movie_age") -> DataFrame:
    """Percentage of all rows (NULL labels included) whose value is 0."""
    n = F.count(F.lit(1))
    return df.agg(F.when(n > 0, F.lit(100.0) * F.count_if(F.col(column) == 0) / n)
                  .cast("double").alias("zero_share_pct"))


def distinct_preview(df: DataFrame, column: str = "movie_age", order: str = "episode_id",
                     n: int = 10) -> DataFrame:
    """The first ``n`` distinct values in ``order``, NULL counting as a value;
    ``more`` is true when there are more than ``n`` distinct values."""
    firsts = df.groupBy(column).agg(F.min(order).alias("_first"))
    more = firsts.select((F.count(F.lit(1)) > n).alias("more")).scalar()
    top = firsts.orderBy("_first").limit(n)
    return top.select(
        F.row_number().over(Window.orderBy("_first")).cast("int").alias("position"),
        F.col(column).cast("double").alias("value"), more.alias("more"))


def positive_sample(df: DataFrame, column: str = "movie_age", order: str = "episode_id",
                    n: int = 10) -> DataFrame:
    """The first ``n`` rows in ``order`` with a positive label."""
    return (df.where(F.col(column) > 0).orderBy(order).limit(n)
            .select("episode_id", "release_year_movie", "release_year_episode", column))


def _range_stats(values: DataFrame, column: str) -> Column:
    x = F.col(column).cast("double")
    return values.select(F.struct(
        F.count(x).alias("n"), F.min(x).alias("lo"), F.max(x).alias("hi"),
        F.stddev_samp(x).alias("s"))).scalar()


def _edge(i: Column, lo: Column, hi: Column, width: Column, bins: int) -> Column:
    return F.when(i >= bins, hi).otherwise(lo + i * width)


def histogram(df: DataFrame, column: str = "movie_age", bins: int = N_BINS,
              positive_only: bool = False) -> DataFrame:
    """Equal-width bins from min to max, empty bins included.

    Edges are lo + i (hi - lo) / bins, the last edge is hi, and the last bin
    is closed. A constant column is widened by 0.5 on each side. No rows
    when there is no value.
    """
    values = df.where(F.col(column).isNotNull())
    if positive_only:
        values = values.where(F.col(column) > 0)
    st = _range_stats(values, column)
    # Bounds become columns once, so later steps refer to them instead of
    # repeating the subquery inside every expression.
    staged = values.select(F.col(column).cast("double").alias("_x"), st.alias("_st"))
    same = F.col("_st.lo") == F.col("_st.hi")
    staged = staged.select(
        "_x", F.when(same, F.col("_st.lo") - 0.5).otherwise(F.col("_st.lo")).alias("_lo"),
        F.when(same, F.col("_st.hi") + 0.5).otherwise(F.col("_st.hi")).alias("_hi"))
    lo, hi, x = F.col("_lo"), F.col("_hi"), F.col("_x")
    staged = staged.withColumn("_w", (hi - lo) / F.lit(bins))
    w = F.col("_w")
    staged = staged.withColumn("_g", F.least(F.greatest(
        F.floor((x - lo) / w).cast("int") + 1, F.lit(1)), F.lit(bins)))
    g = F.col("_g")
    # Move the guess by one where rounding put a value next to its edge.
    staged = staged.withColumn("_d", F.when(
        (g > 1) & (x < _edge(g - 1, lo, hi, w, bins)), g - 1).otherwise(g))
    d = F.col("_d")
    binned = staged.select(F.when((d < bins) & (x >= _edge(d, lo, hi, w, bins)), d + 1)
                           .otherwise(d).alias("bin"))
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("count"))
    grid = (df.sparkSession.range(1, bins + 1)
            .select(F.col("id").cast("int").alias("bin"), st.alias("_st"))
            .where(F.col("_st.n") > 0))
    same = F.col("_st.lo") == F.col("_st.hi")
    grid = grid.select(
        "bin", F.when(same, F.col("_st.lo") - 0.5).otherwise(F.col("_st.lo")).alias("_lo"),
        F.when(same, F.col("_st.hi") + 0.5).otherwise(F.col("_st.hi")).alias("_hi"))
    grid = grid.withColumn("_w", (F.col("_hi") - F.col("_lo")) / F.lit(bins))
    i = F.col("bin")
    out = grid.join(counts, "bin", "left")
    return out.select(
        "bin", _edge(i - 1, lo, hi, w, bins).cast("double").alias("lower"),
        _edge(i, lo, hi, w, bins).cast("double").alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count")).orderBy("bin")


def density_curve(df: DataFrame, column: str = "movie_age", points: int = N_POINTS,
                  bins: int = N_BINS) -> DataFrame:
    """Gaussian density on ``points`` points from min to max, scaled to
    histogram counts.

    Bandwidth h = s n^(-1/5) with s the sample deviation; the density at x
    is (w / h) * sum over values v of phi((x - v) / h), w the bin width.
    Values are first counted per distinct value; each distinct value then
    adds its share to every point, and a partial aggregate per point keeps
    the merge at ``points`` rows per task. No rows when n < 2 or s = 0.
    """
    values = df.where(F.col(column).isNotNull())
    st = _range_stats(values, column)
    distinct = values.groupBy(F.col(column).cast("double").alias("v")).agg(
        F.count(F.lit(1)).alias("c"))
    staged = distinct.select("v", "c", st.alias("_st")).where(
        (F.col("_st.n") >= 2) & (F.col("_st.s") > 0))
    staged = staged.select(
        "v", "c", F.col("_st.lo").alias("_lo"), F.col("_st.hi").alias("_hi"),
        (F.col("_st.s") * F.pow(F.col("_st.n").cast("double"), F.lit(-0.2))).alias("_h"),
        F.explode(F.sequence(F.lit(1), F.lit(points))).alias("point"))
    lo, hi, h = F.col("_lo"), F.col("_hi"), F.col("_h")
    staged = staged.withColumn(
        "_px", lo + (F.col("point") - 1).cast("double") * (hi - lo) / F.lit(points - 1))
    z = (F.col("_px") - F.col("v")) / h
    phi = F.exp(-0.5 * z * z) / F.lit(math.sqrt(2 * math.pi))
    summed = staged.groupBy("point", "_px", "_lo", "_hi", "_h").agg(
        F.sum(F.col("c") * phi).alias("_sum"))
    w = (F.col("_hi") - F.col("_lo")) / F.lit(bins)
    return summed.select(F.col("point").cast("int").alias("point"),
                         F.col("_px").alias("x"),
                         (w / F.col("_h") * F.col("_sum")).alias("density")).orderBy("point")


# Equivalent SQL (run by DuckDB in the tests) over the view prepared_rows.
def _describe_sql(where: str) -> str:
    return f"""
SELECT CAST(count(movie_age) AS BIGINT) AS count, avg(movie_age) AS mean,
       stddev_samp(movie_age) AS std, min(movie_age) AS min,
       quantile_cont(movie_age, 0.25) AS q25, quantile_cont(movie_age, 0.5) AS q50,
       quantile_cont(movie_age, 0.75) AS q75, max(movie_age) AS max
FROM prepared_rows {where}"""


DESCRIBE_TARGET_SQL = _describe_sql("")

DESCRIBE_POSITIVE_SQL = _describe_sql("WHERE movie_age > 0")

ZERO_SHARE_SQL = """
SELECT CASE WHEN count(*) > 0
       THEN 100.0 * count(*) FILTER (WHERE movie_age = 0) / count(*) END AS zero_share_pct
FROM prepared_rows"""

DISTINCT_PREVIEW_SQL = """
WITH firsts AS (SELECT movie_age, min(episode_id) AS first FROM prepared_rows GROUP BY movie_age)
SELECT CAST(row_number() OVER (ORDER BY first) AS INTEGER) AS position,
       CAST(movie_age AS DOUBLE) AS value,
       (SELECT count(*) > 10 FROM firsts) AS more
FROM firsts ORDER BY first LIMIT 10"""

POSITIVE_SAMPLE_SQL = """
SELECT episode_id, release_year_movie, release_year_episode, movie_age
FROM prepared_rows WHERE movie_age > 0 ORDER BY episode_id LIMIT 10"""


def _histogram_sql(where: str) -> str:
    return f"""
WITH v AS (SELECT movie_age AS x FROM prepared_rows WHERE movie_age IS NOT NULL {where}),
st AS (SELECT count(*) AS n,
              CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
              CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM v),
b AS (SELECT CAST(i AS INTEGER) AS bin,
             st.lo + (i - 1) * ((st.hi - st.lo) / 50) AS lower,
             CASE WHEN i = 50 THEN st.hi ELSE st.lo + i * ((st.hi - st.lo) / 50) END AS upper
      FROM range(1, 51) r(i), st WHERE st.n > 0)
SELECT b.bin, b.lower, b.upper, CAST(count(v.x) AS BIGINT) AS count
FROM b LEFT JOIN v ON v.x >= b.lower AND (v.x < b.upper OR (b.bin = 50 AND v.x <= b.upper))
GROUP BY b.bin, b.lower, b.upper ORDER BY b.bin"""


HISTOGRAM_SQL = _histogram_sql("")

HISTOGRAM_POSITIVE_SQL = _histogram_sql("AND movie_age > 0")

DENSITY_CURVE_SQL = """
WITH v AS (SELECT movie_age AS x FROM prepared_rows WHERE movie_age IS NOT NULL),
st AS (SELECT count(*) AS n, min(x) AS lo, max(x) AS hi, stddev_samp(x) AS s FROM v),
p AS (SELECT CAST(k AS INTEGER) AS point, st.lo + (k - 1) * (st.hi - st.lo) / 199 AS x,
             st.s * pow(st.n, -0.2) AS h, (st.hi - st.lo) / 50 AS w
      FROM range(1, 201) r(k), st WHERE st.n >= 2 AND st.s > 0)
SELECT p.point, p.x,
       p.w / p.h * sum(exp(-0.5 * ((p.x - v.x) / p.h) * ((p.x - v.x) / p.h)) / sqrt(2 * pi()))
         AS density
FROM p, v GROUP BY p.point, p.x, p.w, p.h ORDER BY p.point"""
