"""Model inputs: feature vectors, the label and exact seeded splits.

Rows are split in the order of an MD5 hash of (seed, key), so membership
depends only on the seed and the rows, never on partitioning. The hash at
which the held-out part ends is found exactly, so that part has the requested
size, and each row then compares its own hash with it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LABEL = "movie_age"
KEY = "episode_id"
FEATURES = ("episode_id", "movie_id", "release_year_episode", "episode_number",
            "release_year_movie", "season", "episode", "title_freq_enc",
            "episode_title_freq_enc")
PLAIN_DECIMAL = r"^[0-9]+(\.[0-9]+)?\z"
SPLIT_SEED = 42
VALIDATION_SEED = 43
TEST_FRACTION = 0.2
VALIDATION_FRACTION = 0.2
# Hex digits of the hash by which rows are counted (16^4 prefixes).
HASH_BLOCK_CHARS = 4


def plain_decimal(text: Column) -> Column:
    """The number a text such as '1.10' spells (1.1); NULL for anything
    that is not digits with an optional fraction."""
    return F.when(text.rlike(PLAIN_DECIMAL), text.try_cast("double"))


def features_and_label(df: DataFrame, label: str = LABEL, key: str = KEY,
                       features: Sequence[str] = FEATURES) -> DataFrame:
    """(key, features ARRAY<DOUBLE>, label) with features in table order.

    Missing values stay NULL in place. Raises when the label is absent.
    """
    if label not in df.columns:
        raise ValueError(f"label column '{label}' is missing from the input")
    missing = [c for c in features if c not in df.columns]
    if missing:
        raise ValueError(f"feature columns missing from the input: {missing}")
    values = [plain_decimal(F.col(c)) if dict(df.dtypes)[c] == "string"
              else F.col(c).cast("double") for c in features]
    return df.select(F.col(key).cast("long").alias("key"),
                     F.array(*values).alias("features"),
                     F.col(label).cast("double").alias("label"))


def is_complete(features: Column) -> Column:
    """True when no feature is NULL."""
    return F.coalesce(F.forall(features, lambda x: x.isNotNull()), F.lit(False))


def split_order(seed: int) -> Column:
    """The text by which a split orders rows: a hash of seed and key, then one
    of the row's values, which tells rows with equal keys apart."""
    key = F.coalesce(F.col("key").cast("string"), F.lit(""))
    return F.concat(F.md5(F.concat(F.lit(f"{seed}:"), key)), F.hex(F.xxhash64("features", "label")))


def _cut(rows: DataFrame, seed: int, fraction: float) -> str:
    """The last of the ceil(fraction * n) first rows in split order; an empty
    text, which comes before all rows, when that is none.

    Rows are counted per hash prefix, and only those with the prefix that
    holds the cut are sorted.
    """
    marks = rows.select(split_order(seed).alias("mark"))
    sizes = marks.groupBy(F.substring("mark", 1, HASH_BLOCK_CHARS).alias("block")).agg(
        F.count(F.lit(1)).alias("n"))
    # A window over one row per prefix, at most 16 ** HASH_BLOCK_CHARS.
    before = F.sum("n").over(Window.orderBy("block")) - F.col("n")
    wanted = F.ceil(F.lit(fraction) * F.sum("n").over(Window.partitionBy()))
    place = sizes.select("block", "n", (wanted - before).alias("place")).where(
        "place between 1 and n").first()
    if place is None:
        return ""
    first = marks.where(F.col("mark").startswith(place.block)).orderBy("mark").limit(place.place)
    return first.agg(F.max("mark")).first()[0]


def train_test_split(rows: DataFrame, seed: int = SPLIT_SEED,
                     test_fraction: float = TEST_FRACTION) -> DataFrame:
    """Add ``split``: 'train', 'test' or 'excluded'.

    Exactly ceil(test_fraction * n) of the n complete rows are 'test';
    incomplete rows are 'excluded'. Rows alike in all values stay together:
    where copies of one row meet the cut, all of them are 'test'.
    """
    complete = is_complete(F.col("features"))
    test = split_order(seed) <= _cut(rows.where(complete), seed, test_fraction)
    return rows.withColumn("split", F.when(~complete, "excluded").when(test, "test").otherwise("train"))


def train_val_test_split(rows: DataFrame, seed: int = SPLIT_SEED,
                         validation_seed: int = VALIDATION_SEED,
                         test_fraction: float = TEST_FRACTION,
                         validation_fraction: float = VALIDATION_FRACTION) -> DataFrame:
    """Add ``split``: 'train', 'validation', 'test' or 'excluded'.

    'test' is exactly that of ``train_test_split`` with the same seed; of
    the r remaining complete rows, exactly ceil(validation_fraction * r)
    become 'validation', ordered with the other seed.
    """
    first = train_test_split(rows, seed, test_fraction)
    rest = F.col("split") == "train"
    validation = split_order(validation_seed) <= _cut(first.where(rest), validation_seed,
                                                      validation_fraction)
    return first.withColumn("split", F.when(rest & validation, "validation").otherwise(F.col("split")))


# Equivalent SQL (run by DuckDB in the tests) over the view prepared_rows.
FEATURES_SQL = """
SELECT episode_id AS key,
       [CAST(episode_id AS DOUBLE), CAST(movie_id AS DOUBLE), release_year_episode,
        CASE WHEN regexp_matches(episode_number, '^[0-9]+(\\.[0-9]+)?$')
             THEN TRY_CAST(episode_number AS DOUBLE) END,
        release_year_movie, season, episode, title_freq_enc, episode_title_freq_enc] AS features,
       movie_age AS label
FROM prepared_rows"""

TRAIN_TEST_SPLIT_SQL = f"""
WITH f AS (SELECT key, list_bool_and(list_transform(features, lambda x: x IS NOT NULL)) AS complete
           FROM ({FEATURES_SQL}) t),
r AS (SELECT key, complete,
             CASE WHEN complete THEN row_number() OVER (PARTITION BY complete
                  ORDER BY md5('42:' || CAST(key AS VARCHAR)), key) END AS rk
      FROM f),
n AS (SELECT count(*) FILTER (WHERE complete) AS n FROM f)
SELECT key, CASE WHEN NOT complete THEN 'excluded'
                 WHEN rk <= ceil(0.2 * (SELECT n FROM n)) THEN 'test' ELSE 'train' END AS split
FROM r"""

TRAIN_VAL_TEST_SPLIT_SQL = f"""
WITH s AS ({TRAIN_TEST_SPLIT_SQL}),
r AS (SELECT key, split,
             CASE WHEN split = 'train' THEN row_number() OVER (PARTITION BY split = 'train'
                  ORDER BY md5('43:' || CAST(key AS VARCHAR)), key) END AS rk
      FROM s),
n AS (SELECT count(*) FILTER (WHERE split = 'train') AS n FROM s)
SELECT key, CASE WHEN split = 'train' AND rk <= ceil(0.2 * (SELECT n FROM n)) THEN 'validation'
                 ELSE split END AS split
FROM r"""
