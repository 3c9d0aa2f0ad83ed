"""Headered CSV files that read back exactly.

Quotes inside values are doubled, leading and trailing blanks are kept on
both sides, NULL is written as an empty field and read back as NULL, and
files are always read with an explicit schema, so '1.10' stays text and
'NA' stays 'NA'.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "encoding": "UTF-8",
}

READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "multiLine": "true",
    "mode": "FAILFAST",
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as headered CSV part files under ``path``, replacing
    an earlier export there."""
    df.write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str | None) -> DataFrame:
    """Read a headered CSV export with an explicit schema, so nothing is
    inferred. With ``schema=None`` column types are inferred from the data
    (an extra pass over the files), which turns texts such as '1.10' into
    numbers; pass a schema wherever the types are known. A missing path
    raises."""
    reader = spark.read.options(**READ_OPTIONS)
    if schema is None:
        return reader.option("inferSchema", "true").csv(path)
    return reader.schema(schema).csv(path)


def csv_exists(spark: SparkSession, path: str) -> bool:
    """Whether an export stands at ``path``."""
    try:
        return bool(spark.read.text(path).inputFiles())
    except AnalysisException:
        return False
