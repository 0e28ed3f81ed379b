"""Comma-separated files that give every value back as it was.

Text keeps its outer blanks, quotes and line breaks; quotes inside a value are doubled, as
spreadsheets write them. A missing value is written as nothing, an empty text as two quotes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SHARED = {
    "header": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "quote": '"', "escape": '"', "lineSep": "\n", "nullValue": "",
}
WRITE_OPTIONS = {**_SHARED, "emptyValue": '""', "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
_EMPTY = "\ue000"  # stands for two quotes while reading, as Spark takes '' for a missing value


def read_csv(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Files with a header line, all columns as text. Files whose headers differ are refused."""
    reader = spark.read.options(**_SHARED, emptyValue=_EMPTY, multiLine="true", enforceSchema="false")
    paths = [paths] if isinstance(paths, str) else list(paths)
    rows = reader.schema(reader.csv(paths).schema).csv(paths)
    return rows.select(*(F.when(F.col(f"`{c}`") == _EMPTY, "").otherwise(F.col(f"`{c}`")).alias(c) for c in rows.columns))
