"""Loading the named input tables with their declared types."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.schemas import TABLES
from salesmart.sources.csv_files import read_csv
from salesmart.sources.sinks import partition_path

TIMESTAMPS = (T.TimestampType, T.TimestampNTZType)
# Stored types of the Parquet files seen by this process. Spark never writes two files of one name.
_stored_types: dict[tuple[str, ...], list[tuple[T.StructType, list[str]]]] = {}


def to_code(column: Column, stored: T.DataType) -> Column:
    """A stored value as text; a whole number as its digits, without point or exponent."""
    if isinstance(stored, (T.DoubleType, T.FloatType, T.DecimalType)):
        return F.when(column == F.floor(column), column.try_cast("decimal(38,0)").cast("string")).otherwise(column.cast("string"))
    return column.cast("string")


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast the declared columns to their declared types, in declared order.

    Declared columns missing from ``df`` become typed nulls; columns that are not declared
    pass through after the declared ones (the category reference carries extra columns).
    """
    present = {f.name.lower(): f for f in df.schema.fields}
    columns = []
    for field in schema.fields:
        stored = present.pop(field.name.lower(), None)
        if stored is None:
            value = F.lit(None).cast(field.dataType)
        elif isinstance(field.dataType, T.StringType):
            value = to_code(F.col(f"`{stored.name}`"), stored.dataType)
        else:
            value = F.col(f"`{stored.name}`").cast(field.dataType)
        columns.append(value.alias(field.name))
    return df.select(*columns, *(f"`{f.name}`" for f in present.values()))


def _types_of(spark: SparkSession, files: Iterable[str]) -> list[tuple[T.StructType, list[str]]]:
    """The files in groups of equal stored types.

    One job compares all footers. Only if they disagree is each file looked at by itself.
    """
    files = tuple(sorted(files))
    if files not in _stored_types:
        try:
            groups = [(spark.read.option("mergeSchema", "true").parquet(*files).schema, list(files))]
        except Py4JJavaError as error:
            if "CANNOT_MERGE_SCHEMAS" not in str(error):
                raise
            with ThreadPoolExecutor(16) as pool:
                found: dict[str, tuple[T.StructType, list[str]]] = {}
                for file, stored in zip(files, pool.map(lambda f: spark.read.parquet(f).schema, files), strict=True):
                    found.setdefault(stored.json(), (stored, []))[1].append(file)
            groups = list(found.values())
        _stored_types[files] = groups
    return _stored_types[files]


def _readable(stored: T.StructType, schema: T.StructType) -> T.StructType:
    """The declared schema, with the stored type where Spark can't read the declared one from it."""
    types = {f.name.lower(): f.dataType for f in stored.fields}

    def kind(field: T.StructField) -> T.DataType:
        found = types.get(field.name.lower(), field.dataType)
        return field.dataType if isinstance(found, TIMESTAMPS) and isinstance(field.dataType, TIMESTAMPS) else found

    return T.StructType([T.StructField(f.name, kind(f), True) for f in schema.fields])


def load_files(spark: SparkSession, path: str, schema: T.StructType, origin: str | None = None) -> DataFrame:
    """The files under ``path`` as one table with the declared types, whatever types they hold.

    Parquet files are read in groups of equal stored types, each as it was written, then cast
    and stacked: a code column that some files hold as numbers joins its text twin. Files named
    ``.csv`` are read as comma-separated text with a header line. ``origin`` names a column whose
    stored type is added as ``stored_as`` ('integer', 'float', 'text' or 'csv').
    """
    plain = spark.read.schema(schema).parquet(path)
    files = [unquote(f) for f in plain.inputFiles()]
    written = [f for f in files if not f.endswith(".csv")]
    groups = _types_of(spark, written) if written else []
    parts = []
    for stored, names in groups:
        readable = _readable(stored, schema)
        if readable == schema and len(names) == len(files):
            rows = plain
        else:
            rows = conform(spark.read.schema(readable).parquet(*names), schema)
        parts.append((_kind_of(readable[origin].dataType) if origin else None, rows))
    if len(written) < len(files):
        parts.append(("csv", conform(read_csv(spark, [f for f in files if f.endswith(".csv")]), schema).select(*schema.names)))
    if not parts:
        parts = [(None, plain)]
    tables = [rows.withColumn("stored_as", F.lit(kind).cast("string")) if origin else rows for kind, rows in parts]
    table = tables[0]
    for more in tables[1:]:
        table = table.unionByName(more)
    return table


def _kind_of(stored: T.DataType) -> str:
    if isinstance(stored, T.IntegralType):
        return "integer"
    return "float" if isinstance(stored, T.FractionalType) else "text"


class Tables:
    """Lazily loaded input tables of one snapshot.

    ``root`` is a folder holding ``<name>.parquet`` for each table. ``overrides`` maps a
    table name to another path or to a DataFrame (for example a new snapshot of the
    category reference written earlier in the run). Each table is read once per
    ``Tables`` object and conformed to its declared schema; reading builds a plan only, once
    the stored types of its files are known.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None,
        overrides: Mapping[str, str | DataFrame] | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/") if root else root
        self._overrides = dict(overrides or {})
        self._cache: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        src = self._overrides.get(name)
        if isinstance(src, str):
            return src
        if self.root is None:
            raise KeyError(f"no location given for table {name!r}")
        return f"{self.root}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            src = self._overrides.get(name)
            schema = TABLES.get(name)
            if isinstance(src, DataFrame):
                df = conform(src, schema) if schema is not None else src
            elif schema is not None:
                df = load_files(self.spark, self.path(name), schema)
            else:
                df = self.spark.read.parquet(self.path(name))
            self._cache[name] = df
        return self._cache[name]

    def with_table(self, name: str, df_or_path: str | DataFrame) -> "Tables":
        """A copy of this snapshot with one table replaced."""
        overrides = dict(self._overrides)
        overrides[name] = df_or_path
        return Tables(self.spark, self.root, overrides)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self[name]


def open_tables(spark: SparkSession, root: str, **overrides: str | DataFrame) -> Tables:
    """The tables under ``root``, optionally with some replaced."""
    return Tables(spark, root, overrides)


def open_report_date(spark: SparkSession, landed: str, lookups: str, correction_log: str, report_date: date) -> Tables:
    """The inputs of one daily run.

    The exports are those landed under the report date (``<landed>/<table>/report_date=...``),
    the corrections those logged for its month (``<correction_log>/month=YYYY-MM``), and the
    remaining tables lie in ``lookups``.
    """
    chosen = {
        name: partition_path(f"{landed}/{name}", "report_date", report_date)
        for name in ("invoice_lines", "return_lines", "order_lines")
    }
    chosen["corrections"] = partition_path(correction_log, "month", f"{report_date:%Y-%m}")
    return Tables(spark, lookups, chosen)
