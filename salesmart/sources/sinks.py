"""Writing reports and snapshots.

A report is a table partitioned by its run key (``report_date=...`` or ``month=...``); a run
replaces exactly its own partition. A snapshot table (category reference, customer state)
is a series of ``version=N`` folders; a new version never touches the ones being read.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from salesmart.sources.csv_files import WRITE_OPTIONS

# Reports repeat most of their text, which zstd packs tighter than Spark's default for Parquet.
FORMAT_OPTIONS = {"csv": WRITE_OPTIONS, "parquet": {"compression": "zstd"}}


def partition_path(table_path: str, key: str, value) -> str:
    return f"{table_path.rstrip('/')}/{key}={value}"


def write_partition(
    df: DataFrame, table_path: str, key: str, value, fmt: str = "parquet", headers: Mapping[str, str] | None = None,
    options: Mapping[str, str] | None = None,
) -> str:
    """Replace the ``key=value`` partition of a table with the rows of ``df``.

    The new files are written aside and take the old ones' place when all are complete, so a
    run stopped on its way leaves the earlier report readable. Other partitions keep their
    output, and an empty result still clears the earlier rows. ``headers`` (column: header)
    selects and names the written columns; ``options`` are further ones of the writer.
    """
    if headers:
        df = df.select(*[F.col(f"`{c}`").alias(h) for c, h in headers.items()])
    path, options = partition_path(table_path, key, value), {**FORMAT_OPTIONS.get(fmt, {}), **(options or {})}
    counted = Observation()
    keyed = df.observe(counted, F.count(F.lit(1)).alias("rows")).withColumn(key, F.lit(value))
    (
        keyed.write.mode("overwrite").format(fmt)
        .options(**options)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(key)
        .save(table_path)
    )
    if counted.get["rows"] == 0:
        # Without rows the write above touched no partition.
        empty = df.sparkSession.createDataFrame([], df.schema)
        empty.write.mode("overwrite").format(fmt).options(**options).save(path)
    return path


def write_partitions(df: DataFrame, table_path: str, key: str, values: Sequence, order: Sequence[str]) -> None:
    """Replace the partitions ``values`` of a table with the rows of ``df``, all in one write.

    Rows are dealt out by partition and ``order``, so a large partition is written by several
    tasks and its files follow each other. A value without rows loses its earlier output; other
    partitions aren't touched. ``values`` is read on the driver: days, not documents.
    """
    spark = df.sparkSession
    try:
        earlier = {r[0] for r in spark.read.parquet(table_path).select(key).distinct().collect()}
    except AnalysisException:
        earlier = set()
    written = Observation()
    rows = df.repartitionByRange(key, *order).sortWithinPartitions(key, *order).observe(written, F.collect_set(key).alias("keys"))
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(key).parquet(table_path)
    for value in earlier & set(values) - set(written.get["keys"]):
        spark.createDataFrame([], df.drop(key).schema).write.mode("overwrite").parquet(partition_path(table_path, key, value))


def read_partition(spark: SparkSession, table_path: str, key: str, value) -> DataFrame:
    """Rows of one partition, read through partition discovery so the key is a column."""
    return spark.read.parquet(table_path).where(F.col(key) == F.lit(value))


def latest_version(spark: SparkSession, root: str, key: str = "version") -> int | None:
    """Highest snapshot version under ``root`` (None when there is none yet)."""
    try:
        row = spark.read.parquet(root).agg(F.max(key).alias("v")).first()
    except AnalysisException:
        return None
    return None if row is None or row["v"] is None else int(row["v"])


def read_snapshot(spark: SparkSession, root: str, version: int | None = None) -> DataFrame | None:
    """One version of a snapshot table (the latest by default), without the version column."""
    v = latest_version(spark, root) if version is None else version
    if v is None:
        return None
    return spark.read.parquet(partition_path(root, "version", v))


def write_snapshot(df: DataFrame, root: str, version: int, key: str = "version") -> str:
    """Write ``df`` as snapshot ``version`` (rewriting that version if a retry repeats it)."""
    path = partition_path(root, key, version)
    df.write.mode("overwrite").parquet(path)
    return path


def publish(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the table at ``path`` (replacing an earlier run's) and return the
    table as read back, with the same schema."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
