"""Stacking batch files: per-clerk correction logs, goods-receipt batches and claim files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators.relational import non_null_counts
from salesmart.sources.tables import Tables

CORRECTION_COLUMNS = (
    "invoice_key", "return_key", "clerk", "logged_at", "reason", "flag", "source_file", "source_row",
)


def consolidate_corrections(t: Tables) -> DataFrame:
    """All clerk logs stacked, each without its first data row (a notes row under the
    header). Repeated keys and blank rows stay.

    The first row per file comes from a per-file minimum (partial aggregation, one small
    row per file), then an anti-join; no file is gathered into one task.
    """
    log = t.corrections
    firsts = log.groupBy(F.col("source_file").alias("_f")).agg(F.min("source_row").alias("_r"))
    return log.join(
        firsts, (F.col("source_file") == F.col("_f")) & (F.col("source_row") == F.col("_r")), "left_anti"
    ).select(*CORRECTION_COLUMNS)


def flagged_duplicate_corrections(t: Tables) -> DataFrame:
    """Consolidated log entries a clerk marked 'DUPLICATE' (a manual mark, not detection)."""
    return consolidate_corrections(t).where(F.col("flag") == F.lit("DUPLICATE"))


def correction_log_counts(t: Tables) -> DataFrame:
    """Non-missing values per column of the correction log; the invoice-key count is the
    number of recorded wrong documents."""
    return non_null_counts(t.corrections.select(*CORRECTION_COLUMNS))


def consolidate_receipts(t: Tables) -> DataFrame:
    """Goods-receipt batch files stacked: document, status and confirmation date, repeats kept."""
    return t.receipts.select("document_no", "status", "confirmed_date")


def pending_receipts(t: Tables) -> DataFrame:
    """Goods-receipt documents never confirmed in any batch file."""
    return (
        t.receipts.groupBy("document_no")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("source_file").alias("files"),
            F.array_join(F.array_sort(F.collect_set("status")), "|").alias("statuses"),
            F.max("confirmed_date").alias("last_date"),
            F.count_if(F.col("status") == F.lit("Confirmed")).alias("_confirmed"),
        )
        .where(F.col("_confirmed") == 0)
        .drop("_confirmed")
    )


def consolidate_files(
    spark: SparkSession, paths: Sequence[str], columns: Sequence[str] | None = None
) -> DataFrame:
    """Stack Parquet batch files by column name in one multi-path scan.

    Columns missing from a file read as null (schemas are merged); ``columns`` projects
    the result, pruned down to the scan. Repeats stay. ``batch_file`` names the file
    each row came from.
    """
    df = spark.read.option("mergeSchema", "true").parquet(*paths)
    df = df.withColumn("batch_file", F.col("_metadata.file_name"))
    return df.select(*columns) if columns is not None else df


# Reference SQL (DuckDB) for the consolidation jobs.
CONSOLIDATE_CORRECTIONS_SQL = """
SELECT invoice_key, return_key, clerk, logged_at, reason, flag, source_file, source_row
FROM corrections c
WHERE source_row <> (SELECT MIN(source_row) FROM corrections m WHERE m.source_file = c.source_file)"""

FLAGGED_DUPLICATE_CORRECTIONS_SQL = f"""
SELECT * FROM ({CONSOLIDATE_CORRECTIONS_SQL}) WHERE flag = 'DUPLICATE'"""

CORRECTION_LOG_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, COUNT({c}) AS non_null FROM corrections" for c in CORRECTION_COLUMNS
)

CONSOLIDATE_RECEIPTS_SQL = "SELECT document_no, status, confirmed_date FROM receipts"

PENDING_RECEIPTS_SQL = """
SELECT document_no, COUNT(*) AS rows, COUNT(DISTINCT source_file) AS files,
       COALESCE(array_to_string(list_sort(list_distinct(list(status))), '|'), '') AS statuses,
       MAX(confirmed_date) AS last_date
FROM receipts GROUP BY document_no
HAVING COUNT(*) FILTER (WHERE status = 'Confirmed') = 0"""
