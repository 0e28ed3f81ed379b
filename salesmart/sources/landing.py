"""Landing the raw exports as typed tables, and appending newly exported lines.

Landing enforces the declared schema (codes as text) and moves rows that lack a document,
date, customer or product to a quarantine table with the rule they failed. Incremental
appends identify a line by its export position (source_file, source_row), so a batch that
is delivered twice or a run that restarts never lands a line twice.
"""

from __future__ import annotations

from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.expressions import is_blank
from salesmart.schemas import INVOICE_LINES
from salesmart.sources.sinks import write_partition
from salesmart.sources.tables import Tables, conform

# Per export: its document-number and date columns.
EXPORT_KEYS = {
    "invoice_lines": ("invoice_no", "invoice_date"),
    "return_lines": ("return_no", "return_date"),
    "order_lines": ("order_no", "order_date"),
}
LINE_ID = ("source_file", "source_row")


def failed_rule(document: str, date_col: str) -> Column:
    """The first landing rule a row fails, or null when it lands."""
    return (
        F.when(is_blank(document), F.lit("missing_document"))
        .when(F.col(date_col).isNull(), F.lit("missing_date"))
        .when(is_blank("customer_code"), F.lit("missing_customer"))
        .when(is_blank("product_code"), F.lit("missing_product"))
    )


def land_export_tables(t: Tables, report_date: date, output_root: str) -> DataFrame:
    """Land the day's three exports under ``report_date``, quarantining incomplete rows.

    Writes ``landed/<table>`` and ``quarantine/<table>`` (with ``failed_rule``). Returns
    one row per export: rows read, landed, quarantined and repeated (rows read minus
    distinct rows); repeated rows land as they are. Rows of one file and sheet row are
    copies of each other, so the counts need no other columns than the rules read.
    """
    counts = []
    for name, (document, date_col) in EXPORT_KEYS.items():
        rows = t[name].withColumn("failed_rule", failed_rule(document, date_col))
        write_partition(rows.where(F.col("failed_rule").isNull()).drop("failed_rule"),
                        f"{output_root}/landed/{name}", "report_date", report_date)
        write_partition(rows.where(F.col("failed_rule").isNotNull()),
                        f"{output_root}/quarantine/{name}", "report_date", report_date)
        positions = rows.groupBy(*LINE_ID).agg(
            F.count(F.lit(1)).alias("copies"), F.count("failed_rule").alias("failed")
        )
        total = lambda c: F.coalesce(F.sum(c), F.lit(0))
        counts.append(positions.agg(
            F.lit(name).alias("source"),
            total(F.col("copies")).alias("rows_read"),
            total(F.col("copies") - F.col("failed")).alias("rows_landed"),
            total(F.col("failed")).alias("rows_quarantined"),
            total(F.col("copies") - 1).alias("repeated_rows"),
        ))
    return counts[0].unionByName(counts[1]).unionByName(counts[2])


def append_new_lines(spark: SparkSession, batch: DataFrame, target: str, batch_id: int) -> int:
    """Append the invoice lines of ``batch`` not yet in the landed table at ``target``.

    Lines are identified by (source_file, source_row): copies inside the batch land once
    and lines already landed are skipped, so delivering a batch twice or restarting after
    a failure changes nothing. Only landed lines exported no earlier than the batch's first
    line are compared, since batches arrive in export order. A progress mark
    (``<target>/_progress``) records each committed batch; a batch already marked is
    skipped without reading the table. Returns the number of lines appended.
    """
    progress_path = f"{target}/_progress"
    done = _progress(spark, progress_path)
    if done is not None and done.where(F.col("batch_id") == batch_id).limit(1).count() > 0:
        return 0
    lines = conform(batch, INVOICE_LINES).dropDuplicates(list(LINE_ID))
    landed = _landed(spark, f"{target}/lines")
    if landed is not None:
        start = lines.agg(F.min("exported_at")).first()[0]
        recent = landed.where(F.col("exported_at") >= F.lit(start)).select(
            *[F.col(c).alias(f"_l_{c}") for c in LINE_ID]
        )
        lines = lines.join(
            recent,
            (F.col("source_file") == F.col("_l_source_file")) & (F.col("source_row") == F.col("_l_source_row")),
            "left_anti",
        )
    # Materialise the new lines once in the shared checkpoint folder, so the append and
    # the count read the same rows even if the landed table changes meanwhile.
    new = lines.checkpoint(eager=True)
    appended = new.count()
    new.write.mode("append").parquet(f"{target}/lines")
    spark.createDataFrame([(batch_id, appended)], "batch_id long, lines long").write.mode("append").parquet(
        progress_path
    )
    return appended


def landed_lines(spark: SparkSession, target: str) -> DataFrame:
    """The landed invoice lines at ``target``."""
    return spark.read.schema(INVOICE_LINES).parquet(f"{target}/lines")


def _landed(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.schema(INVOICE_LINES).parquet(path)
    except AnalysisException:
        return None


def _progress(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.schema("batch_id long, lines long").parquet(path)
    except AnalysisException:
        return None


# Reference SQL (DuckDB) for the landing counts.
def _landing_counts_sql(name: str, document: str, date_col: str) -> str:
    blank = "NOT regexp_matches(COALESCE({c}, ''), '[^ \\t\\n\\r\\f\\v]')"
    failed = " OR ".join(
        [blank.format(c=document), f"{date_col} IS NULL", blank.format(c="customer_code"), blank.format(c="product_code")]
    )
    return (
        f"SELECT '{name}' AS source, COUNT(*) AS rows_read, COUNT(*) FILTER (WHERE NOT ({failed})) AS rows_landed, "
        f"COUNT(*) FILTER (WHERE {failed}) AS rows_quarantined, "
        f"COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {name})) AS repeated_rows FROM {name}"
    )


LAND_EXPORT_TABLES_SQL = "\nUNION ALL\n".join(_landing_counts_sql(n, d, c) for n, (d, c) in EXPORT_KEYS.items())
