"""Structured Streaming versions of the running sales figures.

The exports arrive as files and each job reads them as a stream. What a restart must neither
lose nor double-count is kept in tables, not in running totals:

- served value per invoice date and customer, each exported line counted once;
- sell-out quantity per day and product from the invoice and return streams;
- net sales per day and customer, from which wrong documents are withdrawn as they are logged;
- daily served totals that close once the lateness allowance has passed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from salesmart.config import DEFAULT_SETTINGS, ReportSettings
from salesmart.functions.expressions import document_key, is_not, returned_quantity
from salesmart.plans.prepare import countable_returns, valued_returns
from salesmart.schemas import CORRECTIONS, INVOICE_LINES, REPORT_MONEY, RETURN_LINES, SUMMED_MONEY


def export_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Export files under ``path`` (a folder or glob) read as a stream with their declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


class DayTable:
    """``foreachBatch`` sink that keeps a table of daily figures current.

    A micro-batch's rows are first stored under their day and the batch's number. Then every day
    they touch is worked out anew from all rows stored for it, and takes the place of its earlier
    figures. Nothing is added to a written total, so a batch replayed after a stop, at whatever
    point, leaves the same table, and a row may arrive any time late. The cost of a batch follows
    the days it touches, not the table.

    ``received`` is the folder of the stored rows, ``figures`` turns those of some days into the
    table's rows.
    """

    def __init__(self, table: str, received: str, day: str, figures: Callable[[DataFrame], DataFrame]):
        self.table, self.received, self.day = table.rstrip("/"), received.rstrip("/"), day
        self._figures = figures

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.store(batch, batch_id)
        self.refresh(batch.sparkSession, F.col("batch") == batch_id)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        _replace_partitions(batch.withColumn("batch", F.lit(batch_id)), self.received, [self.day, "batch"])

    def stored(self, spark: SparkSession) -> DataFrame | None:
        """All rows received so far; None before the first."""
        try:
            return spark.read.parquet(self.received)
        except AnalysisException:
            return None

    def refresh(self, spark: SparkSession, touched: Column) -> None:
        """Works out the days that have a stored row for which ``touched`` holds."""
        rows = self.stored(spark)
        if rows is None:
            return
        days = [r[0] for r in rows.where(touched).select(self.day).distinct().collect()]
        inside = F.col(self.day).isin([d for d in days if d is not None])
        if None in days:
            inside = inside | F.col(self.day).isNull()
        if days:
            _replace_partitions(self._figures(rows.where(inside)), self.table, [self.day])


def _replace_partitions(rows: DataFrame, path: str, keys: Sequence[str]) -> None:
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*keys).parquet(path)


def _start(df: DataFrame, sink, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = df.writeStream.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.foreachBatch(sink).start()


def served_by_day(
    spark: SparkSession,
    invoices_path: str,
    table: str,
    checkpoint: str,
    cfg: ReportSettings = DEFAULT_SETTINGS,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Running served value per invoice date and customer from the invoice export stream.

    A line delivered again (same source_file and source_row) counts once, however much later it
    comes. Tax lines are left out; no corrections or lookups apply.
    """
    lines = export_stream(spark, invoices_path, INVOICE_LINES, max_files_per_trigger).where(
        is_not("item_type", cfg.tax_item_type)
    ).select("invoice_date", "customer_code", F.coalesce("amount", F.lit(0)).alias("amount"), "source_file", "source_row")

    def figures(rows: DataFrame) -> DataFrame:
        return rows.dropDuplicates(["invoice_date", "source_file", "source_row"]).groupBy("invoice_date", "customer_code").agg(
            F.count(F.lit(1)).alias("lines"), F.sum("amount").cast(SUMMED_MONEY).alias("amount"))

    return _start(lines, DayTable(table, f"{checkpoint}/received", "invoice_date", figures), checkpoint, available_now)


def sellout_totals(
    spark: SparkSession,
    invoices_path: str,
    returns_path: str,
    table: str,
    checkpoint: str,
    cfg: ReportSettings = DEFAULT_SETTINGS,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Sell-out quantity and lines per day and product from the invoice and return streams:
    non-tax invoice lines by item code, plus non-customer returns with a negative sign.
    Repeated lines count each time, as in the batch report."""
    invoices = export_stream(spark, invoices_path, INVOICE_LINES, max_files_per_trigger).where(
        is_not("item_type", cfg.tax_item_type)
    ).select(
        F.col("invoice_date").alias("transaction_date"),
        F.col("item_code").alias("product_code"),
        F.col("quantity"),
    )
    returns = export_stream(spark, returns_path, RETURN_LINES, max_files_per_trigger).where(
        is_not("return_type", cfg.excluded_return_type)
    ).select(
        F.col("return_date").alias("transaction_date"),
        "product_code",
        returned_quantity("quantity").alias("quantity"),
    )

    def figures(rows: DataFrame) -> DataFrame:
        return rows.groupBy("transaction_date", "product_code").agg(
            F.sum("quantity").cast(SUMMED_MONEY).alias("quantity"), F.count(F.lit(1)).alias("lines"))

    sink = DayTable(table, f"{checkpoint}/received", "transaction_date", figures)
    return _start(invoices.unionByName(returns), sink, checkpoint, available_now)


def live_net_sales(
    spark: SparkSession,
    invoices_path: str,
    returns_path: str,
    corrections_path: str,
    table: str,
    checkpoint: str,
    cfg: ReportSettings = DEFAULT_SETTINGS,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Net sales per day and customer while invoices, returns and log entries of wrong documents
    arrive, in any order.

    A logged document line is withdrawn whether it has been counted already or is still to come.
    Lines and withdrawal rules are those of the sales reports; calendar and lookups don't apply.
    Read the table with ``current_net_sales``.
    """
    zero = F.lit(0).cast(REPORT_MONEY)

    def part(document: str | None, key, day, customer, served=zero, good=zero, bad=zero) -> list[Column]:
        columns = {"document": F.lit(document), "key": key, "date": day, "customer_code": customer,
                   "served_value": served, "good_returns": good, "bad_returns": bad}
        return [value.alias(name) for name, value in columns.items()]

    invoices = export_stream(spark, invoices_path, INVOICE_LINES, max_files_per_trigger).where(is_not("item_type", cfg.tax_item_type))
    returns = countable_returns(valued_returns(export_stream(spark, returns_path, RETURN_LINES, max_files_per_trigger), cfg))
    stock = lambda condition: F.when(F.col("condition") == condition, F.col("value")).otherwise(0).cast(REPORT_MONEY)
    lines = invoices.select(*part(
        "invoice", document_key("invoice_no", "product_code"), F.col("invoice_date"), F.col("customer_code"),
        served=F.coalesce("amount", F.lit(0)).cast(REPORT_MONEY),
    )).unionByName(returns.select(*part(
        "return", document_key("return_no", "product_code"), F.col("return_date"), F.col("customer_code"), good=stock("FG"), bad=stock("BO"),
    ))).withColumn("logged", F.lit(False))
    log = export_stream(spark, corrections_path, CORRECTIONS, max_files_per_trigger).select(F.inline(F.array(
        *(F.struct(F.lit(document).alias("document"), F.col(f"{document}_key").alias("key")) for document in ("invoice", "return"))
    ))).where("key is not null").withColumn("logged", F.lit(True))
    withdrawn = f"{checkpoint}/withdrawn"

    def figures(rows: DataFrame) -> DataFrame:
        keys = rows.sparkSession.read.parquet(withdrawn).select(F.col("document").alias("_document"), F.col("key").alias("_key")).distinct()
        marked = rows.join(keys, (F.col("document") == F.col("_document")) & (F.col("key") == F.col("_key")), "left")
        counts = F.col("_key").isNull()
        # A customer whose lines are all withdrawn keeps a row without lines, which clears the day's earlier one.
        return marked.groupBy("date", "customer_code").agg(
            F.count_if(counts).alias("lines"),
            *(F.sum(F.when(counts, F.col(c)).otherwise(0)).cast(REPORT_MONEY).alias(c) for c in ("served_value", "good_returns", "bad_returns")))

    days = DayTable(table, f"{checkpoint}/received", "date", figures)

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch.where("logged").select("document", "key", F.lit(batch_id).alias("batch")).distinct().write.mode("overwrite").parquet(
            f"{withdrawn}/from={batch_id}")
        days.store(batch.where("not logged").drop("logged"), batch_id)
        session, received = batch.sparkSession, days.stored(batch.sparkSession)
        if received is None:
            return
        new = session.read.parquet(f"{withdrawn}/from={batch_id}").select("document", "key")
        hit = [r[0] for r in received.join(new, ["document", "key"], "left_semi").select("date").distinct().collect()]
        days.refresh(session, (F.col("batch") == batch_id) | F.col("date").isin(hit))

    return _start(lines.unionByName(log, allowMissingColumns=True), apply, checkpoint, available_now)


def current_net_sales(spark: SparkSession, table: str) -> DataFrame:
    """The figures that ``live_net_sales`` keeps: served value, good and bad returns and net value
    per date and customer."""
    net = F.col("served_value") - F.col("good_returns") - F.col("bad_returns")
    return spark.read.parquet(table).where("lines > 0").select(
        "date", "customer_code", "served_value", "good_returns", "bad_returns", net.cast(REPORT_MONEY).alias("net_value"))


def daily_served_closing(
    spark: SparkSession,
    invoices_path: str,
    table: str,
    checkpoint: str,
    cfg: ReportSettings = DEFAULT_SETTINGS,
    lateness: str = "2 days",
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Daily served totals that are written once a day closes.

    The event time is the invoice date. A day closes when the stream has seen invoices
    dated ``lateness`` past its end; its total is then appended once and lines of that
    day arriving afterwards are ignored. The file sink's commit log makes the append
    exactly-once across restarts.
    """
    lines = (
        export_stream(spark, invoices_path, INVOICE_LINES, max_files_per_trigger)
        .where(is_not("item_type", cfg.tax_item_type))
        .withColumn("event_time", F.col("invoice_date").cast("timestamp"))
        .withWatermark("event_time", lateness)
    )
    days = lines.groupBy(F.window("event_time", "1 day")).agg(
        F.sum(F.coalesce(F.col("amount"), F.lit(0))).cast(SUMMED_MONEY).alias("amount"),
        F.count(F.lit(1)).alias("lines"),
    ).select(F.to_date(F.col("window.start")).alias("invoice_date"), "amount", "lines")
    writer = days.writeStream.outputMode("append").format("parquet").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(table)
