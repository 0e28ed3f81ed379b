"""Mixing of sources to target weights by Poisson replication.

Every document is repeated a number of times drawn from a Poisson distribution whose mean is
its source's target repetition rate. The draw inverts the distribution at a hash of the
document, so it needs no shared state and comes out the same in every run. The copies are
then dealt out and sorted by another hash, which shuffles the whole corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.small_tables import join_small
from salesmart.session import state_root

STEP = 16.0  # a higher rate is drawn as the sum of several of this size at most
TABLE = 80  # counts with a chance worth storing for a rate up to STEP


def _poisson_table(rate: Column) -> Column:
    """The cumulative distribution of a Poisson count, from 0 on, as an array."""
    first = F.exp(-rate)
    start = F.struct(first.alias("chance"), F.array(first).alias("sums"))
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(TABLE)), start,
        lambda so_far, k: F.struct(
            (so_far["chance"] * rate / k).alias("chance"),
            F.concat(so_far["sums"], F.array(F.element_at(so_far["sums"], -1) + so_far["chance"] * rate / k)).alias("sums")),
        lambda end: end["sums"])


def target_rates(docs: DataFrame, weights: dict[str, float] | None = None, total: int | None = None) -> DataFrame:
    """(source, rate): mean repetitions that give each source its share of ``total`` rows."""
    sizes = docs.groupBy("source").agg(F.count("*").alias("n"))
    if weights is None:
        sizes = sizes.withColumn("weight", F.lit(1.0))
    else:
        table = F.create_map(*(F.lit(x) for pair in weights.items() for x in pair)) if weights else F.lit(None).cast("map<string,double>")
        sizes = sizes.withColumn("weight", F.coalesce(F.try_element_at(table, F.col("source")).cast("double"), F.lit(0.0)))
    rows, shares = sizes.agg(F.sum("n"), F.sum("weight")).first()
    wanted = rows if total is None else total
    return sizes.where("weight > 0").select("source", (F.lit(wanted) * F.col("weight") / F.lit(shares) / F.col("n")).alias("rate"))


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, total: int | None = None, seed: int = 0) -> DataFrame:
    """Repeats documents so that their sources reach the target weights, in shuffled order.

    ``weights`` gives each source's part of the mixture; by default all are equal. Sources
    that it leaves out are left out of the mixture. ``total`` is the expected number of
    rows, by default that of ``docs``. The result has the columns of ``docs`` (with any
    others it holds) and ``copy``, which counts a document's copies from 1 and replaces a
    column of that name. Rows with a null source are a source of their own in the default
    mixture. Equal rows are drawn alike. An empty table gives an empty mixture.
    """
    state_root(docs.sparkSession)
    rates = target_rates(docs, weights, total).withColumn("draws", F.greatest(F.lit(1), F.ceil(F.col("rate") / STEP)).cast("int"))
    rates = rates.select("source", "draws", _poisson_table(F.col("rate") / F.col("draws")).alias("sums")).checkpoint()
    place = lambda draw: (F.xxhash64(F.lit(seed), draw, F.col("mark")) / F.lit(2.0**64)) + 0.5
    drawn = F.aggregate(F.sequence(F.lit(1), F.col("draws")), F.lit(0), lambda n, draw: n + F.size(F.filter("sums", lambda s: s <= place(draw))))
    # The document travels in one column, so that its own columns may have any name.
    marked = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "copy")).alias("row"), F.xxhash64("doc_id", "text").alias("mark"))
    copies = (join_small(marked, rates, F.col("row.source").eqNullSafe(F.col("source")))
              .withColumn("times", drawn).where("times > 0")
              .select("row", "mark", F.explode(F.sequence(F.lit(1), F.col("times"))).alias("copy")))
    return (copies.select("row", "copy", F.xxhash64(F.lit(seed + 1), "mark", "copy").alias("turn"))
            .repartition("turn").sortWithinPartitions("turn").select("row.*", "copy"))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents, mixed so that every source has the same weight."""
    return mix_sources(spark.read.parquet(f"{root}/documents.parquet"))
