"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SMALL_LINKS = 100_000  # up to so many links, a round's joins may broadcast


def component_ids(links: DataFrame) -> DataFrame:
    """(node, root): the smallest node of its component for every node of ``links(a, b)``.

    Two steps alternate until the links stop changing. First every node hands its larger
    neighbours to its smallest neighbour, then its smaller ones. Both keep all components
    and shorten paths, so the number of rounds grows with the logarithm of their length. Each
    round is one aggregation and one join, and is written to the checkpoint folder. A node
    with very many links is an ordinary skewed join key.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct().checkpoint()
    size = _measure(links)
    while size[0]:
        # The planned size of links may be far off, their number is known.
        side = (lambda df: df) if size[0] <= SMALL_LINKS else (lambda df: df.hint("merge"))
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        links = both.where("b > a").join(side(least), "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = links.groupBy("a").agg(F.min("b").alias("m"))
        shorter = links.join(side(least), "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = shorter.unionByName(least.withColumnRenamed("m", "b")).where("a <> b").distinct().checkpoint()
        before, size = size, _measure(links)
        if size == before:
            break
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _measure(links: DataFrame) -> tuple:
    """The number of links and a sum over their hashes: equal for equal sets of links."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
