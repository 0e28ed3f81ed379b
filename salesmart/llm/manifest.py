"""A Merkle manifest of a dataset: one digest that stands for every row, and a proof for each.

The rows of a source are the leaves of a tree in which three neighbours at a time are hashed
into their parent; the roots of all sources are the leaves of a last tree, whose root stands
for the dataset. With the siblings on its way up a row can be checked against that root alone.

Only digests are sorted and numbered, never texts. A tree is climbed in blocks of ``3**LEVELS``
leaves: a block holds whole subtrees, so the siblings of every level lie a fixed distance before
or behind a row in the same block. The first row of each block then stands for it in the next
pass, which has that many times fewer rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.small_tables import join_small
from salesmart.session import state_root

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
LEVELS = 7  # levels climbed in one pass, in blocks of 3**7 rows


def leaf_hash(*fields: Column) -> Column:
    """SHA-256 of the fields' values, each with its length in bytes, so that no two rows of
    different values are joined to the same text. Null is told apart from empty text."""
    spelt = lambda value: F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))
    return F.sha2(F.concat(*(spelt(field.cast("string")) for field in fields)), 256)


def folded_root(leaf: Column, siblings: Column) -> Column:
    """The root that a leaf and the siblings from its manifest row lead to."""
    return F.aggregate(siblings, leaf, lambda digest, s: F.sha2(F.concat(s["left"], digest, s["right"]), 256))


def proof_text(siblings: Column) -> Column:
    """The digests of the siblings in one text, level by level and left to right."""
    return F.array_join(F.transform(siblings, lambda s: F.concat(s["left"], s["right"])), "")


def _numbered(nodes: DataFrame, order: Sequence[str]) -> DataFrame:
    """Adds each row's place ``at`` in its tree, from 0, and the number ``of`` rows in that tree.

    Rows are dealt out by ranges, so a large tree spreads over many tasks; of each range and
    tree only the number of rows is gathered. The rows' own numbers let equal rows be split too.
    """
    keys = ["tree", *order, "_row"]
    dealt = (nodes.withColumn("_row", F.monotonically_increasing_id()).repartitionByRange(*keys).sortWithinPartitions(*keys)
             .withColumn("_row", F.monotonically_increasing_id()).checkpoint())
    part = F.shiftright("_row", 33)  # these numbers begin with that of the partition
    sizes = dealt.groupBy("tree", part.alias("_part")).agg(F.min("_row").alias("_first"), F.count("*").alias("_rows"))
    tree = Window.partitionBy("tree")
    before = F.sum("_rows").over(tree.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    sizes = sizes.select(F.col("tree").alias("_tree"), "_part", (F.coalesce(before, F.lit(0)) - F.col("_first")).alias("_shift"),
                         F.sum("_rows").over(tree).alias("of")).checkpoint()
    placed = join_small(dealt, sizes, F.col("tree").eqNullSafe(F.col("_tree")) & (part == F.col("_part")))
    return placed.withColumn("at", F.col("_row") + F.col("_shift")).drop("_row", "_tree", "_part", "_shift")


def _climb(nodes: DataFrame) -> DataFrame:
    """Adds ``top``, the root of each row's tree, and ``siblings``, from the row up to the root.

    ``nodes`` has ``tree``, ``at``, ``of`` and ``digest``.
    """
    rows = nodes.withColumns({
        "_block": F.floor(F.col("at") / 3**LEVELS), "top": F.col("digest"),
        "siblings": F.array().cast("array<struct<left:string,right:string>>")})
    block = Window.partitionBy("tree", "_block").orderBy("at")
    whole = block.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    for width in (3**level for level in range(LEVELS)):
        node, count = F.floor(F.col("at") / width), F.ceil(F.col("of") / width)
        slot = node % 3
        before = lambda n: F.when(slot >= n, F.lag("top", n * width).over(block)).otherwise("")
        # The last node of a tree may be too short to reach that far; then the block's last row is in it.
        behind = lambda n: F.when((slot + n < 3) & (node + n < count),
                                  F.coalesce(F.lead("top", n * width).over(block), F.last("top").over(whole))).otherwise("")
        rows = rows.withColumns({"_left": F.concat(before(2), before(1)), "_right": F.concat(behind(1), behind(2))})
        rows = rows.withColumns({
            "top": F.when(count > 1, F.sha2(F.concat("_left", "top", "_right"), 256)).otherwise(F.col("top")),
            "siblings": F.when(count > 1, F.concat("siblings", F.array(F.struct(F.col("_left").alias("left"), F.col("_right").alias("right")))))
            .otherwise(F.col("siblings"))})
    rows = rows.drop("_left", "_right").checkpoint()
    if (rows.agg(F.max("of")).first()[0] or 0) <= 3**LEVELS:
        return rows.drop("_block")
    firsts = rows.where(F.col("at") % 3**LEVELS == 0).select(
        "tree", F.col("_block").alias("at"), F.ceil(F.col("of") / 3**LEVELS).alias("of"), F.col("top").alias("digest"))
    above = _climb(firsts).select(
        F.col("tree").alias("_tree"), F.col("at").alias("_at"), F.col("top").alias("_top"), F.col("siblings").alias("_above"))
    joined = join_small(rows, above, F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("_block") == F.col("_at")))
    return joined.withColumns({"top": F.col("_top"), "siblings": F.concat("siblings", "_above")}).drop("_block", "_tree", "_at", "_top", "_above")


def build_manifest(docs: DataFrame, extra: Mapping[str, Column] | None = None) -> DataFrame:
    """One manifest row per document: ``doc_id``, ``source``, its ``leaf``, the ``subroot`` of its
    source, the ``root`` of all, and the ``siblings`` that prove it.

    Leaves ascend by doc_id, sources by name, both with null first. Null is a source and a
    doc_id like any other; rows that share a doc_id are ordered by their leaf, and repeated rows
    each have a place of their own. A tree of one leaf has it as its root. An empty table has an
    empty manifest. ``extra`` adds columns worked out from the documents; their names must differ
    from those above. Further columns of ``docs`` are not part of the leaves and are left out.
    """
    state_root(docs.sparkSession)
    extra = dict(extra or {})
    leaves = docs.select(
        F.col("source").alias("tree"), "doc_id", leaf_hash(*map(F.col, FIELDS)).alias("digest"),
        *(F.struct(value.alias("value")).alias(f"_extra{i}") for i, value in enumerate(extra.values())))
    rows = _climb(_numbered(leaves, ["doc_id", "digest"]))
    subroots = rows.where("at = 0").select(F.lit(0).alias("tree"), F.col("tree").alias("source"), F.col("top").alias("digest"))
    total = _climb(_numbered(subroots, ["source"])).select(
        "source", F.col("digest").alias("subroot"), F.col("top").alias("root"), F.col("siblings").alias("_above"))
    return join_small(rows, total, F.col("tree").eqNullSafe(F.col("source"))).select(
        "doc_id", "source", F.col("digest").alias("leaf"), "subroot", "root", F.concat("siblings", "_above").alias("siblings"),
        *(F.col(f"_extra{i}.value").alias(name) for i, name in enumerate(extra)))
