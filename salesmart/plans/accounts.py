"""Stores that are probably served under several customer codes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.operators.components import component_ids
from salesmart.plans.customers import latest_customers
from salesmart.session import state_root
from salesmart.sources.tables import Tables


def comparable_name(name: str | Column) -> Column:
    """A store's name without regard to case, outer blanks and the width of inner ones."""
    return F.trim(F.regexp_replace(F.lower(name), r"(?U)\s+", " "))


def near_names(names: DataFrame, group: str, name: str, node: str) -> DataFrame:
    """(a, b): links between the nodes of names that differ by one character within a group.

    ``names`` has each name of a group once. Every name is listed whole (place 0) and without each
    of its characters in turn. Names that agree without the same place differ by a replaced
    character; a name that equals another one without some character lacks that character. So each
    kind of difference is an equality, and no two names are compared that aren't linked. The list
    is many times as long as ``names``: it is dealt out once by what is left of a name, and joined
    to nothing.
    """
    cut = names.select(group, node, F.col(name).alias("_name"), F.explode(F.expr(f"sequence(0, char_length(`{name}`))")).alias("_place"))
    rest = F.concat(F.expr("substring(_name, 1, _place - 1)"), F.expr("substring(_name, _place + 1)"))
    cut = cut.select(F.col(group).alias("_group"), F.col(node).alias("b"), rest.alias("_rest"), "_place")
    # Names in such a set differ in one character only, so there are no more of them than characters.
    alike = Window.partitionBy("_group", "_rest")
    whole = F.min(F.when(F.col("_place") == 0, F.col("b"))).over(alike)
    replaced = F.min("b").over(Window.partitionBy("_group", "_rest", "_place"))
    linked = cut.select("b", F.array(replaced, whole).alias("_links"))
    return linked.select(F.explode("_links").alias("a"), "b").where("a <> b")


def duplicate_customer_accounts(t: Tables) -> DataFrame:
    """Accounts of one sales rep whose names are equal or one character apart, in groups.

    Accounts linked through others belong to the same group, which is named after its least
    customer code. Accounts without a rep or a name are left out.
    """
    state_root(t.spark)
    accounts = latest_customers(t.customers).select("customer_code", "customer_name", "rep_id", comparable_name("customer_name").alias("_name"))
    accounts = accounts.where("rep_id is not null and _name <> ''").checkpoint()
    names = accounts.groupBy("rep_id", "_name").agg(F.min("customer_code").alias("_node"), F.count(F.lit(1)).alias("_accounts")).checkpoint()
    groups = component_ids(near_names(names, "rep_id", "_name", "_node"))
    # All of these tables grow with the accounts, whatever size is planned for them: none is broadcast.
    named = names.join(groups.hint("merge"), F.col("_node") == F.col("node"), "left").select(
        F.col("rep_id").alias("_rep"), F.col("_name").alias("_same"), F.coalesce("root", "_node").alias("group_code"), "_accounts")
    sizes = named.groupBy(F.col("group_code").alias("_group")).agg(F.sum("_accounts").alias("accounts")).where("accounts > 1")
    named = named.join(sizes.hint("merge"), F.col("group_code") == F.col("_group"))
    members = accounts.join(named.hint("merge"), (F.col("rep_id") == F.col("_rep")) & (F.col("_name") == F.col("_same")))
    return members.select("customer_code", "customer_name", "group_code", "accounts")
