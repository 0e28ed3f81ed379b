"""Upkeep of the product-category reference.

The daily run lists the products it saw that have no usable category (the work list), the
category names already in use, and applies a table of assignments to produce the next
snapshot of the reference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.config import DEFAULT_SETTINGS, ReportSettings
from salesmart.functions.expressions import is_blank
from salesmart.operators.relational import keep_first
from salesmart.plans.prepare import (
    PREPARED_INVOICES_CTE,
    PREPARED_ORDERS_CTE,
    RETURN_STOCK_PIVOT_CTE,
    prepare_invoices,
    prepare_orders,
    return_stock_pivot,
)
from salesmart.plans.pricing import STANDARD_PRICE_LIST_CTE, standard_price_list
from salesmart.session import state_root
from salesmart.sources.sinks import latest_version, read_snapshot, write_snapshot
from salesmart.sources.tables import Tables


def product_catalog(t: Tables, cfg: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """One (code, description) per product seen in the prepared invoices, return groups or
    prepared orders, codes as exported (a missing code is one product).

    The description is that of the first sighting: invoices before returns before orders,
    invoices and orders in export order, return groups by date, customer, product and
    description. A missing description reads ''.
    """
    exported = {"_date": F.lit(None).cast("date"), "_cust": F.lit(None).cast("string")}
    invoices = prepare_invoices(t, cfg, extra=("source_file", "source_row")).select(
        "product_code", "description", F.lit(0).alias("_src"), "source_file", "source_row").withColumns(exported)
    orders = prepare_orders(t, cfg, extra=("source_file", "source_row")).select(
        "product_code", "description", F.lit(2).alias("_src"), "source_file", "source_row").withColumns(exported)
    returns = return_stock_pivot(t, cfg).select(
        "product_code", "description", F.lit(1).alias("_src"),
        F.lit(None).cast("string").alias("source_file"), F.lit(None).cast("long").alias("source_row"),
        F.col("return_date").alias("_date"), F.col("customer_code").alias("_cust"),
    )
    # Only numbers and dates are minimised here, which hash aggregation can do over all the
    # facts; the pick by text columns, which sorts, gets the few rows that are left.
    seen = invoices.unionByName(returns).unionByName(orders).groupBy(
        "product_code", "description", "_src", "source_file", "_cust"
    ).agg(F.min("source_row").alias("source_row"), F.min("_date").alias("_date"))
    order = [F.col(c) for c in ("_src", "source_file", "source_row", "_date", "_cust", "description")]
    first = keep_first(seen, ["product_code"], order)
    return first.select("product_code", F.coalesce("description", F.lit("")).alias("description"))


def categorised_codes(categories: DataFrame) -> DataFrame:
    """Codes with at least one category holding a non-whitespace character."""
    return categories.where(~is_blank("category")).select(F.col("product_code").alias("_cat_code")).distinct()


def missing_categories(t: Tables, cfg: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Work list: catalog products with no usable category (exact code comparison)."""
    return product_catalog(t, cfg).join(
        categorised_codes(t.categories), F.col("product_code") == F.col("_cat_code"), "left_anti"
    )


def category_choices(t: Tables) -> DataFrame:
    """Distinct category names in use, as stored, sorted by binary text."""
    return (
        t.categories.where(~is_blank("category"))
        .select("category")
        .distinct()
        .orderBy("category")
    )


def apply_category_assignments(categories: DataFrame, assignments: DataFrame) -> DataFrame:
    """The next snapshot of the category reference.

    ``assignments`` has product_code, description, category and seq. Categories are
    trimmed of outer spaces and blank ones ignored; per code the greatest seq wins. Every
    row of an assigned code takes the assigned category and description; assigned codes
    not in the reference are appended once, other columns null. A null code is a code. Applying the same
    assignments again changes nothing.
    """
    answers = assignments.select(
        "product_code", "description", F.trim(F.col("category")).alias("category"), "seq"
    ).where(~is_blank("category"))
    latest = keep_first(answers, ["product_code"], [-F.col("seq")]).select(
        F.col("product_code").alias("_a_code"),
        F.col("description").alias("_a_desc"),
        F.col("category").alias("_a_cat"),
        F.lit(True).alias("_answered"),
    )
    extra = [c for c in categories.columns if c not in ("product_code", "description", "category")]
    updated = categories.join(latest, F.col("product_code").eqNullSafe(F.col("_a_code")), "left").select(
        "product_code",
        F.when(F.col("_answered"), F.col("_a_desc")).otherwise(F.col("description")).alias("description"),
        F.when(F.col("_answered"), F.col("_a_cat")).otherwise(F.col("category")).alias("category"),
        *extra,
    )
    known = categories.select(F.col("product_code").alias("_k_code")).distinct()
    inserted = latest.join(known, F.col("_a_code").eqNullSafe(F.col("_k_code")), "left_anti").select(
        F.col("_a_code").alias("product_code"),
        F.col("_a_desc").alias("description"),
        F.col("_a_cat").alias("category"),
        *[F.lit(None).cast(categories.schema[c].dataType).alias(c) for c in extra],
    )
    return updated.unionByName(inserted)


def snapshot_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows that were added to the category reference or changed in it between two snapshots.

    One row per changed or added row: ``change`` is 'changed' or 'added', with the category and
    description before and after. The reference has no key and may repeat rows. So equal rows of
    both snapshots cancel out by number first; what is left of a product is paired in order,
    each row with one of the same further columns (brand and so on). Rows taken out of the
    reference aren't listed.
    """
    kept = [c for c in after.columns if c not in ("category", "description")]
    signed = after.withColumn("_n", F.lit(1)).unionByName(before.withColumn("_n", F.lit(-1)))
    left = signed.groupBy(*after.columns).agg(F.sum("_n").alias("_n")).where("_n <> 0")
    rows = left.withColumn("_new", F.col("_n") > 0).withColumn("_copy", F.explode(F.sequence(F.lit(1), F.abs("_n"))))
    turn = F.row_number().over(Window.partitionBy(*kept, "_new").orderBy("category", "description", "_copy"))
    side = lambda new, name: F.max(F.when(F.col("_new") == F.lit(new), F.struct("category", "description"))).alias(name)
    pairs = rows.withColumn("_turn", turn).groupBy(*kept, "_turn").agg(side(True, "_after"), side(False, "_before"))
    return pairs.where("_after is not null").select(
        "product_code", F.when(F.col("_before").isNull(), "added").otherwise("changed").alias("change"),
        F.col("_before.category").alias("old_category"), "_after.category",
        F.col("_before.description").alias("old_description"), "_after.description")


def _word_sets(descriptions: DataFrame, words: str) -> DataFrame:
    """Adds the different words of ``description``: letters and digits in a row, in lower case."""
    found = F.array_distinct(F.regexp_extract_all(F.lower("description"), F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0)))
    return descriptions.withColumn(words, found)


def suggested_categories(t: Tables, cfg: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """For every product of the work list, the category of the product described most alike.

    Likeness is the share of words that both descriptions have. Only descriptions that share a
    word are compared, each different one once. Ties go to the least product code, then to the
    least category; a product without any shared word gets no suggestion.
    """
    state_root(t.spark)
    work = _word_sets(missing_categories(t, cfg), "_words").checkpoint()
    known = _word_sets(t.categories.where(~is_blank("category")), "_known").groupBy("_known").agg(
        F.min(F.struct(F.col("product_code").alias("code"), F.col("category").alias("category"))).alias("_like"))
    asked = work.select("_words").distinct().select("_words", F.explode("_words").alias("_word"))
    shared = asked.join(known.select("*", F.explode("_known").alias("_word")), "_word").groupBy("_words", "_known", "_like").agg(
        F.count(F.lit(1)).alias("_shared"))
    likeness = F.col("_shared") / (F.size("_words") + F.size("_known") - F.col("_shared"))
    best = shared.withColumn("_likeness", likeness).groupBy(F.col("_words").alias("_asked")).agg(
        F.min(F.struct((-F.col("_likeness")).alias("far"), "_like")).alias("_best"))
    return work.join(best, F.col("_words") == F.col("_asked"), "left").select(
        "product_code", "description", F.regexp_replace("_best._like.category", r"^\s+|\s+$", "").alias("category"),
        F.col("_best._like.code").alias("like_product"), (-F.col("_best.far")).alias("likeness"))


def category_fanout_products(t: Tables, cfg: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Codes whose lookups multiply report rows: listed twice in the category reference or
    priced under several descriptions in list M0."""
    cats = t.categories.groupBy("product_code").agg(F.count(F.lit(1)).alias("category_rows"))
    m0 = standard_price_list(t, cfg).groupBy(F.col("product_code").alias("_m0_code")).agg(
        F.count(F.lit(1)).alias("m0_rows")
    )
    both = cats.join(m0, F.col("product_code") == F.col("_m0_code"), "full_outer")
    return both.select(
        F.coalesce("product_code", "_m0_code").alias("product_code"),
        F.coalesce("category_rows", F.lit(0)).cast("bigint").alias("category_rows"),
        F.coalesce("m0_rows", F.lit(0)).cast("bigint").alias("m0_rows"),
    ).where((F.col("category_rows") > 1) | (F.col("m0_rows") > 1))


# Reference SQL (DuckDB) for the category jobs.
PRODUCT_CATALOG_CTE = f"""{PREPARED_INVOICES_CTE}, {RETURN_STOCK_PIVOT_CTE}, {PREPARED_ORDERS_CTE},
sightings AS (
  SELECT product_code, description, 0 AS src, source_file AS f, source_row AS r,
         CAST(NULL AS DATE) AS d, CAST(NULL AS VARCHAR) AS c, CAST(NULL AS VARCHAR) AS x
  FROM prepared_invoices
  UNION ALL
  SELECT product_code, description, 1, NULL, NULL, return_date, customer_code, description
  FROM return_stock_pivot
  UNION ALL
  SELECT product_code, description, 2, source_file, source_row, NULL, NULL, NULL
  FROM prepared_orders
),
product_catalog AS (
  SELECT product_code, COALESCE(description, '') AS description FROM (
    SELECT *, row_number() OVER (PARTITION BY product_code
      ORDER BY src, f NULLS LAST, r NULLS LAST, d NULLS LAST, c NULLS LAST, x NULLS LAST) AS rn
    FROM sightings) WHERE rn = 1
)"""

PRODUCT_CATALOG_SQL = f"WITH {PRODUCT_CATALOG_CTE} SELECT * FROM product_catalog"

MISSING_CATEGORIES_SQL = f"""WITH {PRODUCT_CATALOG_CTE}
SELECT p.product_code, p.description FROM product_catalog p
WHERE NOT EXISTS (SELECT 1 FROM categories k WHERE k.product_code = p.product_code
                  AND regexp_matches(COALESCE(k.category, ''), '[^ \\t\\n\\r\\f\\v]'))"""

CATEGORY_CHOICES_SQL = """
SELECT DISTINCT category FROM categories
WHERE regexp_matches(COALESCE(category, ''), '[^ \\t\\n\\r\\f\\v]')"""

CATEGORY_FANOUT_PRODUCTS_SQL = f"""WITH {STANDARD_PRICE_LIST_CTE},
c AS (SELECT product_code, COUNT(*) AS n FROM categories GROUP BY product_code),
m AS (SELECT product_code, COUNT(*) AS n FROM standard_price_list GROUP BY product_code)
SELECT COALESCE(c.product_code, m.product_code) AS product_code,
       COALESCE(c.n, 0) AS category_rows, COALESCE(m.n, 0) AS m0_rows
FROM c FULL OUTER JOIN m ON c.product_code = m.product_code
WHERE COALESCE(c.n, 0) > 1 OR COALESCE(m.n, 0) > 1"""


def publish_category_snapshot(categories: DataFrame, assignments: DataFrame, root: str) -> DataFrame:
    """Apply ``assignments`` to ``categories`` and write the result as the next version of
    the category reference under ``root``; later runs of the day read that version.

    Returns the new snapshot as read back from storage.
    """
    spark = categories.sparkSession
    current = latest_version(spark, root)
    version = 0 if current is None else current + 1
    write_snapshot(apply_category_assignments(categories, assignments), root, version)
    return read_snapshot(spark, root, version)

SUGGESTED_CATEGORIES_SQL = f"""
WITH work AS ({MISSING_CATEGORIES_SQL}),
asked AS (SELECT product_code, description, list_distinct(regexp_extract_all(lower(description), '[\\p{{L}}\\p{{Nd}}]+')) AS words FROM work),
known AS (SELECT product_code, category, list_distinct(regexp_extract_all(lower(description), '[\\p{{L}}\\p{{Nd}}]+')) AS words
          FROM categories WHERE regexp_matches(category, '[^ \\t\\n\\r\\f\\v]')),
pairs AS (SELECT a.product_code, k.product_code AS like_product, k.category, len(list_intersect(a.words, k.words)) AS n, len(a.words) + len(k.words) AS both_sizes
          FROM asked a JOIN known k ON len(list_intersect(a.words, k.words)) > 0),
best AS (SELECT *, n / (both_sizes - n) AS likeness,
                row_number() OVER (PARTITION BY product_code ORDER BY n / (both_sizes - n) DESC, like_product, category) AS turn FROM pairs)
SELECT w.product_code, w.description, regexp_replace(b.category, '^\\s+|\\s+$', '', 'g') AS category, b.like_product, b.likeness
FROM work w LEFT JOIN best b ON b.product_code IS NOT DISTINCT FROM w.product_code AND b.turn = 1"""
