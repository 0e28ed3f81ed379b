"""Price lists: the standard list M0, the van list M3 and a one-price-per-product reference."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.config import DEFAULT_SETTINGS, ReportSettings
from salesmart.functions.expressions import is_not, with_vat
from salesmart.operators.relational import conditional_sums
from salesmart.schemas import REPORT_MONEY
from salesmart.sources.tables import Tables

PRICE_UNITS = {"case_price": "Case", "subcase_price": "Subcase", "piece_price": "Piece"}


def price_list(prices: DataFrame, keep: Column, cfg: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """VAT-inclusive Case, Subcase and Piece prices per (product, description) of the kept rows.

    Rows are summed, not de-duplicated; a unit with no row or a null price gives 0; a
    product priced only in another unit appears with three zeros.
    """
    rows = prices.where(
        keep
        & F.col("product_code").isNotNull()
        & F.col("description").isNotNull()
        & F.col("uom").isNotNull()
    ).withColumn("vat_price", with_vat("price", cfg.vat_factor))
    summed = conditional_sums(rows, ["product_code", "description"], "uom", PRICE_UNITS, "vat_price")
    return summed.select(
        "product_code", "description", *[F.col(c).cast(REPORT_MONEY).alias(c) for c in PRICE_UNITS]
    )


def standard_price_list(t: Tables, cfg: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """List M0: every price row outside the dealer class and the van channel (missing
    class or channel kept). It supplies the case price for all case volumes."""
    keep = is_not("customer_class", cfg.excluded_class) & is_not("customer_channel", cfg.van_channel)
    return price_list(t.prices, keep, cfg)


def van_price_list(t: Tables, cfg: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """List M3: van-channel prices, dealer class excluded; never used for case volume."""
    keep = (F.col("customer_channel") == F.lit(cfg.van_channel)) & is_not("customer_class", cfg.excluded_class)
    return price_list(t.prices, keep, cfg)


def price_reference(t: Tables, cfg: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """One case price per product code: that of its M0 row with the greatest description.

    A lookup into this table never multiplies rows; a miss means price 0.
    """
    return (
        standard_price_list(t, cfg)
        .groupBy("product_code")
        .agg(F.max_by("case_price", "description").alias("case_price"))
    )


# Names under which a hand-kept price reference may hold its product codes and prices.
CODE_HEADERS = ("Product Code", "product_code", "SKU CODE")
PRICE_HEADERS = ("SKU PRICE REFERENCE", "Case")


def named_price_reference(given: DataFrame) -> DataFrame:
    """(product_code, case_price) of a hand-kept price reference, whatever its headers.

    The code is the first of CODE_HEADERS present, else null. The price is the first of
    PRICE_HEADERS present, else the first column other than the code, else 0; a price that
    is no number counts as 0.
    """
    code = next((c for c in CODE_HEADERS if c in given.columns), None)
    others = [c for c in given.columns if c != code]
    price = next((c for c in PRICE_HEADERS if c in others), others[0] if others else None)
    number = F.lit(0) if price is None else F.col(f"`{price}`").cast("string").try_cast(REPORT_MONEY)
    return given.select(
        (F.lit(None) if code is None else F.col(f"`{code}`")).cast("string").alias("product_code"),
        F.coalesce(number, F.lit(0)).cast(REPORT_MONEY).alias("case_price"),
    )


def stacked_price_references(lists: Mapping[str, DataFrame]) -> DataFrame:
    """Supplied price lists as one reference: ``price_list`` (the list's name), ``product_code``
    and ``price``. Each list's columns are told by its own headings; repeated codes stay."""
    parts = [
        named_price_reference(given).select(F.lit(name).alias("price_list"), "product_code", F.col("case_price").alias("price"))
        for name, given in lists.items()
    ]
    return reduce(DataFrame.unionByName, parts)


# Reference SQL (DuckDB) for the price lists.
def _price_list_cte(name: str, keep: str) -> str:
    return f"""
{name} AS (
  SELECT product_code, description,
         CAST(SUM(CASE WHEN uom = 'Case' THEN COALESCE(price, 0) * 1.12 ELSE 0 END) AS DECIMAL(38,6)) AS case_price,
         CAST(SUM(CASE WHEN uom = 'Subcase' THEN COALESCE(price, 0) * 1.12 ELSE 0 END) AS DECIMAL(38,6)) AS subcase_price,
         CAST(SUM(CASE WHEN uom = 'Piece' THEN COALESCE(price, 0) * 1.12 ELSE 0 END) AS DECIMAL(38,6)) AS piece_price
  FROM prices
  WHERE {keep}
    AND product_code IS NOT NULL AND description IS NOT NULL AND uom IS NOT NULL
  GROUP BY product_code, description
)"""


STANDARD_PRICE_LIST_CTE = _price_list_cte(
    "standard_price_list",
    "customer_class IS DISTINCT FROM 'BEV Dealer' AND customer_channel IS DISTINCT FROM 'VAN(EXTRUCK)'",
)
VAN_PRICE_LIST_CTE = _price_list_cte(
    "van_price_list", "customer_channel = 'VAN(EXTRUCK)' AND customer_class IS DISTINCT FROM 'BEV Dealer'"
)
PRICE_REFERENCE_CTE = STANDARD_PRICE_LIST_CTE + """,
price_reference AS (
  SELECT product_code, arg_max(case_price, description) AS case_price
  FROM standard_price_list GROUP BY product_code
)"""

STANDARD_PRICE_LIST_SQL = f"WITH {STANDARD_PRICE_LIST_CTE} SELECT * FROM standard_price_list"
VAN_PRICE_LIST_SQL = f"WITH {VAN_PRICE_LIST_CTE} SELECT * FROM van_price_list"
PRICE_REFERENCE_SQL = f"WITH {PRICE_REFERENCE_CTE} SELECT * FROM price_reference"
