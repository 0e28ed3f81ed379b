"""Why the month-end report differs from the daily one."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.config import DEFAULT_SETTINGS, ReportSettings
from salesmart.functions.expressions import month_start
from salesmart.plans.sales import NET_INVOICED_ROWS_CTE, net_invoiced_groups
from salesmart.schemas import REPORT_MONEY
from salesmart.sources.tables import Tables


def month_end_bridge(t: Tables, cfg: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Net value and volume per month and branch in three forms of the net-invoiced report.

    ``daily`` follows the settings; ``uncorrected`` leaves wrong documents in; ``month_end`` also
    looks prices up by product codes as exported. The first step of the bridge is what the
    correction log withdrew, the second what legacy codes change.
    """
    uncorrected = cfg.with_(apply_corrections=False)
    forms = {"daily": cfg, "uncorrected": uncorrected, "month_end": uncorrected.with_(legacy_marker=None)}
    measures = {f"{form}_{name}": (form, column) for name, column in (("value", "net_value"), ("volume", "volume")) for form in forms}
    parts = [
        net_invoiced_groups(t, rules).groupBy(month_start("date").alias("month"), "branch").agg(F.sum("net_value").alias("net_value"), F.sum("volume").alias("volume"))
        .withColumn("_form", F.lit(form)) for form, rules in forms.items()
    ]
    kind = {"net_value": REPORT_MONEY, "volume": "double"}
    return reduce(DataFrame.unionByName, parts).groupBy("month", "branch").agg(*(
        F.coalesce(F.sum(F.when(F.col("_form") == form, F.col(column))), F.lit(0)).cast(kind[column]).alias(name)
        for name, (form, column) in measures.items()))


# Reference SQL (DuckDB).
_NO_LOG = f"corrections AS (SELECT * FROM memory.main.corrections WHERE FALSE), {NET_INVOICED_ROWS_CTE}"
_FORMS_SQL = {
    "daily": NET_INVOICED_ROWS_CTE, "uncorrected": _NO_LOG,
    "month_end": _NO_LOG.replace("replace(f.product_code, '_old', '') AS code", "f.product_code AS code"),
}
_EACH_SQL = " UNION ALL ".join(
    f"SELECT '{form}' AS form, date, branch, net_value, volume FROM (WITH {rows} SELECT * FROM net_invoiced)" for form, rows in _FORMS_SQL.items())
MONTH_END_BRIDGE_SQL = f"""
SELECT CAST(date_trunc('month', date) AS DATE) AS month, branch,
       {", ".join(f"CAST(COALESCE(SUM(net_value) FILTER (WHERE form = '{f}'), 0) AS DECIMAL(38,6)) AS {f}_value" for f in _FORMS_SQL)},
       {", ".join(f"COALESCE(SUM(volume) FILTER (WHERE form = '{f}'), 0) AS {f}_volume" for f in _FORMS_SQL)}
FROM ({_EACH_SQL}) GROUP BY ALL"""
