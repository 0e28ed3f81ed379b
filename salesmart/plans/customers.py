"""Customer master data: the customer master list and the checks and histories around it."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.config import DEFAULT_SETTINGS, ReportSettings
from salesmart.functions.expressions import is_not, parse_mdy, route_fields
from salesmart.operators.relational import filled_counts, keep_first
from salesmart.plans.prepare import PREPARED_INVOICES_CTE, prepare_invoices
from salesmart.sources.sinks import latest_version, read_snapshot, write_snapshot
from salesmart.sources.tables import Tables

MASTER_LIST_COLUMNS = (
    "branch", "account_group", "supervisor", "channel", "rep_id", "rep_name", "customer_code",
    "customer_name", "barangay", "city", "province", "status", "retail_environment",
    "classification", "coverage_day", "weekly_coverage", "freq_count", "freq",
)
HISTORY_ATTRIBUTES = ("customer_name", "rep_id", "status", "classification", "branch")


def route_coverage_fields(t: Tables) -> DataFrame:
    """Every route row with its coverage day, weekly coverage pattern and frequency."""
    return t.routes.select("customer_code", "route_code", *[
        c.alias(n) for n, c in route_fields("route_code").items()
    ])


def usable_account_groups(t: Tables) -> DataFrame:
    """Classification to account group, without the two title rows and incomplete rows."""
    return t.account_groups.where(
        (F.col("source_row") > 2) & F.col("classification").isNotNull() & F.col("account_group").isNotNull()
    ).select("classification", "account_group")


def usable_supervisors(t: Tables) -> DataFrame:
    return t.supervisors.where(F.col("rep_id").isNotNull() & F.col("supervisor").isNotNull())


def customer_master_list_rows(t: Tables, cfg: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """One row per customer code with route coverage, account group and supervisor, plus
    the parsed creation date (``created``) used to order the list."""
    customers = t.customers.where(is_not("status", cfg.pending_status)).withColumn(
        "created", parse_mdy("created_date")
    )
    routes = route_coverage_fields(t).withColumnRenamed("customer_code", "_route_customer")
    rows = customers.join(routes, F.col("customer_code") == F.col("_route_customer"), "left").drop(
        "_route_customer"
    )
    blocked = F.col("status") == F.lit(cfg.blocked_status)
    rows = rows.select(
        "*",
        *[F.when(blocked, F.lit("NA")).otherwise(F.col(c)).alias(f"_{c}") for c in ("coverage_day", "weekly_coverage", "freq")],
        F.when(F.col("status") == F.lit(cfg.active_status), 1).otherwise(0).alias("freq_count"),
    ).drop("coverage_day", "weekly_coverage", "freq")
    for c in ("coverage_day", "weekly_coverage", "freq"):
        rows = rows.withColumnRenamed(f"_{c}", c)

    groups = usable_account_groups(t).withColumnRenamed("classification", "_group_class")
    rows = rows.join(groups, F.col("classification") == F.col("_group_class"), "left").drop("_group_class")
    if cfg.house_accounts:
        rows = rows.withColumn(
            "account_group",
            F.when(F.col("customer_code").isin(list(cfg.house_accounts)), F.lit(cfg.house_label)).otherwise(
                F.col("account_group")
            ),
        )
    sups = usable_supervisors(t).withColumnRenamed("rep_id", "_sup_rep")
    rows = rows.join(sups, F.col("rep_id") == F.col("_sup_rep"), "left").drop("_sup_rep")

    created: Column = F.col("created")
    if cfg.keep_customer == "latest":
        created = -F.datediff(F.col("created"), F.lit(date(1970, 1, 1)))
    elif cfg.keep_customer != "earliest":
        raise ValueError(f"keep_customer must be 'earliest' or 'latest', not {cfg.keep_customer!r}")
    order = [created, F.col("source_row"), F.col("route_code"), F.col("account_group"), F.col("supervisor")]
    rows = rows.withColumnRenamed("rtm_model", "channel").select(*MASTER_LIST_COLUMNS, "created", "source_row", "route_code")
    return keep_first(rows, ["customer_code"], order).select(*MASTER_LIST_COLUMNS, "created")


def customer_master_list(t: Tables, cfg: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Customer master list, ordered by creation date (unknown last) and code."""
    return (
        customer_master_list_rows(t, cfg)
        .orderBy(F.col("created").asc_nulls_last(), F.col("customer_code").asc_nulls_last())
        .select(*MASTER_LIST_COLUMNS)
    )


def customer_list_filled_counts(t: Tables, cfg: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Control counts under the customer master list: non-blank cells per column."""
    return filled_counts(customer_master_list_rows(t, cfg).select(*MASTER_LIST_COLUMNS))


def customers_missing_lookups(t: Tables) -> DataFrame:
    """Customer rows whose classification has no account group or whose rep has no supervisor."""
    groups = usable_account_groups(t).select(F.col("classification").alias("_g")).distinct()
    sups = usable_supervisors(t).select(F.col("rep_id").alias("_s")).distinct()
    rows = (
        t.customers.join(groups, F.col("classification") == F.col("_g"), "left")
        .join(sups, F.col("rep_id") == F.col("_s"), "left")
        .select(
            "customer_code", "source_row", "classification", "rep_id",
            F.col("_g").isNull().alias("missing_account_group"),
            F.col("_s").isNull().alias("missing_supervisor"),
        )
    )
    return rows.where(F.col("missing_account_group") | F.col("missing_supervisor"))


def customer_code_conflicts(t: Tables) -> DataFrame:
    """Customer codes listed more than once, with how their rows disagree."""
    created = parse_mdy("created_date")
    return (
        t.customers.groupBy("customer_code")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("customer_name").alias("distinct_names"),
            F.count_distinct("rep_id").alias("distinct_reps"),
            F.count_distinct("status").alias("distinct_statuses"),
            F.min(created).alias("first_created"),
            F.max(created).alias("last_created"),
        )
        .where(F.col("rows") >= 2)
    )


def _versions(rows: DataFrame) -> DataFrame:
    """Versions of dated customer rows.

    A row starts a version unless all five attributes equal the previous row's (missing
    equals missing). The windows run over each code's rows, a handful per code.
    """
    by_code = Window.partitionBy("customer_code").orderBy("created", "source_row")
    same = F.lit(True)
    for a in HISTORY_ATTRIBUTES:
        same = same & F.col(a).eqNullSafe(F.lag(a).over(by_code))
    starts = rows.where(F.col("created").isNotNull()).withColumn(
        "_start", F.when(F.lag("created").over(by_code).isNull() | ~same, 1).otherwise(0)
    )
    numbered = starts.withColumn(
        "version", F.sum("_start").over(by_code.rowsBetween(Window.unboundedPreceding, 0)).cast("int")
    ).where(F.col("_start") == 1)
    by_version = Window.partitionBy("customer_code").orderBy("version")
    return numbered.select(
        "customer_code", "version",
        F.col("created").alias("valid_from"),
        F.lead("created").over(by_version).alias("valid_to"),
        F.lead("version").over(by_version).isNull().alias("is_current"),
        *HISTORY_ATTRIBUTES,
    )


def _dated_rows(customers: DataFrame) -> DataFrame:
    return customers.select(
        "customer_code", parse_mdy("created_date").alias("created"), "source_row", *HISTORY_ATTRIBUTES
    ).where(F.col("created").isNotNull())


def customer_history_versions(t: Tables) -> DataFrame:
    """Slowly changing history per customer code: a new version at each change of name,
    rep, status, classification or branch, with validity dates.

    Rows without a readable creation date are left out.
    """
    return _versions(_dated_rows(t.customers))


def stored_customer_history(spark: SparkSession, history_root: str) -> DataFrame | None:
    """The history kept at ``history_root``: of each version of a code, the row written last."""
    finished = latest_version(spark, f"{history_root}/finished", "run")
    if finished is None:
        return None
    written = spark.read.parquet(f"{history_root}/versions").where(F.col("run") <= finished)
    columns = [c for c in written.columns if c not in ("customer_code", "version", "run")]
    last = written.groupBy("customer_code", "version").agg(F.max_by(F.struct(*columns), "run").alias("_last"))
    return last.select("customer_code", "version", "_last.*")


def update_customer_history(snapshot: DataFrame, history_root: str) -> DataFrame:
    """Add the versions of a customer-master snapshot to the history table at ``history_root``.

    Each run appends a folder with the customer rows it had not seen (``rows``) and one with
    the versions that are new or have changed (``versions``); nothing written earlier is
    touched. A row dated before the open version is put in its place, in whatever order
    snapshots arrive. A run counts once its mark in ``finished`` is written; one stopped
    before that is written anew by the next. Applying a snapshot again adds nothing.
    Returns the whole history as read back from storage.
    """
    spark = snapshot.sparkSession
    finished = latest_version(spark, f"{history_root}/finished", "run")
    run = 0 if finished is None else finished + 1
    rows, stored = _dated_rows(snapshot).distinct(), stored_customer_history(spark, history_root)
    if stored is not None:
        known = spark.read.parquet(f"{history_root}/rows").where(F.col("run") <= finished).drop("run")
        rows = rows.subtract(known)
    new = rows.checkpoint(eager=True)
    changed = _versions(new)
    if stored is not None:
        if new.isEmpty():
            return stored
        codes = new.select(F.col("customer_code").alias("_code")).distinct()
        earlier = known.join(codes, F.col("customer_code").eqNullSafe(F.col("_code")), "left_semi")
        changed = _versions(earlier.unionByName(new)).subtract(stored)
    write_snapshot(new, f"{history_root}/rows", run, "run")
    write_snapshot(changed, f"{history_root}/versions", run, "run")
    write_snapshot(spark.range(1), f"{history_root}/finished", run, "run")
    return stored_customer_history(spark, history_root)


def latest_customers(customers: DataFrame) -> DataFrame:
    """Each code's latest row: the last by creation date (unknown first), then by source row."""
    order = [-F.datediff(parse_mdy("created_date"), F.lit(date(1970, 1, 1))), -F.col("source_row")]
    return keep_first(customers, ["customer_code"], order)


def merge_customer_snapshot(updates: DataFrame, target_root: str) -> DataFrame:
    """Upsert customer master rows into the current-state table at ``target_root``.

    The stored state keeps each code's winning row with its ordering key (creation date,
    source row), so applying rows again, in one batch or several, changes nothing. Each
    merge writes a new snapshot version; readers of the previous version are unaffected.
    Returns the merged state (one row per customer code) as read back from storage.
    """
    spark = updates.sparkSession
    state_cols = ["customer_code", "customer_name", "rep_id", "status", "classification", "branch", "created_date", "source_row"]
    current_version = latest_version(spark, target_root)
    incoming = updates.select(*state_cols)
    if current_version is not None:
        incoming = read_snapshot(spark, target_root, current_version).select(*state_cols).unionByName(incoming)
    merged = latest_customers(incoming)
    version = 0 if current_version is None else current_version + 1
    write_snapshot(merged, target_root, version)
    return read_snapshot(spark, target_root, version).select(
        "customer_code", "customer_name", "rep_id", "status", "classification", "branch",
        parse_mdy("created_date").alias("created"),
    )


def first_purchase_lag(t: Tables, cfg: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Days from a customer's earliest creation date to its first invoiced purchase."""
    created = (
        t.customers.groupBy("customer_code")
        .agg(F.min(parse_mdy("created_date")).alias("created"))
        .where(F.col("created").isNotNull())
    )
    first = (
        prepare_invoices(t, cfg)
        .groupBy(F.col("customer_code").alias("_code"))
        .agg(F.min("invoice_date").alias("first_invoice"))
    )
    return created.join(first, F.col("customer_code") == F.col("_code"), "left").select(
        "customer_code", "created", "first_invoice",
        F.datediff("first_invoice", "created").cast("int").alias("lag_days"),
    )


def inactive_routed_customers(
    t: Tables, cfg: ReportSettings = DEFAULT_SETTINGS, as_of: date | None = None, days: int = 30
) -> DataFrame:
    """Active customers on a visit route who bought nothing in the ``days`` ending on ``as_of``
    (default: the latest invoice date of the export)."""
    as_of_col = F.lit(as_of) if as_of else t.invoice_lines.select(F.max("invoice_date")).scalar()
    candidates = customer_master_list_rows(t, cfg).where(
        (F.col("status") == F.lit(cfg.active_status))
        & F.col("coverage_day").isNotNull()
        & (F.col("coverage_day") != "")
    )
    last = (
        prepare_invoices(t, cfg)
        .where(F.col("invoice_date") <= as_of_col)
        .groupBy(F.col("customer_code").alias("_code"))
        .agg(F.max("invoice_date").alias("last_invoice_date"))
    )
    rows = candidates.join(last, F.col("customer_code") == F.col("_code"), "left")
    cutoff = F.date_sub(as_of_col, days - 1)
    return rows.where(F.col("last_invoice_date").isNull() | (F.col("last_invoice_date") < cutoff)).select(
        "customer_code", "branch", "rep_id", "coverage_day", "last_invoice_date"
    )


def route_strike_rate(t: Tables, cfg: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per rep and calendar day: customers planned on their route against those invoiced.

    A customer is planned on a day of its coverage weekday when its pattern is weekly or
    names that day's week of the month (W1&W3, WK2, ...). The master list joins the
    calendar on the weekday, an equi-join.
    """
    week_numbers = F.transform(
        F.regexp_extract_all(F.col("weekly_coverage"), F.lit(r"(?:^|[_&])WK?([0-9]+)(?=[_&]|$)"), F.lit(1)),
        lambda x: x.cast("int"),
    )
    plans = customer_master_list_rows(t, cfg).where(F.col("status") == F.lit(cfg.active_status)).select(
        "customer_code", "rep_id", "coverage_day",
        F.coalesce(F.col("weekly_coverage").contains("WKLY"), F.lit(False)).alias("_weekly"),
        week_numbers.alias("_weeks"),
    )
    days = t.calendar.select(
        F.col("date"),
        F.upper(F.date_format("date", "EEE")).alias("_weekday"),
        (F.floor((F.dayofmonth("date") - 1) / 7) + 1).cast("int").alias("_nth"),
    )
    planned = plans.join(days, F.col("coverage_day") == F.col("_weekday"), "inner").where(
        F.col("_weekly") | F.coalesce(F.array_contains("_weeks", F.col("_nth")), F.lit(False))
    )
    visits = (
        prepare_invoices(t, cfg)
        .select(F.col("customer_code").alias("_v_code"), F.col("invoice_date").alias("_v_date"))
        .where(F.col("_v_code").isNotNull())
        .distinct()
        .withColumn("_visited", F.lit(True))
    )
    rows = planned.join(
        visits, (F.col("customer_code") == F.col("_v_code")) & (F.col("date") == F.col("_v_date")), "left"
    )
    return (
        rows.groupBy("date", "rep_id")
        .agg(
            F.count(F.lit(1)).alias("planned"),
            F.count_if(F.col("_visited").isNotNull()).alias("visited"),
        )
        .withColumn("strike_rate", F.col("visited").cast("double") / F.col("planned").cast("double"))
    )


# Reference SQL (DuckDB) for the customer jobs.
ROUTE_COVERAGE_FIELDS_CTE = """
route_parts AS (
  SELECT customer_code, route_code, string_split(route_code, '_') AS parts FROM routes
),
route_rest AS (
  SELECT customer_code, route_code,
         CASE WHEN route_code IS NULL THEN NULL ELSE COALESCE(parts[2], '') END AS coverage_day,
         CASE WHEN route_code IS NULL THEN NULL ELSE array_to_string(parts[3:], '_') END AS rest
  FROM route_parts
),
route_coverage_fields AS (
  SELECT customer_code, route_code, coverage_day,
         CASE rest WHEN 'WK1_WK3' THEN 'W1&W3' WHEN 'WK2_WK4' THEN 'W2&W4' ELSE rest END AS weekly_coverage,
         CASE WHEN route_code IS NULL THEN NULL
              WHEN rest LIKE '%WKLY%' THEN 'F4'
              WHEN rest LIKE '%WK%' OR rest LIKE '%&%' THEN 'F2'
              ELSE '' END AS freq
  FROM route_rest
)"""

CUSTOMER_MASTER_LIST_CTE = ROUTE_COVERAGE_FIELDS_CTE + """,
master_base AS (
  SELECT c.*, CAST(try_strptime(c.created_date, '%m/%d/%Y') AS DATE) AS created,
         r.route_code, r.coverage_day, r.weekly_coverage, r.freq
  FROM customers c LEFT JOIN route_coverage_fields r ON r.customer_code = c.customer_code
  WHERE c.status IS DISTINCT FROM 'Approval On Hold'
),
master_joined AS (
  SELECT b.*, ag.account_group, s.supervisor
  FROM master_base b
  LEFT JOIN (SELECT classification, account_group FROM account_groups
             WHERE source_row > 2 AND classification IS NOT NULL AND account_group IS NOT NULL) ag
         ON ag.classification = b.classification
  LEFT JOIN (SELECT rep_id, supervisor FROM supervisors
             WHERE rep_id IS NOT NULL AND supervisor IS NOT NULL) s
         ON s.rep_id = b.rep_id
),
master_ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY customer_code
    ORDER BY created ASC NULLS LAST, source_row ASC NULLS LAST, route_code ASC NULLS LAST,
             account_group ASC NULLS LAST, supervisor ASC NULLS LAST) AS rn
  FROM master_joined
),
customer_master_list AS (
  SELECT branch, account_group, supervisor, rtm_model AS channel, rep_id, rep_name, customer_code,
         customer_name, barangay, city, province, status, retail_environment, classification,
         CASE WHEN status = 'Blocked/On hold' THEN 'NA' ELSE coverage_day END AS coverage_day,
         CASE WHEN status = 'Blocked/On hold' THEN 'NA' ELSE weekly_coverage END AS weekly_coverage,
         CAST(CASE WHEN status = 'Active/Approved' THEN 1 ELSE 0 END AS INTEGER) AS freq_count,
         CASE WHEN status = 'Blocked/On hold' THEN 'NA' ELSE freq END AS freq,
         created
  FROM master_ranked WHERE rn = 1
)"""

ROUTE_COVERAGE_FIELDS_SQL = f"WITH {ROUTE_COVERAGE_FIELDS_CTE} SELECT * FROM route_coverage_fields"

CUSTOMER_MASTER_LIST_SQL = f"""WITH {CUSTOMER_MASTER_LIST_CTE}
SELECT * EXCLUDE (created) FROM customer_master_list"""

CUSTOMER_LIST_FILLED_COUNTS_SQL = f"WITH {CUSTOMER_MASTER_LIST_CTE}\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, COUNT(*) FILTER (WHERE {c} IS NOT NULL AND CAST({c} AS VARCHAR) <> '') AS filled"
    f" FROM customer_master_list"
    for c in MASTER_LIST_COLUMNS
)

CUSTOMERS_MISSING_LOOKUPS_SQL = """
WITH ag AS (SELECT DISTINCT classification FROM account_groups
            WHERE source_row > 2 AND classification IS NOT NULL AND account_group IS NOT NULL),
     s AS (SELECT DISTINCT rep_id FROM supervisors WHERE rep_id IS NOT NULL AND supervisor IS NOT NULL),
     flags AS (
       SELECT c.customer_code, c.source_row, c.classification, c.rep_id,
              NOT EXISTS (SELECT 1 FROM ag WHERE ag.classification = c.classification) AS missing_account_group,
              NOT EXISTS (SELECT 1 FROM s WHERE s.rep_id = c.rep_id) AS missing_supervisor
       FROM customers c)
SELECT * FROM flags WHERE missing_account_group OR missing_supervisor"""

CUSTOMER_CODE_CONFLICTS_SQL = """
SELECT customer_code, COUNT(*) AS rows, COUNT(DISTINCT customer_name) AS distinct_names,
       COUNT(DISTINCT rep_id) AS distinct_reps, COUNT(DISTINCT status) AS distinct_statuses,
       MIN(CAST(try_strptime(created_date, '%m/%d/%Y') AS DATE)) AS first_created,
       MAX(CAST(try_strptime(created_date, '%m/%d/%Y') AS DATE)) AS last_created
FROM customers GROUP BY customer_code HAVING COUNT(*) >= 2"""

CUSTOMER_HISTORY_VERSIONS_SQL = """
WITH r AS (
  SELECT *, CAST(try_strptime(created_date, '%m/%d/%Y') AS DATE) AS created FROM customers
), d AS (
  SELECT *, CASE WHEN LAG(created) OVER w IS NULL
                   OR customer_name IS DISTINCT FROM LAG(customer_name) OVER w
                   OR rep_id IS DISTINCT FROM LAG(rep_id) OVER w
                   OR status IS DISTINCT FROM LAG(status) OVER w
                   OR classification IS DISTINCT FROM LAG(classification) OVER w
                   OR branch IS DISTINCT FROM LAG(branch) OVER w THEN 1 ELSE 0 END AS starts
  FROM r WHERE created IS NOT NULL
  WINDOW w AS (PARTITION BY customer_code ORDER BY created, source_row)
), v AS (
  SELECT *, CAST(SUM(starts) OVER (PARTITION BY customer_code ORDER BY created, source_row
                                   ROWS UNBOUNDED PRECEDING) AS INTEGER) AS version
  FROM d
)
SELECT customer_code, version, created AS valid_from,
       LEAD(created) OVER (PARTITION BY customer_code ORDER BY version) AS valid_to,
       LEAD(version) OVER (PARTITION BY customer_code ORDER BY version) IS NULL AS is_current,
       customer_name, rep_id, status, classification, branch
FROM v WHERE starts = 1"""

FIRST_PURCHASE_LAG_SQL = f"""WITH {PREPARED_INVOICES_CTE},
created AS (SELECT customer_code, MIN(CAST(try_strptime(created_date, '%m/%d/%Y') AS DATE)) AS created
            FROM customers GROUP BY customer_code),
firsts AS (SELECT customer_code, MIN(invoice_date) AS first_invoice FROM prepared_invoices GROUP BY customer_code)
SELECT c.customer_code, c.created, f.first_invoice,
       CAST(f.first_invoice - c.created AS INTEGER) AS lag_days
FROM created c LEFT JOIN firsts f ON f.customer_code = c.customer_code
WHERE c.created IS NOT NULL"""

INACTIVE_ROUTED_CUSTOMERS_SQL = f"""WITH {PREPARED_INVOICES_CTE}, {CUSTOMER_MASTER_LIST_CTE},
as_of AS (SELECT MAX(invoice_date) AS d FROM invoice_lines),
last AS (SELECT customer_code, MAX(invoice_date) AS last_invoice_date FROM prepared_invoices, as_of
         WHERE invoice_date <= as_of.d GROUP BY customer_code)
SELECT m.customer_code, m.branch, m.rep_id, m.coverage_day, l.last_invoice_date
FROM customer_master_list m LEFT JOIN last l ON l.customer_code = m.customer_code, as_of
WHERE m.status = 'Active/Approved' AND m.coverage_day IS NOT NULL AND m.coverage_day <> ''
  AND (l.last_invoice_date IS NULL OR l.last_invoice_date < as_of.d - INTERVAL 29 DAY)"""

ROUTE_STRIKE_RATE_SQL = f"""WITH {PREPARED_INVOICES_CTE}, {CUSTOMER_MASTER_LIST_CTE},
plans AS (
  SELECT customer_code, rep_id, coverage_day, weekly_coverage,
         list_transform(
           list_filter(string_split_regex(COALESCE(weekly_coverage, ''), '[_&]'),
                       lambda x: regexp_matches(x, '^WK?[0-9]+$')),
           lambda x: CAST(regexp_extract(x, '[0-9]+') AS INTEGER)) AS weeks
  FROM customer_master_list WHERE status = 'Active/Approved'
),
days AS (
  SELECT date, upper(strftime(date, '%a')) AS weekday,
         CAST((dayofmonth(date) - 1) // 7 + 1 AS INTEGER) AS nth
  FROM calendar
),
planned AS (
  SELECT d.date, p.customer_code, p.rep_id
  FROM plans p JOIN days d ON p.coverage_day = d.weekday
  WHERE COALESCE(p.weekly_coverage LIKE '%WKLY%', false) OR list_contains(p.weeks, d.nth)
),
visits AS (SELECT DISTINCT customer_code, invoice_date FROM prepared_invoices WHERE customer_code IS NOT NULL)
SELECT p.date, p.rep_id, COUNT(*) AS planned, COUNT(v.customer_code) AS visited,
       CAST(COUNT(v.customer_code) AS DOUBLE) / COUNT(*) AS strike_rate
FROM planned p LEFT JOIN visits v ON v.customer_code = p.customer_code AND v.invoice_date = p.date
GROUP BY p.date, p.rep_id"""
