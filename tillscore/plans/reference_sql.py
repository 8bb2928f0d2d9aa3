"""Reference SQL (DuckDB dialect) stating what several jobs return.

These statements run over views named after the stored tables and are used by
the test suite to check the Spark jobs on real data.  They are written
line-by-line with windows and correlated lookups, deliberately unlike the
Spark plans, so that agreement means something.
"""

from __future__ import annotations

# Current lines: the latest upload of each file name, each (upload_id, line_no) once.
_CURRENT = """
up AS (
  SELECT upload_id,
         row_number() OVER (PARTITION BY file_name ORDER BY uploaded_at DESC, upload_id DESC) AS rn
  FROM sales_uploads
),
cur AS (
  SELECT DISTINCT ON (upload_id, line_no) *
  FROM pos_lines
  WHERE upload_id NOT IN (SELECT upload_id FROM up WHERE rn > 1)
)"""

_TS = ("coalesce(try_strptime(trim(sale_date), '%Y-%m-%d'), "
       "try_strptime(trim(sale_date), '%Y-%m-%d %H:%M:%S'), "
       "try_strptime(trim(sale_date), '%m/%d/%Y'))")

_PRICE = ("CASE WHEN regexp_full_match(trim(replace(sales_price, ',', '')), '-?[0-9]+(\\.[0-9]+)?') "
          "THEN CAST(trim(replace(sales_price, ',', '')) AS DECIMAL(18,4)) ELSE CAST(0 AS DECIMAL(18,4)) END")
_QTY = ("CASE WHEN regexp_full_match(trim(replace(quantity, ',', '')), '-?[0-9]+(\\.[0-9]+)?') "
        "THEN CAST(trim(replace(quantity, ',', '')) AS DECIMAL(18,4)) ELSE CAST(1 AS DECIMAL(18,4)) END")

_HOUR = """CASE
  WHEN contains(trim(sale_hour), ':') THEN
    CASE WHEN regexp_full_match(trim(split_part(trim(sale_hour), ':', 1)), '[+-]?[0-9]+')
         THEN CAST(trim(split_part(trim(sale_hour), ':', 1)) AS BIGINT) END
  WHEN regexp_full_match(trim(sale_hour), '[+-]?[0-9]+(\\.[0-9]+)?')
    THEN CAST(regexp_extract(trim(sale_hour), '^([+-]?[0-9]+)', 1) AS BIGINT)
END"""

_SHIFT_OF = """CASE WHEN h IS NULL THEN 'Random' WHEN h BETWEEN 0 AND 7 THEN 'Night Shift'
  WHEN h BETWEEN 8 AND 15 THEN 'Morning Shift' ELSE 'Evening Shift' END"""

_CODE = """CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+(\\.[0-9]+)?') THEN
  (CASE WHEN starts_with(trim({c}), '-')
         AND coalesce(nullif(regexp_replace(regexp_extract(trim({c}), '^[+-]?([0-9]+)', 1), '^0+', ''), ''), '0') <> '0'
        THEN '-' ELSE '' END)
  || coalesce(nullif(regexp_replace(regexp_extract(trim({c}), '^[+-]?([0-9]+)', 1), '^0+', ''), ''), '0')
  ELSE {c} END"""

def code_sql(c: str, null_as: str | None = "'N/A'") -> str:
    expr = _CODE.format(c=c)
    return f"coalesce({expr}, {null_as})" if null_as else f"({expr})"


def job_sql(c: str) -> str:
    t = f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
    return f"""CASE WHEN {c} IS NULL THEN 'Unknown'
  WHEN contains({t}, 'مساعد صيدلي') THEN 'Pharmacy Assistant'
  WHEN contains({t}, 'صيدلي') THEN 'Pharmacist'
  WHEN contains({t}, 'مدير فتر') OR contains(lower({t}), 'shift manager') THEN 'Shift Manager'
  WHEN contains({t}, 'مدير') OR contains(lower({t}), 'branch manager') THEN 'Branch Manager'
  WHEN contains({t}, 'كاشير') THEN 'Cashier'
  WHEN contains({t}, 'تجميل') THEN 'Cosmetics Specialist'
  WHEN contains({t}, 'دليفري') OR contains(lower({t}), 'delivery') THEN 'Delivery'
  WHEN contains({t}, 'عامل') THEN 'Worker'
  WHEN contains({t}, 'محاسب') THEN 'Accountant'
  ELSE {t} END"""


def _period_lines(start: str, end: str) -> str:
    lo = f"TIMESTAMP '{start} 00:00:00'" if start else "(SELECT CAST(min(CAST(x.t AS DATE)) AS TIMESTAMP) FROM xs x)"
    hi = f"TIMESTAMP '{end} 00:00:00'" if end else "(SELECT CAST(max(CAST(x.t AS DATE)) AS TIMESTAMP) FROM xs x)"
    return f"""
xs AS (SELECT {_TS} AS t FROM cur),
pl AS (
  SELECT c.*, ts, CAST(ts AS DATE) AS d, {_PRICE} AS price, {_QTY} AS qty,
         coalesce(upper(customer_group), 'REGULAR') AS grp,
         (material_desc IS NULL OR NOT contains(upper(material_desc), 'DELIVERY FEES')) AS real_item
  FROM (SELECT *, {_TS} AS ts FROM cur) c
  WHERE ts >= {lo} AND ts <= {hi}
),
fl AS (
  SELECT *, contains(grp, 'DELIVERY') AS in_del,
         (contains(grp, 'DIGITAL') OR contains(grp, 'MARKET')) AS in_dig,
         contains(grp, 'INSURANCE') AS in_ins,
         NOT (contains(grp, 'DELIVERY') OR contains(grp, 'DIGITAL') OR contains(grp, 'MARKET')
              OR contains(grp, 'INSURANCE')) AS in_reg,
         contains(grp, 'NORMAL DELIVERY')
           AND NOT bool_or(real_item) OVER (PARTITION BY receipt_no, branch_name, pos_no, d) AS excluded,
         {{'r': receipt_no, 'b': branch_name, 'p': pos_no, 'd': d}} AS rk
  FROM pl
),
kept AS (
  SELECT *, {_SHIFT_OF} AS shift
  FROM (SELECT *, {_HOUR} AS h FROM fl WHERE NOT excluded AND full_name IS NOT NULL)
)"""


def _employees() -> str:
    chans = []
    for ch, f in (("REGULAR", "in_reg"), ("DELIVERY", "in_del"), ("DIGITAL", "in_dig"), ("INSURANCE", "in_ins")):
        chans.append(f"""  SELECT full_name AS emp_name, '{ch}' AS channel,
         CAST(coalesce(sum(price) FILTER (WHERE {f}), 0) AS DECIMAL(28,4)) AS sales,
         count(DISTINCT rk) FILTER (WHERE {f}) AS receipts,
         CAST(coalesce(sum(qty) FILTER (WHERE {f}), 0) AS DECIMAL(28,4)) AS units
  FROM kept GROUP BY full_name""")
    union = "\n  UNION ALL\n".join(chans)
    return f"""
prof AS (
  SELECT full_name AS emp_name,
         arg_min({{'code': emp_code, 'pos': position_name, 'br': branch_name, 'u': upload_id, 'l': line_no}},
                 CAST(upload_id AS HUGEINT) * 100000000000 + line_no) AS f,
         greatest(count(DISTINCT d), 1) AS working_days
  FROM kept GROUP BY full_name
),
shifts AS (
  SELECT emp_name, arg_max(shift, {{'n': n, 'neg': -rank_s}}) AS main_shift, max(n) AS shift_lines FROM (
    SELECT full_name AS emp_name, shift, count(*) AS n,
           CASE shift WHEN 'Evening Shift' THEN 0 WHEN 'Morning Shift' THEN 1 WHEN 'Night Shift' THEN 2 ELSE 3 END
             AS rank_s
    FROM kept GROUP BY full_name, shift) GROUP BY emp_name
),
excl AS (
  SELECT full_name AS emp_name, sum(price) AS excluded_sales, count(DISTINCT rk) AS excluded_receipts
  FROM fl WHERE excluded AND full_name IS NOT NULL GROUP BY full_name
),
cm0 AS (
{union}
),
cm AS (
  SELECT cm0.*, p.working_days,
         receipts / p.working_days AS daily_receipts,
         CAST(sales AS DOUBLE) / p.working_days AS daily_sales,
         CASE WHEN receipts > 0 THEN CAST(sales AS DOUBLE) / receipts ELSE 0 END AS avg_receipt,
         CASE WHEN receipts > 0 THEN CAST(units AS DOUBLE) / receipts ELSE 0 END AS units_per_receipt
  FROM cm0 JOIN prof p USING (emp_name)
)"""


def _rules(rule_set: int) -> str:
    return f"""
tr AS (SELECT DISTINCT ON (rule_set, category, metric, tier_idx) * FROM tier_rows
       WHERE category IN ('REGULAR','DELIVERY','DIGITAL','INSURANCE','EVALUATION','PUSH_LIST')),
rs AS (
  SELECT * FROM tr WHERE rule_set = {rule_set}
  UNION ALL
  SELECT * REPLACE ({rule_set} AS rule_set) FROM tr d WHERE d.rule_set = 1 AND {rule_set} <> 1
    AND d.category NOT IN (SELECT category FROM tr WHERE rule_set = {rule_set})
),
rules AS (
  SELECT category, metric, tier_idx, lo, target, CAST(trunc(points) AS BIGINT) AS points,
         CASE WHEN bool_or(lo IS NOT NULL) OVER (PARTITION BY category, metric) THEN 'range' ELSE 'ceiling' END
           AS mode
  FROM rs WHERE target IS NOT NULL AND points IS NOT NULL
)"""


def points_sql(value: str, cat: str, metric: str, table: str = "rules", rs: str | None = None) -> str:
    """Tier points of ``value`` against ``table`` rows of (cat, metric) (and rule set ``rs``)."""
    m = f"r.category = {cat} AND r.metric = {metric}" + (f" AND r.rule_set = {rs}" if rs else "")
    last = f"(SELECT r.points FROM {table} r WHERE {m} ORDER BY r.target DESC, r.tier_idx DESC LIMIT 1)"
    last_t = f"(SELECT max(r.target) FROM {table} r WHERE {m})"
    mode = f"(SELECT any_value(r.mode) FROM {table} r WHERE {m})"
    ceil = (f"(SELECT r.points FROM {table} r WHERE {m} AND r.target >= {value} "
            f"ORDER BY r.target, r.tier_idx LIMIT 1)")
    rng = (f"(SELECT r.points FROM {table} r WHERE {m} AND coalesce(r.lo, 0) <= {value} AND {value} <= r.target "
           f"ORDER BY coalesce(r.lo, 0), r.target, r.tier_idx LIMIT 1)")
    return f"""(CASE WHEN {mode} IS NULL OR {value} < 0 THEN 0
      WHEN {mode} = 'ceiling' THEN coalesce({ceil}, {last})
      ELSE coalesce({rng}, CASE WHEN {value} > {last_t} THEN {last} END, 0) END)"""


def _channel_points() -> str:
    pts = ",\n         ".join(
        f"{points_sql(v, 'cm.channel', repr(m))} AS {m}_pts"
        for m, v in (("receipts", "cm.daily_receipts"), ("sales", "cm.daily_sales"),
                     ("avg_receipt", "cm.avg_receipt"), ("units", "cm.units_per_receipt")))
    return f"""
cp AS (
  SELECT cm.emp_name, cm.channel,
         {pts}
  FROM cm
)"""


def _extras() -> str:
    ratings = ",\n         ".join(
        f"CASE WHEN m.code_hit THEN m.c_{r} WHEN m.name_hit THEN m.n_{r} END AS {r}"
        for r in ("performance", "customer_service", "knowledge"))

    def num(c: str) -> str:
        return (f"coalesce(CASE WHEN regexp_full_match(trim({c}), '-?[0-9]+(\\.[0-9]+)?') "
                f"THEN CAST(trim({c}) AS DOUBLE) END, 0)")
    pts = " + ".join(points_sql(num(r), "'EVALUATION'", f"'{r}'")
                     for r in ("performance", "customer_service", "knowledge"))
    return f"""
codes AS (SELECT emp_name, {code_sql("f.code")} AS emp_code FROM prof),
ev AS (SELECT sheet_row, {code_sql("emp_code", None)} AS code, emp_name, performance, customer_service, knowledge
       FROM eval_sheet),
bc AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY code ORDER BY sheet_row) AS rn FROM ev
       WHERE code IS NOT NULL) WHERE rn = 1),
bn AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY emp_name ORDER BY sheet_row) AS rn FROM ev
       WHERE emp_name IS NOT NULL) WHERE rn = 1),
m AS (
  SELECT k.emp_name, c.code IS NOT NULL AS code_hit, n.emp_name IS NOT NULL AS name_hit,
         c.performance AS c_performance, c.customer_service AS c_customer_service, c.knowledge AS c_knowledge,
         n.performance AS n_performance, n.customer_service AS n_customer_service, n.knowledge AS n_knowledge
  FROM codes k LEFT JOIN bc c ON c.code = k.emp_code LEFT JOIN bn n ON n.emp_name = k.emp_name
),
evr AS (SELECT emp_name, {ratings} FROM m m),
evp AS (SELECT emp_name, CAST({pts} AS BIGINT) AS eval_pts FROM evr),
pq AS (SELECT {code_sql("emp_code", None)} AS code,
              CASE WHEN regexp_full_match(trim(quantity), '-?[0-9]+(\\.[0-9]+)?') THEN CAST(trim(quantity) AS DOUBLE) END
                AS q FROM push_sheet),
pqs AS (SELECT code, sum(q) AS q FROM pq WHERE code IS NOT NULL GROUP BY code),
pup AS (SELECT k.emp_name, CAST({points_sql("coalesce(s.q, 0)", "'PUSH_LIST'", "'quantity'")} AS BIGINT) AS push_pts
        FROM codes k LEFT JOIN pqs s ON s.code = k.emp_code),"""


def _scorecard(extras: bool = False) -> str:
    ev = "coalesce(any_value(x.eval_pts), 0)" if extras else "0"
    pu = "coalesce(any_value(y.push_pts), 0)" if extras else "0"
    joins = ("LEFT JOIN evp x USING (emp_name) LEFT JOIN pup y USING (emp_name)" if extras else "")
    return """
card AS (
  SELECT p.emp_name,
         """ + code_sql("p.f.code") + """ AS emp_code,
         """ + job_sql("p.f.pos").replace("position_name", "p.f.pos") + """ AS job_title,
         coalesce(p.f.br, 'N/A') AS branch,
         s.main_shift, p.working_days,
         CAST(sum(cp.receipts_pts + cp.sales_pts + cp.avg_receipt_pts + cp.units_pts)
              FILTER (WHERE cp.channel = 'REGULAR') AS BIGINT) AS regular_pts,
         CAST(sum(cp.receipts_pts + cp.sales_pts + cp.avg_receipt_pts + cp.units_pts)
              FILTER (WHERE cp.channel = 'DELIVERY') AS BIGINT) AS delivery_pts,
         CAST(sum(cp.receipts_pts + cp.sales_pts + cp.avg_receipt_pts + cp.units_pts)
              FILTER (WHERE cp.channel = 'DIGITAL') AS BIGINT) AS digital_pts,
         CAST(sum(cp.receipts_pts + cp.sales_pts + cp.avg_receipt_pts + cp.units_pts)
              FILTER (WHERE cp.channel = 'INSURANCE') AS BIGINT) AS insurance_pts,
         CAST(""" + ev + """ AS BIGINT) AS eval_pts, CAST(""" + pu + """ AS BIGINT) AS push_pts,
         CAST(sum(cp.receipts_pts + cp.sales_pts + cp.avg_receipt_pts + cp.units_pts) + """ + ev + " + " + pu + """
              AS BIGINT) AS total_score,
         CAST(coalesce(e.excluded_sales, 0) AS DECIMAL(28,4)) AS excluded_sales,
         CAST(coalesce(e.excluded_receipts, 0) AS BIGINT) AS excluded_receipts,
         p.f.u AS fu, p.f.l AS fl
  FROM prof p JOIN shifts s USING (emp_name) JOIN cp USING (emp_name) LEFT JOIN excl e USING (emp_name)
  """ + joins + """
  GROUP BY p.emp_name, p.f, s.main_shift, p.working_days, e.excluded_sales, e.excluded_receipts
),
ranked AS (
  SELECT * EXCLUDE (fu, fl),
         row_number() OVER (ORDER BY total_score DESC, fu, fl, emp_name) AS rank
  FROM card
)"""


def _upload(upload_id: int) -> str:
    return f"""
cur AS (SELECT DISTINCT ON (upload_id, line_no) * FROM pos_lines WHERE upload_id = {upload_id})"""


def scorecard_sql(start: str | None = "2024-03-01", end: str | None = "2024-03-31", rule_set: int = 1,
                  extras: bool = False, upload_id: int | None = None) -> str:
    """The ranked scorecard of a period, ending in the CTE ``ranked``.

    ``upload_id`` scores that upload's own lines over their own date range
    (``start`` and ``end`` None) instead of current lines.
    """
    lines = _CURRENT if upload_id is None else _upload(upload_id)
    return ("WITH" + lines + "," + _period_lines(start, end) + "," + _employees() + "," + _rules(rule_set)
            + "," + _channel_points() + "," + (_extras() if extras else "") + _scorecard(extras))


SCORE_PERIOD_SQL = scorecard_sql() + "\nSELECT * FROM ranked"

_SC = scorecard_sql()

CURRENT_LINES_SQL = "WITH" + _CURRENT + "\nSELECT * FROM cur"

CLEAN_AMOUNTS_SQL = "WITH" + _CURRENT + f"\nSELECT upload_id, line_no, {_PRICE} AS price, {_QTY} AS qty FROM cur"

FILTER_PERIOD_SQL = _SC + "\nSELECT upload_id, line_no, CAST(ts AS TIMESTAMP) AS sale_ts, d AS sale_date FROM pl"

RECEIPTS_SQL = _SC + """
SELECT receipt_no, branch_name, pos_no, d AS sale_date, count(*) AS n_lines,
       CAST(sum(price) AS DECIMAL(28,4)) AS sales, CAST(sum(qty) AS DECIMAL(28,4)) AS units,
       count(DISTINCT full_name) AS n_employees
FROM pl GROUP BY receipt_no, branch_name, pos_no, d"""

TAG_CHANNELS_SQL = "WITH" + _CURRENT + """
SELECT upload_id, line_no, grp, NOT (contains(grp, 'DELIVERY') OR contains(grp, 'DIGITAL') OR contains(grp, 'MARKET')
       OR contains(grp, 'INSURANCE')) AS in_regular, contains(grp, 'DELIVERY') AS in_delivery,
       (contains(grp, 'DIGITAL') OR contains(grp, 'MARKET')) AS in_digital, contains(grp, 'INSURANCE') AS in_insurance
FROM (SELECT *, coalesce(upper(customer_group), 'REGULAR') AS grp FROM cur)"""

SPLIT_FEE_ONLY_SQL = _SC + "\nSELECT upload_id, line_no, excluded FROM fl"

CANONICAL_CODE_SQL = ("WITH" + _CURRENT + "\nSELECT raw_code, " + code_sql("raw_code") +
                      " AS code FROM (SELECT DISTINCT emp_code AS raw_code FROM cur)")

NORMALIZE_JOB_SQL = ("WITH" + _CURRENT + "\nSELECT raw_title, " + job_sql("raw_title") +
                     " AS job FROM (SELECT DISTINCT position_name AS raw_title FROM cur)")

CLASSIFY_SHIFT_SQL = ("WITH" + _CURRENT + "\nSELECT raw_hour, " + _SHIFT_OF + " AS shift FROM (SELECT raw_hour, " +
                      _HOUR.replace("sale_hour", "raw_hour") +
                      " AS h FROM (SELECT DISTINCT sale_hour AS raw_hour FROM cur))")

DATE_RANGE_SQL = ("WITH" + _CURRENT + f"\nSELECT upload_id, min(CAST({_TS} AS DATE)) AS first_day, "
                  f"max(CAST({_TS} AS DATE)) AS last_day FROM cur GROUP BY upload_id")

EMPLOYEE_PROFILE_SQL = _SC + """
SELECT emp_name, """ + code_sql("f.code") + """ AS emp_code, """ + job_sql("f.pos") + """ AS job_title,
       coalesce(f.br, 'N/A') AS branch, f.u AS first_upload_id, f.l AS first_line_no FROM prof"""

MAIN_SHIFT_SQL = _SC + "\nSELECT emp_name, main_shift, shift_lines FROM shifts"

WORKING_DAYS_SQL = _SC + "\nSELECT emp_name, working_days FROM prof"

CHANNEL_METRICS_SQL = _SC + "\nSELECT * FROM cm"

CHANNEL_POINTS_SQL = _SC + """
SELECT emp_name, channel, receipts_pts, sales_pts, avg_receipt_pts, units_pts,
       receipts_pts + sales_pts + avg_receipt_pts + units_pts AS channel_pts FROM cp"""

EXCLUDED_STATS_SQL = _SC + """
SELECT p.emp_name, CAST(coalesce(e.excluded_sales, 0) AS DECIMAL(28,4)) AS excluded_sales,
       coalesce(e.excluded_receipts, 0) AS excluded_receipts FROM prof p LEFT JOIN excl e USING (emp_name)"""

SCORE_DETAIL_SQL = _SC + """,
m AS (
  SELECT cm.*, cp.receipts_pts, cp.sales_pts, cp.avg_receipt_pts, cp.units_pts,
         CASE cm.channel WHEN 'REGULAR' THEN 0 WHEN 'DELIVERY' THEN 1 WHEN 'DIGITAL' THEN 2 ELSE 3 END AS ci
  FROM cm JOIN cp USING (emp_name, channel)
),
t AS (
  SELECT emp_name, sum(receipts) AS r, sum(CAST(sales AS DOUBLE)) AS s, sum(CAST(units AS DOUBLE)) AS u,
         sum(daily_receipts) AS dr, sum(daily_sales) AS ds FROM cm GROUP BY emp_name
)
SELECT emp_name, CAST(ci * 4 + 1 AS INTEGER) AS line_no, channel AS category, 'Receipts' AS metric,
       CAST(receipts AS DOUBLE) AS period_value, daily_receipts AS rate, receipts_pts AS points,
       CASE WHEN channel = 'DELIVERY' AND k.excluded_receipts > 0 THEN CAST(k.excluded_receipts AS DOUBLE) END AS excluded
FROM m JOIN ranked k USING (emp_name)
UNION ALL
SELECT emp_name, CAST(ci * 4 + 2 AS INTEGER), channel, 'Sales', CAST(sales AS DOUBLE), daily_sales, sales_pts,
       CASE WHEN channel = 'DELIVERY' AND k.excluded_sales > 0 THEN CAST(k.excluded_sales AS DOUBLE) END
FROM m JOIN ranked k USING (emp_name)
UNION ALL
SELECT emp_name, CAST(ci * 4 + 3 AS INTEGER), channel, 'Avg Rec', avg_receipt, avg_receipt, avg_receipt_pts, NULL FROM m
UNION ALL
SELECT emp_name, CAST(ci * 4 + 4 AS INTEGER), channel, 'Units', CAST(units AS DOUBLE), units_per_receipt, units_pts,
       NULL FROM m
UNION ALL
SELECT emp_name, 17, 'Total', 'Receipts', CAST(r AS DOUBLE), dr, NULL, NULL FROM t
UNION ALL
SELECT emp_name, 18, 'Total', 'Sales', s, ds, NULL, NULL FROM t
UNION ALL
SELECT emp_name, 19, 'Total', 'Avg Rec', CASE WHEN r > 0 THEN s / r ELSE 0 END, CASE WHEN r > 0 THEN s / r ELSE 0 END,
       NULL, NULL FROM t
UNION ALL
SELECT emp_name, 20, 'Total', 'Units', u, CASE WHEN r > 0 THEN u / r ELSE 0 END, NULL, NULL FROM t
UNION ALL
SELECT emp_name, 21, 'Total', 'Rewards', NULL, NULL, total_score, NULL FROM ranked
UNION ALL
SELECT emp_name, 22, 'Excluded', 'Receipts', CAST(excluded_receipts AS DOUBLE), NULL, NULL, NULL FROM ranked
UNION ALL
SELECT emp_name, 23, 'Excluded', 'Sales', CAST(excluded_sales AS DOUBLE), NULL, NULL, NULL FROM ranked"""

DETAIL_TOTALS_SQL = _SC + """
SELECT emp_name, CAST(sum(receipts) AS BIGINT) AS receipts, CAST(sum(sales) AS DECIMAL(28,4)) AS sales,
       CAST(sum(units) AS DECIMAL(28,4)) AS units, sum(receipts) / any_value(cm.working_days) AS daily_receipts,
       CAST(sum(sales) AS DOUBLE) / any_value(cm.working_days) AS daily_sales,
       CASE WHEN sum(receipts) > 0 THEN CAST(sum(sales) AS DOUBLE) / sum(receipts) ELSE 0 END AS avg_receipt,
       CASE WHEN sum(receipts) > 0 THEN CAST(sum(units) AS DOUBLE) / sum(receipts) ELSE 0 END AS units_per_receipt,
       any_value(k.total_score) AS all_points
FROM cm JOIN ranked k USING (emp_name) GROUP BY emp_name"""

FACETS_SQL = _SC + """
SELECT facet, value, row_number() OVER (PARTITION BY facet ORDER BY value COLLATE "C") AS position FROM (
  SELECT DISTINCT 'branch' AS facet, branch AS value FROM ranked
  UNION SELECT DISTINCT 'job', job_title FROM ranked)"""

FILTER_SCORECARD_SQL = _SC + """
SELECT * FROM ranked WHERE (contains(lower(emp_name), 'ab') OR contains(lower(emp_code), 'ab'))
  AND branch = 'Nakheel Square' AND main_shift = 'Morning Shift' AND job_title <> 'Unknown'"""

FIND_EMPLOYEES_SQL = _SC + """
, hits AS (SELECT * FROM ranked WHERE (contains(lower(emp_name), '10') OR contains(lower(emp_code), '10'))
           AND job_title = 'Pharmacist')
SELECT emp_name, emp_code, job_title, branch, rank,
       coalesce(rank = (SELECT min(rank) FROM hits WHERE emp_code = '10'), false) AS exact_hit FROM hits"""

REMOVE_EMPLOYEES_SQL = _SC + "\nSELECT * FROM ranked WHERE emp_code NOT IN ('9000001', 'N/A')"

SORT_REPORT_SQL = _SC + """
SELECT *, row_number() OVER (ORDER BY lower(branch) COLLATE "C", rank) AS sort_position FROM ranked"""

BRANCH_LEADERBOARD_SQL = _SC + """
SELECT branch, branch_position, emp_name, emp_code, total_score, rank FROM (
  SELECT *, row_number() OVER (PARTITION BY branch ORDER BY total_score DESC, rank) AS branch_position FROM ranked)
WHERE branch_position <= 3"""

BRANCH_SUMMARY_SQL = _SC + """
SELECT branch, count(*) AS employees, avg(total_score) AS avg_total, max(total_score) AS max_total,
       CAST(sum(regular_pts) AS BIGINT) AS regular_pts, CAST(sum(delivery_pts) AS BIGINT) AS delivery_pts,
       CAST(sum(digital_pts) AS BIGINT) AS digital_pts, CAST(sum(insurance_pts) AS BIGINT) AS insurance_pts
FROM ranked GROUP BY branch"""

_ARCHIVE = "(SELECT DISTINCT ON (run_id, emp_name) * FROM run_archive)"

HISTORY_SUMMARY_SQL = f"""
SELECT run_id, saved_at, period, employees,
       row_number() OVER (ORDER BY saved_at DESC, run_id DESC) AS position FROM (
  SELECT run_id, min(saved_at) AS saved_at, min(start_date || ' to ' || end_date) AS period, count(*) AS employees
  FROM {_ARCHIVE} GROUP BY run_id)"""

HISTORY_DETAIL_SQL = f"""
SELECT emp_name, emp_code, job_title, branch, shift,
       CAST(round_even(working_days, 0) AS BIGINT) AS working_days, CAST(round_even(reg_pts, 0) AS BIGINT) AS reg_pts,
       CAST(round_even(delivery_pts, 0) AS BIGINT) AS delivery_pts,
       CAST(round_even(digital_pts, 0) AS BIGINT) AS digital_pts,
       CAST(round_even(insurance_pts, 0) AS BIGINT) AS insurance_pts,
       CAST(round_even(eval_pts, 0) AS BIGINT) AS eval_pts, CAST(round_even(push_pts, 0) AS BIGINT) AS push_pts,
       CAST(round_even(grand_total, 0) AS BIGINT) AS grand_total
FROM {_ARCHIVE} WHERE run_id = 1"""

HISTORY_EMPLOYEE_SEARCH_SQL = f"""
SELECT run_id, saved_at, start_date, end_date, emp_name, emp_code, branch, grand_total FROM {_ARCHIVE}
WHERE contains(lower(emp_name), 'ab') OR contains(lower(emp_code), 'ab')"""

SCORE_TREND_SQL = f"""
SELECT run_id, emp_name, grand_total, prev_run_id, prev_total, grand_total - prev_total AS change FROM (
  SELECT run_id, emp_name, grand_total,
         lag(run_id) OVER (PARTITION BY emp_name ORDER BY saved_at, run_id) AS prev_run_id,
         lag(grand_total) OVER (PARTITION BY emp_name ORDER BY saved_at, run_id) AS prev_total
  FROM {_ARCHIVE})"""

LATEST_RUN_PER_PERIOD_SQL = f"""
WITH runs AS (
  SELECT run_id, start_date, end_date, min(saved_at) AS saved_at, count(*) AS employees,
         sum(grand_total) AS total_points FROM {_ARCHIVE} GROUP BY run_id, start_date, end_date
)
SELECT start_date, end_date, run_id, saved_at,
       (SELECT count(DISTINCT r2.run_id) FROM runs r2 WHERE r2.start_date = r.start_date
          AND r2.end_date = r.end_date) AS runs, employees, total_points
FROM (SELECT *, row_number() OVER (PARTITION BY start_date, end_date ORDER BY saved_at DESC, run_id DESC) AS rn
      FROM runs) r WHERE rn = 1"""

COMPARE_ARCHIVED_RUNS_SQL = f"""
WITH a AS (SELECT * FROM {_ARCHIVE} WHERE run_id = 1),
b AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY emp_code ORDER BY emp_name COLLATE "C" DESC) AS rn
                     FROM {_ARCHIVE} WHERE run_id = 2) WHERE rn = 1)
SELECT a.emp_name, a.emp_code, a.grand_total AS a_total, coalesce(b.grand_total, 0) AS b_total,
       CASE WHEN a.grand_total > 0 THEN (coalesce(b.grand_total, 0) - a.grand_total) / a.grand_total * 100
            WHEN coalesce(b.grand_total, 0) > 0 THEN 100 ELSE 0 END AS growth_pct,
       coalesce(b.reg_pts, 0) - a.reg_pts AS regular_diff, coalesce(b.delivery_pts, 0) - a.delivery_pts AS delivery_diff,
       coalesce(b.digital_pts, 0) - a.digital_pts AS digital_diff,
       coalesce(b.insurance_pts, 0) - a.insurance_pts AS insurance_diff
FROM a LEFT JOIN b USING (emp_code)"""

LIST_SNAPSHOTS_SQL = """
SELECT upload_id, file_name, period_from, period_to, uploaded_at, rn > 1 AS superseded,
       row_number() OVER (ORDER BY uploaded_at DESC, upload_id DESC) AS position
FROM (SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY uploaded_at DESC, upload_id DESC) AS rn
      FROM sales_uploads)"""

_BAD_NUM = "regexp_full_match(trim(replace({c}, ',', '')), '-?[0-9]+(\\.[0-9]+)?')"

LINE_QUALITY_REPORT_SQL = "WITH" + _CURRENT + f"""
SELECT upload_id, count(*) AS lines, count(*) FILTER (WHERE full_name IS NULL) AS null_name,
       count(*) FILTER (WHERE sale_date IS NULL) AS null_date,
       count(*) FILTER (WHERE sale_date IS NOT NULL AND {_TS} IS NULL) AS bad_date,
       count(*) FILTER (WHERE sales_price IS NULL) AS null_price,
       count(*) FILTER (WHERE sales_price IS NOT NULL AND NOT {_BAD_NUM.format(c="sales_price")}) AS bad_price,
       count(*) FILTER (WHERE quantity IS NULL) AS null_qty,
       count(*) FILTER (WHERE quantity IS NOT NULL AND NOT {_BAD_NUM.format(c="quantity")}) AS bad_qty,
       count(*) FILTER (WHERE customer_group IS NULL) AS null_group
FROM cur GROUP BY upload_id"""

QUARANTINE_BAD_LINES_SQL = "WITH" + _CURRENT + f""",
r AS (
  SELECT upload_id, line_no, list_sort(list_filter([
    CASE WHEN (SELECT {_SHIFT_OF} FROM (SELECT {_HOUR} AS h)) = 'Random' THEN 'bad_hour' END,
    CASE WHEN sales_price IS NULL OR NOT {_BAD_NUM.format(c="sales_price")} THEN 'bad_price' END,
    CASE WHEN quantity IS NOT NULL AND NOT {_BAD_NUM.format(c="quantity")} THEN 'bad_qty' END,
    CASE WHEN emp_code IS NULL THEN 'no_code' END,
    CASE WHEN {_TS} IS NULL THEN 'no_date' END,
    CASE WHEN full_name IS NULL THEN 'no_name' END], lambda x: x IS NOT NULL)) AS reasons
  FROM cur
)
SELECT * FROM r WHERE len(reasons) > 0"""

LATE_LINES_SQL = "WITH" + _CURRENT + f"""
SELECT upload_id, line_no, day, period_from, period_to,
       CASE WHEN day < period_from THEN date_diff('day', day, period_from)
            ELSE date_diff('day', period_to, day) END AS days_outside
FROM (SELECT c.upload_id, c.line_no, CAST({_TS} AS DATE) AS day, u.period_from, u.period_to
      FROM cur c JOIN sales_uploads u USING (upload_id))
WHERE day IS NOT NULL AND (day < period_from OR (period_to IS NOT NULL AND day > period_to))"""

DUPLICATE_LINES_SQL = """
SELECT upload_id, line_no, count(*) AS copies, count(DISTINCT p) = 1 AS identical
FROM (SELECT upload_id, line_no, pos_lines AS p FROM pos_lines) GROUP BY upload_id, line_no HAVING count(*) > 1"""

NAME_CODE_CONFLICTS_SQL = "WITH" + _CURRENT + """
SELECT emp_name, list_sort(list(DISTINCT code)) AS codes, count(*) AS lines FROM (
  SELECT full_name AS emp_name, """ + code_sql("emp_code") + """ AS code FROM cur
  WHERE full_name IS NOT NULL AND emp_code IS NOT NULL)
GROUP BY emp_name HAVING count(DISTINCT code) >= 2"""

FEE_RESCUE_AUDIT_SQL = _SC + """
SELECT f.upload_id, f.line_no, f.full_name,
       (SELECT count(*) FROM fl x WHERE x.real_item AND x.rk = f.rk) AS real_items,
       NOT EXISTS (SELECT 1 FROM fl x WHERE x.real_item AND x.rk = f.rk AND x.full_name = f.full_name) AS other_rescuer
FROM fl f WHERE NOT f.excluded AND contains(f.grp, 'NORMAL DELIVERY')
  AND contains(upper(f.material_desc), 'DELIVERY FEES')"""

_KEPT_ALL = "(SELECT * FROM fl WHERE NOT excluded)"

CHANNEL_OVERLAP_SQL = _SC + f""",
rec AS (SELECT rk, bool_or(in_reg) AS reg, bool_or(in_del) AS del, bool_or(in_dig) AS dig, bool_or(in_ins) AS ins
        FROM {_KEPT_ALL} GROUP BY rk)
SELECT 'DELIVERY' AS channel_a, 'DIGITAL' AS channel_b, count(*) FILTER (WHERE del AND dig) AS receipts FROM rec
UNION ALL SELECT 'DELIVERY', 'INSURANCE', count(*) FILTER (WHERE del AND ins) FROM rec
UNION ALL SELECT 'DELIVERY', 'REGULAR', count(*) FILTER (WHERE del AND reg) FROM rec
UNION ALL SELECT 'DIGITAL', 'INSURANCE', count(*) FILTER (WHERE dig AND ins) FROM rec
UNION ALL SELECT 'DIGITAL', 'REGULAR', count(*) FILTER (WHERE dig AND reg) FROM rec
UNION ALL SELECT 'INSURANCE', 'REGULAR', count(*) FILTER (WHERE ins AND reg) FROM rec"""

BRANCH_DAILY_SALES_SQL = _SC + f"""
SELECT branch_name, d AS sale_date, count(*) AS lines, count(DISTINCT rk) AS receipts,
       CAST(sum(price) AS DECIMAL(28,4)) AS sales, CAST(sum(qty) AS DECIMAL(28,4)) AS units,
       count(DISTINCT full_name) AS employees
FROM {_KEPT_ALL} GROUP BY branch_name, d"""

CHANNEL_ROLLUP_SQL = _SC + f""",
k AS {_KEPT_ALL},
ch AS (SELECT branch_name, 'REGULAR' AS channel, price, rk FROM k WHERE in_reg
       UNION ALL SELECT branch_name, 'DELIVERY', price, rk FROM k WHERE in_del
       UNION ALL SELECT branch_name, 'DIGITAL', price, rk FROM k WHERE in_dig
       UNION ALL SELECT branch_name, 'INSURANCE', price, rk FROM k WHERE in_ins)
SELECT 2 AS level, branch_name, channel, CAST(sum(price) AS DECIMAL(28,4)) AS sales, count(DISTINCT rk) AS receipts
FROM ch GROUP BY branch_name, channel
UNION ALL
SELECT 1, branch_name, NULL, CAST(sum(price) AS DECIMAL(28,4)), count(DISTINCT rk) FROM k GROUP BY branch_name
UNION ALL
SELECT 0, NULL, NULL, CAST(sum(price) AS DECIMAL(28,4)), count(DISTINCT rk) FROM k"""

SHIFT_PROFILE_SQL = _SC + f"""
SELECT branch_name, {_SHIFT_OF} AS shift, CAST(h AS INTEGER) AS hour, count(*) AS lines,
       CAST(sum(price) AS DECIMAL(28,4)) AS sales, count(DISTINCT rk) AS receipts
FROM (SELECT *, {_HOUR} AS h FROM {_KEPT_ALL}) GROUP BY ALL"""

BASKET_STATS_SQL = _SC + f""",
rec AS (SELECT rk, count(*) AS n, CAST(sum(price) AS DECIMAL(28,4)) AS v, bool_or(in_reg) AS reg,
               bool_or(in_del) AS del, bool_or(in_dig) AS dig, bool_or(in_ins) AS ins FROM {_KEPT_ALL} GROUP BY rk)
SELECT 'REGULAR' AS channel, count(*) FILTER (WHERE reg) AS receipts, avg(n) FILTER (WHERE reg) AS avg_lines,
       avg(CAST(v AS DOUBLE)) FILTER (WHERE reg) AS avg_value, max(v) FILTER (WHERE reg) AS max_value,
       min(v) FILTER (WHERE reg) AS min_value FROM rec
UNION ALL SELECT 'DELIVERY', count(*) FILTER (WHERE del), avg(n) FILTER (WHERE del),
       avg(CAST(v AS DOUBLE)) FILTER (WHERE del), max(v) FILTER (WHERE del), min(v) FILTER (WHERE del) FROM rec
UNION ALL SELECT 'DIGITAL', count(*) FILTER (WHERE dig), avg(n) FILTER (WHERE dig),
       avg(CAST(v AS DOUBLE)) FILTER (WHERE dig), max(v) FILTER (WHERE dig), min(v) FILTER (WHERE dig) FROM rec
UNION ALL SELECT 'INSURANCE', count(*) FILTER (WHERE ins), avg(n) FILTER (WHERE ins),
       avg(CAST(v AS DOUBLE)) FILTER (WHERE ins), max(v) FILTER (WHERE ins), min(v) FILTER (WHERE ins) FROM rec"""

EMPLOYEE_DAILY_ACTIVITY_SQL = "WITH" + _CURRENT + f""",
a AS (
  SELECT *, CAST({_TS} AS DATE) AS d, {_PRICE} AS price, {_QTY} AS qty,
         coalesce(upper(customer_group), 'REGULAR') AS grp,
         (material_desc IS NULL OR NOT contains(upper(material_desc), 'DELIVERY FEES')) AS real_item
  FROM cur
),
b AS (
  SELECT *, contains(grp, 'NORMAL DELIVERY')
              AND NOT bool_or(real_item) OVER (PARTITION BY receipt_no, branch_name, pos_no, d) AS excluded,
         {{'r': receipt_no, 'b': branch_name, 'p': pos_no, 'd': d}} AS rk
  FROM a WHERE d IS NOT NULL
)
SELECT full_name AS emp_name, d AS day, count(*) AS lines, count(DISTINCT rk) AS receipts,
       CAST(sum(price) AS DECIMAL(28,4)) AS sales, CAST(sum(qty) AS DECIMAL(28,4)) AS units
FROM b WHERE NOT excluded AND full_name IS NOT NULL GROUP BY full_name, d"""

_RULES_ALL = """
tra AS (SELECT DISTINCT ON (rule_set, category, metric, tier_idx) * FROM tier_rows
       WHERE category IN ('REGULAR','DELIVERY','DIGITAL','INSURANCE','EVALUATION','PUSH_LIST')),
sets AS (SELECT DISTINCT rule_set FROM tra),
merged AS (
  SELECT * FROM tra
  UNION ALL
  SELECT s.rule_set, d.* EXCLUDE (rule_set) FROM sets s JOIN tra d ON d.rule_set = 1
  WHERE NOT EXISTS (SELECT 1 FROM tra x WHERE x.rule_set = s.rule_set AND x.category = d.category)
),
rules_all AS (
  SELECT rule_set, category, metric, CAST(tier_idx AS INTEGER) AS tier_idx, lo, target,
         CAST(trunc(points) AS BIGINT) AS points,
         CASE WHEN bool_or(lo IS NOT NULL) OVER (PARTITION BY rule_set, category, metric) THEN 'range'
              ELSE 'ceiling' END AS mode
  FROM merged WHERE target IS NOT NULL AND points IS NOT NULL
)"""

EFFECTIVE_RULES_SQL = "WITH" + _RULES_ALL + "\nSELECT * FROM rules_all"


def _stand_in_sql(mode: str) -> str:
    los = "UNION SELECT rule_set, category, metric, coalesce(lo, 0) FROM r" if mode == "range" else ""
    return ("WITH" + _RULES_ALL + f""",
r AS (SELECT * FROM rules_all WHERE mode = '{mode}'),
v AS (
  SELECT rule_set, category, metric, -1.0 AS value FROM r
  UNION SELECT rule_set, category, metric, 0.0 FROM r
  UNION SELECT rule_set, category, metric, target FROM r
  UNION SELECT rule_set, category, metric, target + 0.5 FROM r
  UNION SELECT rule_set, category, metric, max(target) + 100 FROM r GROUP BY ALL
  {los}
)
SELECT v.rule_set, v.category, v.metric, v.value, """
            + points_sql("v.value", "v.category", "v.metric", table="rules_all", rs="v.rule_set")
            + " AS points FROM v")


CEILING_TIER_POINTS_SQL = _stand_in_sql("ceiling")
RANGE_TIER_POINTS_SQL = _stand_in_sql("range")


def _num(c: str) -> str:
    """A side-sheet number: trimmed decimal text, commas not removed, else NULL."""
    return (f"CASE WHEN regexp_full_match(trim({c}), '-?[0-9]+(\\.[0-9]+)?') "
            f"THEN CAST(trim({c}) AS DOUBLE) END")


_SC3X = scorecard_sql(rule_set=3, extras=True)

SCORE_PERIOD_WITH_EXTRAS_SQL = _SC3X + "\nSELECT * FROM ranked"

EVALUATION_POINTS_SQL = _SC3X + """,
r AS (SELECT evr.emp_name, CASE WHEN m.code_hit THEN 'code' WHEN m.name_hit THEN 'name' ELSE 'none' END AS match,
             coalesce(""" + _num("performance") + """, 0) AS performance,
             coalesce(""" + _num("customer_service") + """, 0) AS customer_service,
             coalesce(""" + _num("knowledge") + """, 0) AS knowledge
      FROM evr JOIN m USING (emp_name)),
s AS (SELECT r.*, CAST(""" + points_sql("performance", "'EVALUATION'", "'performance'") + """ AS BIGINT) AS performance_pts,
             CAST(""" + points_sql("customer_service", "'EVALUATION'", "'customer_service'") + """ AS BIGINT)
               AS customer_service_pts,
             CAST(""" + points_sql("knowledge", "'EVALUATION'", "'knowledge'") + """ AS BIGINT) AS knowledge_pts
      FROM r)
SELECT *, performance_pts + customer_service_pts + knowledge_pts AS eval_pts FROM s"""

PUSH_POINTS_SQL = _SC3X + """
SELECT k.emp_name, coalesce(s.q, 0) AS push_qty, y.push_pts FROM codes k LEFT JOIN pqs s ON s.code = k.emp_code
JOIN pup y ON y.emp_name = k.emp_name"""

_P2 = scorecard_sql("2024-04-01", "2024-04-30") + """
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY emp_code ORDER BY fu DESC, fl DESC) AS rn2 FROM card)
WHERE rn2 = 1"""

COMPARE_PERIODS_SQL = f"""
SELECT a.emp_name, a.emp_code, a.branch, a.job_title, a.total_score AS p1_total,
       CAST(coalesce(b.total_score, 0) AS BIGINT) AS p2_total,
       CASE WHEN a.total_score > 0 THEN (coalesce(b.total_score, 0) - a.total_score) / a.total_score * 100
            WHEN coalesce(b.total_score, 0) > 0 THEN 100.0 ELSE 0.0 END AS growth_pct,
       CAST(coalesce(b.regular_pts, 0) - a.regular_pts AS BIGINT) AS regular_diff,
       CAST(coalesce(b.delivery_pts, 0) - a.delivery_pts AS BIGINT) AS delivery_diff,
       CAST(coalesce(b.digital_pts, 0) - a.digital_pts AS BIGINT) AS digital_diff,
       CAST(coalesce(b.insurance_pts, 0) - a.insurance_pts AS BIGINT) AS insurance_diff
FROM ({SCORE_PERIOD_SQL}) a LEFT JOIN ({_P2}) b ON a.emp_code = b.emp_code"""

FILTER_COMPARISON_SQL = f"""
SELECT * FROM ({COMPARE_PERIODS_SQL}) WHERE (contains(lower(emp_name), 'a') OR contains(lower(emp_code), 'a'))
  AND branch = 'Nakheel Square'"""


def _signed(c: str) -> str:
    return f"CASE WHEN {c} < 0 THEN CAST({c} AS VARCHAR) ELSE '+' || CAST({c} AS VARCHAR) END"


FORMAT_REPORT_SQL = f"""
SELECT emp_name AS name, emp_code AS code, branch, job_title AS job, CAST(p1_total AS VARCHAR) AS p1_total,
       CAST(p2_total AS VARCHAR) AS p2_total,
       (CASE WHEN round_even(growth_pct, 1) < 0 THEN '-' ELSE '+' END)
         || regexp_replace(printf('%.1f', abs(round_even(growth_pct, 1))), '\\.0$', '') || '%' AS growth,
       {_signed("regular_diff")} AS regular_diff, {_signed("delivery_diff")} AS delivery_diff,
       {_signed("digital_diff")} AS digital_diff, {_signed("insurance_diff")} AS insurance_diff
FROM ({COMPARE_PERIODS_SQL})"""

TOP_MOVERS_SQL = f"""
WITH c AS ({COMPARE_PERIODS_SQL})
SELECT * FROM (
  SELECT 'up' AS direction, row_number() OVER (ORDER BY growth_pct DESC, p1_total DESC, emp_name COLLATE "C")
           AS position, emp_name, emp_code, p1_total, p2_total, growth_pct FROM c) WHERE position <= 10
UNION ALL
SELECT * FROM (
  SELECT 'down' AS direction, row_number() OVER (ORDER BY growth_pct ASC, p1_total DESC, emp_name COLLATE "C")
           AS position, emp_name, emp_code, p1_total, p2_total, growth_pct FROM c) WHERE position <= 10"""

UNMATCHED_PUSH_ROWS_SQL = f"""
SELECT sheet_row, emp_code,
       CASE WHEN emp_code IS NULL OR trim(emp_code) = '' THEN 'blank_code' ELSE 'unknown_code' END AS reason
FROM (SELECT *, {code_sql("emp_code", None)} AS code FROM push_sheet)
WHERE code IS NULL OR code NOT IN (SELECT emp_code FROM ({SCORE_PERIOD_SQL}))"""

REPLAY_SNAPSHOT_SQL = scorecard_sql(None, None, upload_id=1) + "\nSELECT * FROM ranked"


def _month_end(m: int) -> str:
    import calendar
    return f"2024-{m:02d}-{calendar.monthrange(2024, m)[1]:02d}"


MONTHLY_SCORECARDS_SQL = "\nUNION ALL\n".join(
    f"SELECT DATE '2024-{m:02d}-01' AS month, * FROM ({scorecard_sql(f'2024-{m:02d}-01', _month_end(m))}\n"
    f"SELECT * FROM ranked)" for m in range(1, 13))

ARCHIVE_RUN_SQL = SCORE_PERIOD_SQL.replace("\nSELECT * FROM ranked", "") + """
SELECT CAST(999999999999 AS BIGINT) AS run_id, TIMESTAMP '2025-01-31 12:00:00' AS saved_at,
       '2024-03-01' AS start_date, '2024-03-31' AS end_date, emp_name, emp_code, branch, main_shift AS shift,
       CAST(working_days AS DOUBLE) AS working_days, CAST(regular_pts AS DOUBLE) AS reg_pts,
       CAST(digital_pts AS DOUBLE) AS digital_pts, CAST(delivery_pts AS DOUBLE) AS delivery_pts,
       CAST(insurance_pts AS DOUBLE) AS insurance_pts, CAST(eval_pts AS DOUBLE) AS eval_pts,
       CAST(push_pts AS DOUBLE) AS push_pts, CAST(total_score AS DOUBLE) AS grand_total, job_title,
       CAST(excluded_sales AS DOUBLE) AS excluded_sales
FROM ranked"""

SAVE_SNAPSHOT_SQL = "WITH" + _CURRENT + "\nSELECT CAST(999999999999 AS BIGINT) AS snapshot_id, * FROM cur"

RULE_SET_IMPACT_SQL = _SC + "," + _RULES_ALL + """,
cps AS (
  SELECT s.rule_set, cm.emp_name,
         """ + " + ".join(points_sql(v, "cm.channel", f"'{m}'", table="rules_all", rs="s.rule_set")
                          for m, v in (("receipts", "cm.daily_receipts"), ("sales", "cm.daily_sales"),
                                       ("avg_receipt", "cm.avg_receipt"), ("units", "cm.units_per_receipt"))) + """
           AS pts
  FROM cm CROSS JOIN sets s
),
tot AS (SELECT rule_set, emp_name, CAST(sum(pts) AS BIGINT) AS total_score FROM cps GROUP BY rule_set, emp_name),
rk AS (
  SELECT t.rule_set, t.emp_name, t.total_score,
         row_number() OVER (PARTITION BY t.rule_set ORDER BY t.total_score DESC, p.f.u, p.f.l, t.emp_name) AS rank
  FROM tot t JOIN prof p USING (emp_name)
)
SELECT r.rule_set, r.emp_name, r.total_score, r.rank, b.total_score AS base_total,
       r.total_score - b.total_score AS delta
FROM rk r JOIN rk b ON b.emp_name = r.emp_name AND b.rule_set = 1"""

NORMALIZE_TIERS_SQL = """
WITH tr AS (SELECT DISTINCT ON (rule_set, category, metric, tier_idx) * FROM tier_rows),
rows AS (SELECT * FROM tr WHERE target IS NOT NULL OR points IS NOT NULL),
failed AS (SELECT DISTINCT rule_set FROM rows WHERE target IS NULL OR points IS NULL),
ok AS (SELECT * FROM rows WHERE rule_set NOT IN (SELECT rule_set FROM failed)),
f AS (SELECT *, coalesce(lo, CAST(lag(CAST(trunc(target) AS BIGINT) + 1)
                  OVER (PARTITION BY rule_set, category, metric ORDER BY tier_idx) AS DOUBLE), 0) AS lo2 FROM ok)
SELECT rule_set, category, metric,
       CAST(row_number() OVER (PARTITION BY rule_set, category, metric ORDER BY lo2, target, tier_idx) - 1
            AS INTEGER) AS tier_idx,
       CAST(lo2 AS DOUBLE) AS lo, target, CAST(trunc(points) AS BIGINT) AS points
FROM f"""

LOAD_RULE_SET_SQL = """
WITH docs AS (SELECT doc_id, CAST(body AS JSON) AS j FROM rule_docs WHERE json_valid(body)),
cats AS (SELECT doc_id, unnest(json_keys(j)) AS category, j FROM docs),
kc AS (SELECT * FROM cats WHERE category IN ('REGULAR','DELIVERY','DIGITAL','INSURANCE','EVALUATION','PUSH_LIST')),
mets AS (SELECT doc_id, category, unnest(json_keys(json_extract(j, '$."' || category || '"'))) AS metric, j
         FROM kc),
lst AS (SELECT doc_id, category, metric, json_extract(j, '$."' || category || '"."' || metric || '"') AS l FROM mets),
tiers AS (SELECT doc_id, category, metric, unnest(range(CAST(json_array_length(l) AS BIGINT))) AS i, l FROM lst),
own AS (
  SELECT doc_id, category, metric, CAST(i AS INTEGER) AS tier_idx,
         TRY_CAST(json_extract_string(l, '$[' || i || '].from') AS DOUBLE) AS lo,
         TRY_CAST(json_extract_string(l, '$[' || i || '].target') AS DOUBLE) AS target,
         CAST(trunc(TRY_CAST(json_extract_string(l, '$[' || i || '].points') AS DOUBLE)) AS BIGINT) AS points
  FROM tiers
),
d AS (SELECT category, metric, CAST(tier_idx AS INTEGER) AS tier_idx, lo, target, CAST(trunc(points) AS BIGINT) AS points
      FROM tier_rows WHERE rule_set = 1 AND target IS NOT NULL AND points IS NOT NULL
        AND category IN ('REGULAR','DELIVERY','DIGITAL','INSURANCE','EVALUATION','PUSH_LIST'))
SELECT * FROM own
UNION ALL
SELECT x.doc_id, d.* FROM docs x JOIN d ON NOT EXISTS (
  SELECT 1 FROM kc WHERE kc.doc_id = x.doc_id AND kc.category = d.category)"""

BRANCH_MONTH_TREND_SQL = f"""
SELECT branch, month, count(*) AS employees, avg(total_score) AS avg_total,
       sum(regular_pts)::BIGINT AS regular_pts, sum(delivery_pts)::BIGINT AS delivery_pts,
       sum(digital_pts)::BIGINT AS digital_pts, sum(insurance_pts)::BIGINT AS insurance_pts
FROM ({MONTHLY_SCORECARDS_SQL})
GROUP BY branch, month
"""
