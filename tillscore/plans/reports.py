"""Report jobs built on period scorecards.

Several scorecards are computed in one plan where a report needs them (each
month of a year, each upload, each rule set): the period, upload or rule set is
one more grouping key, so the lines are scanned once and ranks are assigned per
group without a loop on the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscore.functions import parsing as P
from tillscore.operators import reports as R
from tillscore.operators import scoring as S
from tillscore.operators import tiers as T
from tillscore.operators.period import typed_current_lines, typed_once, with_sale_time
from tillscore.plans.employees import activity
from tillscore.plans.scorecard import NEXT_PERIOD, PERIOD, require_columns, score_period
from tillscore.sources.tables import Tables


def scored_employees(spark: SparkSession, data_dir: str, start: str = PERIOD[0], end: str = PERIOD[1],
                     rule_set: int = T.DEFAULT_RULE_SET) -> DataFrame:
    """Every employee's activity, rates and points of the period as columns, scored once."""
    act = activity(spark, data_dir, start, end).withColumn("rule_set", F.lit(rule_set).cast("bigint"))
    return S.scored_activity(act, Tables(spark, data_dir).tier_rows, [rule_set])


def score_detail(spark: SparkSession, data_dir: str, start: str = PERIOD[0], end: str = PERIOD[1]) -> DataFrame:
    """The 23 drill-down lines of every employee: channels, totals and exclusions."""
    return R.detail_lines(R.with_total(scored_employees(spark, data_dir, start, end)))


def employee_score_sheets(spark: SparkSession, data_dir: str, start: str = PERIOD[0], end: str = PERIOD[1],
                          rule_set: int = 3) -> DataFrame:
    """The printed score sheet of every employee: 28 lines of display text, side sheets included."""
    t = Tables(spark, data_dir)
    scored = scored_employees(spark, data_dir, start, end, rule_set)
    extras = S.side_sheet_points(S.profile(scored), S.sheet_rows(t.eval_sheet, t.push_sheet), t.tier_rows, rule_set)
    return R.score_sheet(R.detail_lines(R.with_total(scored.join(extras, "emp_name"), extras=True), R.side_sheet_lines()))


def detail_totals(spark: SparkSession, data_dir: str, start: str = PERIOD[0], end: str = PERIOD[1]) -> DataFrame:
    """Activity of every employee summed over channels, with rates and all points."""
    return R.detail_totals(R.with_total(scored_employees(spark, data_dir, start, end)))


def facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct branches and job titles of the scorecard for filter menus."""
    return R.facets(score_period(spark, data_dir))


def filter_scorecard(spark: SparkSession, data_dir: str, q: str | None = "ab", branch: str | None = "Nakheel Square",
                     job: str | None = None, shift: str | None = "Morning Shift",
                     include_unknown: bool = False) -> DataFrame:
    return R.filter_scorecard(score_period(spark, data_dir), q, branch, job, shift, include_unknown)


def find_employees(spark: SparkSession, data_dir: str, q: str = "10", branch: str | None = None,
                   job: str | None = "Pharmacist") -> DataFrame:
    return R.find_employees(score_period(spark, data_dir), q, branch, job)


def remove_employees(spark: SparkSession, data_dir: str, codes: tuple[str, ...] = ("9000001", "N/A"),
                     only_unknown: bool = False) -> DataFrame:
    return R.remove_employees(score_period(spark, data_dir), list(codes), only_unknown)


def sort_report(spark: SparkSession, data_dir: str, column: str = "branch", ascending: bool = True) -> DataFrame:
    return R.sort_report(score_period(spark, data_dir), column, ascending)


def channel_scores(spark: SparkSession, data_dir: str, start: str, end: str) -> DataFrame:
    """Channel points of a period per employee with code and first-line position (no rank)."""
    return S.unranked_card(activity(spark, data_dir, start, end), Tables(spark, data_dir).tier_rows)


def compare_lines(pos_lines: DataFrame, sales_uploads: DataFrame, tier_rows: DataFrame,
                  p1: tuple[str, str], p2: tuple[str, str]) -> DataFrame:
    """Comparison of two periods of any sales-line table (period 2 on channel points only)."""
    from tillscore.operators.metrics import employee_activity
    from tillscore.operators.period import typed_period_lines
    from tillscore.plans.scorecard import score_lines
    act2 = employee_activity(typed_period_lines(pos_lines, sales_uploads, *p2))
    return R.compare(score_lines(pos_lines, sales_uploads, tier_rows, *p1), S.unranked_card(act2, tier_rows))


def compare_periods(spark: SparkSession, data_dir: str, p1: tuple[str, str] = PERIOD,
                    p2: tuple[str, str] = NEXT_PERIOD) -> DataFrame:
    """Period-1 scorecard against period-2 channel points by staff code."""
    return R.compare(score_period(spark, data_dir, *p1), channel_scores(spark, data_dir, *p2))


def filter_comparison(spark: SparkSession, data_dir: str, q: str | None = "a", branch: str | None = "Nakheel Square",
                      job: str | None = None) -> DataFrame:
    return R.filter_comparison(compare_periods(spark, data_dir), q, branch, job)


def format_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.format_comparison(compare_periods(spark, data_dir))


def top_movers(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return R.top_movers(compare_periods(spark, data_dir), n)


def branch_leaderboard(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    return R.branch_leaderboard(score_period(spark, data_dir), k)


def branch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.branch_summary(score_period(spark, data_dir))


def unmatched_push_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Push-sheet rows whose canonical code matches no scorecard employee."""
    push = Tables(spark, data_dir).push_sheet
    codes = score_period(spark, data_dir).select(F.col("emp_code").alias("code")).distinct()
    rows = push.select("sheet_row", "emp_code", P.canonical_code("emp_code", null_as=None).alias("code"))
    lost = rows.join(codes, "code", "left_anti")
    blank = F.col("emp_code").isNull() | (F.trim(F.col("emp_code")) == "")
    return lost.select("sheet_row", "emp_code",
                       F.when(blank, "blank_code").otherwise("unknown_code").alias("reason"))


def rule_set_impact(spark: SparkSession, data_dir: str, start: str = PERIOD[0], end: str = PERIOD[1]) -> DataFrame:
    """Totals and ranks under every stored rule set, against rule set 1.

    The period's activity is computed once; the tier lookup joins every rule
    set's arrays, so rows multiply by the number of sets only after aggregation.
    """
    tier_rows = Tables(spark, data_dir).tier_rows
    # The stored rule-set ids: a handful of configuration rows.
    ids = sorted(r["rule_set"] for r in tier_rows.select("rule_set").distinct().collect())
    cards = S.score_activity(activity(spark, data_dir, start, end), tier_rows, rule_set=ids)
    base = cards.filter(F.col("rule_set") == T.DEFAULT_RULE_SET).select(
        "emp_name", F.col("total_score").alias("base_total"))
    out = cards.join(base, "emp_name", "left")
    return out.select("rule_set", "emp_name", "total_score", "rank", "base_total",
                      (F.col("total_score") - F.col("base_total")).alias("delta"))


def monthly_scorecards(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    """One scorecard per calendar month of ``year``, from a single scan of the lines.

    A line belongs to the month of its sale time and counts when it is not later
    than midnight of the month's last day, the same end bound a one-month run
    applies.  Receipt keys hold the day, so receipts never cross months.
    """
    t = Tables(spark, data_dir)
    require_columns(t.pos_lines)
    ts = P.sale_timestamp("sale_date")
    start = F.lit(dt.datetime(year, 1, 1)).cast("timestamp_ntz")
    end = F.lit(dt.datetime(year + 1, 1, 1)).cast("timestamp_ntz")
    month_end = F.last_day(F.to_date(ts)).cast("timestamp_ntz")
    from tillscore.operators.period import month_prefilter
    pred = month_prefilter(dt.date(year, 1, 1), dt.date(year, 12, 31)) & (ts >= start) & (ts < end) & (ts <= month_end)
    typed = typed_current_lines(t.pos_lines, t.sales_uploads, pred).withColumn("month", F.trunc("sale_date", "month"))
    card = S.score_typed_lines(typed, t.tier_rows, key=("month",))
    return card.select("month", *S.SCORECARD_COLUMNS)


def branch_month_trend(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    """Every branch month by month: scored headcount, mean total and channel points."""
    return R.branch_months(monthly_scorecards(spark, data_dir, year))


def next_tier_targets(spark: SparkSession, data_dir: str, start: str = PERIOD[0], end: str = PERIOD[1],
                      rule_set: int = T.DEFAULT_RULE_SET) -> DataFrame:
    """What each employee should aim for next: the nearest rate that earns more points, per channel metric."""
    return S.next_targets(activity(spark, data_dir, start, end), Tables(spark, data_dir).tier_rows, rule_set)


def upload_period_lines(pos_lines: DataFrame, upload_id: int | None = None) -> DataFrame:
    """Typed lines of one upload (or every upload) within that upload's own readable date range.

    The range is one row per upload, taken from the dates alone: copies of a line don't change it.
    """
    stored = pos_lines if upload_id is None else pos_lines.filter(F.col("upload_id") == upload_id)
    dates = with_sale_time(stored.select("upload_id", "sale_date").distinct())
    ranges = dates.groupBy("upload_id").agg(F.min("sale_date").alias("first_day"),
                                            F.max("sale_date").alias("last_day"))
    j = typed_once(stored).join(F.broadcast(ranges), "upload_id")
    keep = ((F.col("sale_ts") >= F.col("first_day").cast("timestamp_ntz"))
            & (F.col("sale_ts") <= F.col("last_day").cast("timestamp_ntz")))
    return j.filter(keep).drop("first_day", "last_day")


def replay_all_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every upload rescored over its own date range with the current rules, in one plan."""
    pos = Tables(spark, data_dir).pos_lines
    require_columns(pos)
    typed = upload_period_lines(pos)
    card = S.score_typed_lines(typed, Tables(spark, data_dir).tier_rows, key=("upload_id",))
    return card.select("upload_id", *S.SCORECARD_COLUMNS)


def replay_snapshot(spark: SparkSession, data_dir: str, upload_id: int = 1) -> DataFrame:
    """One upload rescored over its full date range, current or not."""
    pos = Tables(spark, data_dir).pos_lines
    require_columns(pos)
    typed = upload_period_lines(pos, upload_id)
    return S.score_typed_lines(typed, Tables(spark, data_dir).tier_rows).select(*S.SCORECARD_COLUMNS)


def score_forecast(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    """Next-month total per employee from a least-squares trend over their monthly totals.

    Months are numbered 1-12; the forecast is the fitted line at the month after
    the employee's last scored month (the last total when only one month exists).
    """
    m = monthly_scorecards(spark, data_dir, year)
    m = m.withColumn("idx", F.month("month").cast("double"))
    g = m.groupBy("emp_name").agg(
        F.count(F.lit(1)).alias("months"), F.max("month").alias("last_month"),
        F.max_by("total_score", "month").alias("last_total"),
        F.avg("total_score").alias("mean_total"),
        F.regr_slope(F.col("total_score").cast("double"), "idx").alias("slope"),
        F.regr_intercept(F.col("total_score").cast("double"), "idx").alias("intercept"))
    nxt = F.month("last_month").cast("double") + 1.0
    fitted = F.col("intercept") + F.col("slope") * nxt
    return g.select("emp_name", "months", "last_month", "last_total", "mean_total",
                    F.coalesce("slope", F.lit(0.0)).alias("slope"),
                    F.add_months("last_month", 1).alias("forecast_month"),
                    F.round(F.coalesce(fitted, F.col("last_total").cast("double")), 1).alias("forecast_total"))

