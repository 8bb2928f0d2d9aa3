"""Report operators over scorecards: drill-down detail, filters, comparisons, text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillscore.functions.parsing import growth_pct
from tillscore.operators.period import CHANNELS
from tillscore.operators.ranking import with_position

DETAIL_METRICS = (("Receipts", "receipts", "daily_receipts"), ("Sales", "sales", "daily_sales"),
                  ("Avg Rec", "avg_receipt", "avg_receipt"), ("Units", "units", "units_per_receipt"))
# Metrics that are shown as they are stored; the other ones are rates of a channel.
STORED = ("receipts", "sales", "units")


def with_total(scored: DataFrame, extras: bool = False) -> DataFrame:
    """Adds ``total_score`` to scored activity: channel points, and side-sheet points when asked."""
    parts = [f"{ch.lower()}_pts" for ch in CHANNELS] + (["eval_pts", "push_pts"] if extras else [])
    return scored.withColumn("total_score", sum(F.col(c) for c in parts))


def _channel(ch: str, measure: str) -> Column:
    return F.col(f"{measure}_{ch}") if measure in STORED else F.col(f"{ch}_{measure}")


def across_channels(measure: str) -> Column:
    """A measure summed over the channels (a receipt in two channels counts in both)."""
    return sum(_channel(ch, measure).cast("double") for ch in CHANNELS)


def _per_receipt(total: Column) -> Column:
    receipts = across_channels("receipts")
    return F.when(receipts > 0, total / receipts).otherwise(0.0)


def _line(category: str, metric: str, value: Column | None = None, rate: Column | None = None,
          points: Column | None = None, excluded: Column | None = None) -> list[Column]:
    cells = (("period_value", value, "double"), ("rate", rate, "double"), ("points", points, "bigint"),
             ("excluded", excluded, "double"))
    return [F.lit(category).alias("category"), F.lit(metric).alias("metric"),
            *[(F.lit(None) if c is None else c).cast(t).alias(name) for name, c, t in cells]]


def side_sheet_lines() -> list[list[Column]]:
    """The score-sheet lines of the evaluation and push sheets."""
    rated = [_line("EVALUATION", metric, F.col(c), points=F.col(f"{c}_pts"))
             for metric, c in (("Performance", "performance"), ("Customer Service", "customer_service"),
                               ("Knowledge", "knowledge"))]
    return [*rated, _line("EVALUATION", "Working Days", F.col("working_days"), points=F.lit(0)),
            _line("EVALUATION", "Push List", F.col("push_qty"), points=F.col("push_pts"))]


def detail_lines(scored: DataFrame, more: list[list[Column]] = ()) -> DataFrame:
    """The numbered drill-down lines of each employee: channels, ``more`` lines, totals, exclusions."""
    sales, receipts = F.col("excluded_sales"), F.col("excluded_receipts")
    excluded = {("DELIVERY", "Receipts"): F.when(receipts > 0, receipts), ("DELIVERY", "Sales"): F.when(sales > 0, sales)}
    lines = [_line(ch, metric, _channel(ch, value), _channel(ch, rate), F.col(f"{ch}_{value}_pts"), excluded.get((ch, metric)))
             for ch in CHANNELS for metric, value, rate in DETAIL_METRICS]
    average = _per_receipt(across_channels("sales"))
    lines += [*more,
              _line("Total", "Receipts", across_channels("receipts"), across_channels("daily_receipts")),
              _line("Total", "Sales", across_channels("sales"), across_channels("daily_sales")),
              _line("Total", "Avg Rec", average, average),
              _line("Total", "Units", across_channels("units"), _per_receipt(across_channels("units"))),
              _line("Total", "Rewards", points=F.col("total_score")),
              _line("Excluded", "Receipts", receipts), _line("Excluded", "Sales", sales)]
    return scored.select("emp_name", F.inline(F.array(*[
        F.struct(F.lit(i).cast("int").alias("line_no"), *cells) for i, cells in enumerate(lines, 1)])))


def rounded_text(c: Column, decimals: int = 0, commas: bool = True) -> Column:
    """A 64-bit float as the nearest text of so many decimals, exact halves to even.

    A negative number that rounds to zero keeps its sign: ``-0``.
    """
    text = F.format_number(c.cast("double"), decimals)
    return text if commas else F.regexp_replace(text, ",", "")


def score_sheet(lines: DataFrame) -> DataFrame:
    """Drill-down lines as display text; cells without a value are empty.

    Daily receipts and units have up to two decimals, all other numbers none; money and totals
    have thousands separators.
    """
    category, metric = F.col("category"), F.col("metric")
    commas = metric.isin("Sales", "Avg Rec") | (category == "Total")

    def whole(c: str) -> Column:
        return F.when(commas, rounded_text(F.col(c))).otherwise(rounded_text(F.col(c), commas=False))

    two = F.regexp_replace(rounded_text(F.col("rate"), 2, commas=False), r"\.?0+$", "")
    cells = {"avg_month": whole("period_value"), "avg_day": F.when(metric.isin("Receipts", "Units"), two).otherwise(whole("rate")),
             "reward": whole("points"), "excluded": whole("excluded")}
    return lines.select("emp_name", "line_no", "category", "metric",
                        *[F.coalesce(c, F.lit("")).alias(name) for name, c in cells.items()])


def detail_totals(scored: DataFrame) -> DataFrame:
    """Each employee's activity summed over the four channels, with rates and all points."""
    def total(measure: str) -> Column:
        return sum(_channel(ch, measure) for ch in CHANNELS)

    days = F.col("working_days")
    return scored.select(
        "emp_name", total("receipts").cast("bigint").alias("receipts"), total("sales").cast("decimal(28,4)").alias("sales"),
        total("units").cast("decimal(28,4)").alias("units"),
        (across_channels("receipts") / days).alias("daily_receipts"), (across_channels("sales") / days).alias("daily_sales"),
        _per_receipt(total("sales").cast("double")).alias("avg_receipt"),
        _per_receipt(total("units").cast("double")).alias("units_per_receipt"), F.col("total_score").alias("all_points"))


def facets(card: DataFrame) -> DataFrame:
    """Distinct branches and job titles, each numbered in code-point order."""
    vals = card.select(F.inline(F.array(F.struct(F.lit("branch").alias("facet"), F.col("branch").alias("value")),
                                        F.struct(F.lit("job").alias("facet"), F.col("job_title").alias("value")))))
    vals = vals.distinct()
    return with_position(vals, ["value"], "position", group=("facet",))


def text_match(q: str | None, *cols: str) -> Column:
    """``q`` lower-cased is a literal substring of any of ``cols`` lower-cased."""
    if q is None:
        return F.lit(True)
    cond = None
    for c in cols:
        term = F.coalesce(F.lower(F.col(c)).contains(q.lower()), F.lit(False))
        cond = term if cond is None else cond | term
    return cond


def equals_or_all(col: str, value: str | None) -> Column:
    """Equality filter; ``None`` (the "all" choice) imposes nothing."""
    return F.lit(True) if value is None else F.col(col) == F.lit(value)


def filter_scorecard(card: DataFrame, q: str | None = None, branch: str | None = None, job: str | None = None,
                     shift: str | None = None, include_unknown: bool = True) -> DataFrame:
    cond = (text_match(q, "emp_name", "emp_code") & equals_or_all("branch", branch)
            & equals_or_all("job_title", job) & equals_or_all("main_shift", shift))
    if not include_unknown:
        cond = cond & (F.col("job_title") != "Unknown")
    return card.filter(cond)


def find_employees(card: DataFrame, q: str, branch: str | None = None, job: str | None = None) -> DataFrame:
    """Employees matching typed text; ``exact_hit`` marks the best-ranked exact code match."""
    hits = card.filter(text_match(q, "emp_name", "emp_code") & equals_or_all("branch", branch)
                       & equals_or_all("job_title", job))
    exact = F.col("emp_code") == F.lit(q)
    # A global min is one row: broadcasting it is safe at any scale.
    best = hits.filter(exact).select(F.min("rank").alias("best_rank"))
    j = hits.join(F.broadcast(best), F.col("rank") == F.col("best_rank"), "left")
    return j.select("emp_name", "emp_code", "job_title", "branch", "rank",
                    F.coalesce(F.col("best_rank").isNotNull(), F.lit(False)).alias("exact_hit"))


def remove_employees(card: DataFrame, codes: list[str], only_unknown: bool = False) -> DataFrame:
    """Scorecard without rows of the given codes (only ``Unknown`` jobs when asked); ranks unchanged."""
    listed = F.col("emp_code").isin(*codes)
    drop = listed & (F.col("job_title") == "Unknown") if only_unknown else listed
    return card.filter(~F.coalesce(drop, F.lit(False)))


NUMERIC_TYPES = ("bigint", "int", "double", "float", "smallint", "tinyint")


def sort_report(card: DataFrame, column: str, ascending: bool = True) -> DataFrame:
    """Adds ``sort_position``: text columns sort case-insensitively, numbers by value, ties by rank."""
    dtype = dict(card.dtypes)[column]
    number = dtype in NUMERIC_TYPES or dtype.startswith("decimal")
    key = F.col(column) if number else F.lower(F.col(column))
    # A coarser key in the same order: counting it stays cheap where every value is different.
    coarse = F.floor(key / 1000) if number else F.substring(key, 1, 2)
    sign = "" if ascending else "-"
    out = with_position(card.withColumns({"__coarse": coarse, "__key": key}),
                        [f"{sign}__coarse", f"{sign}__key", "rank"], "sort_position")
    return out.drop("__coarse", "__key")


def points_by_code(card: DataFrame) -> DataFrame:
    """Channel points ``p2`` that a comparison finds under each staff code.

    Of employees sharing a code, the one whose first kept line comes last in file order stands.
    """
    pts = [f"{ch.lower()}_pts" for ch in CHANNELS]
    return card.groupBy("emp_code").agg(F.max_by(F.struct(*pts), F.struct("first_upload_id", "first_line_no")).alias("p2"))


def compare(p1: DataFrame, p2: DataFrame) -> DataFrame:
    """Period-1 scorecard rows against period-2 channel points, joined by staff code."""
    pts = [f"{ch.lower()}_pts" for ch in CHANNELS]
    j = p1.join(points_by_code(p2), "emp_code", "left")
    p2_total = sum(F.coalesce(F.col("p2")[c], F.lit(0)) for c in pts).cast("bigint")
    out = j.select("emp_name", "emp_code", "branch", "job_title",
                   F.col("total_score").alias("p1_total"), p2_total.alias("p2_total"),
                   *[(F.coalesce(F.col("p2")[c], F.lit(0)) - F.col(c)).cast("bigint").alias(f"{ch.lower()}_diff")
                     for c, ch in zip(pts, CHANNELS)])
    out = out.withColumn("growth_pct", growth_pct(F.col("p1_total"), F.col("p2_total")))
    return out.select("emp_name", "emp_code", "branch", "job_title", "p1_total", "p2_total", "growth_pct",
                      "regular_diff", "delivery_diff", "digital_diff", "insurance_diff")


def filter_comparison(cmp: DataFrame, q: str | None = None, branch: str | None = None,
                      job: str | None = None) -> DataFrame:
    return cmp.filter(text_match(q, "emp_name", "emp_code") & equals_or_all("branch", branch)
                      & equals_or_all("job_title", job))


def signed_whole(c: Column) -> Column:
    """``+0`` / ``-200``: a signed whole number."""
    return F.when(c < 0, c.cast("string")).otherwise(F.concat(F.lit("+"), c.cast("string")))


def signed_percent(c: Column) -> Column:
    """``+25%`` / ``-16.7%``: one decimal, exact halves to even, a trailing ``.0`` removed.

    0.35 is stored as slightly less, so its nearest tenth is 0.3.  The distance to the middle
    of two tenths, in twentieths, is taken in two steps that lose no digits near the middle.
    """
    size = F.abs(c)
    below = F.floor(size * 10)
    past = (size * 16 - (below * 2 + 1)) + size * 4
    tenths = below + F.when((past > 0) | ((past == 0) & (below % 2 == 1)), 1).otherwise(0)
    digit = F.when(tenths % 10 == 0, "").otherwise(F.concat(F.lit("."), (tenths % 10).cast("string")))
    return F.concat(F.when((c < 0) & (tenths > 0), "-").otherwise("+"), F.floor(tenths / 10).cast("string"), digit, F.lit("%"))


def format_comparison(cmp: DataFrame) -> DataFrame:
    """Display text of a period comparison."""
    return cmp.select(
        F.col("emp_name").alias("name"), F.col("emp_code").alias("code"), F.col("branch"),
        F.col("job_title").alias("job"),
        F.col("p1_total").cast("string").alias("p1_total"), F.col("p2_total").cast("string").alias("p2_total"),
        signed_percent(F.col("growth_pct")).alias("growth"),
        *[signed_whole(F.col(f"{ch.lower()}_diff")).alias(f"{ch.lower()}_diff") for ch in CHANNELS])


def top_movers(cmp: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` largest and ``n`` smallest growth rates (a top-k report)."""
    cols = ["emp_name", "emp_code", "p1_total", "p2_total", "growth_pct"]
    out = None
    for direction, g in (("up", F.col("growth_pct").desc()), ("down", F.col("growth_pct").asc())):
        order = [g, F.col("p1_total").desc(), F.col("emp_name").asc()]
        top = cmp.orderBy(*order).limit(n).select(*cols)
        # At most n rows after the limit, so this window is tiny.
        top = top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("bigint"))
        top = top.withColumn("direction", F.lit(direction))
        out = top if out is None else out.unionByName(top)
    return out.select("direction", "position", *cols)


def branch_leaderboard(card: DataFrame, k: int = 3) -> DataFrame:
    """Top ``k`` scorers of each branch; a branch's staff is one window group."""
    w = Window.partitionBy("branch").orderBy(F.col("total_score").desc(), F.col("rank").asc())
    ranked = card.withColumn("branch_position", F.row_number().over(w).cast("bigint"))
    return ranked.filter(F.col("branch_position") <= k).select(
        "branch", "branch_position", "emp_name", "emp_code", "total_score", "rank")


def branch_summary(card: DataFrame) -> DataFrame:
    return card.groupBy("branch").agg(
        F.count(F.lit(1)).alias("employees"), F.avg("total_score").alias("avg_total"),
        F.max("total_score").alias("max_total"),
        *[F.sum(f"{ch.lower()}_pts").cast("bigint").alias(f"{ch.lower()}_pts") for ch in CHANNELS])


def branch_months(cards: DataFrame) -> DataFrame:
    """Headcount, mean total and channel points of every branch and month of monthly scorecards."""
    return cards.groupBy("branch", "month").agg(
        F.count(F.lit(1)).alias("employees"), F.avg("total_score").alias("avg_total"),
        *[F.sum(f"{ch.lower()}_pts").cast("bigint").alias(f"{ch.lower()}_pts") for ch in CHANNELS])


def changed_codes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Employees whose staff code differs between two periods.

    ``before`` has emp_name and emp_code, ``after`` is an unranked scorecard without side sheets.  ``compared_total`` is
    what a comparison by code shows for the employee, ``own_total`` what they really scored.
    """
    own = after.select("emp_name", F.col("emp_code").alias("p2_code"), F.col("total_score").alias("own_total"))
    changed = before.join(own, "emp_name").filter("emp_code <> p2_code").join(points_by_code(after), "emp_code", "left")
    shown = sum(F.coalesce(F.col("p2")[f"{ch.lower()}_pts"], F.lit(0)) for ch in CHANNELS).cast("bigint")
    return changed.select("emp_name", F.col("emp_code").alias("p1_code"), "p2_code", shown.alias("compared_total"), "own_total")
