"""Scorecards: channel points, optional evaluation and push points, totals and rank."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillscore.functions import parsing as P
from tillscore.operators import tiers as T
from tillscore.operators.metrics import employee_activity
from tillscore.operators.period import CHANNELS
from tillscore.operators.ranking import with_position

SCORECARD_COLUMNS = ("emp_name", "emp_code", "job_title", "branch", "main_shift", "working_days",
                     "regular_pts", "delivery_pts", "digital_pts", "insurance_pts", "eval_pts",
                     "push_pts", "total_score", "excluded_sales", "excluded_receipts", "rank")

# Channel metric scored by each tier metric.
RATE_OF_METRIC = {"receipts": "daily_receipts", "sales": "daily_sales",
                  "avg_receipt": "avg_receipt", "units": "units_per_receipt"}


CHANNEL_PAIRS = [(ch, m) for ch in CHANNELS for m in RATE_OF_METRIC]


def profile_columns() -> list[Column]:
    """Code, job and branch of the employee's first kept line (from the ``first`` struct)."""
    first = F.col("first")
    return [P.canonical_code(first["emp_code"]).alias("emp_code"),
            P.normalize_job(first["position_name"]).alias("job_title"),
            F.coalesce(first["branch_name"], F.lit("N/A")).alias("branch"),
            first["upload_id"].alias("first_upload_id"),
            first["line_no"].alias("first_line_no")]


def profile(activity: DataFrame, key: tuple[str, ...] = ()) -> DataFrame:
    """Code, job and branch of each employee's first kept line."""
    return activity.select(*key, "emp_name", *profile_columns())


def rate_columns(ch: str) -> dict[str, Column]:
    """The per-day and per-receipt rates of one channel that tiers score."""
    wd = F.col("working_days")
    sales, units, rec = F.col(f"sales_{ch}"), F.col(f"units_{ch}"), F.col(f"receipts_{ch}")
    return {"daily_receipts": rec.cast("double") / wd,
            "daily_sales": sales.cast("double") / wd,
            "avg_receipt": F.when(rec > 0, sales.cast("double") / rec).otherwise(0.0),
            "units_per_receipt": F.when(rec > 0, units.cast("double") / rec).otherwise(0.0)}


def rate_rows(activity: DataFrame) -> DataFrame:
    """Each employee row 16 times: once per channel and metric, with the rate that tiers score as ``value``."""
    rate_sql = {
        "daily_receipts": "CAST(receipts_{ch} AS DOUBLE) / working_days",
        "daily_sales": "CAST(sales_{ch} AS DOUBLE) / working_days",
        "avg_receipt": "CASE WHEN receipts_{ch} > 0 THEN CAST(sales_{ch} AS DOUBLE) / receipts_{ch} ELSE 0D END",
        "units_per_receipt": "CASE WHEN receipts_{ch} > 0 THEN CAST(units_{ch} AS DOUBLE) / receipts_{ch} ELSE 0D END",
    }
    rows = ", ".join(f"'{ch}', '{m}', {rate_sql[RATE_OF_METRIC[m]].format(ch=ch)}" for ch, m in CHANNEL_PAIRS)
    return activity.selectExpr("*", f"stack({len(CHANNEL_PAIRS)}, {rows}) AS (category, metric, value)")


def scored_activity(activity: DataFrame, tier_rows: DataFrame, rule_sets: list[int]) -> DataFrame:
    """Employee activity with every channel rate and its points as columns.

    ``activity`` carries a ``rule_set`` column.  Each employee row is unpivoted
    into its 16 (channel, metric) rates, joined with the broadcast tier table on
    (rule_set, category, metric), scored, and pivoted back.  The unpivot and the
    broadcast join keep the employee partitioning, so the regrouping (keyed by
    all activity columns, which depend on the employee) needs no exchange.
    """
    return score_rates(activity, F.broadcast(T.tier_table(tier_rows, rule_sets, CHANNEL_PAIRS)))


def score_rates(activity: DataFrame, tiers: DataFrame) -> DataFrame:
    """``scored_activity`` against a tier table (rule_set, category, metric, ``t``) made beforehand."""
    act_cols = activity.columns
    j = rate_rows(activity).join(tiers, ["rule_set", "category", "metric"], "left")
    j = j.select(*act_cols, "category", "metric", "value", T.points_of("value", "t").alias("points"))
    aggs = []
    for ch, m in CHANNEL_PAIRS:
        hit = f"category = '{ch}' AND metric = '{m}'"
        aggs.append(F.expr(f"max(CASE WHEN {hit} THEN value END)").alias(f"{ch}_{RATE_OF_METRIC[m]}"))
        aggs.append(F.expr(f"max(CASE WHEN {hit} THEN points END)").alias(f"{ch}_{m}_pts"))
    g = j.groupBy(*act_cols).agg(*aggs)
    totals = [F.expr(" + ".join(f"`{ch}_{m}_pts`" for m in RATE_OF_METRIC)).alias(f"{ch.lower()}_pts")
              for ch in CHANNELS]
    return g.select("*", *totals)


def next_targets(activity: DataFrame, tier_rows: DataFrame, rule_set: int = T.DEFAULT_RULE_SET) -> DataFrame:
    """For each employee, channel and metric that could earn more: the nearest better rate and its points."""
    rows = rate_rows(activity.withColumn("rule_set", F.lit(rule_set).cast("bigint")))
    j = rows.join(F.broadcast(T.tier_table(tier_rows, [rule_set], CHANNEL_PAIRS)), ["rule_set", "category", "metric"])
    j = j.select("emp_name", F.col("category").alias("channel"), "metric", F.col("value").alias("rate"), "t",
                 T.points_of("value", "t").alias("points"))
    j = j.withColumn("better", T.better_rate("rate", "points", "t")).filter("better IS NOT NULL")
    return j.select("emp_name", "channel", "metric", "rate", "points", F.col("better.rate").alias("next_rate"),
                    F.col("better.points").alias("next_points"))


def channel_points_long(scored: DataFrame, key: tuple[str, ...] = ()) -> DataFrame:
    """Four rows per employee: the points of each channel metric and their sum."""
    return scored.select(*key, "emp_name", F.inline(F.array(*[F.struct(
        F.lit(ch).alias("channel"),
        *[F.col(f"{ch}_{m}_pts").alias(f"{m}_pts") for m in RATE_OF_METRIC],
        F.col(f"{ch.lower()}_pts").alias("channel_pts")) for ch in CHANNELS])))


def card_columns(key: tuple[str, ...], extras: bool) -> list[Column]:
    pts = [F.col(f"{ch.lower()}_pts") for ch in CHANNELS]
    ev = F.coalesce(F.col("eval_pts"), F.lit(0)).cast("bigint") if extras else F.lit(0).cast("bigint")
    pu = F.coalesce(F.col("push_pts"), F.lit(0)).cast("bigint") if extras else F.lit(0).cast("bigint")
    return [*[F.col(k) for k in key], F.col("emp_name"), *profile_columns(), F.col("main_shift"),
            F.col("working_days"), *pts, ev.alias("eval_pts"), pu.alias("push_pts"),
            (sum(pts) + ev + pu).cast("bigint").alias("total_score"),
            F.col("excluded_sales").cast("decimal(28,4)").alias("excluded_sales"),
            F.col("excluded_receipts").cast("bigint").alias("excluded_receipts")]


def rank_scorecard(card: DataFrame, key: tuple[str, ...] = ()) -> DataFrame:
    """Adds ``rank``: total descending, ties by the employee's first kept line in file order."""
    order = ["-total_score", "first_upload_id", "first_line_no", "emp_name"]
    return with_position(card, order, "rank", group=key, lead=2)


def unranked_card(activity: DataFrame, tier_rows: DataFrame, rule_set: int | list[int] = T.DEFAULT_RULE_SET,
                  extras: DataFrame | None = None, key: tuple[str, ...] = ()) -> DataFrame:
    """Scorecard rows before ranking, under one rule set or (given a list) under each of them."""
    if isinstance(rule_set, int):
        activity = activity.withColumn("rule_set", F.lit(rule_set).cast("bigint"))
        key_out, sets = key, [rule_set]
    else:
        sets = list(rule_set)
        activity = activity.withColumn("rule_set", F.explode(F.array(*[F.lit(i).cast("bigint") for i in sets])))
        key_out = (*key, "rule_set")
    scored = scored_activity(activity, tier_rows, sets)
    if extras is not None:
        scored = scored.join(extras.select(*key, "emp_name", "eval_pts", "push_pts"), [*key, "emp_name"], "left")
    return scored.select(*card_columns(key_out, extras is not None))


def score_activity(activity: DataFrame, tier_rows: DataFrame, rule_set: int | list[int] = T.DEFAULT_RULE_SET,
                   extras: DataFrame | None = None, key: tuple[str, ...] = ()) -> DataFrame:
    """Ranked scorecards, one per ``key`` value (and per rule set when given a list)."""
    card = unranked_card(activity, tier_rows, rule_set, extras, key)
    key_out = key if isinstance(rule_set, int) else (*key, "rule_set")
    card = rank_scorecard(card, key_out)
    return card.select(*key_out, *SCORECARD_COLUMNS, "first_upload_id", "first_line_no")


def score_typed_lines(typed: DataFrame, tier_rows: DataFrame, rule_set: int = T.DEFAULT_RULE_SET, extras_fn=None,
                      key: tuple[str, ...] = ()) -> DataFrame:
    """Scorecard of typed period lines; ``extras_fn(profile)`` may add evaluation and push points."""
    activity = employee_activity(typed, key)
    extras = extras_fn(profile(activity, key)) if extras_fn is not None else None
    return score_activity(activity, tier_rows, rule_set, extras, key)


# ---------------------------------------------------------------- side sheets

SHEET_PAIRS = [("EVALUATION", m) for m in T.EVALUATION_METRICS] + [("PUSH_LIST", T.PUSH_METRIC)]


def sheet_rows(eval_sheet: DataFrame | None = None, push_sheet: DataFrame | None = None) -> DataFrame:
    """Both side sheets as one table, told apart by ``sheet``: ``evaluation`` or ``push``."""
    columns = ("sheet_row", "emp_code", "emp_name", *T.EVALUATION_METRICS, "quantity")
    sheets = [df.select(F.lit(name).alias("sheet"), *[F.col(c) if c in df.columns else F.lit(None).cast("string").alias(c)
                                                      for c in columns])
              for name, df in (("evaluation", eval_sheet), ("push", push_sheet)) if df is not None]
    return sheets[0] if len(sheets) == 1 else sheets[0].unionByName(sheets[1])


def sheet_entries(sheets: DataFrame, key: tuple[str, ...] = ()) -> DataFrame:
    """What the side sheets say under each staff code and name.

    One row per (``how``, ``what``): evaluation rows count under their canonical ``code`` and their
    exact ``name``, of which the first row in sheet order stands; push quantities add up per
    ``push`` code, unreadable ones skipped.
    """
    code = P.canonical_code("emp_code", null_as=None)
    rated, pushed = F.col("sheet") == "evaluation", F.col("sheet") == "push"
    under = F.array(*[F.struct(F.lit(how).alias("how"), F.when(of, what).alias("what"))
                      for how, of, what in (("code", rated, code), ("name", rated, F.col("emp_name")),
                                            ("push", pushed, code))])
    ratings = F.struct(*[P.sheet_number(m).alias(m) for m in T.EVALUATION_METRICS])
    rows = sheets.select(*key, "sheet_row", ratings.alias("r"), P.sheet_number("quantity").alias("q"),
                         F.inline(under)).filter("what IS NOT NULL")
    # Decimals, so that a sum doesn't depend on the order of its parts.
    return rows.groupBy(*key, "how", "what").agg(F.min_by("r", "sheet_row").alias("ratings"),
                                                 F.sum(F.col("q").cast("decimal(28,8)")).cast("double").alias("qty"))


def side_sheet_points(employees: DataFrame, sheets: DataFrame, tier_rows: DataFrame, rule_set: int,
                      key: tuple[str, ...] = ()) -> DataFrame:
    """Evaluation and push points of each employee (emp_name, emp_code), each sheet optional.

    Evaluation: the first sheet row of the employee's code, else of the exact name; a code match
    wins even with blank ratings; missing or unreadable ratings are 0.  Push: quantities by code
    only.  Employees look up all they need in one join, as rows of (how, what), so the
    sheets are read once; the four values are scored in long form against the broadcast tier table.
    """
    wanted = F.array(*[F.struct(F.lit(how).alias("how"), F.col(what).alias("what"))
                       for how, what in (("code", "emp_code"), ("name", "emp_name"), ("push", "emp_code"))])
    asked = employees.select(*key, F.col("emp_name"), F.inline(wanted))
    found = asked.join(sheet_entries(sheets, key), [*key, "how", "what"], "left")

    def hit(how: str, c: str) -> Column:
        return F.max(F.when(F.col("how") == how, F.col(c)))

    e = found.groupBy(*key, "emp_name").agg(hit("code", "ratings").alias("by_code"), hit("name", "ratings").alias("by_name"),
                                            hit("push", "qty").alias("qty"))
    match = F.when(F.col("by_code").isNotNull(), "code").when(F.col("by_name").isNotNull(), "name").otherwise("none")
    r = F.coalesce("by_code", "by_name")
    e = e.select(*key, "emp_name", match.alias("match"),
                 *[F.coalesce(r[m], F.lit(0.0)).alias(m) for m in T.EVALUATION_METRICS],
                 F.coalesce("qty", F.lit(0.0)).alias("push_qty"))
    cols = e.columns
    long = e.select("*", F.lit(rule_set).cast("bigint").alias("rule_set"), F.inline(F.array(*[
        F.struct(F.lit(c).alias("category"), F.lit(m).alias("metric"),
                 F.col(m if c == "EVALUATION" else "push_qty").alias("value")) for c, m in SHEET_PAIRS])))
    j = long.join(F.broadcast(T.tier_table(tier_rows, [rule_set], SHEET_PAIRS)), ["rule_set", "category", "metric"], "left")
    j = j.select(*cols, "metric", T.points_of("value", "t").alias("points"))
    g = j.groupBy(*cols).agg(*[F.max(F.when(F.col("metric") == m, F.col("points"))).alias(f"{m}_pts")
                               for m in [*T.EVALUATION_METRICS, T.PUSH_METRIC]])
    g = g.withColumnRenamed(f"{T.PUSH_METRIC}_pts", "push_pts")
    return g.select("*", sum(F.col(f"{m}_pts") for m in T.EVALUATION_METRICS).alias("eval_pts"))


def evaluation_points(employees: DataFrame, eval_sheet: DataFrame, tier_rows: DataFrame, rule_set: int) -> DataFrame:
    return side_sheet_points(employees, sheet_rows(eval_sheet=eval_sheet), tier_rows, rule_set).select(
        "emp_name", "match", *T.EVALUATION_METRICS, *[f"{m}_pts" for m in T.EVALUATION_METRICS], "eval_pts")


def push_points(employees: DataFrame, push_sheet: DataFrame, tier_rows: DataFrame, rule_set: int) -> DataFrame:
    return side_sheet_points(employees, sheet_rows(push_sheet=push_sheet), tier_rows, rule_set).select(
        "emp_name", "push_qty", "push_pts")
