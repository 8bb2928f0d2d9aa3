"""The standing of a period after each of its days.

Scoring the period anew for every day would read early lines again and again.  Instead each
employee's work is summed once per day, running totals give their activity to date, and only
days that change it are scored; on quiet days the last score stands.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillscore.operators import scoring as S
from tillscore.operators import tiers as T
from tillscore.operators.metrics import employee_sums, finish_activity, receipt_employee_rows, resolve_receipts
from tillscore.operators.period import as_date
from tillscore.plans.lines import typed_period
from tillscore.plans.scorecard import PERIOD
from tillscore.sources.tables import Tables


def lines_by_day_counted(lines: DataFrame) -> DataFrame:
    """Lines with ``day``, the standing in which they first count.

    A standing ends at midnight of its day, so it holds that day's lines of midnight (those without
    a time) and leaves out timed ones until the next day.  A fee-only receipt can turn into a real
    one then.  Lines of midnight therefore come twice: for their own day's standing alone, and
    together with the timed lines for all later ones.
    """
    untimed = F.col("sale_ts") == F.col("sale_date").cast("timestamp_ntz")
    later = F.date_add("sale_date", 1)
    return lines.withColumn("day", F.explode(F.when(untimed, F.array("sale_date", later)).otherwise(F.array(later))))


def activity_to_date(lines: DataFrame) -> DataFrame:
    """Each employee's activity up to every ``day`` that changes it, from typed period lines."""
    counted = lines_by_day_counted(lines)
    sums = employee_sums(resolve_receipts(receipt_employee_rows(counted, ("day",)), ("day",)), ("day", "sale_date"))
    passing = F.col("day") == F.col("sale_date")  # holds for this day's standing only
    added = [c for c in sums.columns if c not in ("day", "sale_date", "emp_name", "first")]
    days = sums.groupBy("emp_name", "day").agg(
        F.min("first").alias("first"), *[F.sum(F.when(~passing, F.col(c))).alias(c) for c in added],
        *[F.sum(F.when(passing, F.col(c))).alias(f"{c}_today") for c in added])
    so_far = Window.partitionBy("emp_name").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return finish_activity(days.select(
        "day", "emp_name", F.min("first").over(so_far).alias("first"),
        *[(F.coalesce(F.sum(c).over(so_far), F.lit(0)) + F.coalesce(f"{c}_today", F.lit(0))).alias(c) for c in added]))


def standings(lines: DataFrame, tier_rows: DataFrame, end: str, rule_set: int = T.DEFAULT_RULE_SET) -> DataFrame:
    """Ranked scorecards of every day up to ``end``, keyed by ``day``, with the change since the day before."""
    card = S.unranked_card(activity_to_date(lines).filter(F.col("day") <= F.lit(as_date(end))), tier_rows, rule_set, key=("day",))
    by_day = Window.partitionBy("emp_name").orderBy("day")
    last_day = F.coalesce(F.date_sub(F.lead("day").over(by_day), 1), F.lit(as_date(end)))
    card = card.select("*", last_day.alias("last_day"), (F.col("total_score") - F.lag("total_score").over(by_day)).alias("step"))
    each = F.posexplode(F.sequence("day", "last_day", F.expr("INTERVAL 1 DAY"))).alias("quiet_days", "standing")
    daily = card.select("*", each).withColumns({
        "day": F.col("standing"), "change": F.when(F.col("quiet_days") == 0, F.col("step")).otherwise(0)})
    return S.rank_scorecard(daily, ("day",))


def score_progress(spark: SparkSession, data_dir: str, start: str = PERIOD[0], end: str = PERIOD[1],
                   rule_set: int = T.DEFAULT_RULE_SET) -> DataFrame:
    """Every employee's score and rank to date on each day of the period.

    ``change`` is NULL on an employee's first day.  Totals can fall, as rates are per working day.
    """
    ranked = standings(typed_period(spark, data_dir, start, end), Tables(spark, data_dir).tier_rows, end, rule_set)
    return ranked.select("day", "emp_name", "working_days", "total_score", "rank", "change")
