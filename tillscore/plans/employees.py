"""Per-employee building blocks of a scorecard, one job each.

All of them come from the same per-employee activity of the period
(``tillscore.operators.metrics.employee_activity``), so each shows one column
group of what ``score_period`` computes in a single plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscore.operators import scoring as S
from tillscore.operators import tiers as T
from tillscore.operators.metrics import channel_rows, employee_activity
from tillscore.plans.lines import typed_period
from tillscore.plans.scorecard import PERIOD
from tillscore.sources.tables import Tables


def activity(spark: SparkSession, data_dir: str, start: str = PERIOD[0], end: str = PERIOD[1]) -> DataFrame:
    return employee_activity(typed_period(spark, data_dir, start, end))


def employee_profile(spark: SparkSession, data_dir: str, start: str = PERIOD[0], end: str = PERIOD[1]) -> DataFrame:
    """Code, job and branch of each employee's first kept line, with that line's key."""
    return S.profile(activity(spark, data_dir, start, end))


def main_shift(spark: SparkSession, data_dir: str, start: str = PERIOD[0], end: str = PERIOD[1]) -> DataFrame:
    """Shift found on most of each employee's kept lines, ties alphabetical."""
    return activity(spark, data_dir, start, end).select("emp_name", "main_shift",
                                                        F.col("shift_lines").cast("bigint"))


def working_days(spark: SparkSession, data_dir: str, start: str = PERIOD[0], end: str = PERIOD[1]) -> DataFrame:
    """Distinct days with a kept line, at least 1."""
    return activity(spark, data_dir, start, end).select("emp_name", "working_days")


def channel_metrics(spark: SparkSession, data_dir: str, start: str = PERIOD[0], end: str = PERIOD[1]) -> DataFrame:
    """Four rows per employee: sales, receipts and units per channel with the scored rates."""
    return channel_rows(activity(spark, data_dir, start, end))


def channel_points(spark: SparkSession, data_dir: str, start: str = PERIOD[0], end: str = PERIOD[1],
                   rule_set: int = T.DEFAULT_RULE_SET) -> DataFrame:
    """Points of each employee's four channel rates and their sum per channel."""
    act = activity(spark, data_dir, start, end).withColumn("rule_set", F.lit(rule_set).cast("bigint"))
    return S.channel_points_long(S.scored_activity(act, Tables(spark, data_dir).tier_rows, [rule_set]))


def excluded_stats(spark: SparkSession, data_dir: str, start: str = PERIOD[0], end: str = PERIOD[1]) -> DataFrame:
    """Sales and receipts of each scored employee set aside as fee-only deliveries."""
    return activity(spark, data_dir, start, end).select(
        "emp_name", F.col("excluded_sales").cast("decimal(28,4)").alias("excluded_sales"),
        F.col("excluded_receipts").cast("bigint").alias("excluded_receipts"))


def evaluation_points(spark: SparkSession, data_dir: str, start: str = PERIOD[0], end: str = PERIOD[1],
                      rule_set: int = 3) -> DataFrame:
    """Evaluation ratings and points of each employee, matched by code then name."""
    t = Tables(spark, data_dir)
    return S.evaluation_points(employee_profile(spark, data_dir, start, end), t.eval_sheet, t.tier_rows, rule_set)


def push_points(spark: SparkSession, data_dir: str, start: str = PERIOD[0], end: str = PERIOD[1],
                rule_set: int = 3) -> DataFrame:
    """Promoted-item quantity and points of each employee, by staff code."""
    t = Tables(spark, data_dir)
    return S.push_points(employee_profile(spark, data_dir, start, end), t.push_sheet, t.tier_rows, rule_set)
