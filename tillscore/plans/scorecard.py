"""End-to-end scoring jobs over a data folder.

Each job reads the stored tables of ``data_dir`` and returns a lazy DataFrame;
nothing is collected to the driver.  Parameters default to the chain's usual
monthly report (March 2024, rule set 1, extras off).
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscore.operators import scoring as S
from tillscore.operators import tiers as T
from tillscore.operators.period import typed_period_lines as typed_period
from tillscore.sources.tables import Tables

log = logging.getLogger(__name__)

PERIOD = ("2024-03-01", "2024-03-31")
NEXT_PERIOD = ("2024-04-01", "2024-04-30")
REQUIRED_COLUMNS = ("full_name", "receipt_no", "sales_price", "customer_group")


class MissingColumns(ValueError):
    """The sales input lacks a column that scoring cannot do without."""


def require_columns(lines: DataFrame) -> None:
    """Fails when the sales input lacks a column that scoring cannot do without."""
    missing = [c for c in REQUIRED_COLUMNS if c not in lines.columns]
    if missing:
        raise MissingColumns(f"sales lines lack required columns: {', '.join(missing)}")


def typed_period_lines(spark: SparkSession, data_dir: str, start: str, end: str,
                       whole_end_day: bool = False) -> DataFrame:
    t = Tables(spark, data_dir)
    pos = t.pos_lines
    require_columns(pos)
    return typed_period(pos, t.sales_uploads, start, end, whole_end_day)


def rules_of(spark: SparkSession, data_dir: str, rule_set: int = T.DEFAULT_RULE_SET) -> DataFrame:
    """Effective tiers of one rule set (with its ``rule_set`` column)."""
    return T.effective_rules(Tables(spark, data_dir).tier_rows, rule_set)


def score_lines(pos_lines: DataFrame, sales_uploads: DataFrame, tier_rows: DataFrame, start: str, end: str,
                rule_set: int = T.DEFAULT_RULE_SET, eval_sheet: DataFrame | None = None,
                push_sheet: DataFrame | None = None, whole_end_day: bool = False) -> DataFrame:
    """Ranked scorecard of any sales-line table (pos_lines columns) for a period.

    Evaluation and push points are added for the side sheets that are given; the other ones are 0.
    """
    require_columns(pos_lines)
    typed = typed_period(pos_lines, sales_uploads, start, end, whole_end_day)
    extras = None
    if eval_sheet is not None or push_sheet is not None:
        def extras(prof: DataFrame) -> DataFrame:
            points = S.side_sheet_points(prof, S.sheet_rows(eval_sheet, push_sheet), tier_rows, rule_set)
            off = [c for c, sheet in (("eval_pts", eval_sheet), ("push_pts", push_sheet)) if sheet is None]
            return points.withColumns({c: F.lit(0).cast("bigint") for c in off})
    return S.score_typed_lines(typed, tier_rows, rule_set, extras).select(*S.SCORECARD_COLUMNS)


def score_period(spark: SparkSession, data_dir: str, start: str = PERIOD[0], end: str = PERIOD[1],
                 rule_set: int = T.DEFAULT_RULE_SET, with_order: bool = False) -> DataFrame:
    """Scorecard of every employee with kept lines in the period, ranked by total.

    Plan: one scan of pos_lines (pruned to the columns scoring reads), the period
    filter before de-duplication, then the three shuffles of
    ``tillscore.operators.metrics``; the rest is employee-sized.
    """
    typed = typed_period_lines(spark, data_dir, start, end)
    card = S.score_typed_lines(typed, Tables(spark, data_dir).tier_rows, rule_set)
    return card if with_order else card.select(*S.SCORECARD_COLUMNS)


def line_counts(spark: SparkSession, data_dir: str, start: str = PERIOD[0], end: str = PERIOD[1]) -> DataFrame:
    """Kept and excluded line counts of a period: the run report of a scoring job."""
    from tillscore.operators.period import mark_fee_only
    lines = mark_fee_only(typed_period_lines(spark, data_dir, start, end))
    return lines.agg(F.count_if(~F.col("excluded")).alias("kept_lines"),
                     F.count_if("excluded").alias("excluded_lines"))


def extras_for(spark: SparkSession, data_dir: str, rule_set: int):
    """Evaluation and push points for a profile, failing on an empty side sheet."""
    t = Tables(spark, data_dir)
    eval_sheet, push_sheet, tier_rows = t.eval_sheet, t.push_sheet, t.tier_rows

    def extras(prof: DataFrame) -> DataFrame:
        return S.side_sheet_points(prof, S.sheet_rows(eval_sheet, push_sheet), tier_rows, rule_set)

    return extras, eval_sheet, push_sheet


class EmptySideSheet(ValueError):
    """An enabled side sheet has no rows."""


def score_period_with_extras(spark: SparkSession, data_dir: str, start: str = PERIOD[0],
                             end: str = PERIOD[1], rule_set: int = 3, on_empty: str = "no_rows") -> DataFrame:
    """Scorecard with evaluation and push points.

    An empty evaluation or push sheet fails the run: it is logged as an error and
    the job returns no rows (``on_empty="raise"`` raises instead).  The emptiness
    check is a ``limit(1)`` probe of each sheet, not a full count.
    """
    extras, eval_sheet, push_sheet = extras_for(spark, data_dir, rule_set)
    typed = typed_period_lines(spark, data_dir, start, end)
    card = S.score_typed_lines(typed, Tables(spark, data_dir).tier_rows, rule_set, extras)
    card = card.select(*S.SCORECARD_COLUMNS)
    for name, sheet in (("evaluation", eval_sheet), ("push", push_sheet)):
        if not sheet.limit(1).count():
            if on_empty == "raise":
                raise EmptySideSheet(f"the {name} sheet is empty")
            log.error("the %s sheet is empty; the run returns no rows", name)
            return card.limit(0)
    return card
