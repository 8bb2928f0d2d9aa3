"""Audits of who earned what: people under several names or codes, shared tills, and claims against sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillscore.functions import parsing as P
from tillscore.operators import scoring as S
from tillscore.operators import tiers as T
from tillscore.operators.metrics import merge_names, reassign, receipt_employee_rows, resolve_receipts, sum_receipts
from tillscore.operators.period import RECEIPT_KEY, period_predicate
from tillscore.operators.reports import changed_codes
from tillscore.plans.employees import employee_profile
from tillscore.plans.lines import typed_period
from tillscore.plans.reports import channel_scores
from tillscore.plans.scorecard import NEXT_PERIOD, PERIOD
from tillscore.sources.lines import superseded_uploads
from tillscore.sources.tables import Tables


def split_employees(spark: SparkSession, data_dir: str, start: str = PERIOD[0], end: str = PERIOD[1],
                    rule_set: int = T.DEFAULT_RULE_SET) -> DataFrame:
    """Staff codes scored under several names, and what each person would earn as one employee.

    Every name earns the points of idle channels again, and small parts of the work can reach
    tiers that the whole would not, so a person under two spellings usually has a surplus.
    """
    tier_rows = Tables(spark, data_dir).tier_rows
    receipts = resolve_receipts(receipt_employee_rows(typed_period(spark, data_dir, start, end)))
    card = S.unranked_card(sum_receipts(receipts), tier_rows, rule_set).filter("emp_code <> 'N/A'")
    people = card.groupBy("emp_code").agg(F.sort_array(F.collect_list("emp_name")).alias("names"),
                                          F.sum("total_score").alias("separate_total")).filter("size(names) > 1")
    person = people.select(F.col("emp_code").alias("person"), F.explode("names").alias("emp_name"))
    merged = S.unranked_card(sum_receipts(merge_names(receipts, person)), tier_rows, rule_set)
    both = people.join(merged.select(F.col("emp_name").alias("emp_code"), F.col("total_score").alias("merged_total")), "emp_code")
    return both.select("emp_code", "names", "separate_total", "merged_total",
                       (F.col("separate_total") - F.col("merged_total")).alias("surplus"))


def with_owner(receipts: DataFrame) -> DataFrame:
    """Kept receipt rows of named employees with ``owner``: who keyed most of the receipt's kept lines.

    Ties go to the name whose line comes first in file order.  The window has the partitioning
    that resolving receipts left behind, so nothing is shuffled for it.
    """
    most = F.struct((-F.col("kept_lines")).alias("n"), "first_kept", "emp_name")
    rows = receipts.filter("emp_name IS NOT NULL AND kept_lines > 0")
    return rows.withColumn("owner", F.min(most).over(Window.partitionBy(*RECEIPT_KEY))["emp_name"])


def receipt_owner_scores(spark: SparkSession, data_dir: str, start: str = PERIOD[0], end: str = PERIOD[1],
                         rule_set: int = T.DEFAULT_RULE_SET) -> DataFrame:
    """Every employee's total next to what it would be if each receipt belonged to whoever keyed most of it.

    At shared tills a receipt can carry several names, and counts as a receipt for each of them.
    Employees who own no receipt have no owned days or total.
    """
    tier_rows = Tables(spark, data_dir).tier_rows
    receipts = with_owner(resolve_receipts(receipt_employee_rows(typed_period(spark, data_dir, start, end))))
    foreign = receipts.groupBy("emp_name").agg(
        F.sum(F.when(F.col("owner") != F.col("emp_name"), F.col("kept_lines")).otherwise(0)).alias("foreign_lines"))
    card = S.unranked_card(sum_receipts(receipts), tier_rows, rule_set).select("emp_name", "working_days", "total_score")
    owned = S.unranked_card(sum_receipts(reassign(receipts, "owner")), tier_rows, rule_set).select(
        "emp_name", F.col("working_days").alias("owned_days"), F.col("total_score").alias("owned_total"))
    return card.join(foreign, "emp_name").join(owned, "emp_name", "left").select(
        "emp_name", "foreign_lines", "working_days", "owned_days", "total_score", "owned_total")


def code_change_audit(spark: SparkSession, data_dir: str, p1: tuple[str, str] = PERIOD,
                      p2: tuple[str, str] = NEXT_PERIOD) -> DataFrame:
    """Employees whose staff code differs between two periods, so that a comparison by code misses or mismatches them."""
    return changed_codes(employee_profile(spark, data_dir, *p1).select("emp_name", "emp_code"), channel_scores(spark, data_dir, *p2))


def push_claims_audit(spark: SparkSession, data_dir: str, start: str = PERIOD[0], end: str = PERIOD[1]) -> DataFrame:
    """Promoted quantities claimed on the push sheet against those sold, per staff code and item.

    Sales lines are cut down to promoted items before anything is shuffled.
    """
    t = Tables(spark, data_dir)
    key = ["emp_code", "item_name"]
    code = P.canonical_code("emp_code", null_as=None).alias("emp_code")
    sheet = t.push_sheet.filter("item_name IS NOT NULL")
    claimed = (sheet.filter("emp_code IS NOT NULL").select(code, "item_name", P.sheet_number("quantity").cast("decimal(28,8)").alias("q"))
               .groupBy(*key).agg(F.coalesce(F.sum("q").cast("double"), F.lit(0.0)).alias("claimed_qty")))
    lines = t.pos_lines.filter(period_predicate(start, end) & F.col("emp_code").isNotNull()).withColumnRenamed("material_desc", "item_name")
    lines = lines.join(sheet.select("item_name").distinct(), "item_name", "left_semi")
    lines = lines.join(superseded_uploads(t.sales_uploads), "upload_id", "left_anti")
    sold = (lines.select("upload_id", "line_no", code, "item_name", P.line_qty("quantity").alias("q")).distinct()
            .groupBy(*key).agg(F.sum("q").cast("double").alias("sold_qty")))
    both = claimed.join(sold, key, "full_outer").fillna(0.0, ["claimed_qty", "sold_qty"])
    return both.select(*key, "claimed_qty", "sold_qty", (F.col("claimed_qty") - F.col("sold_qty")).alias("difference"))
