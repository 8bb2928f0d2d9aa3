"""Per-employee activity of a period, built in two compact aggregation steps.

Plan (two shuffles after the scan: typed lines by branch and day, then employees' sums):

1. Group period lines by (receipt key, employee).  Every line-level quantity
   is kept twice: once over lines that are always kept (not normal delivery)
   and once over normal-delivery lines, which stay only when their receipt holds
   a real item.
2. A window over the receipt key, on these (receipt, employee) rows, tells
   each row whether its receipt holds a real item.  A window group is one
   receipt's employees, not its lines.
3. Group by employee.  Distinct receipts are sums of presence flags, so there
   is no ``Expand``; working days is the size of a day set bounded by the
   period's length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillscore.functions.parsing import SHIFTS
from tillscore.operators.period import CHANNELS, RECEIPT_KEY

# Line parts: "a" lines are kept whatever the receipt; "f" (normal-delivery) lines only when
# their receipt holds a real item.
_PARTS = ("a", "f")

_LINE_VALUES = ("full_name", "upload_id", "line_no", "emp_code", "position_name", "price", "qty", "real_item",
                "normal_delivery", *[f"in_{ch.lower()}" for ch in CHANNELS], "shift")


def receipt_employee_rows(typed: DataFrame, key: tuple[str, ...] = ()) -> DataFrame:
    """Step 1: one row per (key, receipt, employee), NULL names included.

    Lines are gathered by branch and day, which a receipt never crosses, so this step and the
    next need no other shuffle.  The ~60 aggregates are written as SQL text, parsed once each.
    """
    typed = typed.select(*dict.fromkeys((*key, *RECEIPT_KEY, *_LINE_VALUES))).repartition("branch_name", "sale_date")
    aggs = [F.expr("bool_or(real_item)").alias("real_any")]
    for part in _PARTS:
        cond = "NOT normal_delivery" if part == "a" else "normal_delivery"
        aggs.append(F.expr(f"count_if({cond})").alias(f"lines_{part}"))
        aggs.append(F.expr(f"sum(CASE WHEN {cond} THEN price END)").alias(f"price_{part}"))
        aggs.append(F.expr(f"min(CASE WHEN {cond} THEN named_struct('upload_id', upload_id, 'line_no', line_no, "
                           f"'emp_code', emp_code, 'position_name', position_name, 'branch_name', branch_name) END)")
                    .alias(f"first_{part}"))
        for ch in CHANNELS:
            c = f"{cond} AND in_{ch.lower()}"
            aggs.append(F.expr(f"sum(CASE WHEN {c} THEN price END)").alias(f"sales_{part}_{ch}"))
            aggs.append(F.expr(f"sum(CASE WHEN {c} THEN qty END)").alias(f"units_{part}_{ch}"))
            aggs.append(F.expr(f"bool_or({c})").alias(f"has_{part}_{ch}"))
        for i, s_ in enumerate(SHIFTS):
            aggs.append(F.expr(f"count_if({cond} AND shift = '{s_}')").alias(f"shift_{part}_{i}"))
    return typed.groupBy(*key, *RECEIPT_KEY, F.col("full_name").alias("emp_name")).agg(*aggs)


def merge_receipt_rows(rows: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """Step 1 rows of parts of the lines, such as single uploads, as those of all their lines."""
    own = (*key, *RECEIPT_KEY, "emp_name")
    how = {"boolean": F.bool_or, "struct": F.min}
    return rows.groupBy(*own).agg(*[how.get(t.partition("<")[0], F.sum)(c).alias(c) for c, t in rows.dtypes if c not in own])


def resolve_receipts(rows: DataFrame, key: tuple[str, ...] = ()) -> DataFrame:
    """Step 2: kept and excluded quantities of each (receipt, employee) row."""
    w = Window.partitionBy(*key, *RECEIPT_KEY)
    r = rows.withColumn("has_real", F.bool_or("real_any").over(w))
    z = "CAST(0 AS DECIMAL(18,4))"
    sel = [F.col(c) for c in (*key, *RECEIPT_KEY, "emp_name")]
    for ch in CHANNELS:
        for v in ("sales", "units"):
            sel.append(F.expr(f"coalesce({v}_a_{ch}, {z}) + CASE WHEN has_real THEN coalesce({v}_f_{ch}, {z}) "
                              f"ELSE {z} END").alias(f"{v}_{ch}"))
        sel.append(F.expr(f"coalesce(has_a_{ch}, false) OR (has_real AND coalesce(has_f_{ch}, false))")
                   .alias(f"has_{ch}"))
    for i in range(len(SHIFTS)):
        sel.append(F.expr(f"shift_a_{i} + CASE WHEN has_real THEN shift_f_{i} ELSE 0 END").alias(f"shift_{i}"))
    sel.append(F.expr("least(first_a, CASE WHEN has_real THEN first_f END)").alias("first_kept"))
    sel.append(F.expr("lines_a + CASE WHEN has_real THEN lines_f ELSE 0 END").alias("kept_lines"))
    excl = "(NOT has_real AND lines_f > 0)"
    sel.append(F.expr(f"CASE WHEN {excl} THEN lines_f ELSE 0 END").alias("excluded_lines"))
    sel.append(F.expr(f"CASE WHEN {excl} THEN coalesce(price_f, {z}) ELSE {z} END").alias("excluded_price"))
    sel.append(F.expr(excl).alias("excluded_receipt"))
    return r.select(*sel)


def employee_activity(typed: DataFrame, key: tuple[str, ...] = ()) -> DataFrame:
    """One row per employee with kept lines: all three steps; NULL names are never scored."""
    return sum_receipts(resolve_receipts(receipt_employee_rows(typed, key), key), key)


def merge_names(receipts: DataFrame, people: DataFrame) -> DataFrame:
    """Receipt rows of several names as those of one person, whose ``person`` becomes the name.

    ``people`` has emp_name and person, each name once.
    """
    return reassign(receipts.join(people, "emp_name"), "person")


def reassign(receipts: DataFrame, person: str) -> DataFrame:
    """Receipt rows given to whoever column ``person`` names.

    Rows of one receipt that go to the same person become one, so the receipt and its day count
    once; which lines are kept doesn't change.
    """
    added = [c for c in receipts.columns if c.startswith(("sales_", "units_", "shift_"))]
    added += ["kept_lines", "excluded_lines", "excluded_price"]
    flags = [f"has_{ch}" for ch in CHANNELS] + ["excluded_receipt"]
    return receipts.groupBy(*RECEIPT_KEY, F.col(person).alias("emp_name")).agg(
        F.min("first_kept").alias("first_kept"), *[F.sum(c).alias(c) for c in added], *[F.bool_or(c).alias(c) for c in flags])


def sum_receipts(receipts: DataFrame, key: tuple[str, ...] = ()) -> DataFrame:
    """Step 3: the activity of each employee from their receipts.

    Columns: emp_name, first (upload_id, line_no, raw code, raw title, raw
    branch of the first kept line), working_days, per channel sales / units /
    receipts, the main shift and the excluded totals.
    """
    return finish_activity(employee_sums(receipts, key))


def employee_sums(receipts: DataFrame, key: tuple[str, ...] = ()) -> DataFrame:
    """What adds up over an employee's receipts, for every named employee."""
    rows = receipts.filter(F.col("emp_name").isNotNull())
    aggs = [F.min("first_kept").alias("first"),
            F.size(F.collect_set(F.when(F.col("kept_lines") > 0, F.col("sale_date")))).alias("days"),
            F.sum("kept_lines").alias("kept_lines"),
            F.sum("excluded_lines").alias("excluded_lines"),
            F.sum("excluded_price").alias("excluded_sales"),
            F.count_if("excluded_receipt").alias("excluded_receipts")]
    for ch in CHANNELS:
        aggs += [F.sum(f"sales_{ch}").alias(f"sales_{ch}"),
                 F.sum(f"units_{ch}").alias(f"units_{ch}"),
                 F.count_if(f"has_{ch}").alias(f"receipts_{ch}")]
    aggs += [F.sum(f"shift_{i}").alias(f"shift_{i}") for i in range(len(SHIFTS))]
    return rows.groupBy(*key, "emp_name").agg(*aggs)


def finish_activity(sums: DataFrame) -> DataFrame:
    """Working days and main shift from the sums of employees who have a kept line."""
    # Most lines wins; among equal counts the alphabetically first shift, which
    # carries the larger priority number in this struct comparison.
    best = F.greatest(*[F.struct(F.col(f"shift_{i}").alias("n"), F.lit(len(SHIFTS) - i).alias("p"),
                                 F.lit(s).alias("s")) for i, s in enumerate(SHIFTS)])
    return sums.filter(F.col("first").isNotNull()).select(
        "*", F.greatest(F.col("days").cast("bigint"), F.lit(1).cast("bigint")).alias("working_days"),
        best["s"].alias("main_shift"), best["n"].alias("shift_lines"))


def channel_rows(activity: DataFrame, key: tuple[str, ...] = ()) -> DataFrame:
    """Four rows per employee, one per channel, with the rates that tiers score.

    Generated with ``inline`` from the employee row, so the output keeps the
    employee partitioning of ``employee_activity`` for the regrouping after scoring.
    """
    wd = F.col("working_days")
    structs = []
    for ch in CHANNELS:
        sales, units, rec = F.col(f"sales_{ch}"), F.col(f"units_{ch}"), F.col(f"receipts_{ch}")
        structs.append(F.struct(
            F.lit(ch).alias("channel"),
            sales.cast("decimal(28,4)").alias("sales"),
            rec.cast("bigint").alias("receipts"),
            units.cast("decimal(28,4)").alias("units"),
            wd.alias("working_days"),
            (rec.cast("double") / wd).alias("daily_receipts"),
            (sales.cast("double") / wd).alias("daily_sales"),
            F.when(rec > 0, sales.cast("double") / rec).otherwise(0.0).alias("avg_receipt"),
            F.when(rec > 0, units.cast("double") / rec).otherwise(0.0).alias("units_per_receipt"),
        ))
    return activity.select(*key, "emp_name", F.inline(F.array(*structs)))
