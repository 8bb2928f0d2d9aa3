"""Printed score sheets and rescored runs, on the made-up example export."""

import datetime as dt
import random

from pyspark.sql import functions as F

from example import EXAMPLE, lines_df, tier_rows_df, uploads_df
from tillscore.operators.reports import rounded_text
from tillscore.plans import reports
from tillscore.sources import archive as A
from tillscore.sources.tables import SCHEMAS


def test_numbers_round_like_their_exact_value(spark):
    rng = random.Random(3)
    values = [0.125, 0.375, 2.5, 3.5, -0.5, -0.4, -0.001, 1.005, 2.675, 1234567.5, 0.0, 1e15 + 0.5]
    values += [rng.uniform(-1e4, 1e4) for _ in range(500)] + [rng.randrange(-80000, 80000) / 8 for _ in range(500)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = df.select("v", rounded_text(F.col("v")), rounded_text(F.col("v"), 2, commas=False)).collect()
    assert [(r[1], r[2]) for r in got] == [(f"{r[0]:,.0f}", f"{r[0]:.2f}") for r in got]


def store(spark, folder, pos=EXAMPLE, runs=()):
    lines_df(spark, pos).write.parquet(f"{folder}/pos_lines.parquet")
    uploads_df(spark).write.parquet(f"{folder}/sales_uploads.parquet")
    tier_rows_df(spark).write.parquet(f"{folder}/tier_rows.parquet")
    spark.createDataFrame([(1, "101", "Emp A", None, "71.5", "80", "x")], SCHEMAS["eval_sheet"]).write.parquet(
        f"{folder}/eval_sheet.parquet")
    spark.createDataFrame([(1, "101", "p", "P", "1500"), (2, "0101", "q", "Q", "-0.5")], SCHEMAS["push_sheet"]).write.parquet(
        f"{folder}/push_sheet.parquet")
    spark.createDataFrame(list(runs), SCHEMAS["run_archive"]).write.parquet(f"{folder}/run_archive.parquet")


def test_score_sheet_worked_by_hand(spark, scratch):
    store(spark, scratch)
    rows = reports.employee_score_sheets(spark, scratch, "2024-01-01", "2024-01-31").collect()
    sheet = [tuple(r)[2:] for r in sorted(rows, key=lambda r: r["line_no"]) if r["emp_name"] == "Emp A"]
    idle = {"DIGITAL": ("100", "200", "100", "0"), "INSURANCE": ("200", "200", "0", "0")}
    names = ("Receipts", "Sales", "Avg Rec", "Units")
    assert sheet == [
        ("REGULAR", "Receipts", "2", "1", "200", ""), ("REGULAR", "Sales", "4,600", "2,300", "400", ""),
        ("REGULAR", "Avg Rec", "2,300", "2,300", "500", ""), ("REGULAR", "Units", "4", "2", "0", ""),
        ("DELIVERY", "Receipts", "1", "0.5", "100", "1"), ("DELIVERY", "Sales", "250", "125", "200", "15"),
        ("DELIVERY", "Avg Rec", "250", "250", "300", ""), ("DELIVERY", "Units", "2", "2", "0", ""),
        *[(channel, name, "0", "0", points, "") for channel in idle for name, points in zip(names, idle[channel])],
        ("EVALUATION", "Performance", "72", "", "40", ""), ("EVALUATION", "Customer Service", "80", "", "0", ""),
        ("EVALUATION", "Knowledge", "0", "", "0", ""), ("EVALUATION", "Working Days", "2", "", "0", ""),
        ("EVALUATION", "Push List", "1500", "", "0", ""),
        ("Total", "Receipts", "3", "1.5", "", ""), ("Total", "Sales", "4,850", "2,425", "", ""),
        ("Total", "Avg Rec", "1,617", "1,617", "", ""), ("Total", "Units", "6", "2", "", ""),
        ("Total", "Rewards", "", "", "2,540", ""), ("Excluded", "Receipts", "1", "", "", ""), ("Excluded", "Sales", "15", "", "", "")]
    assert {r["line_no"] for r in rows} == set(range(1, 29)) and len(rows) == 28 * 3


def run(run_id, saved, start, end, name="Emp A", points=100.0):
    return (run_id, saved, start, end, name, "101", "North", "Morning Shift", 2.0, points, 1.0, 2.0, 3.0, 50.0, 60.0, 216.0, "Pharmacist", None)
