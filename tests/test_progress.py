"""Standings per day, next targets and expected scores on small made-up exports."""

import numpy as np
from pyspark.sql import functions as F

from example import DEFAULT_TIERS, EXAMPLE, lines_df, tier_rows_df, uploads_df
from tillscore.operators import tiers as T
from tillscore.operators.period import typed_period_lines
from tillscore.plans.expectations import expected_totals
from tillscore.plans.progress import standings
from tillscore.plans.scorecard import score_lines


def test_each_day_equals_a_run_up_to_it(spark):
    at = ("2024-01-02", "Emp E", "105", None, "North", "1")
    # The fee counts from the 3rd on, when the timed item of its receipt does.
    rows = EXAMPLE + [(*at, "7", "15", "1", "Normal Delivery", "Delivery Fees", "10:00"),
                      ("2024-01-02 11:30:00", *at[1:], "7", "80", "1", "Normal Delivery", "Item A", "11:30"),
                      ("2024-01-04 09:00:00", "Emp A", "101", None, "North", "1", "8", "9000", "1", "Cash", "Item A", "9"),
                      ("2024-01-05 09:00:00", "Emp F", "106", None, "North", "1", "8", "9000", "1", "Cash", "Item A", "9")]
    lines, uploads, tiers = lines_df(spark, rows), uploads_df(spark), tier_rows_df(spark)
    got = standings(typed_period_lines(lines, uploads, "2024-01-01", "2024-01-05"), tiers, "2024-01-05").collect()
    before = {}
    for day in range(1, 6):
        card = score_lines(lines, uploads, tiers, "2024-01-01", f"2024-01-{day:02}").collect()
        expected = {r["emp_name"]: (r["working_days"], r["main_shift"], r["total_score"], r["excluded_receipts"], r["rank"],
                                    r["total_score"] - before[r["emp_name"]] if r["emp_name"] in before else None) for r in card}
        assert {r["emp_name"]: (r["working_days"], r["main_shift"], r["total_score"], r["excluded_receipts"], r["rank"], r["change"])
                for r in got if r["day"].day == day} == expected
        before = {r["emp_name"]: r["total_score"] for r in card}


def next_by_search(points_at, value, bounds):
    """The same question answered by trying values a hair above every bound."""
    now = points_at(value)
    for b in sorted({value, 0.0, *bounds}):
        if b >= value:
            for v in (b, b + 1e-6):
                if points_at(v) > now:
                    return b, points_at(v)
    return None


def test_next_better_rate(spark):
    own = [(2, None, "REGULAR", "receipts", i, lo, float(hi), float(p)) for i, (lo, hi, p) in enumerate(
        [(None, 4, 50), (6.0, 8, 100), (8.0, 9, 80), (9.0, 12, 100), (14.0, 20, 300)])]
    tiers = T.tier_table(tier_rows_df(spark, own), [1, 2], [("REGULAR", "receipts"), ("INSURANCE", "avg_receipt")])
    values = [-3.0, 0.0, 3.0, 4.0, 5.0, 6.0, 8.0, 8.5, 12.0, 13.0, 14.0, 16.0, 20.0, 32.0, 40.0, 99.0]
    rows = tiers.select("*", F.explode(F.array(*[F.lit(v) for v in values])).alias("v")).withColumn("p", T.points_of("v", "t"))
    got = {(r["rule_set"], r["category"], r["v"]): r["b"] and tuple(r["b"])
           for r in rows.withColumn("b", T.better_rate("v", "p", "t")).collect()}

    def ceiling(v):
        steps = DEFAULT_TIERS["REGULAR", "receipts"]
        return 0 if v < 0 else next((p for t, p in steps if v <= t), steps[-1][1])

    def ranged(v):
        steps = sorted((lo or 0.0, hi, p) for *_, lo, hi, p in own)
        return 0 if v < 0 else next((p for lo, hi, p in steps if lo <= v <= hi), steps[-1][2] if v > 20 else 0)

    for v in values:
        assert got[1, "REGULAR", v] == next_by_search(ceiling, v, [t for t, _ in DEFAULT_TIERS["REGULAR", "receipts"]])
        assert got[2, "REGULAR", v] == next_by_search(ranged, v, [b for *_, lo, hi, _ in own for b in (lo or 0.0, hi)])
        assert got[1, "INSURANCE", v] is None  # switched off: nothing to earn


def test_expected_scores_are_the_least_squares_fit(spark):
    rng = np.random.default_rng(5)
    staff = [(f"Emp {i}", f"Branch {rng.integers(9)}", f"Shift {rng.integers(3)}", f"Job {rng.integers(4)}", int(rng.integers(900, 4000)))
             for i in range(80)] + [("Alone", "N/A", "Random", "Shift 1", 1234)]
    got = expected_totals(spark.createDataFrame(staff, "emp_name string, branch string, main_shift string, job_title string, "
                                                       "total_score bigint")).collect()
    levels = sorted({(c, s[c]) for s in staff for c in (1, 2, 3)})
    x = np.array([[1.0, *[float(s[c] == v) for c, v in levels]] for s in staff])
    fit = x @ np.linalg.lstsq(x, np.array([float(s[4]) for s in staff]), rcond=None)[0]
    found = {r["emp_name"]: r["expected_score"] for r in got}
    assert len(got) == len(staff) and np.allclose([found[s[0]] for s in staff], fit, atol=1e-6)
    assert abs(found["Alone"] - 1234) < 1e-6


def test_expected_scores_without_employees(spark):
    empty = spark.createDataFrame([], "emp_name string, branch string, main_shift string, job_title string, total_score bigint")
    assert expected_totals(empty).collect() == []
