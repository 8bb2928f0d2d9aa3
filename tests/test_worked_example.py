"""The invented three-employee export scored end to end, with and without extras."""

import datetime as dt

from example import lines_df, tier_rows_df, uploads_df

from tillscore.plans.reports import compare_lines
from tillscore.plans.scorecard import score_lines


def _card(df):
    return {r["emp_name"]: r.asDict() for r in df.collect()}


def test_january_scorecard(spark):
    card = _card(score_lines(lines_df(spark), uploads_df(spark), tier_rows_df(spark), "2024-01-01", "2024-01-31"))
    assert set(card) == {"Emp A", "Emp B", "Emp D"}  # Emp C has only an excluded line
    b, a, d = card["Emp B"], card["Emp A"], card["Emp D"]
    assert (b["emp_code"], b["job_title"], b["branch"], b["main_shift"], b["working_days"]) == \
        ("102", "Pharmacy Assistant", "North", "Evening Shift", 1)
    assert (b["regular_pts"], b["delivery_pts"], b["digital_pts"], b["insurance_pts"], b["total_score"]) == \
        (500, 1200, 100, 800, 2600)
    assert (a["emp_code"], a["job_title"], a["branch"], a["main_shift"], a["working_days"]) == \
        ("101", "Pharmacist", "North", "Evening Shift", 2)
    assert (a["regular_pts"], a["delivery_pts"], a["digital_pts"], a["insurance_pts"], a["total_score"]) == \
        (1100, 600, 400, 400, 2500)
    assert (d["emp_code"], d["job_title"], d["branch"], d["main_shift"], d["total_score"]) == \
        ("N/A", "Unknown", "South", "Random", 1700)
    assert float(a["excluded_sales"]) == 15 and a["excluded_receipts"] == 1
    assert [b["rank"], a["rank"], d["rank"]] == [1, 2, 3]


def test_extras_code_match_then_name(spark):
    saved = dt.datetime(2024, 1, 2)
    push_tiers = [(7, saved, "PUSH_LIST", "quantity", i, None, t, p)
                  for i, (t, p) in enumerate([(0.0, 0.0), (10.0, 50.0), (20.0, 100.0)])]
    tiers = tier_rows_df(spark, push_tiers)
    ev = spark.createDataFrame([(1, "101", "Emp A", "North", "92", None, None),
                                (2, "101", "Emp A", "North", "10", None, None),
                                (3, "999", "Emp B", "North", "59", None, None)],
                               "sheet_row bigint, emp_code string, emp_name string, branch string, "
                               "performance string, customer_service string, knowledge string")
    push = spark.createDataFrame([(1, "101", "I1", "Item", "4"), (2, "101", "I1", "Item", "7"),
                                  (3, "102", "I1", "Item", "x")],
                                 "sheet_row bigint, emp_code string, item_code string, item_name string, "
                                 "quantity string")
    card = _card(score_lines(lines_df(spark), uploads_df(spark), tiers, "2024-01-01", "2024-01-31",
                             rule_set=7, eval_sheet=ev, push_sheet=push))
    assert (card["Emp A"]["eval_pts"], card["Emp A"]["push_pts"], card["Emp A"]["total_score"]) == (60, 100, 2660)
    assert (card["Emp B"]["eval_pts"], card["Emp B"]["push_pts"], card["Emp B"]["total_score"]) == (10, 0, 2610)
    assert (card["Emp D"]["eval_pts"], card["Emp D"]["push_pts"], card["Emp D"]["total_score"]) == (0, 0, 1700)


def test_january_against_february(spark):
    cmp = compare_lines(lines_df(spark), uploads_df(spark), tier_rows_df(spark),
                        ("2024-01-01", "2024-01-31"), ("2024-02-01", "2024-02-29"))
    rows = {r["emp_name"]: r for r in cmp.collect()}
    a = rows["Emp A"]
    assert (a["p1_total"], a["p2_total"]) == (2500, 2100)
    assert abs(a["growth_pct"] - (-16.0)) < 1e-9
    assert (a["regular_diff"], a["delivery_diff"], a["digital_diff"], a["insurance_diff"]) == (-200, -200, 0, 0)
    b = rows["Emp B"]
    assert (b["p1_total"], b["p2_total"], b["growth_pct"]) == (2600, 0, -100.0)
    assert (b["regular_diff"], b["delivery_diff"], b["digital_diff"], b["insurance_diff"]) == (-500, -1200, -100, -800)
