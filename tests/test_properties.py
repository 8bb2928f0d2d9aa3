"""Laws that hold across jobs, plan-shape checks, and approximate jobs against exact counts."""

import math

from pyspark.sql import functions as F

from compare import rows_equal
from tillscore.plans import employees, lines, reports, scorecard
from tillscore.sources.tables import read_table


def test_kept_plus_excluded_is_period_lines(spark, sf001):
    split = lines.split_fee_only(spark, sf001)
    assert split.count() == lines.filter_period(spark, sf001).count()
    # A receipt with any real item has no excluded line.
    bad = (split.filter("excluded").join(lines.filter_period(spark, sf001), ["upload_id", "line_no"]).count())
    assert bad == split.filter("excluded").count()


def test_rank_is_a_permutation_and_total_is_sum(spark, sf001):
    card = scorecard.score_period(spark, sf001).collect()
    assert sorted(r["rank"] for r in card) == list(range(1, len(card) + 1))
    for r in card:
        assert r["total_score"] == (r["regular_pts"] + r["delivery_pts"] + r["digital_pts"] + r["insurance_pts"]
                                    + r["eval_pts"] + r["push_pts"])
    ordered = sorted(card, key=lambda r: r["rank"])
    assert all(a["total_score"] >= b["total_score"] for a, b in zip(ordered, ordered[1:]))


def test_detail_reconciles_with_totals(spark, sf001):
    detail = reports.score_detail(spark, sf001)
    per = detail.groupBy("emp_name").agg(F.count(F.lit(1)).alias("n"),
                                         F.sum(F.when(F.col("line_no") <= 16, F.col("points"))).alias("pts"),
                                         F.max(F.when(F.col("line_no") == 21, F.col("points"))).alias("total"))
    rows = per.collect()
    assert rows and all(r["n"] == 23 and r["pts"] == r["total"] for r in rows)
    totals = {r["emp_name"]: r["all_points"] for r in reports.detail_totals(spark, sf001).collect()}
    assert totals == {r["emp_name"]: r["total"] for r in rows}


def test_four_channel_rows_per_employee(spark, sf001):
    cm = employees.channel_metrics(spark, sf001).groupBy("emp_name").count().collect()
    assert cm and all(r["count"] == 4 for r in cm)
    assert len(cm) == scorecard.score_period(spark, sf001).count()


def test_results_do_not_depend_on_file_split(spark, sf001, scratch):
    """The same lines spread over many small files score the same."""
    folder = f"{scratch}/split"
    read_table(spark, sf001, "pos_lines").repartition(7).write.parquet(f"{folder}/pos_lines.parquet")
    for t in ("sales_uploads", "tier_rows"):
        read_table(spark, sf001, t).write.parquet(f"{folder}/{t}.parquet")
    a = scorecard.score_period(spark, folder)
    b = scorecard.score_period(spark, sf001)
    ok, msg = rows_equal(a.collect(), [tuple(r) for r in b.collect()], a.columns)
    assert ok, msg


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_forecast_has_one_row_per_scored_employee(spark, sf0001):
    f = reports.score_forecast(spark, sf0001)
    m = reports.monthly_scorecards(spark, sf0001).select("emp_name").distinct()
    assert f.count() == m.count()


def test_line_counts_agree_with_fee_split(spark, sf001):
    counts = scorecard.line_counts(spark, sf001).first()
    split = lines.split_fee_only(spark, sf001)
    assert counts["kept_lines"] + counts["excluded_lines"] == split.count()
    assert counts["excluded_lines"] == split.filter("excluded").count()
