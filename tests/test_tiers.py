"""Tier lookups, rule merging, form normalisation and rule documents on built rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from example import tier_rows_df
from tillscore.operators import tiers as T
from tillscore.operators.reports import signed_percent

SAVED = dt.datetime(2024, 1, 1)


def _points(spark, tiers, values, rule_set=5):
    rows = [(rule_set, SAVED, "REGULAR", "receipts", i, None if lo is None else float(lo), float(t), float(p))
            for i, (lo, t, p) in enumerate(tiers)]
    tier_rows = tier_rows_df(spark, rows)
    table = T.rule_rows(tier_rows, [rule_set], [("REGULAR", "receipts")])
    vals = spark.createDataFrame([(float(v),) for v in values], "v double").withColumn(
        "rule_set", F.lit(rule_set).cast("bigint"))
    out = vals.join(table, "rule_set").select("v", T.points_of("v", "t_REGULAR_receipts").alias("p"))
    got = {r["v"]: r["p"] for r in out.collect()}
    return [got[float(v)] for v in values]


def test_ceiling_tiers(spark):
    assert _points(spark, [(None, 8, 200), (None, 16, 300)], [-1, 0, 8, 8.5, 99]) == [0, 200, 200, 300, 300]


def test_range_tiers_have_gaps(spark):
    assert _points(spark, [(0, 8, 200), (9, 16, 300)], [8, 8.5, 9, 99]) == [200, 0, 300, 300]


def test_overlapping_ranges_first_in_order(spark):
    assert _points(spark, [(2, 10, 1), (5, 20, 2)], [1, 7, 11]) == [0, 1, 2]


def test_equal_targets_first_match_last_overflow(spark):
    assert _points(spark, [(None, 5, 10), (None, 5, 20), (None, 9, 30), (None, 9, 40)], [5, 9, 50]) == [10, 30, 40]


def test_missing_metric_scores_zero(spark):
    tier_rows = tier_rows_df(spark)
    table = T.rule_rows(tier_rows, [1], [("REGULAR", "no_such_metric")])
    vals = spark.createDataFrame([(3.0, 1)], "v double, rule_set bigint").join(table, "rule_set")
    assert vals.select(T.points_of("v", "t_REGULAR_no_such_metric")).first()[0] == 0


def test_partial_rule_set_keeps_other_defaults(spark):
    rows = [(4, SAVED, "REGULAR", "receipts", 0, None, 10.0, 250.0), (4, SAVED, "REGULAR", "receipts", 1, None, None, None)]
    tier_rows = tier_rows_df(spark, rows)
    eff = T.effective_rules(tier_rows, 4)
    reg = eff.filter("category = 'REGULAR' AND metric = 'receipts'").collect()
    assert [(r["target"], r["points"]) for r in reg] == [(10.0, 250)]
    # REGULAR was given, so its other metrics are gone; DELIVERY keeps the defaults.
    assert eff.filter("category = 'REGULAR' AND metric = 'sales'").count() == 0
    assert eff.filter("category = 'DELIVERY' AND metric = 'receipts'").count() == 5


@pytest.mark.parametrize("rule_set", [1, 3])
def test_rule_rows_agree_with_effective_rules(spark, sf001, rule_set):
    from tillscore.sources.tables import read_table
    tier_rows = read_table(spark, sf001, "tier_rows")
    pairs = [(c, m) for c in ("REGULAR", "DELIVERY", "DIGITAL", "INSURANCE") for m in T.CHANNEL_METRICS]
    wide = T.rule_rows(tier_rows, [rule_set], pairs).first()
    eff = T.effective_rules(tier_rows, rule_set).collect()
    for c, m in pairs:
        mine = sorted((t["target"], t["tier_idx"], t["points"]) for t in wide[f"t_{c}_{m}"]["ceil"])
        theirs = sorted((r["target"], r["tier_idx"], r["points"]) for r in eff if r["category"] == c and r["metric"] == m)
        assert mine == theirs, (c, m)


def test_growth_text_rounds_the_stored_number(spark):
    cases = [0.35, 0.25, 0.75, 0.15, 0.05, 0.45, -16.666, 25.0, -0.04, 0.0, 99.96, -100.0, 1234.05, -8.35]
    df = spark.createDataFrame([(c,) for c in cases], "c double")
    got = {r.c: r.t for r in df.select("c", signed_percent(F.col("c")).alias("t")).collect()}
    assert got == {c: ("-" if c < 0 and round(c, 1) else "+") + f"{abs(c):.1f}".removesuffix(".0") + "%" for c in cases}
    assert got[0.35] == "+0.3%" and got[0.25] == "+0.2%" and got[0.75] == "+0.8%"
