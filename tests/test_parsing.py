"""Edge cases of the text-parsing column functions, on rows the tests build."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillscore.functions import parsing as P


def _map(spark, fn, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_normalize_job(spark):
    got = _map(spark, P.normalize_job, ["مدير فترة", "مدير صيدلية", "Trainee", None, "  Pharmacist  ",
                                        "مساعد صيدلي", "Delivery Rider", "branch MANAGER", "أخصائي تجميل"])
    assert got == ["Shift Manager", "Pharmacist", "Trainee", "Unknown", "Pharmacist", "Pharmacy Assistant",
                   "Delivery", "Branch Manager", "Cosmetics Specialist"]


def test_classify_shift(spark):
    values = ["7:59", "0.75", "3:00 PM", "8", "15.9", "16", "24", "-1", None, "2024-01-01 09:00", "late", " 9 "]
    expected = ["Night Shift"] * 3 + ["Morning Shift"] * 2 + ["Evening Shift"] * 3 + ["Random"] * 3 + ["Morning Shift"]
    assert _map(spark, P.classify_shift, values) == expected


def test_canonical_code(spark):
    got = _map(spark, P.canonical_code, ["0101", "101.9", None, "E7", "100123.0", "-5.5", "-0.4", " 42 ", "0"])
    assert got == ["101", "101", "N/A", "E7", "100123", "-5", "0", "42", "0"]
    # Idempotent: the rule applied to its own output changes nothing.
    assert _map(spark, P.canonical_code, got) == got
    assert _map(spark, lambda c: P.canonical_code(c, null_as=None), [None, "7.0"]) == [None, "7"]


@pytest.mark.parametrize("text,price,qty", [
    ("1,250.00", 1250, 1250), ("1.234.50", 0, 1), ("NaN", 0, 1), ("-", 0, 1), ("-12.5", -12.5, -12.5),
    (None, 0, 1), ("  7 ", 7, 7), ("#VALUE!", 0, 1), ("twelve", 0, 1), ("0.5", 0.5, 0.5)])
def test_amounts(spark, text, price, qty):
    df = spark.createDataFrame([(text,)], "v string")
    r = df.select(P.line_price("v").alias("p"), P.line_qty("v").alias("q")).first()
    assert float(r["p"]) == price and float(r["q"]) == qty


def test_sheet_numbers_keep_commas(spark):
    assert _map(spark, P.sheet_number, ["1,200", "12.5", "x", "NA", "-3", " 88 "]) == [None, 12.5, None, None, -3.0, 88.0]


def test_sale_timestamp_formats(spark):
    got = _map(spark, P.sale_timestamp, ["2024-03-15", "2024-03-15 14:22:05", "03/15/2024", "0000-00-00",
                                         "31/02/2024", "Mar 2024", "TBD", "2024-02-30", None])
    assert got == [dt.datetime(2024, 3, 15), dt.datetime(2024, 3, 15, 14, 22, 5), dt.datetime(2024, 3, 15),
                   None, None, None, None, None, None]


def test_growth(spark):
    df = spark.createDataFrame([(200, 250), (0, 5), (0, 0), (100, 0)], "a bigint, b bigint")
    assert [r[0] for r in df.select(P.growth_pct(F.col("a"), F.col("b"))).collect()] == [25.0, 100.0, 0.0, -100.0]


def test_channels_overlap(spark):
    df = spark.createDataFrame([("Insurance Delivery",), (None,), ("Marketplace App",), ("cash",),
                                ("normal delivery  ",)], "g string")
    grp = P.customer_group_key("g")
    flags = P.channel_flags(grp)
    rows = df.select(*[flags[c].alias(c) for c in ("REGULAR", "DELIVERY", "DIGITAL", "INSURANCE")]).collect()
    assert [tuple(r) for r in rows] == [(False, True, False, True), (True, False, False, False),
                                       (False, False, True, False), (True, False, False, False),
                                       (False, True, False, False)]
