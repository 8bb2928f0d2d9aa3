"""Scoring requests from raw files against the scorecard of the same lines; all files are made up for the tests."""

import csv
import datetime as dt
import io

from pyspark.sql import functions as F

from example import EXAMPLE, lines_df, tier_rows_df, uploads_df
from test_ingest import HEADER, _xlsx
from tillscore.plans import requests as R
from tillscore.plans.scorecard import score_lines
from tillscore.sources import archive as A
from tillscore.sources.tables import SCHEMAS

START, END = dt.date(2024, 1, 1), dt.date(2024, 1, 31)
EVALUATION = [["Emp Code", "Emp Name", "Branch", "Performance", "Customer Service", "Knowledge"],
              ["0101", "somebody", "North", "88", "x", "90"], ["101.0", "Emp A", "North", "10", "", ""],
              ["", "Emp B", "", "71.5", "80", "NA"], ["999", "Emp D ", "", "100", "", ""]]
PUSH = [["Quantity Dimenions", "Emp Code", "Item Code"], ["12", "101", "a"], ["1,200", "101.0", "b"], ["0.5", "0101", "c"],
        ["-3", "102", "a"], ["7", "", "a"]]
# One more push tier than the default rules have, so that quantities earn points.
TIERS = [(3, dt.datetime(2024, 1, 1), "PUSH_LIST", "quantity", i, None, t, p) for i, (t, p) in enumerate([(5.0, 10.0), (12.5, 70.0)])]


def as_csv(rows):
    out = io.StringIO()
    csv.writer(out).writerows(["" if v is None else v for v in row] for row in rows)
    return out.getvalue().encode()


def as_workbook(rows):
    return _xlsx([[(v, False) for v in row] for row in rows])


def without(rows, *headers):
    keep = [i for i, h in enumerate(rows[0]) if h not in headers]
    return [[row[i] for i in keep] for row in rows]


SALES = [HEADER, *map(list, EXAMPLE)]


def requests_df(spark, requests):
    """Requests as (id, evaluation on, push on, sales, evaluation sheet, push sheet); files are (name, bytes) or None."""
    rows = []
    for i, rate, push, *files in requests:
        names, contents = zip(*[(None, None) if f is None else f for f in files])
        rows.append((i, dt.datetime(2024, 2, 1), "tester", START, END, rate, push, *names,
                     *[None if c is None else bytearray(c) for c in contents]))
    return spark.createDataFrame(rows, SCHEMAS["scoring_requests"])


def scored(spark, requests):
    sheets = R.side_sheet_rows(R.bound_side_sheets(requests))
    rows = R.score_requests(requests, R.bound_sales(requests), sheets, tier_rows_df(spark, TIERS)).collect()
    cards = {}
    for r in rows:
        cards.setdefault(r["request_id"], set()).add(tuple(r)[1:])
    return cards


def sheet(spark, rows):
    names = {"Emp Code": "emp_code", "Emp Name": "emp_name", "Branch": "branch", "Performance": "performance",
             "Customer Service": "customer_service", "Knowledge": "knowledge", "Item Code": "item_code", "Quantity Dimenions": "quantity"}
    data = [(i, *[None if v in ("", "NA") else v for v in row]) for i, row in enumerate(rows[1:], 1)]
    return spark.createDataFrame(data, "sheet_row bigint, " + ", ".join(f"{names[h]} string" for h in rows[0]))


def test_requests_score_as_if_alone(spark):
    ev, pu = ("e.csv", as_csv(EVALUATION)), ("p.xlsx", as_workbook(PUSH))
    csv_file, workbook = ("s.csv", as_csv(SALES)), ("s.xlsx", as_workbook(SALES))
    got = scored(spark, requests_df(spark, [
        (1, False, False, csv_file, None, None), (2, True, False, workbook, ev, None), (3, False, True, csv_file, ev, pu),
        (4, True, True, workbook, ("e.xlsx", as_workbook(EVALUATION)), ("p.csv", as_csv(PUSH)))]))

    def alone(**sheets):
        card = score_lines(lines_df(spark), uploads_df(spark), tier_rows_df(spark, TIERS), str(START), str(END), 3, **sheets)
        return {tuple(r) for r in card.collect()}

    sheets = {"eval_sheet": sheet(spark, EVALUATION), "push_sheet": sheet(spark, PUSH)}
    assert got[1] == alone()
    assert got[2] == alone(eval_sheet=sheets["eval_sheet"])
    assert got[3] == alone(push_sheet=sheets["push_sheet"])
    assert got[4] == alone(**sheets)
    # By hand: a code beats a name, 88 earns 50, 71.5 by name earns 40; 12.5 pushed units earn 70.
    points = {row[0]: row[10:12] for row in got[4]}
    assert points == {"Emp A": (50, 70), "Emp B": (40, 0), "Emp D": (0, 10)}


def test_absent_columns(spark):
    got = scored(spark, requests_df(spark, [
        (1, False, False, ("s.csv", as_csv(without(SALES, "Date", "POS no.", "Hour of sale", "Salespers.", "Quantity Dimenions"))), None, None),
        (2, False, False, ("s.csv", as_csv(without(SALES, "Material Description"))), None, None)]))
    names = {i: {row[0]: row for row in card} for i, card in got.items()}
    # Without dates the February line counts too, and every line falls on one working day.
    assert {row[5] for row in got[1]} == {1} and {row[1] for row in got[1]} == {"N/A"} and {row[4] for row in got[1]} == {"Random"}
    # Without descriptions no delivery line is kept: Emp A's three (240, 10 and 15) are set aside.
    assert (float(names[2]["Emp A"][13]), names[2]["Emp A"][14]) == (265.0, 2)
    assert float(names[1]["Emp A"][13]) == 15.0


def test_refused_requests_say_why(spark):
    sales = ("s.csv", as_csv(SALES))
    bad = ("s.csv", as_csv(without(SALES, "Z Customer Group", "Full Name")))
    requests = requests_df(spark, [
        (1, False, False, sales, ("e.csv", b"Emp Code\n1\n"), None), (2, True, True, sales, None, ("p.csv", as_csv(PUSH[:1]))),
        (3, True, False, sales, ("e.csv", as_csv(without(EVALUATION, "Knowledge"))), None),
        (4, False, False, ("s.xlsx", as_workbook(SALES)[:200]), None, None), (5, False, True, bad, None, ("p.csv", as_csv(PUSH)))])
    assert set(scored(spark, requests)) == {1}
    reasons = dict(map(tuple, R.refusals(requests, R.bound_sales(requests), R.bound_side_sheets(requests)).collect()))
    assert reasons == {2: "evaluation sheet is missing; push sheet has no data rows", 3: "evaluation sheet lacks knowledge",
                       4: "sales file cannot be read", 5: "sales file lacks customer_group"}


def test_stored_requests_are_archived_once(spark, sf0001, scratch):
    saved = dt.datetime(2025, 1, 1)
    R.process_requests(spark, sf0001, scratch, 1000, saved)
    runs = A.read_archive(spark, f"{scratch}/archive")
    expected = {tuple(r) for r in R.run_scoring_requests(spark, sf0001).select(F.col("request_id") + 1000, "emp_name", F.col("total_score").cast("double")).collect()}
    assert {tuple(r) for r in runs.select("run_id", "emp_name", "grand_total").collect()} == expected
    refused = {r["request_id"] for r in spark.read.parquet(f"{scratch}/refused").collect()}
    assert refused == {r["request_id"] for r in R.refused_requests(spark, sf0001).collect()} and refused
    R.process_requests(spark, sf0001, scratch, 1000, saved)
    assert A.read_archive(spark, f"{scratch}/archive").count() == len(expected)


def test_side_sheets_give_equal_rows_in_both_formats(spark):
    files = [("e.csv", as_csv(EVALUATION)), ("p.csv", as_csv(PUSH))], [("e.xlsx", as_workbook(EVALUATION)), ("p.xlsx", as_workbook(PUSH))]
    requests = requests_df(spark, [(i, False, False, ("s.csv", b""), *pair) for i, pair in enumerate(files)])
    rows = [tuple(r) for r in R.side_sheet_rows(R.bound_side_sheets(requests)).collect()]
    first, second = (sorted((r[1:] for r in rows if r[0] == i), key=str) for i in (0, 1))
    assert first == second and len(first) == len(EVALUATION) + len(PUSH) - 2
