"""Audits on a small export that is made up for the tests."""

from example import lines_df, tier_rows_df, uploads_df
from tillscore.plans import audits
from tillscore.plans.scorecard import score_lines
from tillscore.sources.tables import SCHEMAS

PERIOD = ("2024-01-01", "2024-01-31")


def line(day, name, code, receipt, price, group="Cash", item="Item A", qty="1"):
    return (f"2024-01-{day:02}", name, code, None, "North", "1", receipt, price, qty, group, item, "9")


LINES = [
    line(1, "Emp A", "101", "1", "900"), line(1, "emp a", "0101", "1", "300", item="Item B", qty="2"),  # one receipt, two spellings
    line(2, "Emp A", "101", "2", "50"), line(2, "emp a", "101.0", "3", "70"), line(3, "emp a", "101", "4", "20", "Normal Delivery", "Delivery Fees"),
    line(1, "Emp B", "102", "5", "10", qty="-1"), line(1, "Emp C", None, "6", "10"), line(1, "Emp D", None, "7", "10")]


def store(spark, folder):
    lines_df(spark, LINES).unionByName(lines_df(spark, LINES)).write.parquet(f"{folder}/pos_lines.parquet")  # a loader's retry
    uploads_df(spark).write.parquet(f"{folder}/sales_uploads.parquet")
    tier_rows_df(spark).write.parquet(f"{folder}/tier_rows.parquet")
    claims = [(1, "101.0", "a", "Item A", "5"), (2, "0101", "a", "Item A", "1.5"), (3, "101", "a", "Item A", "1,000"),
              (4, "104", "b", "Item B", "x"), (5, None, "b", "Item B", "9"), (6, "102", None, None, "9")]
    spark.createDataFrame(claims, SCHEMAS["push_sheet"]).write.parquet(f"{folder}/push_sheet.parquet")


def test_one_person_under_two_names(spark, scratch):
    store(spark, scratch)
    got = audits.split_employees(spark, scratch, *PERIOD).collect()

    def totals(rows):
        card = score_lines(lines_df(spark, rows), uploads_df(spark), tier_rows_df(spark), *PERIOD).collect()
        return {r["emp_name"]: r["total_score"] for r in card}

    apart, together = totals(LINES), totals([(row[0], row[1].title(), *row[2:]) for row in LINES])
    separate = apart["Emp A"] + apart["emp a"]
    assert [tuple(r) for r in got] == [("101", ["Emp A", "emp a"], separate, together["Emp A"], separate - together["Emp A"])]
    # By hand: 1,320 in 3 receipts on 2 days are 660 a day and 440 a receipt.
    assert together["Emp A"] == (200 + 200 + 500) + 3 * 400


def test_claims_against_sales(spark, scratch):
    store(spark, scratch)
    got = sorted(tuple(r) for r in audits.push_claims_audit(spark, scratch, *PERIOD).collect())
    assert got == [("101", "Item A", 6.5, 3.0, 3.5), ("101", "Item B", 0.0, 2.0, -2.0), ("102", "Item A", 0.0, -1.0, 1.0),
                   ("104", "Item B", 0.0, 0.0, 0.0)]


def test_receipts_given_to_whoever_keyed_most(spark, scratch):
    rows = [line(1, "Emp A", "101", "1", "900"), line(1, "Emp A", "101", "1", "300"), line(1, "Emp B", "102", "1", "50"),
            line(2, "Emp B", "102", "2", "70"), line(2, "Emp A", "101", "2", "70"),  # a tie: Emp B came first
            line(3, "Emp C", "103", "3", "10"), line(3, None, "104", "3", "10"), line(3, None, "104", "3", "10"),
            line(4, "Emp D", "105", "1", "5"), line(1, "Emp D", "105", "1", "20", "Normal Delivery", "Delivery Fees")]
    lines_df(spark, rows).write.parquet(f"{scratch}/pos_lines.parquet")
    uploads_df(spark).write.parquet(f"{scratch}/sales_uploads.parquet")
    tier_rows_df(spark).write.parquet(f"{scratch}/tier_rows.parquet")
    owner = {("1", 1): "Emp A", ("2", 2): "Emp B", ("3", 3): "Emp C", ("1", 4): "Emp D"}
    owned_rows = [(r[0], r[1] and owner[r[6], int(r[0][-2:])], *r[2:]) for r in rows]

    def card(lines):
        got = score_lines(lines_df(spark, lines), uploads_df(spark), tier_rows_df(spark), *PERIOD).collect()
        return {r["emp_name"]: (r["working_days"], r["total_score"]) for r in got}

    plain, owned = card(rows), card(owned_rows)
    foreign = {"Emp A": 1, "Emp B": 1, "Emp C": 0, "Emp D": 1}
    expected = {name: (foreign[name], days, owned.get(name, (None, None))[0], total, owned.get(name, (None, None))[1])
                for name, (days, total) in plain.items()}
    got = audits.receipt_owner_scores(spark, scratch, *PERIOD).collect()
    assert {r["emp_name"]: tuple(r)[1:] for r in got} == expected


def test_changed_staff_codes(spark, scratch):
    def later(row):
        return ("2024-02" + row[0][7:], *row[1:])

    rows = [line(1, "Emp A", "101", "1", "900"), line(1, "Emp B", "0102", "2", "10"), line(1, "Emp C", None, "3", "10"),
            line(1, "Emp D", "104", "4", "10"),
            later(line(1, "Emp A", "201", "1", "900")), later(line(2, "Emp B", "102.0", "2", "10")), later(line(2, "Emp C", "103", "3", "6000")),
            later(line(2, "Emp E", "101", "4", "30"))]
    lines_df(spark, rows).write.parquet(f"{scratch}/pos_lines.parquet")
    uploads_df(spark).write.parquet(f"{scratch}/sales_uploads.parquet")
    tier_rows_df(spark).write.parquet(f"{scratch}/tier_rows.parquet")
    february = ("2024-02-01", "2024-02-29")
    card = score_lines(lines_df(spark, rows), uploads_df(spark), tier_rows_df(spark), *february).collect()
    total = {r["emp_name"]: r["total_score"] for r in card}
    got = sorted(tuple(r) for r in audits.code_change_audit(spark, scratch, PERIOD, february).collect())
    # Emp E took over Emp A's old code; nobody has no code in February.
    assert got == [("Emp A", "101", "201", total["Emp E"], total["Emp A"]), ("Emp C", "N/A", "103", 0, total["Emp C"])]
