"""A small invented sales export used by several tests (every value is made up)."""

import datetime as dt

LINE_SCHEMA = ("upload_id bigint, line_no bigint, sale_date string, full_name string, emp_code string, "
               "position_name string, branch_name string, pos_no string, receipt_no string, sales_price string, "
               "quantity string, customer_group string, material_desc string, sale_hour string")

# date, name, code, title, branch, till, receipt, price, qty, group, item, hour
EXAMPLE = [
    ("2024-01-01", "Emp A", "101", "صيدلي", "North", "1", "1", "1,500", "2", "Cash", "Item A", "09:15"),
    ("2024-01-01", "Emp A", "101", "صيدلي", "North", "1", "1", "3000", None, None, "Item B", "09:15"),
    ("2024-01-02", "Emp A", "101", "صيدلي", "South", "1", "1", "100", "1", "Cash", "Item A", "17:00"),
    ("2024-01-02", "Emp A", "101", "صيدلي", "North", "1", "2", "240", "1", "Normal Delivery", "Item C", "17:30"),
    ("2024-01-02", "Emp A", "101", "صيدلي", "North", "1", "2", "10", "1", "Normal Delivery", "Delivery Fees", "17:30"),
    ("2024-01-03", "Emp A", "101", "صيدلي", "North", "1", "3", "15", "1", "Normal Delivery", "Delivery Fees", "10:00"),
    ("2024-01-01", "Emp B", "102", "مساعد صيدلي", "North", "2", "1", "6000", "3", "Insurance Delivery", "Item D", "7"),
    ("2024-01-01", "Emp B", "102", "مساعد صيدلي", "North", "2", "2", "-50", "1", "Marketplace", "Item A", "16"),
    ("2024-01-05", "Emp C", "103", None, "South", "1", "9", "20", "1", "Normal Delivery", "Delivery Fees", "12:00"),
    ("2024-01-06", "Emp D", None, None, "South", "1", "10", "abc", "x", "Cash", "Item A", "late"),
    ("2024-02-01", "Emp A", "101", "صيدلي", "North", "1", "4", "900", "1", "Cash", "Item A", "09:00"),
]

# Default rule set as (category, metric, [(target, points), ...]); zero tiers switch a metric off.
OFF = [(0, 0)] * 5
DEFAULT_TIERS = {
    ("REGULAR", "receipts"): [(8, 200), (16, 300), (24, 400), (32, 500), (40, 600)],
    ("DELIVERY", "receipts"): [(8, 100), (16, 200), (24, 300), (32, 400), (40, 500)],
    ("DIGITAL", "receipts"): [(8, 100), (16, 200), (24, 300), (32, 400), (40, 500)],
    ("INSURANCE", "receipts"): [(4, 200), (8, 300), (12, 400), (16, 500), (20, 600)],
    ("EVALUATION", "performance"): [(49, 0), (59, 10), (64, 20), (69, 30), (79, 40), (89, 50), (94, 60), (100, 70)],
    ("EVALUATION", "customer_service"): OFF,
    ("EVALUATION", "knowledge"): OFF,
    ("PUSH_LIST", "quantity"): OFF,
}
for ch in ("REGULAR", "DELIVERY", "DIGITAL", "INSURANCE"):
    DEFAULT_TIERS[(ch, "sales")] = [(2000, 200), (5000, 400), (10000, 600), (15000, 800), (20000, 1000)]
    DEFAULT_TIERS[(ch, "avg_receipt")] = (OFF if ch == "INSURANCE"
                                          else [(100, 100), (200, 200), (300, 300), (400, 400), (500, 500)])
    DEFAULT_TIERS[(ch, "units")] = OFF

TIER_SCHEMA = ("rule_set bigint, saved_at timestamp_ntz, category string, metric string, tier_idx int, lo double, "
               "target double, points double")


def lines_df(spark, rows=EXAMPLE, upload_id=1):
    data = [(upload_id, i + 1, *r) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, LINE_SCHEMA)


def uploads_df(spark, rows=((1, "sales.csv", dt.datetime(2024, 2, 2), "tester", dt.date(2024, 1, 1), None),)):
    return spark.createDataFrame(list(rows), "upload_id bigint, file_name string, uploaded_at timestamp_ntz, "
                                             "uploaded_by string, period_from date, period_to date")


def tier_rows_df(spark, extra=()):
    saved = dt.datetime(2024, 1, 1)
    rows = [(1, saved, c, m, i, None, float(t), float(p))
            for (c, m), tiers in DEFAULT_TIERS.items() for i, (t, p) in enumerate(tiers)]
    rows += list(extra)
    return spark.createDataFrame(rows, TIER_SCHEMA)
