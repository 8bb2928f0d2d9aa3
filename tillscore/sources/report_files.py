"""Writing reports as files under their display headers."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Display headers of the scorecard and comparison reports, by column.
SCORECARD_HEADERS = {
    "emp_name": "Employee Name", "emp_code": "Code", "job_title": "Job Title", "branch": "Branch",
    "main_shift": "Main Shift", "working_days": "Working Days", "regular_pts": "REGULAR",
    "delivery_pts": "DELIVERY", "digital_pts": "DIGITAL", "insurance_pts": "INSURANCE",
    "eval_pts": "EVALUATION", "push_pts": "PUSH LIST", "total_score": "TOTAL SCORE",
}
COMPARISON_HEADERS = {
    "emp_name": "Name", "emp_code": "Code", "branch": "Branch", "job_title": "Job", "p1_total": "P1 Total",
    "p2_total": "P2 Total", "growth_pct": "Growth %", "regular_diff": "REGULAR Diff",
    "delivery_diff": "DELIVERY Diff", "digital_diff": "DIGITAL Diff", "insurance_diff": "INSURANCE Diff",
}


def export_report(report: DataFrame, path: str, headers: dict[str, str], fmt: str = "csv",
                  partition_by: str | None = None) -> None:
    """Writes the report's columns under display headers, as CSV (with a header row) or Parquet.

    Written by the executors in parallel; ``partition_by`` (a report column, e.g.
    ``branch``) gives one folder per value.  An existing report at ``path`` is
    replaced.
    """
    cols = [report[c].alias(h) for c, h in headers.items() if c in report.columns]
    out = report.select(*cols, *([report[partition_by]] if partition_by and partition_by not in headers else []))
    writer = out.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(headers.get(partition_by, partition_by))
    if fmt == "csv":
        writer.option("header", True).csv(path)
    else:
        writer.parquet(path)
