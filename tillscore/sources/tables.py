"""Reading the stored tables the jobs work on."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# Stored tables of the point-of-sale data set, one Parquet dataset each.
TABLES = ("pos_lines", "sales_uploads", "export_files", "eval_sheet", "push_sheet",
          "tier_rows", "rule_docs", "run_archive", "scoring_requests")


# Column types of the stored side tables.  Reading with a known schema skips
# footer inference, which on a folder of many files is a job of its own.  The
# sales lines are read with their own schema so that a missing required column
# is seen and reported instead of being read as NULLs.
SCHEMAS = {
    "sales_uploads": "upload_id bigint, file_name string, uploaded_at timestamp_ntz, uploaded_by string, "
                     "period_from date, period_to date",
    "export_files": "file_id bigint, file_name string, content binary",
    "eval_sheet": "sheet_row bigint, emp_code string, emp_name string, branch string, performance string, "
                  "customer_service string, knowledge string",
    "scoring_requests": "request_id bigint, requested_at timestamp_ntz, requested_by string, date_from date, "
                        "date_to date, enable_eval boolean, enable_push boolean, sales_name string, eval_name string, "
                        "push_name string, sales_file binary, eval_file binary, push_file binary",
    "push_sheet": "sheet_row bigint, emp_code string, item_code string, item_name string, quantity string",
    "tier_rows": "rule_set bigint, saved_at timestamp_ntz, category string, metric string, tier_idx int, "
                 "lo double, target double, points double",
    "rule_docs": "doc_id bigint, saved_at timestamp_ntz, body string",
    "run_archive": "run_id bigint, saved_at timestamp_ntz, start_date string, end_date string, emp_name string, "
                   "emp_code string, branch string, shift string, working_days double, reg_pts double, "
                   "digital_pts double, delivery_pts double, insurance_pts double, eval_pts double, "
                   "push_pts double, grand_total double, job_title string, excluded_sales double",
}


def read_table(spark: SparkSession, data_dir: str, name: str, infer: bool = False) -> DataFrame:
    """One stored table of ``data_dir``; Parquet keeps filters and projections at the scan.

    Known tables are read with their declared schema unless ``infer`` is set
    (for inputs whose columns differ, such as exports missing a column).
    """
    reader = spark.read
    if name in SCHEMAS and not infer:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A Parquet table, or an empty one where nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


class Tables:
    """Lazy access to the tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)
