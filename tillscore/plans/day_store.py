"""Current sales lines as a typed table by sale day, kept up to date upload by upload.

Lines are parsed once, when their upload arrives, and land in the partitions of their own sale
days; other days are not touched.  One small commit file then makes the whole upload count, and with it
retires the lines of every earlier upload of the same file name, on all their days.  A stopped
attempt has no commit and stays invisible.  The order of uploads doesn't matter: the
latest one of a file name counts, whenever it was applied.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscore.functions import parsing as P
from tillscore.operators import scoring as S
from tillscore.operators import tiers as T
from tillscore.operators.period import as_date, period_predicate, typed_once
from tillscore.plans.scorecard import PERIOD
from tillscore.sources.lines import upload_status
from tillscore.sources.tables import Tables, stored_table
from tillscore.streaming.lines import checkpoint_dir

# Column of the table -> column that scoring reads; parsing a parsed code or title again changes nothing.
NAMES = {"emp_name": "full_name", "job_title": "position_name", "branch": "branch_name"}
STORE_SCHEMA = ("upload_id bigint, line_no bigint, sale_date date, sale_ts timestamp_ntz, emp_name string, emp_code string, "
                "job_title string, branch string, pos_no string, receipt_no string, price decimal(18,4), qty decimal(18,4), "
                "in_regular boolean, in_delivery boolean, in_digital boolean, in_insurance boolean, "
                "normal_delivery boolean, real_item boolean, shift string")
STORE_COLUMNS = tuple(column.split()[0] for column in STORE_SCHEMA.replace("(18,4)", "").split(", "))
COMMIT_SCHEMA = "upload_id bigint, file_name string, uploaded_at timestamp_ntz, attempt string"


def applied_uploads(spark: SparkSession, root: str) -> DataFrame:
    """Every applied upload, with the first attempt that committed it."""
    commits = stored_table(spark, f"{root}/commits", COMMIT_SCHEMA)
    return commits.groupBy("upload_id", "file_name", "uploaded_at").agg(F.min("attempt").alias("attempt"))


def apply_uploads(pos_lines: DataFrame, sales_uploads: DataFrame, root: str) -> None:
    """Adds the lines of all uploads that were not applied yet, all of them or none.

    Lines whose upload isn't listed count as an upload of their own that nothing replaces.
    """
    spark = pos_lines.sparkSession
    known = sales_uploads.select("upload_id", "file_name", "uploaded_at")
    unlisted = (pos_lines.select("upload_id").distinct().join(known, "upload_id", "left_anti")
                .select("upload_id", F.concat(F.lit("/"), "upload_id").alias("file_name"), F.lit(None).cast("timestamp_ntz").alias("uploaded_at")))
    new = known.unionByName(unlisted).join(applied_uploads(spark, root), "upload_id", "left_anti")
    attempt = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex}"
    lines = typed_once(pos_lines.join(new, "upload_id", "left_semi")).withColumns({
        "emp_name": F.col("full_name"), "emp_code": P.canonical_code("emp_code"), "job_title": P.normalize_job("position_name"),
        "branch": F.col("branch_name"), "attempt": F.lit(attempt)})
    # Rebalancing writes few files for a small day and splits a large one.
    (lines.select(*STORE_COLUMNS, "attempt").hint("rebalance", F.col("sale_date"))
     .write.mode("append").partitionBy("sale_date").parquet(f"{root}/days"))
    # One file, so the commit appears at once.
    new.withColumn("attempt", F.lit(attempt)).coalesce(1).write.mode("append").parquet(f"{root}/commits")


def read_days(spark: SparkSession, root: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Current lines of the store, or of the days from ``start`` to ``end`` only."""
    lines = stored_table(spark, f"{root}/days", f"{STORE_SCHEMA}, attempt string")
    if start is not None:
        lines = lines.filter(F.col("sale_date").between(F.lit(as_date(start)), F.lit(as_date(end))))
    current = upload_status(applied_uploads(spark, root)).filter("NOT superseded").select("upload_id", "attempt")
    return lines.join(current, ["upload_id", "attempt"], "left_semi").select(*STORE_COLUMNS)


def score_days(spark: SparkSession, root: str, tier_rows: DataFrame, start: str = PERIOD[0], end: str = PERIOD[1],
               rule_set: int = T.DEFAULT_RULE_SET) -> DataFrame:
    """The scorecard of a period from the store alone, reading the period's days only."""
    lines = read_days(spark, root, start, end).filter(period_predicate(start, end, F.col("sale_ts")))
    return S.score_typed_lines(lines.withColumnsRenamed(NAMES), tier_rows, rule_set).select(*S.SCORECARD_COLUMNS)


def sales_day_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table after every stored upload was applied to a new store in shared storage."""
    t = Tables(spark, data_dir)
    root = f"{checkpoint_dir(spark).rstrip('/')}/sales-days-{uuid.uuid4().hex}"
    apply_uploads(t.pos_lines, t.sales_uploads, root)
    return read_days(spark, root)
