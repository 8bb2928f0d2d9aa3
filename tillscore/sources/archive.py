"""Run archive and input snapshots, stored as Parquet tables.

The run archive holds one row per run and employee.  Every write is an attempt with a
folder of its own below ``rows``; once it is complete, one small file below ``commits`` names the
runs it holds.  Readers see committed attempts only, so a run is there whole or not
at all, a stopped attempt stays invisible, and its retry leaves exactly one copy.  Should two
writers commit the same run, the first attempt counts.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscore.operators.ranking import with_position
from tillscore.sources.lines import LINE_COLUMNS, upload_status
from tillscore.sources.tables import SCHEMAS, stored_table

ARCHIVE_SCHEMA = SCHEMAS["run_archive"]
ARCHIVE_TYPES = dict(column.split() for column in ARCHIVE_SCHEMA.split(", "))
ARCHIVE_COLUMNS = tuple(ARCHIVE_TYPES)


class RunExists(ValueError):
    """The run id is already in the archive."""


def archive_rows(card: DataFrame, run_id: int | Column, saved_at: dt.datetime, start: str | Column,
                 end: str | Column) -> DataFrame:
    """Archive rows of scorecards: numbers as doubles, one save time.

    Run id and period are values for one run, or columns of ``card`` for many.
    """
    def given(value) -> Column:
        return value if isinstance(value, Column) else F.lit(value)

    renamed = {"shift": "main_shift", "reg_pts": "regular_pts", "grand_total": "total_score"}
    own = {"run_id": given(run_id), "saved_at": F.lit(saved_at), "start_date": given(start), "end_date": given(end)}
    return card.select(*[own.get(c, F.col(renamed.get(c, c))).cast(t).alias(c) for c, t in ARCHIVE_TYPES.items()])


def committed_runs(spark: SparkSession, root: str) -> DataFrame:
    """run_id and the attempt that counts for it: one row for each archived run."""
    commits = stored_table(spark, f"{root.rstrip('/')}/commits", "run_id bigint, attempt string")
    return commits.groupBy("run_id").agg(F.min("attempt").alias("attempt"))


def read_archive(spark: SparkSession, root: str) -> DataFrame:
    """Rows of every committed run, in the columns of ``run_archive``."""
    rows = stored_table(spark, f"{root.rstrip('/')}/rows", f"{ARCHIVE_SCHEMA}, attempt string")
    return rows.join(committed_runs(spark, root), ["run_id", "attempt"]).select(*ARCHIVE_COLUMNS)


def append_runs(rows: DataFrame, root: str) -> None:
    """Archives the runs in ``rows``, all or none; runs that are already archived are left as they are."""
    spark, root = rows.sparkSession, root.rstrip("/")
    # Attempts sort by time: of two commits of one run the earlier counts.
    attempt = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex}"
    folder = f"{root}/rows/attempt={attempt}"
    rows.select(*ARCHIVE_COLUMNS).join(committed_runs(spark, root).select("run_id"), "run_id", "left_anti").write.parquet(folder)
    written = spark.read.schema(ARCHIVE_SCHEMA).parquet(folder).select("run_id").distinct()
    # One file, so the commit appears at once.
    written.select("run_id", F.lit(attempt).alias("attempt")).coalesce(1).write.mode("append").parquet(f"{root}/commits")


def append_run(rows: DataFrame, root: str, run_id: int) -> None:
    """Archives one run; refuses a run id that is already archived."""
    if committed_runs(rows.sparkSession, root).filter(F.col("run_id") == run_id).count():
        raise RunExists(f"run {run_id} is already archived")
    append_runs(rows, root)


def snapshot_rows(lines: DataFrame, snapshot_id: int) -> DataFrame:
    """A snapshot: every current line, values unchanged, with its id."""
    return lines.select(F.lit(snapshot_id).cast("bigint").alias("snapshot_id"), *LINE_COLUMNS)


def save_snapshot(lines: DataFrame, root: str, snapshot_id: int, start: str, end: str,
                  saved_at: dt.datetime) -> str:
    """Writes the snapshot folder, then appends its manifest row once the data is complete."""
    spark = lines.sparkSession
    path = f"{root.rstrip('/')}/data/snapshot_id={snapshot_id}"
    snapshot_rows(lines, snapshot_id).drop("snapshot_id").write.mode("overwrite").parquet(path)
    manifest = spark.createDataFrame(
        [(snapshot_id, dt.date.fromisoformat(str(start)), dt.date.fromisoformat(str(end)), saved_at, path)],
        "snapshot_id bigint, start_date date, end_date date, saved_at timestamp_ntz, path string")
    manifest.write.mode("append").parquet(f"{root.rstrip('/')}/manifest")
    return path


def read_snapshot(spark: SparkSession, root: str, snapshot_id: int) -> DataFrame:
    data = spark.read.parquet(f"{root.rstrip('/')}/data")
    return data.filter(F.col("snapshot_id") == F.lit(snapshot_id)).select(*LINE_COLUMNS)


def list_uploads(sales_uploads: DataFrame) -> DataFrame:
    """Uploads (saved inputs) newest first, each marked when a later upload of its file replaced it."""
    status = upload_status(sales_uploads).select(
        "upload_id", "file_name", "period_from", "period_to",
        F.col("uploaded_at").cast("timestamp_ntz").alias("uploaded_at"), "superseded")
    return with_position(status, ["-uploaded_at", "-upload_id"], "position")
