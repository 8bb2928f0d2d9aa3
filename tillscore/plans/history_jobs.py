"""Jobs that archive runs and keep input snapshots."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tillscore.plans.lines import current_lines_job
from tillscore.plans.reports import replay_snapshot
from tillscore.plans.scorecard import PERIOD, score_period
from tillscore.sources import archive as A
from tillscore.sources.tables import Tables

RUN_ID = 999999999999
SAVED_AT = dt.datetime(2025, 1, 31, 12, 0, 0)


def archive_run(spark: SparkSession, data_dir: str, run_id: int = RUN_ID, saved_at: dt.datetime = SAVED_AT,
                start: str = PERIOD[0], end: str = PERIOD[1]) -> DataFrame:
    """Archive rows of a new run made from the period's scorecard."""
    return A.archive_rows(score_period(spark, data_dir, start, end), run_id, saved_at, start, end)


def archive_run_to(spark: SparkSession, data_dir: str, archive_path: str, run_id: int,
                   saved_at: dt.datetime, start: str = PERIOD[0], end: str = PERIOD[1]) -> None:
    """Scores the period and appends it to the archive at ``archive_path`` as run ``run_id``."""
    A.append_run(archive_run(spark, data_dir, run_id, saved_at, start, end), archive_path, run_id)


def save_snapshot(spark: SparkSession, data_dir: str, snapshot_id: int = RUN_ID) -> DataFrame:
    """The snapshot rows of a run's input: every current line with the snapshot id."""
    return A.snapshot_rows(current_lines_job(spark, data_dir), snapshot_id)


def save_snapshot_to(spark: SparkSession, data_dir: str, root: str, snapshot_id: int = RUN_ID,
                     start: str = PERIOD[0], end: str = PERIOD[1], saved_at: dt.datetime = SAVED_AT) -> str:
    return A.save_snapshot(current_lines_job(spark, data_dir), root, snapshot_id, start, end, saved_at)


def list_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved uploads newest first, marked when superseded by a re-export."""
    return A.list_uploads(Tables(spark, data_dir).sales_uploads)


def replay_snapshot_to(spark: SparkSession, data_dir: str, archive_path: str, run_id: int,
                       saved_at: dt.datetime, upload_id: int = 1) -> None:
    """Rescores one upload over its own date range and archives it as a new run (no new snapshot).

    The archived period is the upload's first and last readable day: one
    aggregate row brought to the driver to label the run.
    """
    bounds = upload_date_range(Tables(spark, data_dir).pos_lines, upload_id).first()
    if bounds is None or bounds["first_day"] is None:
        return
    card = replay_snapshot(spark, data_dir, upload_id)
    rows = A.archive_rows(card, run_id, saved_at, bounds["first_day"].isoformat(), bounds["last_day"].isoformat())
    A.append_run(rows, archive_path, run_id)


def upload_date_range(pos_lines: DataFrame, upload_id: int) -> DataFrame:
    from pyspark.sql import functions as F

    from tillscore.operators.period import with_sale_time
    from tillscore.sources.lines import upload_lines
    lines = with_sale_time(upload_lines(pos_lines, upload_id).select("upload_id", "line_no", "sale_date"))
    return lines.agg(F.min("sale_date").alias("first_day"), F.max("sale_date").alias("last_day"))
