"""Run archive and snapshot writes: append, refusal, retry, round trip."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from compare import rows_equal
from tillscore.plans import history_jobs, scorecard
from tillscore.plans.scorecard import score_lines
from tillscore.sources import archive as A
from tillscore.sources.tables import read_table

SAVED = dt.datetime(2025, 1, 31, 12, 0, 0)


def test_archive_appends_and_refuses_existing_run(spark, sf0001, scratch):
    path = os.path.join(scratch, "archive")
    history_jobs.archive_run_to(spark, sf0001, path, 7, SAVED)
    card = scorecard.score_period(spark, sf0001)
    runs = A.read_archive(spark, path)
    assert runs.filter("run_id = 7").count() == card.count()
    with pytest.raises(A.RunExists):
        history_jobs.archive_run_to(spark, sf0001, path, 7, SAVED)
    history_jobs.archive_run_to(spark, sf0001, path, 8, SAVED)
    assert A.read_archive(spark, path).groupBy("run_id").count().count() == 2


def test_stopped_run_is_invisible_and_its_retry_leaves_one_copy(spark, sf0001, scratch):
    path = os.path.join(scratch, "archive")
    rows = history_jobs.archive_run(spark, sf0001, 5, SAVED)
    # A writer that stopped before its commit left complete files of half a run.
    rows.limit(3).write.parquet(f"{path}/rows/attempt=20250101T000000000000-stopped")
    assert A.read_archive(spark, path).count() == 0
    A.append_run(rows, path, 5)
    archived = A.read_archive(spark, path)
    assert archived.schema == read_table(spark, sf0001, "run_archive").schema
    assert sorted(archived.collect()) == sorted(rows.collect())
    # Another writer commits the same run once more: the first copy stands alone.
    rows.write.parquet(f"{path}/rows/attempt=99990101T000000000000-late")
    spark.createDataFrame([(5, "99990101T000000000000-late")], "run_id bigint, attempt string").write.mode("append").parquet(
        f"{path}/commits")
    assert A.read_archive(spark, path).count() == rows.count()
    A.append_runs(rows, path)
    assert A.read_archive(spark, path).count() == rows.count()


def test_snapshot_round_trip_scores_the_same(spark, sf0001, scratch):
    root = os.path.join(scratch, "snapshots")
    history_jobs.save_snapshot_to(spark, sf0001, root, snapshot_id=3)
    manifest = spark.read.parquet(f"{root}/manifest").collect()
    assert [(m["snapshot_id"], str(m["start_date"]), str(m["end_date"])) for m in manifest] == \
        [(3, "2024-03-01", "2024-03-31")]
    lines = A.read_snapshot(spark, root, 3)
    # Snapshot lines are current lines, so scoring them needs no upload table.
    no_uploads = read_table(spark, sf0001, "sales_uploads").limit(0)
    again = score_lines(lines, no_uploads, read_table(spark, sf0001, "tier_rows"), "2024-03-01", "2024-03-31")
    ref = scorecard.score_period(spark, sf0001)
    ok, msg = rows_equal(again.collect(), [tuple(r) for r in ref.collect()], ref.columns)
    assert ok, msg


def test_replay_all_agrees_with_single_replay(spark, sf0001):
    from tillscore.plans.reports import replay_all_uploads, replay_snapshot
    all_runs = replay_all_uploads(spark, sf0001).filter(F.col("upload_id") == 1).drop("upload_id")
    one = replay_snapshot(spark, sf0001, 1)
    ok, msg = rows_equal(all_runs.collect(), [tuple(r) for r in one.select(*all_runs.columns).collect()],
                         all_runs.columns)
    assert ok, msg


def test_export_report_round_trip(spark, sf0001, scratch):
    from tillscore.sources.report_files import SCORECARD_HEADERS, export_report
    card = scorecard.score_period(spark, sf0001)
    export_report(card, f"{scratch}/csv", SCORECARD_HEADERS, partition_by="branch")
    back = spark.read.option("header", True).csv(f"{scratch}/csv")
    assert back.count() == card.count()
    assert set(back.columns) == set(SCORECARD_HEADERS.values())
    export_report(card, f"{scratch}/pq", SCORECARD_HEADERS, fmt="parquet")
    rows = spark.read.parquet(f"{scratch}/pq").select("Employee Name", "TOTAL SCORE").collect()
    assert sorted(tuple(r) for r in rows) == sorted((r["emp_name"], r["total_score"]) for r in card.collect())
