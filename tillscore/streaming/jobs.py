"""Streaming jobs over a data folder: run to completion, then return the published table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscore.operators.period import typed_current_lines
from tillscore.plans.analytics import daily_activity
from tillscore.plans.scorecard import PERIOD, score_lines
from tillscore.sources.tables import read_table
from tillscore.streaming import lines as L


def stream_ingest_lines(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    """Current lines kept up to date from the line and upload streams; resumes from its checkpoint."""
    root = L.state_root(spark, "stream_ingest_lines", data_dir)
    L.run(spark, data_dir, data_dir, root, max_files=max_files)
    return L.resolved_lines(spark, root)


def stream_employee_daily(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    """Per-employee daily totals maintained from the line stream, late lines included.

    After each batch only the sale days it touched are recomputed from the
    resolved lines and written over those days' partitions of the output, so a
    line dated long ago still lands in its own day.
    """
    root = L.state_root(spark, "stream_employee_daily", data_dir)
    out = f"{root}/published"

    def update(new_lines: DataFrame, new_ups: DataFrame, batch_id: int) -> None:
        days = L.touched_days(spark, root, new_lines, new_ups)
        result = daily_activity(typed_current_lines(*L.landed(spark, root, days)))
        # A row without a name for every touched day replaces the totals of days that are now empty.
        touched = spark.createDataFrame([(day,) for day in days], "day date")
        result = result.unionByName(touched, allowMissingColumns=True)
        (result.withColumn("part_day", F.col("day")).hint("rebalance", "part_day").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("part_day").parquet(out))

    L.run(spark, data_dir, data_dir, root, on_batch=update, max_files=max_files, by_day=True)
    return spark.read.parquet(out).drop("part_day").filter("emp_name IS NOT NULL")


def stream_period_scorecard(spark: SparkSession, data_dir: str, start: str = PERIOD[0], end: str = PERIOD[1],
                            max_files: int | None = None) -> DataFrame:
    """A running scorecard of the period, republished after each batch that touches it."""
    root = L.state_root(spark, "stream_period_scorecard", data_dir)
    out = f"{root}/published"
    tier_rows = read_table(spark, data_dir, "tier_rows")

    def update(new_lines: DataFrame, new_ups: DataFrame, batch_id: int) -> None:
        if not L.period_touched(new_lines, new_ups, start, end):
            return
        lines, ups = L.landed(spark, root)
        score_lines(lines, ups, tier_rows, start, end).write.mode("overwrite").parquet(out)

    L.run(spark, data_dir, data_dir, root, on_batch=update, max_files=max_files)
    return spark.read.parquet(out)
