"""Streaming jobs against their batch counterparts, with several batches, reordering and restarts."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from compare import rows_equal
from example import lines_df, uploads_df
from tillscore.functions.parsing import sale_timestamp
from tillscore.plans import lines
from tillscore.sources.tables import read_table
from tillscore.streaming import jobs
from tillscore.streaming.lines import landed, state_root


def _same(got, expected):
    ok, msg = rows_equal(got.collect(), [tuple(r) for r in expected.select(*got.columns).collect()], got.columns)
    assert ok, msg


def _split_copy(spark, src, dst, parts):
    """Copies the tables into ``dst`` with the lines in ``parts`` files, later uploads first."""
    pos = read_table(spark, src, "pos_lines").withColumn("part", F.abs(F.hash("line_no")) % parts)
    for i in range(parts):
        pos.filter(F.col("part") == i).drop("part").coalesce(1).write.mode("append").parquet(
            f"{dst}/pos_lines.parquet")
    ups = read_table(spark, src, "sales_uploads")
    ups.orderBy(F.col("upload_id").desc()).coalesce(1).write.mode("append").parquet(f"{dst}/sales_uploads.parquet")
    for t in ("tier_rows",):
        read_table(spark, src, t).write.mode("overwrite").parquet(f"{dst}/{t}.parquet")


def test_stream_matches_batch_over_several_batches(spark, sf0001, scratch):
    src = os.path.join(scratch, "in")
    _split_copy(spark, sf0001, src, 3)
    got = jobs.stream_ingest_lines(spark, src, max_files=1)
    _same(got, lines.current_lines_job(spark, sf0001))
    # A restart with nothing new keeps the same table.
    _same(jobs.stream_ingest_lines(spark, src, max_files=1), lines.current_lines_job(spark, sf0001))


@pytest.mark.parametrize("name, job", [("stream_ingest_lines", lines.current_lines_job),
                                       ])
def test_lines_land_as_they_are_read(spark, scratch, name, job):
    """Lines of two days in one file stay in one file: they are not dealt out by day."""
    src = os.path.join(scratch, "in")
    lines_df(spark).coalesce(1).write.parquet(f"{src}/pos_lines.parquet")
    uploads_df(spark).write.parquet(f"{src}/sales_uploads.parquet")
    _same(getattr(jobs, name)(spark, src), job(spark, src))
    landed = spark.read.parquet(f"{state_root(spark, name, src)}/landed/lines")
    assert landed.select("sale_date").distinct().count() > 1
    assert landed.select(F.input_file_name()).distinct().count() == 1


def test_lines_of_some_days(spark, scratch):
    """Days are found in files and in the folder names of lines that landed by day."""
    rows = lines_df(spark).withColumn("sale_day", F.to_date(sale_timestamp("sale_date")))
    rows.write.parquet(f"{scratch}/landed/lines/batch_id=1/day=__HIVE_DEFAULT_PARTITION__")
    rows.withColumnRenamed("sale_day", "day").write.partitionBy("day").parquet(f"{scratch}/landed/lines/batch_id=0")
    days = sorted(r["sale_day"] for r in rows.select("sale_day").distinct().collect())
    for some in (days[:1], days[-1:], [days[0], days[-1], dt.date(1999, 1, 1)], []):
        assert landed(spark, scratch, some)[0].count() == 2 * rows.filter(F.col("sale_day").isin(some)).count()
