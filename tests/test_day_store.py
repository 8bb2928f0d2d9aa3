"""The sales table by day, fed upload by upload; all lines are made up for the tests."""

import datetime as dt
import os

from pyspark.sql import functions as F

from compare import rows_equal
from example import EXAMPLE, lines_df, uploads_df
from tillscore.plans import day_store, lines, scorecard
from tillscore.sources.tables import read_table

FIRST = (1, "sales.csv", dt.datetime(2024, 2, 2), "tester", dt.date(2024, 1, 1), None)
OTHER = (2, "more.csv", dt.datetime(2024, 2, 3), "tester", dt.date(2024, 1, 1), None)
AGAIN = (3, "sales.csv", dt.datetime(2024, 2, 4), "tester", dt.date(2024, 1, 1), None)


def days_on_disk(root):
    return {d: sorted(os.listdir(f"{root}/days/{d}")) for d in os.listdir(f"{root}/days") if d.startswith("sale_date=")}


def test_uploads_replace_and_add_in_any_order(spark, scratch):
    moved = [("2024-03-09", *EXAMPLE[0][1:]), *EXAMPLE[1:3], ("no date", *EXAMPLE[3][1:])]
    pos = lines_df(spark, EXAMPLE).unionByName(lines_df(spark, [EXAMPLE[6]], 2)).unionByName(lines_df(spark, moved, 3))
    pos = pos.unionByName(lines_df(spark, EXAMPLE[:1], 77))  # an upload that isn't listed
    tables = []
    for n, order in enumerate(([FIRST, OTHER, AGAIN], [AGAIN, OTHER, FIRST])):
        root = f"{scratch}/{n}"
        for upload in order:
            ids = [upload[0], 77]
            before = days_on_disk(root) if os.path.exists(root) else {}
            day_store.apply_uploads(pos.filter(F.col("upload_id").isin(ids)), uploads_df(spark, [upload]), root)
            day_store.apply_uploads(pos.filter(F.col("upload_id").isin(ids)), uploads_df(spark, [upload]), root)
            if upload is OTHER:  # it holds lines of one day only
                changed = {d for d, files in days_on_disk(root).items() if before.get(d) != files}
                assert changed == {"sale_date=2024-01-01"}
        tables.append(sorted(map(tuple, day_store.read_days(spark, root).collect()), key=str))
    assert tables[0] == tables[1]
    assert sorted((r[0], r[1], str(r[2])) for r in tables[0]) == [
        (2, 1, "2024-01-01"), (3, 1, "2024-03-09"), (3, 2, "2024-01-01"), (3, 3, "2024-01-02"), (3, 4, "None"), (77, 1, "2024-01-01")]


def test_a_stopped_upload_is_invisible(spark, scratch):
    day_store.apply_uploads(lines_df(spark), uploads_df(spark), scratch)
    spark.read.parquet(f"{scratch}/days").withColumns({"upload_id": F.lit(9), "attempt": F.lit("stopped")}).write.mode(
        "append").partitionBy("sale_date").parquet(f"{scratch}/days")
    assert day_store.read_days(spark, scratch).count() == len(EXAMPLE)


def test_stored_days_score_like_the_lines(spark, sf0001, scratch):
    pos, uploads, tiers = (read_table(spark, sf0001, t) for t in ("pos_lines", "sales_uploads", "tier_rows"))
    day_store.apply_uploads(pos, uploads, scratch)
    got, expected = day_store.score_days(spark, scratch, tiers), scorecard.score_period(spark, sf0001)
    ok, msg = rows_equal(got.collect(), [tuple(r) for r in expected.collect()], got.columns)
    assert ok, msg
    assert day_store.read_days(spark, scratch).count() == lines.current_lines_job(spark, sf0001).count()
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(sale_date" in plan
