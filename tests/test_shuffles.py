"""Jobs over all lines shuffle few of them; every line is made up for the tests."""

import datetime as dt

import pytest

from example import EXAMPLE, lines_df, tier_rows_df, uploads_df
from tillscore.plans import history_jobs, lines, reports
from tillscore.sources.lines import current_lines

COPIES = 200


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A data folder whose lines are all different but for a line stored twice."""
    root = str(tmp_path_factory.mktemp("data"))
    rows = [(*row[:5], str(n), *row[6:]) for n in range(COPIES) for row in EXAMPLE]
    once = lines_df(spark, rows)
    once.unionByName(once.filter("line_no = 70")).write.parquet(f"{root}/pos_lines.parquet")
    uploads_df(spark).write.parquet(f"{root}/sales_uploads.parquet")
    tier_rows_df(spark).write.parquet(f"{root}/tier_rows.parquet")
    return root


def shuffled_rows(df):
    """Runs the plan and adds up the rows that its shuffles wrote."""
    df.collect()
    counts = {}  # an exchange that is read twice counts once

    def below(node):
        name = node.getClass().getSimpleName()
        if name == "AdaptiveSparkPlanExec":
            return below(node.executedPlan())
        if name.endswith("QueryStageExec"):
            return below(node.plan())
        own = node.metrics().get("shuffleRecordsWritten")
        if own.isDefined():
            counts[own.get().id()] = own.get().value()
        children = node.children()
        for i in range(children.size()):
            below(children.apply(i))

    below(df._jdf.queryExecution().executedPlan())
    return sum(counts.values())


@pytest.mark.parametrize("job", [lines.current_lines_job, history_jobs.save_snapshot])
def test_lines_stored_once_stay_in_place(spark, folder, job):
    assert shuffled_rows(job(spark, folder)) < COPIES * len(EXAMPLE) / 4


@pytest.mark.parametrize("job", [reports.monthly_scorecards])
def test_lines_are_shuffled_once(spark, folder, job):
    assert shuffled_rows(job(spark, folder)) < COPIES * len(EXAMPLE) * 1.5


def test_copies_of_a_line_count_once(spark):
    """Up to five copies, neighbouring numbers, an upload without numbers and a line that differs from its namesake."""
    base = lines_df(spark, EXAMPLE * 15)
    some = base
    for n, numbers in enumerate(((3, 4, 64), (4, 64, 65), (64, 128, 129), (64,))):
        some = some.unionByName(base.filter(base.line_no.isin(*numbers)))
    blank = lines_df(spark, EXAMPLE[:1], 2).selectExpr("upload_id", "CAST(NULL AS BIGINT) AS line_no", *base.columns[2:])
    other = lines_df(spark, EXAMPLE[1:2], 1)  # line 1 of upload 1 again, with other values
    got = current_lines(some.unionByName(blank).unionByName(blank).unionByName(other), uploads_df(spark))
    expected = base.unionByName(blank).unionByName(other)
    assert sorted(map(str, got.collect())) == sorted(map(str, expected.collect()))
