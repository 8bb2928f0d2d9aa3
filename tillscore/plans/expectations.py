"""The score that an employee's posting leads one to expect: least squares over branch, shift and job.

There are many branches but few shifts and job titles.  Branch effects are therefore taken
out exactly, by comparing everyone with their branch's mean, which leaves a small system of
equations over shifts and titles.  Only that system reaches the driver.  The period is scored
twice, once for the equations and once for the result, so nothing is kept in between.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscore.plans.reports import channel_scores
from tillscore.plans.scorecard import PERIOD


def trait_effects(branches: DataFrame, staff: DataFrame) -> list[tuple[str, float]]:
    """The effect of each shift and job title on the total, branches being equal.

    Traits that never vary within a branch, or only together, leave the equations open; the
    smallest solution is taken, and every solution gives the same expected scores.
    """
    a, b = F.explode("traits").alias("a"), F.explode("traits").alias("b")
    # Traits of one branch, not its employees, are paired: their number is that of titles and shifts.
    within = branches.select("n", "traits", a).select("n", "a", b).select(
        F.col("a.trait").alias("x"), F.col("b.trait").alias("y"), (-F.col("a.n") * F.col("b.n") / F.col("n")).alias("v"))
    together = staff.select(F.explode("has").alias("x"), "has").select("x", F.explode("has").alias("y"), F.lit(1.0).alias("v"))
    matrix = within.unionByName(together).groupBy("x", "y").agg(F.sum("v").alias("v"))
    target = branches.select("n", "total", a).groupBy(F.col("a.trait").alias("x")).agg(
        F.sum(F.col("a.total") - F.col("a.n") * F.col("total") / F.col("n")).alias("v"))
    cells = matrix.unionByName(target.select("x", F.lit(None).cast("string").alias("y"), "v")).collect()
    names = sorted({c["x"] for c in cells})
    at = {name: i for i, name in enumerate(names)}
    left, right = np.zeros((len(names), len(names))), np.zeros(len(names))
    for x, y, v in cells:
        if y is None:
            right[at[x]] = v
        else:
            left[at[x], at[y]] = v
    effects = np.linalg.lstsq(left, right, rcond=1e-10)[0] if names else right
    return [(name, float(e)) for name, e in zip(names, effects)]


def expected_totals(card: DataFrame) -> DataFrame:
    """Scorecard rows with ``expected_score``, the best fit by branch, main shift and job title."""
    has = F.array(F.concat(F.lit("shift "), "main_shift"), F.concat(F.lit("job "), "job_title"))
    staff = card.select("emp_name", "branch", "main_shift", "job_title", "total_score", has.alias("has"))
    traits = staff.select("branch", "total_score", F.explode("has").alias("trait")).groupBy("branch", "trait").agg(
        F.count(F.lit(1)).alias("n"), F.sum("total_score").alias("total"))
    # Everyone has one shift and one job, so a branch's head count is half of its traits'.
    branches = traits.groupBy("branch").agg((F.sum("n") / 2).alias("n"), (F.sum("total") / 2).alias("total"),
                                            F.collect_list(F.struct("trait", "n", "total")).alias("traits"))
    effects = card.sparkSession.createDataFrame(trait_effects(branches, staff), "trait string, effect double")
    usual = traits.join(effects, "trait").groupBy("branch").agg(
        (2 * F.sum(F.col("effect") * F.col("n")) / F.sum("n")).alias("usual"), (F.sum("total") / F.sum("n")).alias("mean"))
    own = staff.withColumn("trait", F.explode("has")).join(effects, "trait").groupBy(
        "emp_name", "branch", "main_shift", "job_title", "total_score").agg(F.sum("effect").alias("own"))
    return own.join(usual, "branch").select("emp_name", "branch", "main_shift", "job_title", "total_score",
                                            (F.col("mean") + F.col("own") - F.col("usual")).alias("expected_score"))


def expected_scores(spark: SparkSession, data_dir: str, start: str = PERIOD[0], end: str = PERIOD[1]) -> DataFrame:
    """Every employee's total next to what their branch, shift and job lead one to expect."""
    return expected_totals(channel_scores(spark, data_dir, start, end))
