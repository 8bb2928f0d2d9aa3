"""Consecutive 1-based positions over a total order, without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.  A
position is instead the number of rows whose leading sort keys come earlier, plus
the row's own number among rows that share those keys.  The first part comes from a
small table of counts per leading keys, the second from a window on them.  Both
depend on values only, never on how Spark happened to partition the rows, so lost
tasks and repeated runs give the same positions, and nothing is kept between runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_position(df: DataFrame, order: list[str], name: str = "position", group: tuple[str, ...] = (),
                  lead: int = 1) -> DataFrame:
    """Adds ``name``: the 1-based position of each row in ``order`` within its ``group``.

    ``order`` lists column names, most important first; a leading ``-`` sorts downwards.
    NULLs count as smallest.  It must be a total order within a group (end it with a
    unique key) for positions to be deterministic.  The first ``lead`` keys are counted:
    choose them so that they have few distinct values and few rows share them all.
    """
    keys = [k.removeprefix("-") for k in order]
    sort = [F.desc(k) if o.startswith("-") else F.asc(k) for o, k in zip(order, keys)]
    shared = [*group, *keys[:lead]]
    earlier = Window.partitionBy(*group).orderBy(*sort[:lead]).rowsBetween(Window.unboundedPreceding, -1)
    starts = (df.groupBy(*shared).agg(F.count(F.lit(1)).alias("__n"))
              .select(*[F.col(k).alias(f"__{k}") for k in shared],
                      F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__start")))
    own = Window.partitionBy(*shared).orderBy(*(sort[lead:] or sort[-1:]))
    numbered = df.withColumn("__own", F.row_number().over(own))
    out = numbered.join(starts, [F.col(k).eqNullSafe(F.col(f"__{k}")) for k in shared])
    return out.select(*df.columns, (F.col("__start") + F.col("__own")).cast("bigint").alias(name))
