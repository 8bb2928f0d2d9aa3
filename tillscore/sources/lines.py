"""Current sales lines: the resolved input of every scoring job.

A sales export can be uploaded again under the same file name (a corrected
re-export); the latest upload of a file name replaces every earlier one whole.
A loader retry can also store a line twice; the copies are identical, so each
(upload_id, line_no) counts once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LINE_COLUMNS = ("upload_id", "line_no", "sale_date", "full_name", "emp_code", "position_name",
                "branch_name", "pos_no", "receipt_no", "sales_price", "quantity",
                "customer_group", "material_desc", "sale_hour")

LINE_KEY = ("upload_id", "line_no")


def upload_status(sales_uploads: DataFrame) -> DataFrame:
    """Each upload with ``superseded``: a later upload of its file name is current.

    The latest ``uploaded_at`` of a file name wins, ties going to the larger
    upload_id.  The window is partitioned by file name, a key that is small
    and grows with the number of exports, not with their lines.
    """
    w = Window.partitionBy("file_name").orderBy(F.desc("uploaded_at"), F.desc("upload_id"))
    return sales_uploads.withColumn("superseded", F.row_number().over(w) > 1)


def superseded_uploads(sales_uploads: DataFrame) -> DataFrame:
    """upload_id of every upload replaced by a later one of the same file name (ids are unique)."""
    return upload_status(sales_uploads).filter("superseded").select("upload_id")


def copies_once(lines: DataFrame, narrow: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows that ``narrow`` makes of ``lines``, those of a line stored several times once.

    ``narrow`` selects or derives columns row by row and keeps the line's key.  Few lines are stored
    twice, so only these are shuffled.  They are found by their numbers: 64 neighbouring ones
    of an upload share a word with a bit for each, which ``bit_or`` sets for lines seen at all and ``bit_xor``
    for those seen an odd number of times.  Where the two don't explain the word's count of rows (a line came
    three times or has no number), and where two words' hashes clash, more lines are compared than need be.
    """
    lines = lines.withColumns({
        "__word": F.expr("xxhash64(upload_id, line_no div 64)"),
        "__bit": F.expr("shiftleft(1L, CAST(pmod(line_no, 64) AS INT))")})
    words = lines.groupBy("__word").agg(
        F.count(F.lit(1)).alias("n"), F.bit_or("__bit").alias("seen"), F.bit_xor("__bit").alias("odd"))
    again = F.expr("CASE WHEN n = bit_count(seen) + bit_count(seen & ~odd) THEN seen & ~odd ELSE -1L END")
    # A few bytes for each line stored twice, at most a word for every 64 lines.
    words = F.broadcast(words.select("__word", again.alias("__again")).filter("__again != 0"))
    repeated = F.expr("__again IS NOT NULL AND coalesce(__again & __bit != 0, true)")
    single = lines.join(words, "__word", "left").filter(~repeated).drop("__word", "__bit", "__again")
    several = lines.join(words, "__word").filter(repeated).drop("__word", "__bit", "__again")
    return narrow(single).unionByName(narrow(several).distinct())


def current_lines(pos_lines: DataFrame, sales_uploads: DataFrame, line_filter: Column | None = None,
                  columns: tuple[str, ...] = LINE_COLUMNS) -> DataFrame:
    """Lines of current uploads, each (upload_id, line_no) once, values unchanged.

    Lines whose upload is missing from ``sales_uploads`` stay (an anti join keeps
    them).  ``line_filter`` is applied before de-duplication: copies are identical,
    so filtering first is equivalent.  Only the line's key and the ``columns`` asked for
    are returned.
    """
    lines = pos_lines.select(*LINE_COLUMNS)
    if line_filter is not None:
        lines = lines.filter(line_filter)
    lines = lines.join(superseded_uploads(sales_uploads), "upload_id", "left_anti")
    return copies_once(lines, lambda some: some.select(*dict.fromkeys((*LINE_KEY, *columns))))


def upload_lines(pos_lines: DataFrame, upload_id: int | None = None) -> DataFrame:
    """Every stored line of one upload (or of all uploads), each line_no once.

    Used to replay an upload whether or not it is still current.
    """
    lines = pos_lines.select(*LINE_COLUMNS)
    if upload_id is not None:
        lines = lines.filter(F.col("upload_id") == F.lit(upload_id))
    return copies_once(lines, lambda some: some.select(*LINE_COLUMNS))
