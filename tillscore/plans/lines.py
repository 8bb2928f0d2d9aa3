"""Line-level jobs: the parsed and derived columns of sales lines.

These expose, one table each, the steps the scoring jobs run on every line:
resolving current lines, parsing amounts and dates, receipt keys, channels,
fee-only receipts and the dictionaries of codes, job titles and shifts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscore.functions import parsing as P
from tillscore.operators.period import (RECEIPT_KEY, TYPED_COLUMNS, mark_fee_only, period_predicate, typed_period_lines,
                                        with_sale_time)
from tillscore.plans.scorecard import PERIOD
from tillscore.sources.lines import LINE_COLUMNS, current_lines, superseded_uploads
from tillscore.sources.tables import Tables


def current(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Current lines with their key and the given columns (all, if none is given)."""
    t = Tables(spark, data_dir)
    return current_lines(t.pos_lines, t.sales_uploads, columns=columns or LINE_COLUMNS)


def current_values(spark: SparkSession, data_dir: str, column: str, name: str) -> DataFrame:
    """The different values of one column of current lines; stored copies of a line add none."""
    t = Tables(spark, data_dir)
    lines = t.pos_lines.join(superseded_uploads(t.sales_uploads), "upload_id", "left_anti")
    return lines.select(F.col(column).alias(name)).distinct()


def current_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current lines: the latest upload of each file name, each line once."""
    return current(spark, data_dir).select(*LINE_COLUMNS)


def write_current_lines(spark: SparkSession, data_dir: str, out_path: str) -> None:
    """Writes the current-lines table, replacing the previous one whole.

    The output is partitioned by upload so a scoring job that replays one upload
    reads one folder.  An overwrite commits through the output committer only when
    every task has finished, so a re-run after a stop writes the same table.
    """
    (current_lines_job(spark, data_dir).repartition("upload_id")
     .write.mode("overwrite").partitionBy("upload_id").parquet(out_path))


def clean_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line total and quantity of every current line as decimals with their defaults."""
    lines = current(spark, data_dir, "sales_price", "quantity")
    return lines.select("upload_id", "line_no", P.line_price("sales_price").alias("price"),
                        P.line_qty("quantity").alias("qty"))


def filter_period(spark: SparkSession, data_dir: str, start: str = PERIOD[0], end: str = PERIOD[1]) -> DataFrame:
    """Period lines with their sale time and calendar day."""
    t = Tables(spark, data_dir)
    lines = current_lines(t.pos_lines, t.sales_uploads, period_predicate(start, end), ("sale_date",))
    return with_sale_time(lines).select("upload_id", "line_no", "sale_ts", "sale_date")


def typed_period(spark: SparkSession, data_dir: str, start: str = PERIOD[0], end: str = PERIOD[1],
                 columns: tuple[str, ...] = TYPED_COLUMNS) -> DataFrame:
    """Typed current lines of the period, each line once (parsed before de-duplication)."""
    t = Tables(spark, data_dir)
    return typed_period_lines(t.pos_lines, t.sales_uploads, start, end, columns=columns)


def receipts(spark: SparkSession, data_dir: str, start: str = PERIOD[0], end: str = PERIOD[1]) -> DataFrame:
    """One row per receipt of the period with its lines, sales, units and staff count."""
    lines = typed_period(spark, data_dir, start, end)
    return lines.groupBy(*RECEIPT_KEY).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("price").cast("decimal(28,4)").alias("sales"),
        F.sum("qty").cast("decimal(28,4)").alias("units"),
        F.count_distinct("full_name").alias("n_employees"))


def tag_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channel membership of every current line from its customer group."""
    grp = P.customer_group_key("customer_group")
    flags = P.channel_flags(grp)
    return current(spark, data_dir, "customer_group").select(
        "upload_id", "line_no", grp.alias("grp"),
        *[flags[c].alias(f"in_{c.lower()}") for c in ("REGULAR", "DELIVERY", "DIGITAL", "INSURANCE")])


def split_fee_only(spark: SparkSession, data_dir: str, start: str = PERIOD[0], end: str = PERIOD[1]) -> DataFrame:
    """Every period line with ``excluded``: a normal-delivery line of a fee-only receipt."""
    return mark_fee_only(typed_period(spark, data_dir, start, end)).select("upload_id", "line_no", "excluded")


def canonical_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical code of each distinct raw staff code of current lines."""
    codes = current_values(spark, data_dir, "emp_code", "raw_code")
    return codes.select("raw_code", P.canonical_code("raw_code").alias("code"))


def normalize_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job name of each distinct raw job title of current lines."""
    titles = current_values(spark, data_dir, "position_name", "raw_title")
    return titles.select("raw_title", P.normalize_job("raw_title").alias("job"))


def classify_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shift of each distinct raw time-of-sale text of current lines."""
    hours = current_values(spark, data_dir, "sale_hour", "raw_hour")
    return hours.select("raw_hour", P.classify_shift("raw_hour").alias("shift"))


def date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest and latest readable sale day of each upload's current lines."""
    lines = with_sale_time(current(spark, data_dir, "sale_date"))
    return lines.groupBy("upload_id").agg(F.min("sale_date").alias("first_day"),
                                          F.max("sale_date").alias("last_day"))
