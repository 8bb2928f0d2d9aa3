"""Line-level preparation: typed period lines with channels and receipt keys.

Everything here is a narrow projection or filter over the scan, so it fuses
into the scan's whole-stage code-generated stage and never shuffles.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillscore.functions import parsing as P
from tillscore.sources.lines import LINE_KEY, copies_once, current_lines, superseded_uploads

CHANNELS = ("REGULAR", "DELIVERY", "DIGITAL", "INSURANCE")
RECEIPT_KEY = ("receipt_no", "branch_name", "pos_no", "sale_date")


def as_date(d: str | dt.date) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d))


def month_prefilter(start: dt.date, end: dt.date, col: str = "sale_date") -> Column:
    """A cheap superset of the period on the raw date text, for the scan.

    Every readable date of the period starts with one of its months as
    ``yyyy-MM`` or ``MM/`` (ending ``/yyyy``); text with surrounding blanks is let
    through for the exact check.  Prefix tests need no parsing, and Parquet can
    skip row groups on them.
    """
    c = F.col(col)
    cond = c.startswith(" ") | c.endswith(" ")
    y, m = start.year, start.month
    while (y, m) <= (end.year, end.month):
        cond = cond | c.startswith(f"{y:04d}-{m:02d}") | (c.startswith(f"{m:02d}/") & c.endswith(f"/{y:04d}"))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return cond


def period_predicate(start: str | dt.date, end: str | dt.date, ts: Column | None = None,
                     whole_end_day: bool = False) -> Column:
    """``start 00:00 <= sale time <= end 00:00``: timed sales later on the end day drop out.

    ``whole_end_day`` keeps the whole end day instead; lines with an unreadable
    date never match.  On the raw ``sale_date`` text the exact test is preceded
    by ``month_prefilter``.
    """
    if ts is None:
        last = as_date(end) + dt.timedelta(days=1) if whole_end_day else as_date(end)
        pre = month_prefilter(as_date(start), last)
        return pre & period_predicate(start, end, P.sale_timestamp("sale_date"), whole_end_day)
    lo = F.lit(dt.datetime.combine(as_date(start), dt.time())).cast("timestamp_ntz")
    if whole_end_day:
        hi = F.lit(dt.datetime.combine(as_date(end) + dt.timedelta(days=1), dt.time())).cast("timestamp_ntz")
        return (ts >= lo) & (ts < hi)
    hi = F.lit(dt.datetime.combine(as_date(end), dt.time())).cast("timestamp_ntz")
    return (ts >= lo) & (ts <= hi)


def with_sale_time(lines: DataFrame) -> DataFrame:
    """Adds ``sale_ts`` and replaces the text ``sale_date`` by its calendar day."""
    ts = P.sale_timestamp("sale_date")
    others = [F.col(c) for c in lines.columns if c != "sale_date"]
    return lines.select(*others, ts.alias("sale_ts"), F.to_date(ts).alias("sale_date"))


def period_lines(pos_lines: DataFrame, sales_uploads: DataFrame, start, end,
                 whole_end_day: bool = False) -> DataFrame:
    """Current lines of the period with ``sale_ts`` and the day ``sale_date``."""
    pred = period_predicate(start, end, whole_end_day=whole_end_day)
    return with_sale_time(current_lines(pos_lines, sales_uploads, line_filter=pred))


SCORING_COLUMNS = ("upload_id", "line_no", "full_name", "emp_code", "position_name", "branch_name", "pos_no",
                   "receipt_no", "sale_hour")
TYPED_COLUMNS = (*SCORING_COLUMNS, "sale_ts", "sale_date", "price", "qty", "in_regular", "in_delivery", "in_digital",
                 "in_insurance", "normal_delivery", "real_item", "shift")


def typed_current_lines(pos_lines: DataFrame, sales_uploads: DataFrame, line_filter: Column | None = None,
                        columns: tuple[str, ...] = TYPED_COLUMNS) -> DataFrame:
    """Current lines, already typed and narrowed to their key and the given columns.

    The parsed columns (time, day, amounts, channel and fee flags, shift) are
    computed before copies of a line are compared.  Copies are identical rows, so
    their parsed values are identical too.
    """
    lines = pos_lines if line_filter is None else pos_lines.filter(line_filter)
    return typed_once(lines.join(superseded_uploads(sales_uploads), "upload_id", "left_anti"), columns)


def typed_once(pos_lines: DataFrame, columns: tuple[str, ...] = TYPED_COLUMNS) -> DataFrame:
    """Stored lines typed and narrowed to their key and the given columns, copies of a line once."""
    return copies_once(pos_lines, lambda some: typed_lines(with_sale_time(some)).select(*dict.fromkeys((*LINE_KEY, *columns))))


def typed_period_lines(pos_lines: DataFrame, sales_uploads: DataFrame, start, end,
                       whole_end_day: bool = False, columns: tuple[str, ...] = TYPED_COLUMNS) -> DataFrame:
    """Typed current lines of the period (see ``typed_current_lines``)."""
    period = period_predicate(start, end, whole_end_day=whole_end_day)
    return typed_current_lines(pos_lines, sales_uploads, period, columns)


def typed_lines(lines: DataFrame) -> DataFrame:
    """Adds the parsed amounts, channel flags, fee flags and shift of each line.

    Expects ``sale_date`` already converted to a day (``with_sale_time``).
    """
    grp = P.customer_group_key("customer_group")
    flags = P.channel_flags(grp)
    return lines.select(
        "*",
        P.line_price("sales_price").alias("price"),
        P.line_qty("quantity").alias("qty"),
        grp.alias("grp"),
        *[flags[c].alias(f"in_{c.lower()}") for c in CHANNELS],
        grp.contains("NORMAL DELIVERY").alias("normal_delivery"),
        P.is_real_item("material_desc").alias("real_item"),
        P.classify_shift("sale_hour").alias("shift"),
    )


def receipt_key() -> Column:
    """A receipt: number, branch, till and day; NULL parts are ordinary values."""
    return F.struct(*[F.col(c) for c in RECEIPT_KEY])


def mark_fee_only(lines: DataFrame) -> DataFrame:
    """Adds ``excluded`` to typed period lines: normal-delivery lines of fee-only receipts.

    A receipt keeps its fee lines when any of its lines (any employee, name or
    group) is a real item.  The receipt flag is a grouped ``bool_or`` with
    map-side partial aggregation, joined back on the receipt key; adaptive
    execution splits a receipt key that is heavily skewed on the line side.
    """
    rec = lines.groupBy(*RECEIPT_KEY).agg(F.bool_or("real_item").alias("receipt_has_real"))
    out = lines.join(rec, [lines[c].eqNullSafe(rec[c]) for c in RECEIPT_KEY], "inner")
    out = out.select(lines["*"], "receipt_has_real")
    return out.withColumn("excluded", F.col("normal_delivery") & ~F.col("receipt_has_real"))
