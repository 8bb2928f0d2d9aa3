"""Scoring requests: raw uploaded files to ranked scorecards, many requests in one plan.

A request brings a sales export, a period, and optionally an evaluation and a push sheet
with a switch each.  What differs between requests is data, not code: the period and the
switches are columns, and so are the export columns that a file doesn't have.  Every
step is keyed by the request, so requests never mix and the largest one spreads over many tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscore.operators import scoring as S
from tillscore.operators.period import typed_lines, with_sale_time
from tillscore.sources import archive as A
from tillscore.sources import exports as X
from tillscore.sources.tables import Tables

KEY = ("request_id",)
RULE_SET = 3


def bound_side_sheets(requests: DataFrame) -> DataFrame:
    """Rows of the uploaded side sheets, enabled or not (see ``exports.read_files``)."""
    files = requests.select("request_id", F.inline(F.array(*[
        F.struct(F.lit(kind).alias("kind"), F.col(f"{prefix}_name").alias("file_name"), F.col(f"{prefix}_file").alias("content"))
        for kind, prefix in (("evaluation", "eval"), ("push", "push"))])))
    return X.read_files(files.filter("content IS NOT NULL"), X.SIDE_SHEETS)


def bound_sales(requests: DataFrame) -> DataFrame:
    """Rows of the requests' sales exports (see ``exports.read_files``)."""
    return X.read_files(requests.select("request_id", F.lit("sales").alias("kind"), F.col("sales_name").alias("file_name"),
                                        F.col("sales_file").alias("content")), X.SALES)


def side_sheet_rows(bound: DataFrame) -> DataFrame:
    return X.data_rows(bound).select("request_id", F.col("kind").alias("sheet"), F.col("line_no").alias("sheet_row"),
                                     *X.columns_of(X.SIDE_SHEETS))


def ingest_side_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of the evaluation and push sheets uploaded with scoring requests, cells as text."""
    columns = ("emp_code", "emp_name", "branch", "performance", "customer_service", "knowledge", "item_code",
               "item_name", "quantity")
    return side_sheet_rows(bound_side_sheets(Tables(spark, data_dir).scoring_requests)).select(
        "request_id", "sheet", "sheet_row", *columns)


def rejected_side_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uploaded side sheets that cannot be used, with the columns that each one lacks."""
    return X.rejected_files(bound_side_sheets(Tables(spark, data_dir).scoring_requests)).select(
        "request_id", F.col("kind").alias("sheet"), "file_name", "missing")


def request_lines(sales: DataFrame, requests: DataFrame) -> DataFrame:
    """Typed lines of each request's own period.

    A file without a date column puts every line in the period; one without item
    descriptions has no real items, so all its normal-delivery lines are excluded.
    """
    periods = requests.select("request_id", "date_from", "date_to")
    lines = with_sale_time(X.data_rows(sales).join(periods, "request_id"))
    inside = F.col("sale_ts").between(F.col("date_from").cast("timestamp_ntz"), F.col("date_to").cast("timestamp_ntz"))
    lines = lines.filter(inside | F.array_contains("lacks", "sale_date"))
    typed = typed_lines(lines).withColumn("upload_id", F.col("request_id"))
    return typed.withColumn("real_item", F.col("real_item") & ~F.array_contains("lacks", "material_desc"))


def score_requests(requests: DataFrame, sales: DataFrame, sheets: DataFrame, tier_rows: DataFrame,
                   rule_set: int = RULE_SET) -> DataFrame:
    """Ranked scorecards, one per request, from bound sales rows and side-sheet rows.

    A request whose enabled sheet has no usable rows is not scored, nor is one without usable sales lines.
    """
    filled = sheets.groupBy("request_id").agg(*[F.bool_or(F.col("sheet") == s).alias(s) for s in X.SIDE_SHEETS])
    switches = requests.select("request_id", "date_from", "date_to", "enable_eval", "enable_push")
    ready = switches.join(filled, "request_id", "left").filter(
        "(NOT enable_eval OR coalesce(evaluation, false)) AND (NOT enable_push OR coalesce(push, false))")

    def extras(profile: DataFrame) -> DataFrame:
        points = S.side_sheet_points(profile, sheets, tier_rows, rule_set, KEY).join(switches, "request_id")
        return points.withColumns({f"{p}_pts": F.when(F.col(f"enable_{p}"), F.col(f"{p}_pts")).otherwise(0)
                                   for p in ("eval", "push")})

    card = S.score_typed_lines(request_lines(sales, ready), tier_rows, rule_set, extras, KEY)
    return card.select("request_id", *S.SCORECARD_COLUMNS)


def run_scoring_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scorecards of all scoring requests, each made from its own raw files and scored alone."""
    t = Tables(spark, data_dir)
    sheets = side_sheet_rows(bound_side_sheets(t.scoring_requests))
    return score_requests(t.scoring_requests, bound_sales(t.scoring_requests), sheets, t.tier_rows)


def refusals(requests: DataFrame, sales: DataFrame, side_sheets: DataFrame) -> DataFrame:
    """Requests that cannot be scored, with every reason in words.

    ``sales`` and ``side_sheets`` are bound files; only their rows without data matter here.
    """
    def problem(file: str) -> Column:
        lacks = F.concat(F.lit(f"{file} lacks "), F.array_join("missing", ", "))
        return (F.when(F.array_contains("missing", X.UNREADABLE), f"{file} cannot be read")
                .when(F.size("missing") > 0, lacks).otherwise(f"{file} has no data rows"))

    wanted = requests.selectExpr("request_id", "stack(3, 'sales', true, sales_file IS NOT NULL, "
                                 "'evaluation', enable_eval, eval_file IS NOT NULL, "
                                 "'push', enable_push, push_file IS NOT NULL) AS (kind, needed, sent)").filter("needed")
    flawed = None
    for files in (sales, side_sheets):
        # A sales file without lines is scored, as an empty scorecard.
        flaws = files.filter("line_no IS NULL AND (kind <> 'sales' OR size(missing) > 0)").select("request_id", "kind", "missing")
        flawed = flaws if flawed is None else flawed.unionByName(flaws)
    flawed = wanted.join(flawed, ["request_id", "kind"], "left").filter("NOT sent OR missing IS NOT NULL")
    file = F.concat("kind", F.when(F.col("kind") == "sales", " file").otherwise(" sheet"))
    reason = F.when(~F.col("sent"), F.concat(file, F.lit(" is missing")))
    for kind, name in (("sales", "sales file"), ("evaluation", "evaluation sheet"), ("push", "push sheet")):
        reason = reason.when(F.col("kind") == kind, problem(name))
    return flawed.groupBy("request_id").agg(F.array_join(F.sort_array(F.collect_list(reason)), "; ").alias("reason"))


def refused_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring requests that were refused, each with its reasons."""
    requests = Tables(spark, data_dir).scoring_requests
    return refusals(requests, bound_sales(requests), bound_side_sheets(requests))


def kept_by_request(rows: DataFrame, path: str) -> DataFrame:
    """Writes rows into one folder per request, replacing only theirs, and reads them back."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("request_id").parquet(path)
    ids = rows.select("request_id").distinct()
    return rows.sparkSession.read.schema(rows.schema).parquet(path).join(ids, "request_id", "left_semi")


def process_requests(spark: SparkSession, data_dir: str, root: str, first_run_id: int, saved_at: dt.datetime) -> None:
    """Scores all new requests and archives each as a run of its own, numbered first_run_id + request_id.

    Below ``root``: ``sales`` and ``side_sheets`` keep the lines of each request's files as read,
    ``refused`` says why a request was not scored, ``archive`` holds the runs.  Files are decoded once.
    A restart works on the requests that have no run yet and replaces what an earlier attempt left.
    """
    t = Tables(spark, data_dir)
    done = A.committed_runs(spark, f"{root}/archive").select((F.col("run_id") - first_run_id).alias("request_id"))
    requests = t.scoring_requests.join(done, "request_id", "left_anti")
    sales = kept_by_request(bound_sales(requests), f"{root}/sales")
    sheets = kept_by_request(bound_side_sheets(requests), f"{root}/side_sheets")
    kept_by_request(refusals(requests, sales, sheets), f"{root}/refused")
    periods = requests.select("request_id", *[F.col(c).cast("string") for c in ("date_from", "date_to")])
    cards = score_requests(requests, sales, side_sheet_rows(sheets), t.tier_rows).join(periods, "request_id")
    A.append_runs(A.archive_rows(cards, F.col("request_id") + first_run_id, saved_at, F.col("date_from"), F.col("date_to")),
                  f"{root}/archive")
