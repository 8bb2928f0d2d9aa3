"""Streaming ingestion of sales lines and uploads, and the reports kept up to date from it.

``pos_lines`` and ``sales_uploads`` arrive as streams of appended rows; a line may
arrive before the row of its upload.  The stream only *lands* rows: each
micro-batch writes its lines and uploads into folders named by batch id, with
an overwrite of that batch's folder, so a batch replayed after a restart
replaces its own output and nothing is lost or repeated.  The checkpoint
records which input files each batch consumed.

The current-lines table is then the landed rows resolved by the same rule the
batch jobs use (latest upload of a file name wins, retry copies count once), so
the resolved table never holds a line twice and does not depend on arrival
order.  Reports recompute only what a batch touched: the sale days of its lines
and of the uploads it superseded, or the scoring period.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscore.functions import parsing as P
from tillscore.sources.lines import LINE_COLUMNS, current_lines, upload_status
from tillscore.sources.tables import SCHEMAS, stored_table

LINE_SCHEMA = ("upload_id bigint, line_no bigint, sale_date string, full_name string, emp_code string, "
               "position_name string, branch_name string, pos_no string, receipt_no string, sales_price string, "
               "quantity string, customer_group string, material_desc string, sale_hour string")
UPLOAD_SCHEMA = SCHEMAS["sales_uploads"]
# ``sale_day`` stands in the files of reports by day, ``day`` in the folder names of lines that landed by day.
LANDED_SCHEMA = f"{LINE_SCHEMA}, sale_day date, day date"


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder (``spark.checkpoint.dir``).

    A local session without one gets a fresh scratch folder as its checkpoint
    directory; a cluster session must name shared storage.
    """
    sc = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at storage shared by all executors")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillscore-ckpt-"))
        base = sc.getCheckpointDir()
    return base


def state_root(spark: SparkSession, name: str, source: str) -> str:
    """Folder for a stream's checkpoint and landed rows under ``spark.checkpoint.dir``.

    The folder is keyed by the job name and its source folder, so re-running the
    job resumes from its checkpoint.  A local session without the setting gets a
    fresh scratch folder; a cluster session must name shared storage.
    """
    base = checkpoint_dir(spark)
    tag = hashlib.sha1(source.encode()).hexdigest()[:12]
    return f"{base.rstrip('/')}/{name}-{tag}"


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def _stream(spark: SparkSession, folder: str, table: str, schema: str, max_files: int | None) -> DataFrame:
    """A stream of the table's files: ``<folder>/<table>.parquet`` as one file or a folder of parts."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    path = f"{folder.rstrip('/')}/{table}.parquet"
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(folder)


def tagged_stream(spark: SparkSession, lines_dir: str, uploads_dir: str, max_files: int | None = None) -> DataFrame:
    """Both input streams in one: each row is a line or an upload (``kind``)."""
    lines = _stream(spark, lines_dir, "pos_lines", LINE_SCHEMA, max_files).withColumn("kind", F.lit("line"))
    ups = _stream(spark, uploads_dir, "sales_uploads", UPLOAD_SCHEMA, max_files).withColumn("kind", F.lit("upload"))
    return lines.unionByName(ups, allowMissingColumns=True)


def land_batch(batch: DataFrame, batch_id: int, root: str, by_day: bool = False) -> tuple[DataFrame, DataFrame]:
    """Writes one micro-batch's lines and uploads to its own folders (replaced on replay).

    ``by_day`` notes each line's sale day, for reports that recompute single days.
    """
    lines = batch.filter(F.col("kind") == "line").select(*LINE_COLUMNS)
    ups = batch.filter(F.col("kind") == "upload").select("upload_id", "file_name", "uploaded_at", "uploaded_by",
                                                         "period_from", "period_to")
    folder = f"{root}/landed/lines/batch_id={batch_id}"
    if by_day:
        # Exports are in order of time, so most parts of a file hold few days and can be skipped for others.
        lines = lines.withColumn("sale_day", F.to_date(P.sale_timestamp("sale_date")))
    # All in the partition without a day: lines are written where they are read, neither shuffled nor sorted.
    lines.write.mode("overwrite").parquet(f"{folder}/day=__HIVE_DEFAULT_PARTITION__")
    ups.write.mode("overwrite").parquet(f"{root}/landed/uploads/batch_id={batch_id}")
    spark = batch.sparkSession
    # A batch may hold lines or uploads only: the schemas are known, not read from the files.
    return (spark.read.schema(LANDED_SCHEMA).parquet(folder),
            spark.read.schema(UPLOAD_SCHEMA).parquet(f"{root}/landed/uploads/batch_id={batch_id}"))


def landed(spark: SparkSession, root: str, days: list[dt.date] | None = None) -> tuple[DataFrame, DataFrame]:
    """All landed lines and uploads so far (empty frames before the first batch), or only lines of the given sale days."""
    lines = stored_table(spark, f"{root}/landed/lines", LANDED_SCHEMA)
    if days is not None:
        # Whole folders are left out by ``day``, parts of files by ``sale_day``.
        lines = of_days(lines, "day", days).unionByName(of_days(lines.filter("day IS NULL"), "sale_day", days))
    return lines.select(*LINE_COLUMNS), stored_table(spark, f"{root}/landed/uploads", UPLOAD_SCHEMA)


def of_days(lines: DataFrame, column: str, days: list[dt.date]) -> DataFrame:
    """Lines whose ``column`` is one of ``days``.

    Late lines lie far from the others, so the scan gets a range for each stretch of days, not one over all.
    """
    stretches = []
    for day in sorted(days):
        if stretches and day - stretches[-1][1] <= dt.timedelta(days=31):
            stretches[-1][1] = day
        else:
            stretches.append([day, day])
    near = F.lit(False)
    for first, last in stretches:
        near = near | F.col(column).between(F.lit(first), F.lit(last))
    return lines.filter(near & F.col(column).isin(days))


def resolved_lines(spark: SparkSession, root: str) -> DataFrame:
    """The current-lines table of everything landed so far."""
    lines, ups = landed(spark, root)
    return current_lines(lines, ups).select(*LINE_COLUMNS)


def run(spark: SparkSession, lines_dir: str, uploads_dir: str, root: str, on_batch=None,
        max_files: int | None = None, by_day: bool = False) -> None:
    """Processes every available input file in micro-batches, then stops.

    ``on_batch(batch_lines, batch_uploads, batch_id)`` runs after a batch is
    landed; it must be idempotent, as a batch can be replayed after a restart.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        new_lines, new_ups = land_batch(batch, batch_id, root, by_day)
        if on_batch is not None:
            on_batch(new_lines, new_ups, batch_id)

    q = (tagged_stream(spark, lines_dir, uploads_dir, max_files).writeStream.foreachBatch(handle)
         .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()


def touched_days(spark: SparkSession, root: str, new_lines: DataFrame, new_ups: DataFrame) -> list[dt.date]:
    """Sale days whose results a batch can change: days of its lines and of lines it superseded.

    At most the calendar days of the data.
    """
    lines, ups = stored_table(spark, f"{root}/landed/lines", LANDED_SCHEMA), landed(spark, root)[1]
    files = new_ups.select("file_name").distinct()
    replaced = (upload_status(ups).join(files, "file_name").filter("superseded").select("upload_id"))
    old = lines.join(replaced, "upload_id")
    days = new_lines.unionByName(old.select(*new_lines.columns)).select(F.coalesce("day", "sale_day").alias("day"))
    return [row["day"] for row in days.filter("day IS NOT NULL").distinct().collect()]


def period_touched(new_lines: DataFrame, new_ups: DataFrame, start: str, end: str) -> bool:
    """Whether a batch can change a period's results (a probe of at most one row)."""
    lo, hi = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
    day = F.to_date(P.sale_timestamp("sale_date"))
    hit = new_lines.filter(day.between(F.lit(lo), F.lit(hi))).limit(1).count() > 0
    return hit or new_ups.limit(1).count() > 0
