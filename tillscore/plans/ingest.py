"""Jobs that read raw uploaded exports into the conformed line table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillscore.sources import exports as X
from tillscore.sources.tables import Tables


def bound_exports(spark: SparkSession, data_dir: str, ending: str) -> DataFrame:
    return X.export_rows(X.of_type(Tables(spark, data_dir).export_files, ending))


def ingest_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of every usable CSV export, any header layout and encoding, one conformed table."""
    return X.conformed_lines(bound_exports(spark, data_dir, ".csv"))


def rejected_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """CSV exports that cannot be scored, with the required columns they lack."""
    return X.rejected_files(bound_exports(spark, data_dir, ".csv")).select("file_id", "file_name", "missing")


def ingest_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of every usable .xlsx workbook, in the same conformed layout as the CSV exports."""
    return X.conformed_lines(bound_exports(spark, data_dir, ".xlsx"))


def rejected_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Workbooks that cannot be scored: missing required columns or not readable."""
    return X.rejected_files(bound_exports(spark, data_dir, ".xlsx")).select("file_id", "file_name", "missing")


def write_ingested(spark: SparkSession, data_dir: str, out_path: str, rejected_path: str) -> None:
    """Conforms every export (CSV and workbook) and appends new files to the lines table."""
    X.write_conformed(X.export_rows(Tables(spark, data_dir).export_files), out_path, rejected_path)
