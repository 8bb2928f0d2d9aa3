"""Uploaded files (CSV and .xlsx): sales exports and side sheets read into typed-by-name rows.

Files come with several header layouts (English, alternate English, Arabic) and, for CSV,
three encodings (UTF-8, UTF-8 with byte-order mark, Windows-1256).  Each file is one row
holding its whole content, so it is decoded, split and bound inside its own row, once:

* CSV: the content is decoded in the JVM (UTF-8 when the bytes are valid UTF-8, else
  Windows-1256) and split into records and fields by regular expressions that
  understand double-quoted fields.
* Workbooks: an Arrow-batched ``mapInArrow`` reads the first sheet of each ``.xlsx`` (a zip
  of XML parts) in pieces that carry the header along.

A ``Layout`` says which headers a column may have (the first alias present wins, matched
exactly) and which columns a file cannot do without.  Files of several layouts are bound in
one pass.  A file that lacks a required column, or cannot be read, yields no data rows but one
row that names what is missing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillscore.sources.lines import LINE_COLUMNS

# Header aliases of each conformed column, in priority order (first present wins).
HEADER_ALIASES = {
    "sale_date": ("Date", "التاريخ"),
    "full_name": ("Full Name", "Employee Name", "Name", "Salespers."),
    "emp_code": ("Salespers.", "Code", "كود الموظف"),
    "position_name": ("Position Name", "الوظيفة", "Job Title", "Position", "المسمى الوظيفي", "Role"),
    "branch_name": ("Branch Name", "Branch", "الفرع"),
    "pos_no": ("POS no.", "POS", "Terminal", "نقطة البيع", "رقم الكاشير"),
    "receipt_no": ("Reciept.No", "Receipt Number", "Trans.", "Invoice"),
    "sales_price": ("Sales Price", "Gross Sales", "Net Sales", "Price"),
    "quantity": ("Quantity Dimenions", "Quantity", "Qty"),
    "customer_group": ("Z Customer Group",),
    "material_desc": ("Material Description", "Material Desc", "Item Name", "Description"),
    "sale_hour": ("Hour of sale", "Time"),
}
REQUIRED = ("full_name", "receipt_no", "sales_price", "customer_group")


@dataclass(frozen=True)
class Layout:
    """A kind of file: the header aliases of each column, and the columns it must have."""

    headers: dict[str, tuple[str, ...]]
    required: tuple[str, ...]


SALES = {"sales": Layout(HEADER_ALIASES, REQUIRED)}
SIDE_SHEETS = {
    "evaluation": Layout({"emp_code": ("Emp Code",), "emp_name": ("Emp Name",), "branch": ("Branch",),
                          "performance": ("Performance",), "customer_service": ("Customer Service",),
                          "knowledge": ("Knowledge",)},
                         ("emp_code", "emp_name", "performance", "customer_service", "knowledge")),
    "push": Layout({"emp_code": ("Emp Code",), "item_code": ("Item Code",), "item_name": ("Item Name",),
                    "quantity": ("Quantity Dimenions",)}, ("emp_code", "quantity")),
}
UNREADABLE = "unreadable workbook"
# Cell texts read as missing values.
NULL_TOKENS = ("", "NA", "N/A", "NaN", "null")

CONFORMED = tuple(c for c in LINE_COLUMNS if c not in ("upload_id", "line_no"))


# Windows-1256 as a character map: byte b read as ISO-8859-1 is the character chr(b); it stands
# for the character at position b of this string.  Generated from Python's codec, so Spark's
# always-available ISO-8859-1 decoding plus ``translate`` needs no extra charset support.
_LATIN1 = "".join(chr(b) for b in range(256))
_CP1256 = bytes(range(256)).decode("cp1256")


def decoded_text(content: Column) -> Column:
    """File text: UTF-8 when the bytes are valid UTF-8, else Windows-1256; a leading BOM removed."""
    valid = F.is_valid_utf8(content.cast("string"))
    arabic = F.translate(F.decode(content, "ISO-8859-1"), _LATIN1, _CP1256)
    text = F.when(valid, F.decode(content, "UTF-8")).otherwise(arabic)
    return F.regexp_replace(text, r"^\x{FEFF}", "")


# One CSV record: quoted fields, which may hold line breaks, commas, and plain text.
_CSV_RECORD = r'(?:(?<![^,\n])"(?:[^"]++|"")*+"|,|[^,\n]++)++'


def csv_records(text: Column) -> Column:
    """The records of a CSV text, without the line breaks that end them."""
    return F.transform(F.regexp_extract_all(text, F.lit(_CSV_RECORD), 0), lambda r: F.regexp_replace(r, "\r$", ""))


# One CSV field after its comma: a double-quoted field (quotes doubled inside) or plain text up
# to the next comma.  The line gets a leading comma, so every match consumes its comma and an
# empty field is never a zero-length match.  Possessive quantifiers keep long fields linear.
_CSV_FIELD = r',("(?:[^"]++|"")*+"|[^,]*+)'


def csv_fields(line: Column) -> Column:
    """The fields of one CSV record as an array, quotes removed and doubled quotes undone."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_CSV_FIELD), 1)
    return F.transform(raw, lambda x: F.when(
        x.startswith('"') & x.endswith('"') & (F.length(x) >= 2),
        F.regexp_replace(F.substring(x, 2, F.length(x) - 2), '""', '"')).otherwise(x))


def columns_of(layouts: dict[str, Layout]) -> tuple[str, ...]:
    """Every column of the layouts, in order, each once."""
    return tuple(dict.fromkeys(c for layout in layouts.values() for c in layout.headers))


def bind(files: DataFrame, layouts: dict[str, Layout]) -> DataFrame:
    """Adds to files with a ``kind`` and a ``header``: the place ``at`` of each column, what is ``missing``.

    ``at`` has NULL for columns that the file doesn't have; ``missing`` names the required
    ones among them.
    """
    def by_kind(pick) -> Column:
        cases = None
        for kind, layout in layouts.items():
            cases = (F.when if cases is None else cases.when)(F.col("kind") == kind, pick(layout))
        return cases

    def place(column: str) -> Column:
        def find(layout: Layout) -> Column:
            return F.coalesce(F.lit(None).cast("bigint"), *[F.nullif(F.array_position("header", alias), F.lit(0))
                                                            for alias in layout.headers.get(column, ())])
        return by_kind(find).cast("int")

    bound = files.withColumn("at", F.struct(*[place(c).alias(c) for c in columns_of(layouts)]))
    lacking = by_kind(lambda layout: F.array_compact(F.array(*[
        F.when(F.col("at")[c].isNull(), F.lit(c)) for c in layout.required])))
    return bound.withColumn("missing", F.when(F.col("header").isNull(), F.array(F.lit(UNREADABLE))).otherwise(lacking))


def read_files(files: DataFrame, layouts: dict[str, Layout]) -> DataFrame:
    """Data rows of uploaded files, each file decoded once and bound within its own row.

    ``files`` has any key columns, ``kind`` (a name in ``layouts``), ``file_name`` and
    ``content``.  Returns the keys, ``kind``, ``file_name``, ``missing``, ``lacks`` (all columns of
    its layout that the file doesn't have), ``line_no`` (from 1) and the layouts' columns as text.
    A file that is rejected or has no data rows gives one row whose ``line_no`` is NULL.
    """
    keys = [c for c in files.columns if c != "content"]
    is_csv = F.lower("file_name").endswith(".csv")

    records = files.filter(is_csv).select(*keys, F.filter(csv_records(decoded_text(F.col("content"))), lambda r: r != "")
                                          .alias("records"))
    csv = bind(records.withColumn("header", F.coalesce(csv_fields(F.get("records", F.lit(0))),
                                                       F.array().cast("array<string>"))), layouts)
    body = F.when(F.size("missing") == 0, F.slice("records", F.lit(2), F.greatest(F.size("records") - 1, F.lit(0))))
    csv = csv.select(*keys, "at", "missing", F.posexplode_outer(body).alias("pos", "record"))
    csv = csv.select(*keys, "at", "missing", F.col("pos").cast("bigint").alias("pos"), csv_fields(F.col("record")).alias("cells"))

    sheets = bind(workbook_pieces(files.filter(~is_csv), keys), layouts)
    body = F.when(F.size("missing") == 0, F.col("rows"))
    sheets = sheets.filter((F.size("missing") == 0) | (F.col("first") == 0)).select(
        *keys, "at", "missing", "first", F.posexplode_outer(body).alias("pos", "cells"))
    sheets = sheets.select(*keys, "at", "missing", (F.col("first") + F.col("pos")).alias("pos"), "cells")

    def value(column: str) -> Column:
        cell = F.get("cells", F.col("at")[column] - 1)
        return F.when(~cell.isin(*NULL_TOKENS), cell).alias(column)

    columns = columns_of(layouts)
    lacks = F.array_compact(F.array(*[F.when(F.col("at")[c].isNull(), F.lit(c)) for c in columns]))
    return csv.unionByName(sheets).select(*keys, "missing", lacks.alias("lacks"), (F.col("pos") + 1).alias("line_no"),
                                          *[value(c) for c in columns])


def data_rows(bound: DataFrame) -> DataFrame:
    """The data rows of accepted files."""
    return bound.filter(F.col("line_no").isNotNull())


def rejected_files(bound: DataFrame) -> DataFrame:
    """One row for each rejected file, with the required columns it lacks."""
    return bound.filter(F.size("missing") > 0)


def export_rows(export_files: DataFrame) -> DataFrame:
    """Bound rows of sales exports (see ``read_files``)."""
    return read_files(export_files.select("file_id", F.lit("sales").alias("kind"), "file_name", "content"), SALES)


def conformed_lines(bound: DataFrame) -> DataFrame:
    """Lines of accepted files, in the pos_lines column layout keyed by (file_id, line_no)."""
    return data_rows(bound).select("file_id", "line_no", *CONFORMED)


def of_type(export_files: DataFrame, ending: str) -> DataFrame:
    return export_files.filter(F.lower("file_name").endswith(ending))


# ---------------------------------------------------------------- workbooks

PIECE = 5000  # rows of a worksheet that travel together


def _col_index(ref: str) -> int:
    n = 0
    for ch in ref:
        if not ch.isalpha():
            break
        n = n * 26 + (ord(ch.upper()) - 64)
    return n - 1


def _number_text(v: str) -> str:
    from decimal import Decimal, InvalidOperation
    try:
        d = Decimal(v)
    except InvalidOperation:
        return v
    t = format(d, "f")
    if "." in t:
        t = t.rstrip("0").rstrip(".")
    return t or "0"


def _sheet_rows(content: bytes):
    """Rows of the first worksheet of an .xlsx file as lists of cell texts."""
    import io
    import posixpath
    import xml.etree.ElementTree as ET
    import zipfile

    ns = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
          "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
          "p": "http://schemas.openxmlformats.org/package/2006/relationships"}
    z = zipfile.ZipFile(io.BytesIO(content))
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    first = wb.find("m:sheets/m:sheet", ns)
    rid = first.get(f"{{{ns['r']}}}id")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    target = next(r.get("Target") for r in rels.findall("p:Relationship", ns) if r.get("Id") == rid)
    path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
    shared = []
    if "xl/sharedStrings.xml" in z.namelist():
        sst = ET.fromstring(z.read("xl/sharedStrings.xml"))
        shared = ["".join(t.text or "" for t in si.iter(f"{{{ns['m']}}}t")) for si in sst.findall("m:si", ns)]
    sheet = ET.fromstring(z.read(path))
    for row in sheet.iterfind("m:sheetData/m:row", ns):
        cells = {}
        for i, c in enumerate(row.findall("m:c", ns)):
            ref, kind = c.get("r"), c.get("t")
            pos = _col_index(ref) if ref else i
            if kind == "inlineStr":
                text = "".join(t.text or "" for t in c.iter(f"{{{ns['m']}}}t"))
            else:
                v = c.find("m:v", ns)
                if v is None or v.text is None:
                    continue
                if kind == "s":
                    text = shared[int(v.text)]
                elif kind in ("str", "b", "e"):
                    text = v.text
                else:
                    text = _number_text(v.text)
            cells[pos] = text
        if cells:
            width = max(cells) + 1
            yield [cells.get(i) for i in range(width)]


def _decode_workbooks(batches):
    import pyarrow as pa
    kind = pa.schema([("header", pa.list_(pa.string())), ("first", pa.int64()), ("rows", pa.list_(pa.list_(pa.string())))])
    for batch in batches:
        for i in range(batch.num_rows):
            try:
                rows = list(_sheet_rows(batch.column("content")[i].as_py()))
            except Exception:  # damaged in any of many ways: reported as unreadable
                rows = None
            header = None if rows is None else rows[0] if rows else []
            for first in range(0, max(len(rows or []) - 1, 1), PIECE):
                piece = pa.RecordBatch.from_pydict({"header": [header], "first": [first],
                                                    "rows": [(rows or [])[first + 1:first + 1 + PIECE]]}, schema=kind)
                keys = [c for c in batch.schema.names if c != "content"]
                yield pa.RecordBatch.from_arrays([*(batch.column(c).slice(i, 1) for c in keys), *piece.columns],
                                                 [*keys, *kind.names])


def workbook_pieces(files: DataFrame, keys: list[str]) -> DataFrame:
    """First worksheets in pieces: the ``header``, the number of data rows before the piece, its ``rows``.

    ``header`` is NULL for an unreadable workbook.  The decoder is shipped to the Python workers by
    value, so executors need only the standard library, not this package on their path.
    """
    import sys

    from pyspark import cloudpickle
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in files.schema if f.name in keys)
    return files.select(*keys, "content").mapInArrow(
        _decode_workbooks, f"{schema}, header array<string>, first bigint, rows array<array<string>>")


# ---------------------------------------------------------------- writing

def write_conformed(bound: DataFrame, out_path: str, rejected_path: str) -> None:
    """Writes accepted files' lines and the rejected files, each file in its own partition.

    Files whose partition is already written are skipped, and a partition is
    written with a dynamic overwrite, so a restart after a stop never writes a
    file twice.
    """
    spark = bound.sparkSession
    try:
        done = spark.read.parquet(out_path).select("file_id").distinct()
        bound = bound.join(done, "file_id", "left_anti")
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
    writer_opts = {"partitionOverwriteMode": "dynamic"}
    (conformed_lines(bound).write.mode("overwrite").options(**writer_opts).partitionBy("file_id")
     .parquet(out_path))
    (rejected_files(bound).select("file_id", "file_name", "missing").write.mode("overwrite").options(**writer_opts)
     .partitionBy("file_id").parquet(rejected_path))
