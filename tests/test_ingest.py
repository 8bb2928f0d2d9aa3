"""Export ingestion against a brute-force reader, across encodings and between CSV and workbooks."""

import csv
import io
import zipfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from xml.sax.saxutils import escape

from compare import rows_equal
from tillscore.plans import ingest
from tillscore.sources import exports as X

CONFORMED = list(X.CONFORMED)


def _lines(files):
    return X.conformed_lines(X.export_rows(files))


def _brute_force(path):
    """Python's csv module over each file, binding headers by the same alias lists."""
    out = []
    for r in pq.read_table(path).to_pylist():
        if not r["file_name"].lower().endswith(".csv"):
            continue
        raw = r["content"]
        try:
            text = raw.decode("utf-8")
        except UnicodeDecodeError:
            text = raw.decode("cp1256")
        text = text.lstrip("﻿")
        rows = [row for row in csv.reader(io.StringIO(text, newline="")) if row]
        header = rows[0]
        idx = {}
        for col, aliases in X.HEADER_ALIASES.items():
            idx[col] = next((header.index(a) for a in aliases if a in header), None)
        if any(idx[c] is None for c in X.REQUIRED):
            continue
        for n, row in enumerate(rows[1:], start=1):
            vals = []
            for col in CONFORMED:
                i = idx[col]
                v = row[i] if i is not None and i < len(row) else None
                vals.append(None if v is None or v in X.NULL_TOKENS else v)
            out.append((r["file_id"], n, *vals))
    return out


def test_csv_matches_brute_force(spark, sf001):
    got = ingest.ingest_exports(spark, sf001)
    ok, msg = rows_equal(got.collect(), _brute_force(f"{sf001}/export_files.parquet"), ["file_id", "line_no", *CONFORMED])
    assert ok, msg


def test_rejected_file_is_named(spark, sf001):
    bad = ingest.rejected_exports(spark, sf001).collect()
    assert bad and all("customer_group" in r["missing"] for r in bad)


HEADER = ["Date", "Full Name", "Salespers.", "Position Name", "Branch Name", "POS no.", "Reciept.No", "Sales Price",
          "Quantity Dimenions", "Z Customer Group", "Material Description", "Hour of sale"]
# Invented export rows for the test.
ROWS = [["2024-01-01", "Emp A", "101", "صيدلي", "North", "1", "1", "1,500", "2", "Cash", "Item, with comma", "09:15"],
        ["2024-01-02", "Emp B", "", "NA", "South", "2", "7", "12.50", "1", "Normal Delivery", 'say "hi"', "7"]]


def _csv_bytes(encoding, bom=False):
    buf = io.StringIO()
    csv.writer(buf, lineterminator="\r\n").writerows([HEADER, *ROWS])
    data = buf.getvalue().encode(encoding)
    return (b"\xef\xbb\xbf" + data) if bom else data


def _files(spark, items):
    return spark.createDataFrame([(i, n, bytearray(c)) for i, (n, c) in enumerate(items, start=1)],
                                 "file_id bigint, file_name string, content binary")


def test_encodings_give_equal_tables(spark):
    files = _files(spark, [("a.csv", _csv_bytes("utf-8")), ("b.csv", _csv_bytes("utf-8", bom=True)),
                           ("c.csv", _csv_bytes("cp1256"))])
    rows = _lines(files).collect()
    by_file = {}
    for r in rows:
        by_file.setdefault(r["file_id"], []).append(tuple(r[c] for c in ["line_no", *CONFORMED]))
    assert len(by_file) == 3
    first = sorted(by_file[1])
    assert first[0][CONFORMED.index("material_desc") + 1] == "Item, with comma"
    assert first[1][CONFORMED.index("emp_code") + 1] is None and first[1][CONFORMED.index("position_name") + 1] is None
    assert sorted(by_file[2]) == first and sorted(by_file[3]) == first


def _xlsx(rows):
    """A minimal workbook with inline strings; cells given as (text, is_number)."""
    def col(i):
        s = ""
        i += 1
        while i:
            i, r = divmod(i - 1, 26)
            s = chr(65 + r) + s
        return s
    sheet_rows = []
    for ri, row in enumerate(rows, start=1):
        cells = []
        for ci, (v, num) in enumerate(row):
            if v is None:
                continue
            ref = f"{col(ci)}{ri}"
            cells.append(f'<c r="{ref}"><v>{v}</v></c>' if num else
                         f'<c r="{ref}" t="inlineStr"><is><t>{escape(v)}</t></is></c>')
        sheet_rows.append(f'<row r="{ri}">{"".join(cells)}</row>')
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {ns} {rel}><sheets><sheet name="S" sheetId="1" r:id="rId1"/>'
                                      f'</sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Target="worksheets/sheet1.xml"/></Relationships>')
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet {ns}><sheetData>{"".join(sheet_rows)}</sheetData></worksheet>')
    return buf.getvalue()


def test_workbook_equals_csv(spark):
    numeric = {"Sales Price", "Quantity Dimenions"}
    cells = [[(h, False) for h in HEADER]]
    for row in ROWS:
        cells.append([(None if v == "" else (v.replace(",", "") if h in numeric else v), h in numeric)
                      for h, v in zip(HEADER, row)])
    wb = _lines(_files(spark, [("w.xlsx", _xlsx(cells))])).orderBy("line_no").collect()
    cs = _lines(_files(spark, [("w.csv", _csv_bytes("utf-8"))])).orderBy("line_no").collect()
    assert len(wb) == len(cs) == 2
    for a, b in zip(wb, cs):
        for c in CONFORMED:
            if c in ("sales_price", "quantity"):
                assert float(a[c]) == float(b[c].replace(",", ""))
            else:
                assert a[c] == b[c], c


def test_unreadable_workbook_is_quarantined(spark):
    # Bytes that are not a zip archive, made up for the test.
    files = _files(spark, [("broken.xlsx", b"not a workbook")])
    bad = X.rejected_files(X.export_rows(files)).collect()
    assert [(r["file_name"], r["missing"]) for r in bad] == [("broken.xlsx", [X.UNREADABLE])]
    assert _lines(files).count() == 0


def test_write_conformed_skips_written_files(spark, scratch):
    files = _files(spark, [("a.csv", _csv_bytes("utf-8")), ("b.csv", _csv_bytes("cp1256"))])
    out, bad = f"{scratch}/lines", f"{scratch}/rejected"
    X.write_conformed(X.export_rows(files), out, bad)
    first = spark.read.parquet(out).count()
    # A rerun over the same files (as after a restart) writes nothing twice.
    X.write_conformed(X.export_rows(files), out, bad)
    assert spark.read.parquet(out).count() == first == 4


def test_csv_records_keep_quoted_line_breaks(spark):
    text = 'a,b\r\n"x\ny","say ""hi"", you"\r\n\r\n5" pipe,2\n"open,3\n,\n'
    df = spark.createDataFrame([(text,)], "text string").select(F.explode(X.csv_records(F.col("text"))).alias("r"))
    got = [r.f for r in df.select("r", X.csv_fields(F.col("r")).alias("f")).where("r != ''").collect()]
    assert got == [["a", "b"], ["x\ny", 'say "hi", you'], ['5" pipe', "2"], ['"open', "3"], ["", ""]]


def test_headers_match_exactly(spark):
    names = [X.HEADER_ALIASES[c][0] for c in X.CONFORMED]
    files = [(1, ",".join(names)), (2, ",".join([names[0] + " ", *names[1:]]))]
    df = spark.createDataFrame([(i, f"{i}.csv", (h + "\n" + ",".join("1" * len(names))).encode()) for i, h in files],
                               "file_id bigint, file_name string, content binary")
    assert [r.file_id for r in _lines(df).collect()] == ([1] if X.CONFORMED[0] in X.REQUIRED else [1, 2])


def test_rejected_files_without_lines_are_reported(spark, scratch):
    files = _files(spark, [("header only.csv", b"Date,Full Name\n"), ("empty.csv", b""), ("a.csv", _csv_bytes("utf-8")),
                           ("no lines.csv", ",".join(HEADER).encode()), ("broken.xlsx", b"PK"), ("bad.xlsx", _xlsx([[("Date", False)]]))])
    out, bad = f"{scratch}/lines", f"{scratch}/rejected"
    X.write_conformed(X.export_rows(files), out, bad)
    got = {r["file_name"]: r["missing"] for r in spark.read.parquet(bad).collect()}
    required = list(X.REQUIRED)
    assert got == {"header only.csv": required[1:], "empty.csv": required, "broken.xlsx": [X.UNREADABLE], "bad.xlsx": required}
    assert [r["file_id"] for r in spark.read.parquet(out).select("file_id").distinct().collect()] == [3]


def test_long_workbooks_keep_their_line_numbers(spark):
    rows = [[(h, False) for h in HEADER]] + [[(str(i), True) if h == "Reciept.No" else ("x", False) for h in HEADER]
                                              for i in range(1, 2 * X.PIECE + 3)]
    got = _lines(_files(spark, [("long.xlsx", _xlsx(rows))])).select("line_no", "receipt_no").collect()
    assert len(got) == 2 * X.PIECE + 2 and all(str(r["line_no"]) == r["receipt_no"] for r in got)
