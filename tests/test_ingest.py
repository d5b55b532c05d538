"""Statement-file ingestion on made-up files of mixed layouts."""

import datetime as dt
import io
import zipfile
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from txnspark.operators import mapping as M
from txnspark.plans import ingest as I
from txnspark.sources import statements as ST

FILE_SCHEMA = "file_id long, account_id long, path string, modified_at timestamp_ntz, length long, content binary"
NOW = dt.datetime(2024, 6, 1)


def xlsx_bytes(rows):
    """A minimal workbook with inline-string and number cells (made up for the test)."""
    def cell(ref, v):
        if isinstance(v, (int, float)):
            return f'<c r="{ref}"><v>{v}</v></c>'
        return f'<c r="{ref}" t="inlineStr"><is><t>{v}</t></is></c>'
    body = "".join(
        f'<row r="{i + 1}">' + "".join(cell(f"{chr(65 + j)}{i + 1}", v) for j, v in enumerate(r) if v is not None)
        + "</row>" for i, r in enumerate(rows))
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rns = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {ns} {rns}><sheets><sheet name="S" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Target="worksheets/sheet1.xml" Type="ws"/></Relationships>')
        z.writestr("xl/worksheets/sheet1.xml", f"<worksheet {ns}><sheetData>{body}</sheetData></worksheet>")
    return buf.getvalue()


# Made-up statement files, each for one trait of real uploads; names and amounts are invented.
FILES = {
    # Quoted fields with a comma, quotes and a line break; dollar signs, parentheses; a blank last line.
    1: ("uploads/acct-1/a.csv", "Date,Description,Amount\r\n2019-11-30,FERRY TOLL 9,-31.40\r\n"
        "2019-12-02,\"RENT, \"\"FLAT 4\"\"\nDECEMBER\",\"$1,080.25\"\r\n2019-12-24,TOY WORKSHOP,(19.99)\r\n\r\n"),
    # Other column order, month-first dates, and an amount that is no number.
    2: ("uploads/acct-1/b.CSV", "Amount,Posted Date,Memo\n-62.08,08/27/2020,kayak hire\nfree,08/28/2020,no number\n"),
    # Tabs, a byte order mark, day-first dates and separate columns for money out and in.
    3: ("uploads/acct-1/c.txt", "\ufeffDate\tDetails\tDebit\tCredit\n30/11/2019\tFERRY TOLL 9\t31.40\t\n"
        "19/12/2019\tTAX REBATE\t\t3,075.50\n"),
    4: ("uploads/acct-1/d.csv", "Date,Payee,Withdrawal,Deposit\n2020-05-09,GLAZIER,144.00,\n"),
    5: ("uploads/acct-1/e.csv", "Reference,Total\nQ-17,6.30\n"),
    6: ("uploads/acct-1/f.csv", "Date,Description,Amount\n"),
    7: ("uploads/acct-1/g.csv", ""),
    8: ("uploads/acct-1/h.pdf", "%PDF-1.4 not a statement"),
    # Latin-1 bytes: read in a CSV file, an error in a text file.
    9: ("uploads/acct-1/latin.csv", "Date,Description,Amount\n2020-02-29,B\xc4CKEREI S\xdcD,-4.15\n"),
    10: ("uploads/acct-1/bad.txt", "Date\tDescription\tAmount\n2020-02-29\tB\xc4CKEREI\t-4.15\n"),
    11: ("uploads/acct-1/book.xlsx", None),
    12: ("uploads/acct-1/broken.xlsx", "PK not really a zip"),
    # The first record of file 1 again: for another account, and in a later file of the same one.
    13: ("uploads/acct-2/dup.csv", "Date,Description,Amount\n2019-11-30,FERRY TOLL 9,-31.40\n"),
    14: ("uploads/acct-1/blank.csv", "Date,Description,Amount\n2020-06-01,   ,-7.00\n2020-06-02,,-8.00\n"),
    15: ("uploads/acct-1/z.csv", "Date,Description,Amount\n2019-11-30,FERRY TOLL 9,-31.40\n"),
}


def content(fid):
    path, text = FILES[fid]
    if fid == 11:
        return xlsx_bytes([["Date", "Description", "Amount"], ["2021-07-14", "PIANO TUNER", -95.5],
                           [None, None, None], ["2021-07-15", "SHEET MUSIC", -23]])
    if fid in (9, 10):
        return text.encode("latin-1")
    return text.encode("utf-8")


def files_df(spark):
    rows = []
    for fid in FILES:
        b = content(fid)
        acct = 2 if fid == 13 else 1
        rows.append((fid, acct, FILES[fid][0], NOW, len(b), bytearray(b)))
    return spark.createDataFrame(rows, FILE_SCHEMA)


@pytest.fixture(scope="module")
def parsed(spark):
    return ST.parse(files_df(spark)).cache()


def test_admission(spark):
    cap = len(content(11)) - 1
    assert all(len(content(f)) <= cap for f in FILES if f != 11)
    a = {r.file_id: (r.extension, r.status, r.reader) for r in ST.admit(files_df(spark), cap=cap).collect()}
    assert a[2] == ("csv", "admitted", "csv")
    assert a[3] == ("txt", "admitted", "text")
    assert a[8] == ("pdf", "unsupported", None)
    assert a[11][1] == "too_large"            # the workbook is larger than the lowered cap
    assert a[7] == ("csv", "admitted", "csv")


def test_records_bind_to_each_header(spark, parsed):
    recs = {(r.file_id, r.record_no): r for r in ST.records(parsed).collect()}
    assert recs[(1, 2)].cells == ["2019-12-02", 'RENT, "FLAT 4"\nDECEMBER', "$1,080.25"]
    assert (1, 4) not in recs                  # the blank line is skipped
    assert recs[(2, 1)].header == ["Amount", "Posted Date", "Memo"]
    assert recs[(3, 1)].header == ["Date", "Details", "Debit", "Credit"]   # BOM dropped, tab separated
    assert recs[(3, 1)].cells == ["30/11/2019", "FERRY TOLL 9", "31.40", None]
    assert recs[(9, 1)].cells[1] == "BÄCKEREI SÜD"   # Latin-1 fallback for CSV
    assert recs[(11, 2)].cells == ["2021-07-15", "SHEET MUSIC", "-23"]
    assert not any(fid in (6, 7, 10, 12) for fid, _ in recs)
    errors = {r.file_id: r.error for r in parsed.where("record_no = 0").collect()}
    assert errors[7] and errors[10] and errors[12] and errors[6] is None


def test_roles(spark, parsed):
    strict = {r.file_id: r for r in M.detect_strict(ST.headers(parsed)).collect()}
    lenient = {r.file_id: r for r in M.detect_lenient(ST.headers(parsed)).collect()}
    assert (strict[2].date_col, strict[2].description_col, strict[2].amount_col) == ("posted date", "memo", "amount")
    assert strict[3].amount_col == "debit" and strict[3].debit_pos == 3 and strict[3].credit_pos == 4
    assert strict[4].amount_col is None
    assert (lenient[4].debit_col, lenient[4].credit_col) == ("Withdrawal", "Deposit")
    assert (lenient[5].date_col, lenient[5].description_col, lenient[5].amount_col) == (None, "Reference", "Total")


def test_strict_rows_and_status(spark, parsed):
    files = files_df(spark)
    rows = I.strict_rows(parsed, files)
    got = {(r.file_id, r.record_no): (r.date, r.description, r.amount) for r in rows.collect()}
    assert got[(1, 3)] == (dt.datetime(2019, 12, 24), "TOY WORKSHOP", D("19.99"))
    assert got[(3, 1)][2] == D("-31.40") and got[(3, 2)][2] == D("3075.50")   # credit minus debit
    assert (2, 2) not in got                                                  # unparsable amount
    assert (14, 1) not in got and got[(14, 2)][1] is None                     # blank dropped, empty kept
    status = {r.file_id: r for r in I.status_table(parsed, files, rows).collect()}
    assert status[1].status == "loaded" and status[1].n_rows == 3
    assert status[4].status == "error" and status[4].error.endswith("required columns: amount")
    assert status[5].error.endswith("required columns: date, description, amount")
    assert status[6].status == "empty" and status[6].n_rows == 0
    assert status[7].status == "error" and status[10].status == "error" and status[12].status == "error"
    assert status[8].status == "unsupported" and status[8].n_rows is None
    kept = I.dedupe_files(rows)
    dup = kept.where("description = 'FERRY TOLL 9' AND account_id = 1").collect()
    assert len(dup) == 1 and dup[0].path == "uploads/acct-1/a.csv"            # smallest path wins
    assert kept.where("account_id = 2").count() == 1                         # other account kept


def test_lenient_rows(spark, parsed):
    overrides = spark.createDataFrame([(4, "amount", " withdrawal ", NOW)],
                                      "file_id long, role string, column_name string, set_at timestamp_ntz")
    rows = {(r.file_id, r.record_no): r for r in I.lenient_rows(parsed, overrides).collect()}
    assert rows[(2, 1)].date == dt.datetime(2020, 8, 27) and rows[(2, 1)].transaction_type == "Expense"
    assert (2, 2) not in rows                                          # dated file drops bad amounts
    assert rows[(5, 1)].date is None and rows[(5, 1)].amount == D("6.30")   # no date role: kept
    assert rows[(4, 1)].amount == D("144.00")                           # override picked Withdrawal
    assert rows[(1, 1)].cells == {"Date": "2019-11-30", "Description": "FERRY TOLL 9", "Amount": "-31.40"}


def test_malformed_files_fail_alone(spark):
    # Made-up broken uploads: a NUL byte, and an unclosed quote before a long tail.
    bad = [
        (101, 1, "uploads/acct-1/nul.csv", NOW, 0, bytearray(b"Date,Description,Amount\n2024-01-01,A\x00B,1.00\n")),
        (102, 1, "uploads/acct-1/quote.csv", NOW, 0,
         bytearray(("Date,Description,Amount\n2024-01-01,\"open," + "x" * 300_000 + "\n").encode())),
        (103, 1, "uploads/acct-1/fine.csv", NOW, 0, bytearray(b"Date,Description,Amount\n2024-01-01,OK,1.00\n")),
    ]
    files = spark.createDataFrame(bad, FILE_SCHEMA)
    parsed = ST.parse(files)
    status = {r.file_id: r for r in I.status_table(parsed, files, I.strict_rows(parsed, files)).collect()}
    assert status[103].status == "loaded" and status[103].n_rows == 1
    # A NUL byte is ordinary text; the unclosed quote swallows the amount,
    # so that file's only record is dropped and the file is empty.
    assert (status[101].status, status[101].n_rows) == ("loaded", 1)
    assert (status[102].status, status[102].n_rows) == ("empty", 0)


def test_folder_ingest_matches_table_ingest(spark, tmp_path):
    # The made-up files above, written to disk, plus an empty and a hidden file.
    for fid in FILES:
        p = tmp_path / FILES[fid][0]
        p.parent.mkdir(parents=True, exist_ok=True)
        p.write_bytes(content(fid))
    (tmp_path / "uploads/acct-1/_hidden.csv").write_bytes(b"Date,Description,Amount\n2024-01-01,X,1.00\n")
    got = I.ingest_folder(spark, str(tmp_path / "uploads"), out_path=str(tmp_path / "out_folder"))
    hidden = b"Date,Description,Amount\n2024-01-01,X,1.00\n"
    table = files_df(spark).union(spark.createDataFrame(
        [(99, 1, "uploads/acct-1/_hidden.csv", NOW, len(hidden), bytearray(hidden))], FILE_SCHEMA))
    want = I.ingest_files_strict(table, str(tmp_path / "out_table"))
    cols = ["row_seq", "account_id", "record_no", "date", "description", "amount", "source_file", "transaction_type"]
    assert sorted(map(tuple, got.select(cols).collect())) == sorted(map(tuple, want.select(cols).collect()))
    assert got.where("source_file = 'a.csv'").first().path == "acct-1/a.csv"
    status = {r.path.rsplit("/", 1)[-1]: (r.status, r.error) for r in
              spark.read.parquet(str(tmp_path / "out_folder/status")).collect()}
    assert status["g.csv"][0] == "error"                       # zero bytes: no header record
    assert status["_hidden.csv"] == ("loaded", None)
    assert status["a.csv"][0] == "loaded" and status["h.pdf"][0] == "unsupported"


@pytest.mark.parametrize("text,date", [
    ("yyyy-mm-dd", True), ("d/m/yy h:mm", True), ("mmm", True), ("[$-409]mmmm;@", True), ("m/d", True),
    ("h:mm", False), ("mm:ss.0", False), ("[h]:mm:ss", False), ("h:mm AM/PM", False), ("General", False),
    ('0 "days"', False), ("[Red]0.00", False), ("#,##0.00_);\\d0", False)])
def test_cell_formats_that_show_dates(text, date):
    from txnspark.sources.xlsx import shows_date

    assert shows_date(text) == date


def made_up_workbook(date1904: bool) -> bytes:
    """One sheet with a date cell, a plain number, an error and text."""
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    text = lambda r, v: f'<c r="{r}" t="inlineStr"><is><t>{v}</t></is></c>'
    rows = (f'<row>{text("A1", "Date")}{text("B1", "Description")}{text("C1", "Amount")}</row>'
            f'<row><c r="A2" s="1"><v>43831.5</v></c>{text("B2", "rent")}<c r="C2"><v>-71.209999999999994</v></c></row>'
            f'<row><c r="A3"><v>43831</v></c>{text("B3", "no date")}<c r="C3"><v>5</v></c></row>'
            f'<row><c r="A4" s="1"><v>43831</v></c>{text("B4", "no amount")}<c r="C4" t="e"><v>#REF!</v></c></row>'
            f'<row>{text("A5", "2020-02-03")}{text("B5", "text date")}<c r="C5" s="1"><v>12</v></c></row>')
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("xl/workbook.xml", f'<workbook {ns} xmlns:r="{rel}"><workbookPr date1904="{int(date1904)}"/>'
                                       '<sheets><sheet name="s" sheetId="1" r:id="r1"/></sheets></workbook>')
        zf.writestr("xl/_rels/workbook.xml.rels",
                    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                    '<Relationship Id="r1" Target="worksheets/sheet1.xml"/></Relationships>')
        zf.writestr("xl/styles.xml", f'<styleSheet {ns}><cellXfs><xf numFmtId="0"/><xf numFmtId="14"/></cellXfs></styleSheet>')
        zf.writestr("xl/worksheets/sheet1.xml", f"<worksheet {ns}><sheetData>{rows}</sheetData></worksheet>")
    return buf.getvalue()


def test_workbooks_with_date_cells(spark, tmp_path):
    made = [(1, 7, "uploads/a.xlsx", made_up_workbook(False)), (2, 8, "uploads/b.xlsx", made_up_workbook(True)),
            (3, 8, "uploads/c.xlsx", b"cut off")]
    spark.createDataFrame(made, "workbook_id long, account_id long, path string, content binary").withColumn(
        "modified_at", F.lit(None).cast("timestamp_ntz")).write.parquet(str(tmp_path / "workbooks.parquet"))
    got = {(r.workbook_id, r.record_no): (r.date, r.description, r.amount)
           for r in I.ingest_workbooks(spark, str(tmp_path), str(tmp_path / "out")).collect()}
    assert got == {(1, 1): (dt.datetime(2020, 1, 1, 12), "RENT", D("-71.21")),
                   (2, 1): (dt.datetime(2024, 1, 2, 12), "RENT", D("-71.21"))}
    assert {r.file_id: r.status for r in spark.read.parquet(str(tmp_path / "out/status")).collect()} == {
        1: "loaded", 2: "loaded", 3: "error"}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rejected_and_kept_records_are_all_records(spark, scale):
    from tests import sqlcheck

    tables_dir = sqlcheck.data_dir(scale)
    key = ["file_id", "record_no"]
    kept = I.ingest_statements_strict(spark, tables_dir).select(key)
    rejected = I.rejected_records(spark, tables_dir).checkpoint()
    every = I.scan_csv(spark, tables_dir).select(key).union(I.scan_xlsx(spark, tables_dir).select(key))
    found = kept.union(rejected.select(key))
    assert every.exceptAll(found).isEmpty() and found.exceptAll(every).isEmpty()
    copies = rejected.where("reason = 'duplicate'").selectExpr("kept_file_id file_id", "kept_record_no record_no")
    assert copies.count() and copies.exceptAll(copies.join(kept, key, "left_semi")).isEmpty()
    assert rejected.where("reason != 'duplicate' and kept_file_id is not null").isEmpty()
