"""Statement parsing, export and stream cases that need input of their own."""

import xml.etree.ElementTree as ET

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests import sqlcheck
from txnspark.functions.dates import parse_date
from txnspark.plans import categories, reports
from txnspark.plans.ledger import standardize_feed_strict
from txnspark.sources import statements
from txnspark.sources.statements import parse_file
from txnspark.sources.xlsx import _text
from txnspark.streaming.ledger import ledger_stream


def test_lone_carriage_return_stays_in_its_cell():
    # Made-up statement lines.
    header, rows, error = parse_file(b"Date,Memo,Amount\r\n2024-02-01,left\rright,1.50\n2024-02-02,b,2\r\n", "csv")
    assert error is None and header == ["Date", "Memo", "Amount"]
    assert rows == [["2024-02-01", "left\rright", "1.50"], ["2024-02-02", "b", "2"]]


def test_cell_text_has_no_phonetic_hints():
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    assert _text(ET.fromstring(f"<si {ns}><r><t>To</t></r><r><t>kyo</t></r><rPh sb='0' eb='1'><t>x</t></rPh></si>")) == "Tokyo"
    assert _text(ET.fromstring(f"<si {ns}><t>plain</t><rPh sb='0' eb='1'><t>x</t></rPh></si>")) == "plain"


def test_second_sixty_is_no_time(spark):
    rows = spark.createDataFrame([("2024-01-01 10:00:60",), ("2024-01-01 10:00:59",)], "d string")
    assert [r[0] is None for r in rows.select(parse_date("d")).collect()] == [True, False]


def test_category_shares_sum_to_one(spark):
    total = categories.category_spend(spark, sqlcheck.data_dir("sf0.001")).agg(F.sum("share")).first()[0]
    assert total == pytest.approx(1, abs=1e-12)


def test_summary_export_writes_hits_as_csv(spark, tmp_path):
    summary = reports.export_with_summary(spark, sqlcheck.data_dir("sf0.001"), str(tmp_path / "out"))
    hits = reports.read_hits_csv(spark, str(tmp_path / "out/hits"))
    assert hits.count() == summary.agg(F.sum("hits")).first()[0] > 0


def test_stream_reads_a_table_of_part_files(spark, tmp_path):
    source = sqlcheck.data_dir("sf0.001")
    spark.read.parquet(f"{source}/txn_lines.parquet").repartition(3).write.parquet(str(tmp_path / "txn_lines.parquet"))
    got, want = ledger_stream(spark, str(tmp_path)), standardize_feed_strict(spark, source)
    columns = ["line_id", "date", "description", "amount"]
    assert got.count() == want.count() > 0
    assert got.select(columns).exceptAll(want.select(columns)).isEmpty()


def test_records_of_many_small_files_leave_in_bounded_batches():
    # Made-up statement lines.
    content = b"Date,Memo,Amount\n" + b"2024-02-01,shop,1.50\n" * 500
    files = pd.DataFrame({"file_id": range(200), "content": [content] * 200, "reader": "csv"})
    batches = list(statements._parse_batches([files]))
    assert max(map(len, batches)) <= statements.CELLS_PER_BATCH // 4
    rows = pd.concat(batches)
    assert list(zip(rows.file_id, rows.record_no)) == [(f, r) for f in range(200) for r in range(501)]
