"""Jobs whose output layout is this library's own: consistency with the
jobs that compute the same figures."""

import math

from pyspark.sql import functions as F

from tests import sqlcheck
from txnspark.plans import  reports, search


def test_reports_carry_each_questions_summary(spark):
    d = sqlcheck.data_dir("sf0.01")
    got = {r.question_id: r.report for r in reports.search_report(spark, d).collect()}
    summary = {r.question_id: r for r in search.hit_summary(spark, d).collect()}
    assert got.keys() == summary.keys()
    for qid, s in summary.items():
        text = got[qid]
        assert text.startswith("# Search report: ")
        assert f"- Results: {s.hits}\n" in text
        assert "## Top transactions" in text


def test_vector_cells_assign_every_row_once(spark):
    d = sqlcheck.data_dir("sf0.01")
    cells = search.vector_cells(spark, d)
    index = search.build_search_index(spark, d)
    assert cells.count() == index.count() == cells.select("tx_id").distinct().count()
    n_cells = cells.select("cell_id").distinct().count()
    assert 1 <= n_cells <= round(math.sqrt(index.count()))
    assert cells.where(F.col("distance_to_centre") < 0).count() == 0


def test_search_jobs_can_read_a_written_index(spark, tmp_path):
    d = sqlcheck.data_dir("sf0.001")
    path = str(tmp_path / "index")
    search.build_search_index(spark, d, path)
    fresh = sorted(tuple(r) for r in search.knn_join(spark, d).collect())
    spark.conf.set(search.INDEX_PATH_CONF, path)
    try:
        reused = sorted(tuple(r) for r in search.knn_join(spark, d).collect())
    finally:
        spark.conf.unset(search.INDEX_PATH_CONF)
    assert fresh == reused


def test_approximate_search_reuses_a_written_cell_model(spark, tmp_path):
    d = sqlcheck.data_dir("sf0.01")
    model = str(tmp_path / "cells")
    cells = search.vector_cells(spark, d, out_path=model)
    assert spark.read.parquet(f"{model}/centers").count() == cells.select("cell_id").distinct().count()
    exact = {}
    for r in search.knn_join(spark, d).collect():
        exact.setdefault(r.question_id, set()).add(r.tx_id)
    spark.conf.set(search.CELLS_PATH_CONF, model)
    try:
        approx = {}
        for r in search.knn_join_approx(spark, d).collect():
            approx.setdefault(r.question_id, set()).add(r.tx_id)
    finally:
        spark.conf.unset(search.CELLS_PATH_CONF)
    assert {q: len(v) for q, v in approx.items()} == {q: len(v) for q, v in exact.items()}
    recalls = [len(exact[q] & approx[q]) / len(exact[q]) for q in exact]
    assert sum(recalls) / len(recalls) >= 0.9 and min(recalls) >= 0.5


def test_hits_csv_round_trip_with_awkward_text(spark, tmp_path):
    import datetime as dt
    from decimal import Decimal

    # Made-up hits whose descriptions need quoting.
    rows = [
        (1, 1, "tx_1", dt.date(2024, 1, 2), 'POS "SPLIT", PART 1', Decimal("-5.67"), "2024-01", 2024,
         "Debit", "a.csv", "Tuesday", False, 0.25),
        (1, 2, "tx_2", dt.date(2024, 1, 6), "LINE ONE\nLINE TWO", Decimal("1234.50"), "2024-01", 2024,
         "Credit", "b.csv", "Saturday", True, -1.5),
        (2, 1, "tx_3", dt.date(2024, 2, 1), None, Decimal("0.00"), "2024-02", 2024,
         "Debit", "c.csv", "Thursday", False, 1.0),
        (2, 2, "tx_4", dt.date(2024, 2, 2), "", Decimal("-0.01"), "2024-02", 2024,
         "Debit", "c.csv", "Friday", False, 0.5),
    ]
    hits = spark.createDataFrame(rows, search.HITS_DDL)
    path = str(tmp_path / "hits")
    reports.write_hits_csv(hits, path)
    back = reports.read_hits_csv(spark, path)
    # CSV cannot tell empty text from a missing value, so empty text reads
    # back as null; ledger descriptions are never empty (blank ones are
    # dropped and the rest trimmed), so real hits round-trip exactly.
    want = [r if r[4] != "" else r[:4] + (None,) + r[5:] for r in rows]
    assert sorted(tuple(r) for r in back.collect()) == sorted(want, key=lambda r: tuple(r))
