"""Physical-plan properties that matter at scale."""

import pytest

from tests import sqlcheck
from txnspark.plans import categories


def plan_of(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_scans_the_feed_once(spark):
    plan = plan_of(categories.category_analysis(spark, sqlcheck.data_dir("sf0.001")))
    assert plan.count("FileScan parquet") == 1
    assert "Expand" in plan


def pushed_filters(df) -> str:
    text = df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    return "\n".join(line for line in text.splitlines() if line.startswith("PushedFilters"))


def test_command_line_ingests_a_folder(spark, tmp_path):
    from txnspark.__main__ import main

    uploads = tmp_path / "uploads" / "acct-3"
    uploads.mkdir(parents=True)
    # A made-up statement for the test.
    (uploads / "s.csv").write_text("Date,Description,Amount\n2024-02-01,CORNER CAFE,-4.50\n")
    assert main(["ingest-folder", str(tmp_path / "uploads"), "--out", str(tmp_path / "out")]) == 0
    rows = spark.read.parquet(str(tmp_path / "out/transactions")).collect()
    assert [(r.account_id, r.description, str(r.amount)) for r in rows] == [(3, "CORNER CAFE", "-4.50")]
