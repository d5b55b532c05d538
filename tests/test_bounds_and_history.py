"""Filters with real bounds, and a search history that several runs append to."""

from datetime import datetime
from pathlib import Path

import pytest

from txnspark.plans import lines, reports


def test_amount_range_includes_both_bounds(spark, odd):
    every = [tuple(r) for r in lines.amount_range(spark, odd).collect()]
    amounts = sorted({r[3] for r in every})
    low, high = amounts[len(amounts) // 4], amounts[3 * len(amounts) // 4]
    assert low < 0 or high > 0
    for lo, hi in [(low, high), (low, None), (None, high), (low, low), (high, low)]:
        want = [r for r in every if (lo is None or r[3] >= lo) and (hi is None or r[3] <= hi)]
        got = [tuple(r) for r in lines.amount_range(spark, odd, lo, hi).collect()]
        assert sorted(got, key=repr) == sorted(want, key=repr)


@pytest.mark.parametrize("mode, keeps", [("All", lambda a: True), ("Income", lambda a: a > 0),
                                         ("Expenses", lambda a: a < 0)])
def test_sign_filter_has_three_choices(spark, odd, mode, keeps):
    every = [tuple(r) for r in lines.amount_range(spark, odd).collect()]
    assert any(r[3] == 0 for r in every)
    got = [tuple(r) for r in lines.sign_filter(spark, odd, mode).collect()]
    assert sorted(got, key=repr) == sorted((r for r in every if keeps(r[3])), key=repr)


def test_search_history_is_only_appended_to(spark, tmp_path):
    """The questions are made up for this test."""
    path, asked = str(tmp_path / "history"), datetime(2024, 5, 1, 9)
    questions = spark.createDataFrame([(1, "fuel in spring", asked), (2, "gym", asked), (3, "nothing found", asked)],
                                      "question_id long, text string, asked_at timestamp_ntz")

    def run(ids: list[int]) -> list[tuple]:
        hits = spark.createDataFrame([(i,) for i in ids], "question_id long")
        return sorted(tuple(r) for r in reports.append_search_log(hits, questions, path).collect())

    def files() -> dict[str, bytes]:
        return {str(p): p.read_bytes() for p in Path(path).rglob("*.parquet")}

    assert run([1, 1, 2]) == [(1, "fuel in spring", 2, asked), (2, "gym", 1, asked)]
    before = files()
    assert run([2, 2, 2]) == [(2, "gym", 3, asked)]
    assert run([]) == []
    assert before and before.items() <= files().items()
    kept = spark.read.parquet(path).select("question_id", "hits").collect()
    assert sorted(map(tuple, kept)) == [(1, 2), (2, 1), (2, 3)]
