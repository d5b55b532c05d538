"""Runs of monthly payments on made-up lines."""

from tests import sqlcheck
from txnspark.plans.ledger import ledger_frame
from txnspark.plans.recurring import payment_runs


def test_runs_of_months(spark):
    paid = {("GYM", 1): ["2020-11", "2020-12", "2021-01", "2021-01", "2021-03", "2021-04", "2021-05"],
            ("GYM", 2): ["2021-01", "2021-02"], ("POOL", 1): ["2019-02", "2019-04", "2019-06"]}
    rows = [(account, f"{m}-03 00:00:00", what, -7.5, m) for (what, account), months in paid.items() for m in months]
    rows += [(1, "2021-02-01 00:00:00", "GYM", 7.5, "2021-02"), (1, "2021-02-01 00:00:00", None, -7.5, "2021-02")]
    ledger = spark.createDataFrame(rows, "account_id long, date string, description string, amount double, month string")
    ledger = ledger.selectExpr("account_id", "cast(date as timestamp_ntz) date", "description", "cast(amount as decimal(18,2)) amount", "month")
    # Two runs of three months are equally long: the later one counts.
    assert [tuple(map(str, r)) for r in payment_runs(ledger).collect()] == [
        ("1", "GYM", "2021-03", "2021-05", "3", "3", "22.50")]
    got = {(r.description, r.account_id): r.months for r in payment_runs(ledger, 1).collect()}
    assert got == {("GYM", 1): 3, ("GYM", 2): 2, ("POOL", 1): 1}


def test_a_lower_bound_keeps_every_run(spark):
    ledger = ledger_frame(spark, sqlcheck.data_dir("odd"), sequenced=False)
    few, many = payment_runs(ledger, 4), payment_runs(ledger, 2)
    assert few.count() and few.exceptAll(many).isEmpty()
