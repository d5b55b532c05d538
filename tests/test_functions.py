"""Column expressions on small hand-built rows, including odd ones."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from txnspark.functions import questions as Q
from txnspark.functions.dates import LENIENT, STRICT, parse_date, preset_bounds
from txnspark.functions.money import dollars, parse_amount, plain_dollars
from txnspark.functions.rules import categorize
from txnspark.functions.text import clean_lenient, clean_strict, keep_description


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


@pytest.mark.parametrize("raw,plain,negative", [
    ("$1,234.50", Decimal("1234.50"), Decimal("1234.50")),
    ("$-5.67", Decimal("-5.67"), Decimal("-5.67")),
    ("-$5.67", Decimal("-5.67"), Decimal("-5.67")),
    ("(45.00)", Decimal("45.00"), Decimal("-45.00")),
    (" 12 ", Decimal("12.00"), Decimal("12.00")),
    (".5", Decimal("0.50"), Decimal("0.50")),
    ("1e3", Decimal("1000.00"), Decimal("1000.00")),
    ("0.125", Decimal("0.13"), Decimal("0.13")),
    ("-0.125", Decimal("-0.13"), Decimal("-0.13")),
    ("5.67-", None, None),
    ("abc", None, None),
    ("nan", None, None),
    ("inf", None, None),
    ("", None, None),
    (None, None, None),
    ("12345678901234567", None, None),
    ("1234567890123456", Decimal("1234567890123456.00"), Decimal("1234567890123456.00")),
])
def test_parse_amount(spark, raw, plain, negative):
    assert one_col(spark, [raw], parse_amount) == [plain]
    assert one_col(spark, [raw], lambda c: parse_amount(c, parens_negative=True)) == [negative]


@pytest.mark.parametrize("raw,strict,lenient", [
    ("03/04/2024", dt.datetime(2024, 4, 3), dt.datetime(2024, 3, 4)),
    ("01/15/2024", dt.datetime(2024, 1, 15), dt.datetime(2024, 1, 15)),
    ("15/01/2024", dt.datetime(2024, 1, 15), dt.datetime(2024, 1, 15)),
    ("2024-01-02", dt.datetime(2024, 1, 2), dt.datetime(2024, 1, 2)),
    ("2024-01-02 13:45", dt.datetime(2024, 1, 2, 13, 45), dt.datetime(2024, 1, 2, 13, 45)),
    ("2024-01-02T13:45:09", dt.datetime(2024, 1, 2, 13, 45, 9), dt.datetime(2024, 1, 2, 13, 45, 9)),
    ("15 Jan 2024", dt.datetime(2024, 1, 15), dt.datetime(2024, 1, 15)),
    ("5 jan 2024", dt.datetime(2024, 1, 5), dt.datetime(2024, 1, 5)),
    ("  1/2/2024\t", dt.datetime(2024, 2, 1), dt.datetime(2024, 1, 2)),
    ("31/02/2024", None, None),
    ("2024-02-30", None, None),
    ("2024-01-02 25:00", None, None),
    ("n/a", None, None),
    ("", None, None),
    (None, None, None),
])
def test_parse_date_profiles(spark, raw, strict, lenient):
    assert one_col(spark, [raw], lambda c: parse_date(c, STRICT)) == [strict]
    assert one_col(spark, [raw], lambda c: parse_date(c, LENIENT)) == [lenient]


def test_cleaning(spark):
    values = ["  Straße\t", " CAFÉ  NOËL ", "   ", "", None, "x"]
    assert one_col(spark, values, clean_lenient) == ["Straße", "CAFÉ  NOËL", "", "", None, "x"]
    assert one_col(spark, values, clean_strict) == ["STRASSE", "CAFÉ  NOËL", "", "", None, "X"]
    assert one_col(spark, values, keep_description) == [True, True, False, False, True, True]
    # Cleaning twice changes nothing.
    assert one_col(spark, values, lambda c: clean_strict(clean_strict(c))) == \
        one_col(spark, values, clean_strict)


def test_money_formats(spark):
    vals = [Decimal("-1234.50"), Decimal("0"), Decimal("1234567.89"), Decimal("-5.6")]
    assert one_col(spark, vals, dollars, "decimal(18,2)") == ["$-1,234.50", "$0.00", "$1,234,567.89", "$-5.60"]
    assert one_col(spark, vals, plain_dollars, "decimal(18,2)") == ["$-1234.50", "$0.00", "$1234567.89", "$-5.60"]


@pytest.mark.parametrize("desc,detailed,standard,basic", [
    ("TARGET", "Groceries", "Shopping", "Shopping"),
    ("COSTCO", "Groceries", "Other", "Other"),
    ("STARBUCKS STORE", "Dining Out", "Dining", "Dining"),
    ("CORNER COFFEE", "Banking & Fees", "Banking", "Other"),
    ("AMAZON PRIME", "Shopping", "Shopping", "Shopping"),
    ("CITY GAS BILL", "Transportation", "Transportation", "Gas"),
    ("CAMPUS BOOKSTORE", "Shopping", "Shopping", "Other"),
    ("EBAY REFUND", "Shopping", "Shopping", "Other"),
    ("ATM WITHDRAWAL", "Banking & Fees", "Banking", "Cash"),
    ("NETFLIX", "Entertainment", "Entertainment", "Subscriptions"),
    ("ACME INSURANCE", "Insurance", "Other", "Other"),
    ("WIRE TRANSFER", "Other", "Other", "Other"),
    (None, "Other", "Other", "Other"),
])
def test_rule_sets(spark, desc, detailed, standard, basic):
    for rules, want in (("detailed", detailed), ("standard", standard), ("basic", basic)):
        assert one_col(spark, [desc], lambda c: categorize(c, rules)) == [want]


# Each question tests one rule for phrases; all are made up and asked on 2 March 2012.
QUESTIONS = [
    # Amounts: six phrases, tried in this order whatever their place in the text.
    ("above 19.99", Decimal("19.99"), None, None, None, None, None),
    ("rather more than 3,400 altogether", Decimal("3400.00"), None, None, None, None, None),
    ("under $8.25, please", None, Decimal("8.25"), None, None, None, None),
    ("less than 12 or above 90", Decimal("90.00"), None, None, None, None, None),
    ("below 61.5", None, Decimal("61.00"), None, None, None, None),
    ("OVER\t \t$77", Decimal("77.00"), None, None, None, None, None),
    ("over budget", None, None, None, None, None, None),
    # Periods: a range up to the day of asking, a whole month back, or a year.
    ("this month", None, None, dt.date(2012, 3, 1), dt.date(2012, 3, 2), None, None),
    ("tolls of LAST MONTH", None, None, dt.date(2012, 2, 1), dt.date(2012, 2, 29), None, None),
    ("tolls this year or last year", None, None, dt.date(2012, 1, 1), dt.date(2012, 3, 2), None, None),
    ("ferries, last year", None, None, None, None, 2011, None),
    # Types: words for money in win over words for money out.
    ("debit or credit", None, None, None, None, None, "Credit"),
    ("a purchase", None, None, None, None, None, "Debit"),
    ("SALARY under 900 this month", None, Decimal("900.00"), dt.date(2012, 3, 1), dt.date(2012, 3, 2), None, "Credit"),
    ("", None, None, None, None, None, None),
    (None, None, None, None, None, None, None),
]


def test_question_phrases(spark):
    df = spark.createDataFrame([(t, dt.date(2012, 3, 2)) for t, *_ in QUESTIONS], "text string, as_of date")
    lo, hi = Q.amount_bounds("text")
    start, end, year = Q.period_bounds("text", "as_of")
    got = df.select(lo, hi, start, end, year, Q.transaction_type("text")).collect()
    for row, (text, *want) in zip(got, QUESTIONS):
        assert list(row) == want, text


def test_presets(spark):
    df = spark.createDataFrame([(dt.date(2024, 3, 10),)], "a date")
    out = {}
    for p in ("Last 30 Days", "Last 90 Days", "This Year", "Last Year"):
        s, e = preset_bounds(p, F.col("a"))
        out[p] = tuple(df.select(s, e).first())
    assert out["Last 30 Days"] == (dt.date(2024, 2, 9), dt.date(2024, 3, 10))
    assert out["Last 90 Days"] == (dt.date(2023, 12, 11), dt.date(2024, 3, 10))
    assert out["This Year"] == (dt.date(2024, 1, 1), dt.date(2024, 3, 10))
    assert out["Last Year"] == (dt.date(2023, 1, 1), dt.date(2023, 12, 31))
