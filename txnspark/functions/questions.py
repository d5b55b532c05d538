"""Filters derived from plain-language question text.

Every function takes the question text column (and the as-of date where a
relative period needs one) and returns a column, so one job derives the
filters of a whole batch of questions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from txnspark.functions.money import MONEY
from txnspark.functions.text import col_

_AMOUNT = r"\s+\$?(\d+(?:,\d+)*(?:\.\d{2})?)"

# Amount phrases in the order they are tried: the first that matches sets its
# bound.  Lower-case; inner word gaps are any white space.
AMOUNT_PHRASES = [
    ("over", "amount_min"),
    ("above", "amount_min"),
    (r"more\s+than", "amount_min"),
    ("under", "amount_max"),
    ("below", "amount_max"),
    (r"less\s+than", "amount_max"),
]

# Words that mark a question about money in (checked first) or money out.
CREDIT_WORDS = ["income", "deposit", "salary", "credit"]
DEBIT_WORDS = ["expense", "spending", "purchase", "debit"]


def _lower(text) -> Column:
    return F.lower(col_(text))


def amount_bounds(text) -> tuple[Column, Column]:
    """(amount_min, amount_max) from the first amount phrase that matches."""
    t = _lower(text)
    first_kind = F.lit(None).cast("string")
    first_value = F.lit(None).cast("string")
    for phrase, kind in reversed(AMOUNT_PHRASES):
        pattern = "(?U)" + phrase + _AMOUNT
        hit = t.rlike(pattern)
        first_kind = F.when(hit, F.lit(kind)).otherwise(first_kind)
        first_value = F.when(hit, F.regexp_extract(t, pattern, 1)).otherwise(first_value)
    value = F.regexp_replace(first_value, ",", "").try_cast(MONEY)
    return (
        F.when(first_kind == "amount_min", value).cast(MONEY),
        F.when(first_kind == "amount_max", value).cast(MONEY),
    )


def period_bounds(text, as_of) -> tuple[Column, Column, Column]:
    """(date_start, date_end, year) from the first relative period phrase."""
    t = _lower(text)
    a = col_(as_of)
    month_start = F.trunc(a, "month")
    last_month = t.contains("last month")
    this_month = ~last_month & t.contains("this month")
    this_year = ~last_month & ~this_month & t.contains("this year")
    last_year = ~last_month & ~this_month & ~this_year & t.contains("last year")
    start = (F.when(last_month, F.add_months(month_start, -1))
             .when(this_month, month_start)
             .when(this_year, F.trunc(a, "year")))
    end = (F.when(last_month, F.date_sub(month_start, 1))
           .when(this_month, a)
           .when(this_year, a))
    year = F.when(last_year, F.year(a) - 1)
    return start, end, year


def transaction_type(text) -> Column:
    """``Credit`` for money-in words, else ``Debit`` for money-out words."""
    t = _lower(text)
    credit = F.lit(False)
    for w in CREDIT_WORDS:
        credit = credit | t.contains(w)
    debit = F.lit(False)
    for w in DEBIT_WORDS:
        debit = debit | t.contains(w)
    return F.when(credit, F.lit("Credit")).when(debit, F.lit("Debit"))
