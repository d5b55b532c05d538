"""Money: parsing statement amount text, and display formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from txnspark.functions.text import col_, trim_ws

MONEY = "decimal(18,2)"
TOTAL = "decimal(28,2)"

# After removing '$', ',', '(' and ')': an optional sign, digits with an
# optional fraction (or a fraction alone) and an optional exponent.
_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_LIMIT = 10**16  # decimal(18,2) keeps at most 16 integer digits


def parse_amount(raw, parens_negative: bool = False) -> Column:
    """Statement amount text to ``decimal(18,2)``; null when it is not a number.

    ``$1,234.50`` -> 1234.50, ``-$5.67`` -> -5.67, ``(45.00)`` -> 45.00 (or
    -45.00 with ``parens_negative``), ``5.67-``, ``abc``, ``nan`` -> null.
    Rounds to cents with halves away from zero.
    """
    raw = col_(raw)
    text = trim_ws(F.regexp_replace(raw, r"[$,()]", ""))
    exact = F.when(text.rlike(_NUMBER), text.try_cast("decimal(38,18)"))
    cents = F.round(exact, 2)
    value = F.when(F.abs(cents) < F.lit(_LIMIT), cents).cast(MONEY)
    if parens_negative:
        both = raw.contains("(") & raw.contains(")")
        value = F.when(both, -value).otherwise(value)
    return value


def net_debit_credit(debit, credit) -> Column:
    """Credit minus debit, a missing side counting as zero."""
    d = F.coalesce(col_(debit), F.lit(0).cast(MONEY))
    c = F.coalesce(col_(credit), F.lit(0).cast(MONEY))
    return (c - d).cast(MONEY)


def dollars(amount) -> Column:
    """``$`` then the signed amount with thousands separators: ``$-1,234.50``."""
    return F.concat(F.lit("$"), F.format_number(col_(amount), 2))


def plain_dollars(amount) -> Column:
    """``$`` then the signed amount with two decimals and no separators."""
    return F.concat(F.lit("$"), col_(amount).cast(MONEY).cast("string"))


def exact_mean(total, count) -> Column:
    """Exact decimal mean as a double (null for no rows)."""
    return (col_(total) / col_(count)).cast("double")


def rounded_mean(total, count) -> Column:
    """Mean rounded to cents, halves to even."""
    return F.bround(col_(total) / col_(count), 2).cast(MONEY)
