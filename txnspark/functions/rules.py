"""Keyword category rules.

A rule set is an ordered list of ``(category, keywords)``.  A description
matches a rule when its lower-cased text contains one of the keywords as
literal text; the first matching rule wins and no match gives ``Other``.
Matching is a chain of ``contains`` tests, so it stays inside whole-stage
codegen and needs no join.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from txnspark.functions.text import col_

OTHER = "Other"

# The dashboard's detailed rule set (11 rules, in priority order).
DETAILED_RULES = [
    ("Groceries", ["grocery", "safeway", "walmart", "kroger", "trader joe", "whole foods", "costco", "target"]),
    ("Dining Out", ["restaurant", "cafe", "starbucks", "mcdonald", "pizza", "burger", "taco", "subway", "chipotle", "kfc", "domino"]),
    ("Transportation", ["gas", "fuel", "chevron", "shell", "exxon", "uber", "lyft", "taxi", "parking"]),
    ("Shopping", ["amazon", "shopping", "store", "mall", "ebay", "best buy", "home depot", "lowes"]),
    ("Banking & Fees", ["atm", "withdrawal", "bank", "fee", "overdraft", "maintenance"]),
    ("Entertainment", ["netflix", "spotify", "subscription", "hulu", "disney", "amazon prime", "youtube"]),
    ("Healthcare", ["pharmacy", "doctor", "medical", "hospital", "cvs", "walgreens", "dental"]),
    ("Utilities", ["electric", "utility", "phone", "internet", "cable", "water", "gas bill"]),
    ("Income", ["salary", "payroll", "deposit", "income", "refund", "interest", "dividend"]),
    ("Insurance", ["insurance", "premium", "policy"]),
    ("Education", ["school", "tuition", "education", "student", "book"]),
]

# The search page's standard rule set (9 rules, in priority order).
STANDARD_RULES = [
    ("Groceries", ["grocery", "safeway", "walmart", "kroger", "trader joe", "whole foods"]),
    ("Dining", ["restaurant", "cafe", "starbucks", "mcdonald", "pizza", "burger", "taco", "subway", "chipotle"]),
    ("Transportation", ["gas", "fuel", "chevron", "shell", "uber", "lyft", "taxi"]),
    ("Shopping", ["amazon", "target", "shopping", "store", "mall", "ebay"]),
    ("Banking", ["atm", "withdrawal", "bank", "fee"]),
    ("Entertainment", ["netflix", "spotify", "subscription", "hulu", "disney"]),
    ("Healthcare", ["pharmacy", "doctor", "medical", "hospital", "cvs", "walgreens"]),
    ("Utilities", ["electric", "utility", "phone", "internet", "cable"]),
    ("Income", ["salary", "payroll", "deposit", "income", "refund"]),
]

# The summary chart's basic rule set (6 rules, in priority order).
BASIC_RULES = [
    ("Groceries", ["grocery", "safeway", "walmart", "kroger"]),
    ("Dining", ["restaurant", "cafe", "starbucks", "mcdonald", "pizza"]),
    ("Gas", ["gas", "fuel", "chevron", "shell"]),
    ("Shopping", ["amazon", "target", "shopping"]),
    ("Cash", ["atm", "withdrawal"]),
    ("Subscriptions", ["netflix", "spotify", "subscription"]),
]

RULE_SETS = {"detailed": DETAILED_RULES, "standard": STANDARD_RULES, "basic": BASIC_RULES}


def rule_set(name: str):
    try:
        return RULE_SETS[name]
    except KeyError:
        raise ValueError(f"unknown rule set {name!r}; expected one of {sorted(RULE_SETS)}") from None


def categorize(description, rules) -> Column:
    """Category of each description under an ordered rule list.

    ``rules`` is a rule-set name or a list of ``(category, keywords)``.
    Keywords are compared with the lower-cased description as literal text;
    null or empty keywords never match; a null description gives ``Other``.
    """
    if isinstance(rules, str):
        rules = rule_set(rules)
    text = F.lower(col_(description))
    expr = F.lit(OTHER)
    for category, keywords in reversed(list(rules)):
        words = [k for k in keywords if k]
        if not words:
            continue
        hit = F.lit(False)
        for k in words:
            hit = hit | text.contains(k)
        expr = F.when(hit, F.lit(category)).otherwise(expr)
    return F.when(text.isNull(), F.lit(OTHER)).otherwise(expr)
