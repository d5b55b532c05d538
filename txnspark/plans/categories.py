"""Category jobs: keyword categories and the dashboard's category table."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnspark.functions.money import TOTAL
from txnspark.functions.rules import BASIC_RULES, DETAILED_RULES, STANDARD_RULES, categorize, rule_set
from txnspark.functions.text import trim_ws
from txnspark.operators.aggregates import category_report, category_table
from txnspark.plans.ledger import ledger_frame
from txnspark.plans.sql import categorize_sql, with_ledger
from txnspark.sources import tables

#: Characters of a keyword that descriptions are looked up by.
GRAM = 3


def categorized(spark: SparkSession, tables_dir: str, rules: str = "detailed") -> DataFrame:
    """The ledger with a ``category`` column under a built-in rule set."""
    t = ledger_frame(spark, tables_dir, sequenced=False)
    return t.withColumn("category", categorize("description", rules))


def _categorize_job(rules: str):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return categorized(spark, tables_dir, rules).select("line_id", "description", "category")
    return job


categorize_detailed = _categorize_job("detailed")
categorize_detailed.__doc__ = "Each ledger line's category under the 11-rule detailed set."
categorize_standard = _categorize_job("standard")
categorize_standard.__doc__ = "Each ledger line's category under the 9-rule standard set."
categorize_basic = _categorize_job("basic")
categorize_basic.__doc__ = "Each ledger line's category under the 6-rule basic set."


def _cat_sql(rules) -> str:
    return with_ledger(
        f"SELECT line_id, description, {categorize_sql('description', rules)} AS category FROM ledger")


CATEGORIZE_DETAILED_SQL = _cat_sql(DETAILED_RULES)
CATEGORIZE_STANDARD_SQL = _cat_sql(STANDARD_RULES)
CATEGORIZE_BASIC_SQL = _cat_sql(BASIC_RULES)


def categorize_with_rules(df: DataFrame, rules: DataFrame, key: str = "line_id",
                          description: str = "description") -> DataFrame:
    """``rule_set, key, category``: one row per rule set and input row.

    Works alike for rule tables of any size.  Keywords are trimmed and lower-cased, and
    keyed by their first ``GRAM`` characters (shorter ones by themselves).  Each different
    description emits its n-grams once, as a hash and a position.  An equi-join finds the
    keywords that may start there, and only these candidates meet the text again, where a
    substring comparison confirms the match.  The smallest (priority, rule_id) wins; rows
    without a match get ``Other``.
    """
    kw = (rules.select("rule_set", "priority", "rule_id", "category",
                       F.lower(trim_ws("keyword")).alias("kw"))
          .where(F.col("kw").isNotNull() & (F.col("kw") != ""))
          .withColumn("gram", F.substring("kw", 1, GRAM)))
    text = (df.select(F.lower(F.col(description)).alias("text")).where("text is not null").distinct()
            .withColumn("text_id", F.xxhash64("text")))
    sizes = F.explode(F.sequence(F.lit(1), F.lit(GRAM))).alias("n")
    starts = F.explode(F.sequence(F.lit(1), F.length("text") - F.col("n") + 1)).alias("pos")
    grams = (text.select("text_id", "text", sizes).where(F.length("text") >= F.col("n"))
             .select("text_id", "text", "n", starts)
             .select("text_id", "pos", F.expr("substring(text, pos, n)").alias("gram")))
    best = (grams.join(kw, "gram").join(text, "text_id")
            .where(F.expr("substring(text, pos, length(kw)) = kw"))
            .groupBy("rule_set", "text").agg(F.min(F.struct("priority", "rule_id", "category")).alias("won")))
    names = sorted(r.rule_set for r in rules.select("rule_set").distinct().collect())
    every = df.select(key, F.lower(F.col(description)).alias("text"),
                      F.explode(F.from_json(F.lit(json.dumps(names)), "array<string>")).alias("rule_set"))
    return every.join(best, ["rule_set", "text"], "left").select(
        "rule_set", key, F.coalesce("won.category", F.lit("Other")).alias("category"))


def categorize_custom_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ledger line's category under every user-defined rule set."""
    t = ledger_frame(spark, tables_dir, sequenced=False).select("line_id", "description")
    return categorize_with_rules(t, tables.category_rules(spark, tables_dir))


CATEGORIZE_CUSTOM_RULES_SQL = with_ledger("""
SELECT rule_set, line_id, coalesce(category, 'Other') AS category FROM (
  SELECT s.rule_set, l.line_id,
         arg_min(r.category, (r.priority, r.rule_id)) AS category
  FROM ledger l CROSS JOIN (SELECT DISTINCT rule_set FROM category_rules) s
  LEFT JOIN rules r ON r.rule_set = s.rule_set AND l.description IS NOT NULL
       AND r.kw <> '' AND contains(lower(l.description), r.kw)
  GROUP BY s.rule_set, l.line_id)""", """
rules AS (
  SELECT rule_set, priority, rule_id, category,
         lower(regexp_replace(keyword, '^[\\t\\n\\x0B\\f\\r\\x{85}\\p{Z}]+|[\\t\\n\\x0B\\f\\r\\x{85}\\p{Z}]+$', '', 'g')) AS kw
  FROM category_rules WHERE keyword IS NOT NULL
)""")


def category_summary(spark: SparkSession, tables_dir: str, rules: str = "detailed") -> DataFrame:
    """Signed total, count and rounded mean per category; ascending by total
    for the detailed set, descending for the standard set."""
    rule_set(rules)
    table = category_table(categorized(spark, tables_dir, rules))
    total = F.col("total_amount").asc() if rules == "detailed" else F.col("total_amount").desc()
    return table.select("category", "total_amount", "transactions", "average_amount") \
        .orderBy(total, F.col("category"))


_CATEGORY_TABLE = f"""
cats AS (SELECT *, {categorize_sql('description', DETAILED_RULES)} AS category FROM ledger),
summary AS (
  SELECT category, CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount, count(*) AS transactions,
         CAST(round_even(sum(amount) / count(*), 2) AS DECIMAL(18,2)) AS average_amount,
         coalesce(stddev_samp(amount), 0) AS std_dev
  FROM cats GROUP BY category
),
merchants AS (
  SELECT category, arg_min(description, (-n, description)) AS top_merchant,
         max(n) AS occurrences
  FROM (SELECT category, description, count(*) AS n FROM cats
        WHERE description IS NOT NULL GROUP BY ALL) GROUP BY category
)"""

CATEGORY_SUMMARY_SQL = with_ledger(
    "SELECT category, total_amount, transactions, average_amount FROM summary",
    _CATEGORY_TABLE)


def category_top_merchant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most frequent cleaned description in each detailed category."""
    report = category_report(categorized(spark, tables_dir, "detailed"))
    return report.select("category", "top_merchant", "occurrences")


CATEGORY_TOP_MERCHANT_SQL = with_ledger("""
SELECT s.category, m.top_merchant, coalesce(m.occurrences, 0) AS occurrences
FROM summary s LEFT JOIN merchants m USING (category)""", _CATEGORY_TABLE)


def category_stddev(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sample standard deviation of amounts per detailed category."""
    return category_table(categorized(spark, tables_dir, "detailed")).select("category", "std_dev")


CATEGORY_STDDEV_SQL = with_ledger("SELECT category, std_dev FROM summary", _CATEGORY_TABLE)


def category_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where did the money go: per detailed category the signed total, count,
    rounded mean, top merchant and spread, ascending by total.

    One scan of the ledger feeds a grouping-sets aggregate that yields both
    the category figures and the merchant counts.
    """
    report = category_report(categorized(spark, tables_dir, "detailed"))
    return (report.select("category", "total_amount", "transactions", "average_amount",
                          "top_merchant", "std_dev")
            .orderBy("total_amount", "category"))


CATEGORY_ANALYSIS_SQL = with_ledger("""
SELECT s.category, s.total_amount, s.transactions, s.average_amount, m.top_merchant, s.std_dev
FROM summary s LEFT JOIN merchants m USING (category)""", _CATEGORY_TABLE)


def category_summary_by_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The detailed category table for every account in one job."""
    report = category_report(categorized(spark, tables_dir, "detailed"), ["account_id"])
    return report.select(
        "account_id", "category", "total_amount", "transactions", "average_amount", "top_merchant")


CATEGORY_SUMMARY_BY_ACCOUNT_SQL = with_ledger(f"""
SELECT s.account_id, s.category, s.total_amount, s.transactions, s.average_amount, m.top_merchant
FROM s LEFT JOIN m USING (account_id, category)""", f"""
cats AS (SELECT *, {categorize_sql('description', DETAILED_RULES)} AS category FROM ledger),
s AS (
  SELECT account_id, category, CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount,
         count(*) AS transactions,
         CAST(round_even(sum(amount) / count(*), 2) AS DECIMAL(18,2)) AS average_amount
  FROM cats GROUP BY ALL),
m AS (
  SELECT account_id, category, arg_min(description, (-n, description)) AS top_merchant
  FROM (SELECT account_id, category, description, count(*) AS n FROM cats
        WHERE description IS NOT NULL GROUP BY ALL) GROUP BY ALL)""")


def category_spend(spark: SparkSession, tables_dir: str, rules: str = "detailed") -> DataFrame:
    """Gross spending per category and its share of all spending (the pie).
    Only negative amounts count; refunds never offset spending."""
    cats = categorized(spark, tables_dir, rules).where(F.col("amount") < 0)
    spend = cats.groupBy("category").agg(F.sum(-F.col("amount")).cast(TOTAL).alias("spend"))
    # The share divides by a total over the per-category rows, which number
    # at most the rule count plus one, so an unpartitioned window is cheap.
    everything = F.sum("spend").over(Window.partitionBy())
    return spend.select("category", "spend", (F.col("spend").cast("double") / everything.cast("double")).alias("share"))


CATEGORY_SPEND_SQL = with_ledger("""
SELECT category, spend, CAST(spend AS DOUBLE) / CAST(sum(spend) OVER () AS DOUBLE) AS share
FROM (SELECT category, CAST(sum(-amount) AS DECIMAL(28,2)) AS spend FROM cats
      WHERE amount < 0 GROUP BY category)""", _CATEGORY_TABLE)


def _insight_base(spark, tables_dir):
    return category_table(categorized(spark, tables_dir, "detailed"))


def top_spending_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The detailed category with the most negative net total, if any."""
    t = _insight_base(spark, tables_dir).where(F.col("total_amount") < 0)
    return t.orderBy("total_amount", "category").limit(1).select("category", "total_amount")


TOP_SPENDING_CATEGORY_SQL = with_ledger(
    "SELECT category, total_amount FROM summary WHERE total_amount < 0 "
    "ORDER BY total_amount, category LIMIT 1", _CATEGORY_TABLE)


def most_frequent_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The detailed category with the most transactions."""
    t = _insight_base(spark, tables_dir)
    return t.orderBy(F.col("transactions").desc(), "category").limit(1).select("category", "transactions")


MOST_FREQUENT_CATEGORY_SQL = with_ledger(
    "SELECT category, transactions FROM summary ORDER BY transactions DESC, category LIMIT 1",
    _CATEGORY_TABLE)


def highest_average_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The detailed category with the largest signed rounded mean, reported
    as a magnitude."""
    t = _insight_base(spark, tables_dir)
    return t.orderBy(F.col("average_amount").desc(), "category").limit(1).select(
        "category", F.abs("average_amount").alias("average_magnitude"))


HIGHEST_AVERAGE_CATEGORY_SQL = with_ledger(
    "SELECT category, abs(average_amount) AS average_magnitude FROM summary "
    "ORDER BY average_amount DESC, category LIMIT 1", _CATEGORY_TABLE)


def most_variable_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The detailed category whose amounts vary most."""
    t = _insight_base(spark, tables_dir)
    return t.orderBy(F.col("std_dev").desc(), "category").limit(1).select("category", "std_dev")


MOST_VARIABLE_CATEGORY_SQL = with_ledger(
    "SELECT category, std_dev FROM summary ORDER BY std_dev DESC, category LIMIT 1",
    _CATEGORY_TABLE)
