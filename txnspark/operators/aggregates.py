"""Grouped summaries of the ledger.

Every summary is one grouped aggregate, so Spark computes partial results
per partition before the shuffle and only one row per group and partition
crosses the network.  Optional ``by`` keys (for example ``account_id``) let one
job serve every account at once; ``by=[]`` gives the whole-table figure.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnspark.functions.money import MONEY, TOTAL, exact_mean, rounded_mean



def _zero() -> Column:
    return F.lit(0).cast(TOTAL)


def income_sum(amount="amount") -> Column:
    a = F.col(amount)
    return F.sum(F.when(a > 0, a)).cast(TOTAL)


def expense_sum(amount="amount") -> Column:
    a = F.col(amount)
    return F.sum(F.when(a < 0, -a)).cast(TOTAL)


def overview(df: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Income, expenses (a magnitude), net, exact signed mean and count.
    An empty side is 0; the mean is null when there are no rows."""
    by = by or []
    g = df.groupBy(*by) if by else df
    out = g.agg(
        F.coalesce(income_sum(), _zero()).alias("income"),
        F.coalesce(expense_sum(), _zero()).alias("expenses"),
        F.sum("amount").cast(TOTAL).alias("__total"),
        F.count(F.lit(1)).alias("transactions"),
    )
    return out.select(
        *by, "income", "expenses",
        (F.col("income") - F.col("expenses")).cast(TOTAL).alias("net_amount"),
        exact_mean("__total", "transactions").alias("mean_amount"),
        "transactions",
    )


def category_table(df: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Per category: signed total, count, mean rounded to cents (halves to
    even) and the sample standard deviation (0 for one row)."""
    by = (by or []) + ["category"]
    return df.groupBy(*by).agg(
        F.sum("amount").cast(TOTAL).alias("total_amount"),
        F.count(F.lit(1)).alias("transactions"),
        F.coalesce(F.stddev_samp("amount"), F.lit(0.0)).alias("std_dev"),
    ).withColumn("average_amount", rounded_mean("total_amount", "transactions"))


def category_report(df: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Category table and top merchant in one pass over ``df``.

    One grouping-sets aggregate computes, from a single scan, the
    (category, description) counts and the per-category total, count and
    spread; a second, small aggregate over that result picks each
    category's figures and its most frequent non-null description (ties to
    the smallest).  Both steps pre-aggregate before their shuffle.
    """
    by = list(by or [])
    keys = [*by, "category"]
    sets = df.groupingSets([[*keys, "description"], keys], *keys, "description").agg(
        F.grouping_id().alias("__gid"),
        F.sum("amount").alias("__total"),
        F.count(F.lit(1)).alias("__n"),
        F.stddev_samp("amount").alias("__sd"))
    whole = F.col("__gid") == 1
    detail = (F.col("__gid") == 0) & F.col("description").isNotNull()
    out = sets.groupBy(*keys).agg(
        F.max(F.when(whole, F.col("__total"))).cast(TOTAL).alias("total_amount"),
        F.max(F.when(whole, F.col("__n"))).alias("transactions"),
        F.max(F.when(whole, F.col("__sd"))).alias("__sd"),
        F.min(F.when(detail, F.struct((-F.col("__n")).alias("neg"), F.col("description").alias("v"))))
        .alias("__best"))
    return out.select(
        *keys, "total_amount", "transactions",
        rounded_mean("total_amount", "transactions").alias("average_amount"),
        F.coalesce(F.col("__sd"), F.lit(0.0)).alias("std_dev"),
        F.col("__best.v").alias("top_merchant"),
        F.coalesce(-F.col("__best.neg"), F.lit(0)).cast("long").alias("occurrences"))
