"""The full dashboard refresh as one job.

Restricts the ledger to a period, then computes the headline figures, the
daily and monthly series, the category table and the four insights, and
writes each as its own table under one folder.  The period-restricted,
categorised ledger is checkpointed once so every part reuses one scan.
Returns a one-row-per-figure summary of the headline and insights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnspark.functions.money import TOTAL
from txnspark.functions.rules import categorize
from txnspark.operators.aggregates import category_report, expense_sum, income_sum, overview
from txnspark.plans.dashboard import in_period
from txnspark.plans.ledger import ledger_frame
from txnspark.session import fresh_folder
from txnspark.sources.sinks import write_table


def refresh(ledger: DataFrame, preset: str, as_of, out: str) -> DataFrame:
    spark = ledger.sparkSession
    period = in_period(ledger, preset, as_of).withColumn(
        "category", categorize("description", "detailed")).checkpoint(eager=True)
    head = overview(period)
    daily = period.groupBy(F.to_date("date").alias("day")).agg(F.sum("amount").cast(TOTAL).alias("net_amount"))
    zero = F.lit(0).cast(TOTAL)
    daily = daily.select("day", "net_amount",
                         F.when(F.col("net_amount") > 0, F.col("net_amount")).otherwise(zero).alias("income"),
                         F.when(F.col("net_amount") < 0, -F.col("net_amount")).otherwise(zero).cast(TOTAL).alias("expenses"))
    monthly = period.groupBy("month").agg(F.sum("amount").cast(TOTAL).alias("net_amount"),
                                          F.count(F.lit(1)).alias("transactions"),
                                          income_sum().alias("income"), expense_sum().alias("expenses"))
    cats = category_report(period)
    write_table(head, f"{out}/headline")
    write_table(daily, f"{out}/daily")
    write_table(monthly, f"{out}/monthly")
    write_table(cats, f"{out}/categories")
    cats = spark.read.parquet(f"{out}/categories")
    h = spark.read.parquet(f"{out}/headline")

    def one(df, label, order, value):
        return df.orderBy(*order).limit(1).select(
            F.lit(label).alias("figure"), F.col("category"), value.cast("double").alias("value"))

    insights = [
        one(cats.where(F.col("total_amount") < 0), "top_spending_category",
            [F.col("total_amount"), F.col("category")], F.col("total_amount")),
        one(cats, "most_frequent_category", [F.col("transactions").desc(), F.col("category")],
            F.col("transactions")),
        one(cats, "highest_average_category", [F.col("average_amount").desc(), F.col("category")],
            F.abs("average_amount")),
        one(cats, "most_variable_category", [F.col("std_dev").desc(), F.col("category")], F.col("std_dev")),
    ]
    headline = h.select(F.explode(F.array(
        *[F.struct(F.lit(c).alias("figure"), F.lit(None).cast("string").alias("category"),
                   F.col(c).cast("double").alias("value"))
          for c in ("income", "expenses", "net_amount", "mean_amount", "transactions")])).alias("r")
    ).select("r.*")
    out_df = headline
    for part in insights:
        out_df = out_df.unionByName(part)
    write_table(out_df, f"{out}/figures")
    return spark.read.parquet(f"{out}/figures")


def analytics_dashboard(spark: SparkSession, tables_dir: str, preset: str = "All Time",
                        as_of=None, out_path: str | None = None) -> DataFrame:
    """Refresh the whole dashboard for a period; returns its figures."""
    return refresh(ledger_frame(spark, tables_dir, sequenced=False), preset, as_of,
                   out_path or fresh_folder(spark, "dashboard"))
