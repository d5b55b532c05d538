"""Regular payments: what an account pays month after month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnspark.functions.money import TOTAL
from txnspark.plans.ledger import ledger_frame
from txnspark.plans.sql import with_ledger


def payment_runs(ledger: DataFrame, min_months: int = 3) -> DataFrame:
    """Each account's longest run of consecutive months with payments of one description.

    A run has ``min_months`` months or more; of equally long ones the latest counts.  Rows are
    added up by month before they are put in order, so a window never holds more than
    an account's months.
    """
    month = (F.year("date") * 12 + F.month("date")).alias("at")
    months = (ledger.where("amount < 0 and description is not null")
              .groupBy("account_id", "description", month)
              .agg(F.count(F.lit(1)).alias("payments"), F.sum(-F.col("amount")).alias("paid"),
                   F.min("month").alias("month")))
    # Within a run, the month and its place in the order grow together.
    place = F.row_number().over(Window.partitionBy("account_id", "description").orderBy("at"))
    runs = (months.withColumn("run", F.col("at") - place).groupBy("account_id", "description", "run")
            .agg(F.count(F.lit(1)).cast("int").alias("months"), F.min("month").alias("first_month"),
                 F.max("month").alias("last_month"), F.sum("payments").alias("payments"),
                 F.sum("paid").cast(TOTAL).alias("total_paid"))
            .where(F.col("months") >= min_months))
    best = F.max(F.struct("months", "last_month", "first_month", "payments", "total_paid")).alias("best")
    return runs.groupBy("account_id", "description").agg(best).select(
        "account_id", "description", "best.first_month", "best.last_month", "best.months", "best.payments", "best.total_paid")


def recurring_payments(spark: SparkSession, tables_dir: str, min_months: int = 3) -> DataFrame:
    """Subscriptions, bills and other payments that an account makes every month, and what they cost."""
    return payment_runs(ledger_frame(spark, tables_dir, sequenced=False), min_months)


RECURRING_PAYMENTS_SQL = with_ledger("""
SELECT account_id, description, first_month, last_month, months, payments, total_paid FROM (
  SELECT account_id, description, min(month) AS first_month, max(month) AS last_month,
         CAST(count(DISTINCT month) AS INTEGER) AS months, count(*) AS payments,
         CAST(sum(-amount) AS DECIMAL(28,2)) AS total_paid,
         row_number() OVER (PARTITION BY account_id, description
                            ORDER BY count(DISTINCT month) DESC, max(month) DESC) AS pick
  FROM (SELECT *, year * 12 + month(date) - dense_rank() OVER (PARTITION BY account_id, description ORDER BY month) AS run
        FROM ledger WHERE amount < 0 AND description IS NOT NULL)
  GROUP BY account_id, description, run HAVING count(DISTINCT month) >= 3)
WHERE pick = 1""")
