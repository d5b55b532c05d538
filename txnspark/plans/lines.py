"""Jobs over loaded lines as the single-file app shows them.

"Loaded lines" are the feed's lines with a posting time and an amount, every
copy kept (the single-file app never de-duplicates), description trimmed
with its case kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnspark.functions.money import TOTAL, dollars
from txnspark.functions.text import WHITE_SPACE
from txnspark.operators.sequence import number_rows
from txnspark.operators.topk import top_k
from txnspark.plans.ledger import income_expense_label, loaded_frame
from txnspark.plans.sql import WS, with_loaded
from txnspark.session import fresh_folder
from txnspark.sources.sinks import write_table

LINE_COLUMNS = ["line_id", "posted_at", "description", "amount"]

SIGN_MODES = ("All", "Income", "Expenses")
BROWSE_SORTS = ("date", "amount", "description")
BROWSE_SIZES = (10, 25, 50, 100, None)


def matches_term(description: Column, term: str, literal: bool = False) -> Column:
    """Case-insensitive match anywhere in the text (Unicode case folding).

    With ``literal=False`` the term is a Java regular expression, so
    ``SQ *CAFE`` does not match itself; with ``literal=True`` it is plain text.
    Null descriptions never match.
    """
    if not term:
        raise ValueError("the search term must not be empty")
    pattern = "(?iu)" + (r"\Q" + term.replace(r"\E", r"\E\\E\Q") + r"\E" if literal else term)
    return F.coalesce(description.rlike(pattern), F.lit(False))


def text_search(spark: SparkSession, tables_dir: str, term: str = "restaurant",
                literal: bool = False) -> DataFrame:
    """Loaded lines whose description matches ``term``, copies included."""
    lines = loaded_frame(spark, tables_dir)
    return lines.where(matches_term(F.col("description"), term, literal)).select(*LINE_COLUMNS)


TEXT_SEARCH_SQL = with_loaded("""
SELECT line_id, posted_at, description, amount FROM loaded
WHERE regexp_matches(description, 'restaurant', 'i')""")


def search_total_of(matches: DataFrame) -> DataFrame:
    return matches.agg(F.count(F.lit(1)).alias("matches"),
                       F.coalesce(F.sum("amount"), F.lit(0)).cast(TOTAL).alias("total_amount"))


def search_total(spark: SparkSession, tables_dir: str, term: str = "restaurant",
                 literal: bool = False) -> DataFrame:
    """Count and signed total of a text search's matches (one row)."""
    return search_total_of(text_search(spark, tables_dir, term, literal))


SEARCH_TOTAL_SQL = with_loaded("""
SELECT count(*) AS matches, CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS total_amount
FROM loaded WHERE regexp_matches(description, 'restaurant', 'i')""")


def keyword_search(spark: SparkSession, tables_dir: str, term: str = "restaurant",
                   literal: bool = False, total_path: str | None = None) -> DataFrame:
    """The simple app's search: matching lines rendered for display.

    The match count and signed total are written as a one-row table to
    ``total_path`` (a new folder under the working root by default).
    """
    found = text_search(spark, tables_dir, term, literal)
    write_table(search_total_of(found), total_path or fresh_folder(spark, "keyword-search-total"))
    return found.select(
        "line_id", F.date_format("posted_at", "yyyy-MM-dd").alias("date_text"), "description",
        dollars("amount").alias("amount_text"),
        income_expense_label().alias("transaction_type"))


KEYWORD_SEARCH_SQL = with_loaded("""
SELECT line_id, strftime(posted_at, '%Y-%m-%d') AS date_text, description,
       '$' || format('{:,.2f}', amount) AS amount_text,
       CASE WHEN amount > 0 THEN 'Income' WHEN amount < 0 THEN 'Expense' ELSE 'Zero' END AS transaction_type
FROM loaded WHERE regexp_matches(description, 'restaurant', 'i')""")


def _amount_bound(value) -> Column:
    return F.lit(str(value)).cast("decimal(18,2)")


def amount_range(spark: SparkSession, tables_dir: str, lo=None, hi=None) -> DataFrame:
    """Loaded lines with ``lo <= amount <= hi`` (signed); a missing bound is
    the data's own extreme, i.e. no bound on that side."""
    lines = loaded_frame(spark, tables_dir)
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (F.col("amount") >= _amount_bound(lo))
    if hi is not None:
        cond = cond & (F.col("amount") <= _amount_bound(hi))
    return lines.where(cond).select(*LINE_COLUMNS)


AMOUNT_RANGE_SQL = with_loaded("SELECT line_id, posted_at, description, amount FROM loaded")


def _sign(df: DataFrame, mode: str) -> DataFrame:
    if mode == "All":
        return df
    if mode == "Income":
        return df.where(F.col("amount") > 0)
    if mode == "Expenses":
        return df.where(F.col("amount") < 0)
    raise ValueError(f"unknown sign mode {mode!r}; expected one of {SIGN_MODES}")


def sign_filter(spark: SparkSession, tables_dir: str, mode: str = "Expenses") -> DataFrame:
    """All loaded lines, only income (> 0) or only expenses (< 0)."""
    return _sign(loaded_frame(spark, tables_dir), mode).select(*LINE_COLUMNS)


SIGN_FILTER_SQL = with_loaded(
    "SELECT line_id, posted_at, description, amount FROM loaded WHERE amount < 0")


def browse(spark: SparkSession, tables_dir: str, mode: str = "All", sort: str = "date",
           n: int | None = 25) -> DataFrame:
    """Loaded lines by sign, sorted by date (newest first), amount (largest
    first) or description (ascending, nulls last), ties by line id; the first
    ``n`` (10, 25, 50, 100, or ``None`` for all), ranked from 1."""
    if sort not in BROWSE_SORTS:
        raise ValueError(f"unknown sort {sort!r}; expected one of {BROWSE_SORTS}")
    if n not in BROWSE_SIZES:
        raise ValueError(f"row count must be one of {BROWSE_SIZES}")
    lines = _sign(loaded_frame(spark, tables_dir), mode).select(*LINE_COLUMNS)
    key = {"date": F.col("posted_at").desc(), "amount": F.col("amount").desc(),
           "description": F.col("description").asc_nulls_last()}[sort]
    order = [key, F.col("line_id").asc()]
    if n is None:
        # Redelivered copies share every sort key; a per-row tie-breaker lets
        # range partitioning split even a very large group of copies (they
        # are identical, so their relative order does not matter).
        tied = lines.withColumn("__tie", F.monotonically_increasing_id())
        ranked = number_rows(tied, [*order, F.col("__tie").asc()], "__pos") \
            .withColumn("rank", (F.col("__pos") + 1).cast("int"))
    else:
        ranked = top_k(lines, order, n).withColumn("rank", F.col("rank").cast("int"))
    return ranked.select("rank", *LINE_COLUMNS)


BROWSE_SQL = with_loaded("""
SELECT CAST(row_number() OVER (ORDER BY posted_at DESC, line_id) AS INTEGER) AS rank,
       line_id, posted_at, description, amount
FROM loaded ORDER BY posted_at DESC, line_id LIMIT 25""")


def common_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suggested search terms: the 10 most frequent upper-cased words (ties
    by word), then only those longer than three characters."""
    lines = loaded_frame(spark, tables_dir).where(F.col("description").isNotNull())
    words = lines.select(F.explode(F.split(F.upper("description"), WHITE_SPACE + "+")).alias("term"))
    counts = words.where(F.col("term") != "").groupBy("term").agg(F.count(F.lit(1)).alias("occurrences"))
    top = top_k(counts, [F.col("occurrences").desc(), F.col("term").asc()], 10)
    return top.where(F.length("term") > 3).select(F.col("rank").cast("int").alias("rank"), "term", "occurrences")


COMMON_TERMS_SQL = with_loaded(f"""
SELECT rank, term, occurrences FROM (
  SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, term) AS INTEGER) AS rank,
         term, count(*) AS occurrences
  FROM (SELECT unnest(regexp_split_to_array(replace(upper(description), 'ẞ', 'SS'), '{WS}+')) AS term
        FROM loaded WHERE description IS NOT NULL)
  WHERE term <> '' GROUP BY term ORDER BY occurrences DESC, term LIMIT 10)
WHERE length(term) > 3""")


def top_merchants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most frequent descriptions among expense lines."""
    lines = loaded_frame(spark, tables_dir).where(
        (F.col("amount") < 0) & F.col("description").isNotNull())
    counts = lines.groupBy("description").agg(F.count(F.lit(1)).alias("occurrences"))
    top = top_k(counts, [F.col("occurrences").desc(), F.col("description").asc()], 5)
    return top.select(F.col("rank").cast("int").alias("rank"), "description", "occurrences")


TOP_MERCHANTS_SQL = with_loaded("""
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, description) AS INTEGER) AS rank,
       description, count(*) AS occurrences
FROM loaded WHERE amount < 0 AND description IS NOT NULL
GROUP BY description ORDER BY occurrences DESC, description LIMIT 5""")


def type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loaded lines per Income, Expense or Zero label, most frequent first."""
    lines = loaded_frame(spark, tables_dir)
    return (lines.groupBy(income_expense_label().alias("transaction_type"))
            .agg(F.count(F.lit(1)).alias("transactions"))
            .orderBy(F.col("transactions").desc(), "transaction_type"))


TYPE_COUNTS_SQL = with_loaded("""
SELECT CASE WHEN amount > 0 THEN 'Income' WHEN amount < 0 THEN 'Expense' ELSE 'Zero' END
         AS transaction_type, count(*) AS transactions
FROM loaded GROUP BY 1""")
