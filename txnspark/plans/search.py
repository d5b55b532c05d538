"""Search jobs: the vector index, question filters and nearest-neighbour hits.

A batch of questions is a table; every step is a column expression or a
join over it, so one job answers a whole batch.  The index is written
partitioned by year and every search reads the written index.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnspark.functions import questions as Q
from txnspark.functions.encoders import TOKEN_ENCODER, encode_with, token_encoder
from txnspark.functions.money import MONEY, TOTAL, exact_mean, plain_dollars
from txnspark.operators import vector_search as V
from txnspark.plans.ledger import ledger_frame
from txnspark.plans.sql import with_ledger
from txnspark.session import fresh_folder
from txnspark.sources import tables
from txnspark.sources.sinks import read_written, write_table

METADATA = ["date", "description", "amount", "month", "year", "transaction_type", "source_file",
            "day_of_week", "is_weekend"]
INDEX_COLUMNS = ["tx_id", "line_id", "document", "embedding", "encoder", *METADATA]
HIT_COLUMNS = ["question_id", "rank", "tx_id", *METADATA, "similarity_score"]
_META_DDL = ("date date, description string, amount decimal(18,2), month string, year int, "
             "transaction_type string, source_file string, day_of_week string, is_weekend boolean")
INDEX_DDL = f"tx_id string, line_id bigint, document string, embedding array<float>, encoder string, {_META_DDL}"
HITS_DDL = f"question_id bigint, rank int, tx_id string, {_META_DDL}, similarity_score double"


# ---------------------------------------------------------------- index rows

def record_columns() -> list:
    """Search id, line id and the nine metadata fields (date as a date)."""
    return ["tx_id", "line_id", F.to_date("date").alias("date"), "description", "amount", "month",
            "year", "transaction_type", "source_file", "day_of_week", "is_weekend"]


def records(ledger: DataFrame) -> DataFrame:
    """Search id and the nine metadata fields of each ledger row."""
    return ledger.select(*record_columns())


def index_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ledger row's search id and metadata."""
    return records(ledger_frame(spark, tables_dir))


INDEX_RECORDS_SQL = with_ledger("""
SELECT tx_id, line_id, date::DATE AS date, description, amount, month, year, transaction_type,
       source_file, day_of_week, is_weekend FROM ledger""")


def document(ledger: DataFrame):
    """The six-line text embedded for search."""
    pad = " " * 8
    amount = F.col("amount")
    flow = F.when(amount > 0, "income").otherwise("expense")
    size = F.when(F.abs(amount) > 100, "large").otherwise("small")
    return F.concat_ws(
        "\n",
        F.concat(F.lit("Transaction: "), F.coalesce(F.col("description"), F.lit(""))),
        F.concat(F.lit(pad + "Amount: "), plain_dollars(amount), F.lit(" ("), flow, F.lit(", "), size, F.lit(")")),
        F.concat(F.lit(pad + "Date: "), F.date_format("date", "MMMM dd, yyyy"), F.lit(" ("),
                 F.col("day_of_week"), F.lit(")")),
        F.concat(F.lit(pad + "Month: "), F.date_format("date", "MMMM yyyy")),
        F.concat(F.lit(pad + "Type: "), F.col("transaction_type")),
        F.concat(F.lit(pad + "Weekend: "), F.when(F.col("is_weekend"), "yes").otherwise("no")),
    )


def document_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ledger row rendered as the text that is embedded for search."""
    t = ledger_frame(spark, tables_dir)
    return t.select("tx_id", document(t).alias("document"))


DOCS_CTE = """
docs AS (
  SELECT tx_id, 'Transaction: ' || coalesce(description, '') || chr(10) ||
    '        Amount: $' || CAST(amount AS VARCHAR) || ' (' ||
        CASE WHEN amount > 0 THEN 'income' ELSE 'expense' END || ', ' ||
        CASE WHEN abs(amount) > 100 THEN 'large' ELSE 'small' END || ')' || chr(10) ||
    '        Date: ' || strftime(date, '%B %d, %Y') || ' (' || day_of_week || ')' || chr(10) ||
    '        Month: ' || strftime(date, '%B %Y') || chr(10) ||
    '        Type: ' || transaction_type || chr(10) ||
    '        Weekend: ' || CASE WHEN is_weekend THEN 'yes' ELSE 'no' END AS document
  FROM ledger
)"""

DOCUMENT_TEXT_SQL = with_ledger("SELECT tx_id, document FROM docs", DOCS_CTE)


def index_frame(ledger: DataFrame, vectors: DataFrame) -> DataFrame:
    """Ledger rows that have a stored vector, with document and metadata.

    Documents are built after the join, as most rows may have no vector."""
    v = vectors.where(F.col("embedding").isNotNull()).select("line_id", "embedding", "encoder")
    rows = ledger.join(v, "line_id")
    return rows.select(*record_columns(), "embedding", "encoder", document(rows).alias("document")).select(*INDEX_COLUMNS)


def write_index(index: DataFrame, ledger: DataFrame, path: str) -> bool:
    """Replace the index at ``path`` in full, partitioned by year, with the
    encoders' names and dimensions in ``<path>/_encoders``.  When the ledger
    is empty the previous index is kept and ``False`` is returned."""
    if ledger.isEmpty():
        return False
    spark = index.sparkSession
    index.hint("rebalance", "year").write.mode("overwrite").partitionBy("year").parquet(path)
    written = read_written(spark, path, INDEX_DDL)
    encoders = written.groupBy("encoder").agg(
        F.count(F.lit(1)).alias("documents"),
        F.min(F.size("embedding")).alias("dimension"),
        F.max(F.size("embedding")).alias("max_dimension"))
    write_table(encoders, f"{path}/_encoders")
    return True


def read_index(spark: SparkSession, path: str) -> DataFrame:
    return read_written(spark, path, INDEX_DDL).select(*INDEX_COLUMNS)


def build_search_index(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the search index (every ledger row with a vector) and return it."""
    path = out_path or fresh_folder(spark, "search-index")
    t = ledger_frame(spark, tables_dir)
    write_index(index_frame(t, tables.txn_vectors(spark, tables_dir)), t, path)
    return read_index(spark, path)


INDEX_PATH_CONF = "spark.txnspark.indexPath"


def indexed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The index the search jobs read.

    When the session sets ``spark.txnspark.indexPath`` to an index written
    by :func:`build_search_index`, that index is read, so a cluster builds it
    once and answers many question batches; otherwise it is built and
    written for this run.
    """
    written = spark.conf.get(INDEX_PATH_CONF, None)
    if written:
        return read_index(spark, written)
    return build_search_index(spark, tables_dir)


INDEX_CTE = """
idx AS (
  SELECT l.tx_id, l.line_id, l.row_seq, v.embedding, v.encoder, l.date::DATE AS date, l.description,
         l.amount, l.month, l.year, l.transaction_type, l.source_file, l.day_of_week, l.is_weekend
  FROM ledger l JOIN txn_vectors v USING (line_id) WHERE v.embedding IS NOT NULL
)"""

BUILD_SEARCH_INDEX_SQL = with_ledger("""
SELECT i.tx_id, i.line_id, d.document, i.embedding, i.encoder, i.date, i.description, i.amount,
       i.month, i.year, i.transaction_type, i.source_file, i.day_of_week, i.is_weekend
FROM idx i JOIN docs d USING (tx_id)""", INDEX_CTE, DOCS_CTE)


def index_stats_of(index: DataFrame) -> DataFrame:
    """Documents per encoder, its three first ids by sequence, and the first
    row's metadata."""
    tx_num = F.substring("tx_id", 4, 20).cast("long")
    firsts = (index.select("encoder", "tx_id", "date", "description", "amount", tx_num.alias("n"))
              .withColumn("p", F.row_number().over(Window.partitionBy("encoder").orderBy("n")))
              .where(F.col("p") <= 3))
    first = firsts.groupBy("encoder").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("p", "tx_id"))), lambda s: s["tx_id"]).alias("sample_ids"),
        F.min(F.struct("p", "date", "description", "amount")).alias("f"))
    counts = index.groupBy("encoder").agg(F.count(F.lit(1)).alias("documents"))
    return counts.join(first, "encoder").select(
        "encoder", "documents", "sample_ids", F.col("f.date").alias("first_date"),
        F.col("f.description").alias("first_description"), F.col("f.amount").alias("first_amount"))


def index_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Describe the written index: documents per encoder and sample ids."""
    return index_stats_of(indexed(spark, tables_dir))


# ------------------------------------------------------------- question rows

def question_filters_of(questions: DataFrame, with_embedding: bool = False) -> DataFrame:
    """Derived filters with explicit ones winning key by key; k defaults to
    20 and is capped at 100."""
    lo, hi = Q.amount_bounds("text")
    start, end, year = Q.period_bounds("text", "as_of")
    ttype = Q.transaction_type("text")
    return questions.select(
        "question_id",
        F.least(F.coalesce(F.col("k"), F.lit(20)), F.lit(V.MAX_K)).cast("int").alias("k"),
        F.coalesce(F.col("amount_min"), lo).cast(MONEY).alias("amount_min"),
        F.coalesce(F.col("amount_max"), hi).cast(MONEY).alias("amount_max"),
        F.coalesce(F.col("date_start"), start).alias("date_start"),
        F.coalesce(F.col("date_end"), end).alias("date_end"),
        F.coalesce(F.col("year"), year).cast("int").alias("year"),
        F.coalesce(F.col("transaction_type"), ttype).alias("transaction_type"),
        *(["embedding"] if with_embedding else []),
    )


def question_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One amount bound per question from its phrases."""
    lo, hi = Q.amount_bounds("text")
    return tables.questions(spark, tables_dir).select(
        "question_id", lo.alias("amount_min"), hi.alias("amount_max"))


def question_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A date range or a year per question from relative period phrases."""
    start, end, year = Q.period_bounds("text", "as_of")
    return tables.questions(spark, tables_dir).select(
        "question_id", start.alias("date_start"), end.alias("date_end"), year.cast("int").alias("year"))


def question_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credit or Debit per question from its words."""
    return tables.questions(spark, tables_dir).select(
        "question_id", Q.transaction_type("text").alias("transaction_type"))


def question_filters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each question's effective filters and k."""
    return question_filters_of(tables.questions(spark, tables_dir))


_AMT = r"\s+\$?(\d+(?:,\d+)*(?:\.\d{2})?)"
_QA_CTE = f"""
qa AS (
  SELECT question_id, lower(text) AS t, as_of, k, amount_min, amount_max, date_start, date_end,
         year, transaction_type, embedding,
    CASE WHEN regexp_matches(lower(text), 'over{_AMT}') THEN 'min:' || regexp_extract(lower(text), 'over{_AMT}', 1)
         WHEN regexp_matches(lower(text), 'above{_AMT}') THEN 'min:' || regexp_extract(lower(text), 'above{_AMT}', 1)
         WHEN regexp_matches(lower(text), 'more\\s+than{_AMT}') THEN 'min:' || regexp_extract(lower(text), 'more\\s+than{_AMT}', 1)
         WHEN regexp_matches(lower(text), 'under{_AMT}') THEN 'max:' || regexp_extract(lower(text), 'under{_AMT}', 1)
         WHEN regexp_matches(lower(text), 'below{_AMT}') THEN 'max:' || regexp_extract(lower(text), 'below{_AMT}', 1)
         WHEN regexp_matches(lower(text), 'less\\s+than{_AMT}') THEN 'max:' || regexp_extract(lower(text), 'less\\s+than{_AMT}', 1)
    END AS amt
  FROM questions
),
derived AS (
  SELECT *,
    CASE WHEN amt LIKE 'min:%' THEN CAST(replace(amt[5:], ',', '') AS DECIMAL(18,2)) END AS d_min,
    CASE WHEN amt LIKE 'max:%' THEN CAST(replace(amt[5:], ',', '') AS DECIMAL(18,2)) END AS d_max,
    CASE WHEN contains(t, 'last month') THEN CAST(date_trunc('month', as_of) - INTERVAL 1 MONTH AS DATE)
         WHEN contains(t, 'this month') THEN CAST(date_trunc('month', as_of) AS DATE)
         WHEN contains(t, 'this year') THEN CAST(date_trunc('year', as_of) AS DATE) END AS d_start,
    CASE WHEN contains(t, 'last month') THEN CAST(date_trunc('month', as_of) - INTERVAL 1 DAY AS DATE)
         WHEN contains(t, 'this month') THEN as_of
         WHEN contains(t, 'this year') THEN as_of END AS d_end,
    CASE WHEN contains(t, 'last month') OR contains(t, 'this month') OR contains(t, 'this year') THEN NULL
         WHEN contains(t, 'last year') THEN CAST(year(as_of) - 1 AS INTEGER) END AS d_year,
    CASE WHEN contains(t, 'income') OR contains(t, 'deposit') OR contains(t, 'salary') OR contains(t, 'credit') THEN 'Credit'
         WHEN contains(t, 'expense') OR contains(t, 'spending') OR contains(t, 'purchase') OR contains(t, 'debit') THEN 'Debit'
    END AS d_type
  FROM qa
),
qf AS (
  SELECT question_id, CAST(least(coalesce(k, 20), 100) AS INTEGER) AS k,
         coalesce(amount_min, d_min) AS amount_min, coalesce(amount_max, d_max) AS amount_max,
         coalesce(date_start, d_start) AS date_start, coalesce(date_end, d_end) AS date_end,
         coalesce(year, d_year) AS year, coalesce(transaction_type, d_type) AS transaction_type,
         embedding
  FROM derived
)"""


def _with_questions(select: str, *ctes: str) -> str:
    body = ",\n".join(c.strip() for c in (_QA_CTE, *ctes))
    return f"WITH {body}\n{select}"


QUESTION_AMOUNTS_SQL = _with_questions("SELECT question_id, d_min AS amount_min, d_max AS amount_max FROM derived")
QUESTION_PERIODS_SQL = _with_questions(
    "SELECT question_id, d_start AS date_start, d_end AS date_end, d_year AS year FROM derived")
QUESTION_TYPES_SQL = _with_questions("SELECT question_id, d_type AS transaction_type FROM derived")
QUESTION_FILTERS_SQL = _with_questions(
    "SELECT question_id, k, amount_min, amount_max, date_start, date_end, year, transaction_type FROM qf")


# ------------------------------------------------------------------ searching

def _with_tx_num(index: DataFrame) -> DataFrame:
    return index.withColumn("row_seq", F.substring("tx_id", 4, 20).cast("long"))


def filter_counts(index: DataFrame, questions: DataFrame, amount_mode: str = "magnitude") -> DataFrame:
    return V.candidate_counts(_with_tx_num(index), question_filters_of(questions, True), amount_mode)


def filter_join(spark: SparkSession, tables_dir: str, amount_mode: str = "magnitude") -> DataFrame:
    """Per question, the number of indexed rows that pass all its filters."""
    return filter_counts(indexed(spark, tables_dir), tables.questions(spark, tables_dir), amount_mode)


def _pass_sql(mode: str) -> str:
    amount = "abs(i.amount)" if mode == "magnitude" else "i.amount"
    return f"""(q.amount_min IS NULL OR {amount} >= q.amount_min)
  AND (q.amount_max IS NULL OR {amount} <= q.amount_max)
  AND (q.date_start IS NULL OR i.date >= q.date_start) AND (q.date_end IS NULL OR i.date <= q.date_end)
  AND (q.year IS NULL OR i.year = q.year)
  AND (q.transaction_type IS NULL OR i.transaction_type = q.transaction_type)"""


FILTER_JOIN_SQL = with_ledger(f"""
SELECT q.question_id, count(i.tx_id) AS candidates
FROM qf q LEFT JOIN idx i ON {_pass_sql('magnitude')}
GROUP BY q.question_id""", INDEX_CTE, _QA_CTE.replace("qa AS", "qa AS", 1))


def nearest_hits(index: DataFrame, questions: DataFrame, amount_mode: str = "magnitude",
                 digits: int | None = None) -> DataFrame:
    """``(question_id, rank, tx_id, distance)`` plus the index metadata.

    With ``digits``, distances are rounded before they are ranked.

    In ``signed`` mode candidates pass on the signed amount, the k nearest
    are taken, then rows whose magnitude is outside the amount bounds are
    removed and ranks renumbered."""
    filters = question_filters_of(questions, True)
    idx = _with_tx_num(index)
    near = V.nearest(idx, filters, amount_mode, digits)
    hits = near.join(idx.drop("embedding", "document"), near["tx_num"] == idx["row_seq"]) \
        .drop("tx_num", "row_seq")
    if amount_mode == "signed":
        bounds = filters.select("question_id", "amount_min", "amount_max")
        a = F.abs(F.col("amount"))
        hits = (hits.join(bounds, "question_id")
                .where((F.col("amount_min").isNull() | (a >= F.col("amount_min")))
                       & (F.col("amount_max").isNull() | (a <= F.col("amount_max"))))
                .drop("amount_min", "amount_max"))
        w = Window.partitionBy("question_id").orderBy("rank")
        hits = hits.withColumn("rank", F.row_number().over(w).cast("int"))
    return hits


def knn_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact filtered k nearest indexed rows per question (magnitude mode)."""
    hits = nearest_hits(indexed(spark, tables_dir), tables.questions(spark, tables_dir))
    return hits.select("question_id", "rank", "tx_id", "distance")


KNN_JOIN_SQL = with_ledger(f"""
SELECT question_id, CAST(rank AS INTEGER) AS rank, tx_id, distance FROM (
  SELECT q.question_id, i.tx_id, q.k,
         list_sum(list_transform(list_zip(q.embedding, i.embedding),
                  lambda p: (CAST(p[1] AS DOUBLE) - CAST(p[2] AS DOUBLE)) ** 2)) AS distance,
         row_number() OVER (PARTITION BY q.question_id ORDER BY
             list_sum(list_transform(list_zip(q.embedding, i.embedding),
                      lambda p: (CAST(p[1] AS DOUBLE) - CAST(p[2] AS DOUBLE)) ** 2)), i.row_seq) AS rank
  FROM qf q JOIN idx i ON {_pass_sql('magnitude')}
  WHERE q.embedding IS NOT NULL AND q.k >= 1)
WHERE rank <= k""", INDEX_CTE, _QA_CTE)


def semantic_hits(index: DataFrame, questions: DataFrame, amount_mode: str = "magnitude") -> DataFrame:
    hits = nearest_hits(index, questions, amount_mode)
    return hits.withColumn("similarity_score", (F.lit(1.0) - F.col("distance"))).select(*HIT_COLUMNS)


def semantic_search(spark: SparkSession, tables_dir: str, amount_mode: str = "magnitude",
                    hits_path: str | None = None) -> DataFrame:
    """Answer every question with its nearest filtered transactions.

    Reads the written index, writes the hits table (to ``hits_path`` or a
    new folder under the working root) and returns it.
    """
    hits = semantic_hits(indexed(spark, tables_dir), tables.questions(spark, tables_dir), amount_mode)
    path = hits_path or fresh_folder(spark, "hits")
    write_table(hits, path)
    return read_written(spark, path, HITS_DDL).select(*HIT_COLUMNS)


SEMANTIC_SEARCH_SQL = with_ledger(f"""
SELECT h.question_id, CAST(h.rank AS INTEGER) AS rank, h.tx_id, i.date, i.description, i.amount,
       i.month, i.year, i.transaction_type, i.source_file, i.day_of_week, i.is_weekend,
       1 - h.distance AS similarity_score
FROM knn h JOIN idx i USING (tx_id)""", INDEX_CTE, _QA_CTE, f"""
knn AS (
  SELECT question_id, rank, tx_id, distance FROM (
    SELECT q.question_id, i.tx_id, q.k,
           list_sum(list_transform(list_zip(q.embedding, i.embedding),
                    lambda p: (CAST(p[1] AS DOUBLE) - CAST(p[2] AS DOUBLE)) ** 2)) AS distance,
           row_number() OVER (PARTITION BY q.question_id ORDER BY
               list_sum(list_transform(list_zip(q.embedding, i.embedding),
                        lambda p: (CAST(p[1] AS DOUBLE) - CAST(p[2] AS DOUBLE)) ** 2)), i.row_seq) AS rank
    FROM qf q JOIN idx i ON {_pass_sql('magnitude')}
    WHERE q.embedding IS NOT NULL AND q.k >= 1)
  WHERE rank <= k)""")


def _hits(spark, tables_dir):
    return semantic_search(spark, tables_dir)


# ------------------------------------------------------------ hit summaries

def hit_summary_of(hits: DataFrame) -> DataFrame:
    return hits.groupBy("question_id").agg(
        F.count(F.lit(1)).alias("hits"), F.sum("amount").cast(TOTAL).alias("total_amount"),
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
    ).select("question_id", "hits", "total_amount",
             exact_mean("total_amount", "hits").alias("mean_amount"), "first_date", "last_date")


def hit_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per question with hits: count, signed total, mean and date range."""
    return hit_summary_of(_hits(spark, tables_dir))


_HITS_SELECT = SEMANTIC_SEARCH_SQL.split("\nSELECT h.question_id", 1)
HITS_CTE_SQL = _HITS_SELECT[0] + """,
hits AS (SELECT h.question_id, h.rank, h.tx_id, i.date, i.description, i.amount, i.month, i.year,
                i.transaction_type, i.source_file, i.day_of_week, i.is_weekend,
                1 - h.distance AS similarity_score
         FROM knn h JOIN idx i USING (tx_id))
"""

HIT_SUMMARY_SQL = HITS_CTE_SQL + """
SELECT question_id, count(*) AS hits, CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount,
       avg(amount)::DOUBLE AS mean_amount, min(date) AS first_date, max(date) AS last_date
FROM hits GROUP BY question_id"""


def hit_breakdown_of(hits: DataFrame) -> DataFrame:
    a = F.col("amount")
    zero = F.lit(0).cast(TOTAL)
    return hits.groupBy("question_id").agg(
        F.count_if(a > 0).alias("credits"),
        F.coalesce(F.sum(F.when(a > 0, a)).cast(TOTAL), zero).alias("credit_total"),
        F.count_if(a < 0).alias("debits"),
        F.coalesce(F.sum(F.when(a < 0, -a)).cast(TOTAL), zero).alias("debit_total"))


def hit_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per question: count and magnitude of credit and of debit hits."""
    return hit_breakdown_of(_hits(spark, tables_dir))


HIT_BREAKDOWN_SQL = HITS_CTE_SQL + """
SELECT question_id, count(*) FILTER (WHERE amount > 0) AS credits,
       CAST(coalesce(sum(amount) FILTER (WHERE amount > 0), 0) AS DECIMAL(28,2)) AS credit_total,
       count(*) FILTER (WHERE amount < 0) AS debits,
       CAST(coalesce(sum(-amount) FILTER (WHERE amount < 0), 0) AS DECIMAL(28,2)) AS debit_total
FROM hits GROUP BY question_id"""


def top_hits_of(hits: DataFrame, n: int = 5) -> DataFrame:
    w = Window.partitionBy("question_id").orderBy(F.col("amount").desc(), F.col("rank").asc())
    return (hits.withColumn("position", F.row_number().over(w)).where(F.col("position") <= n)
            .select("question_id", F.col("position").cast("int").alias("position"), "tx_id", "date",
                    "description", "amount"))


def top_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per question the five hits with the largest signed amount."""
    return top_hits_of(_hits(spark, tables_dir))


TOP_HITS_SQL = HITS_CTE_SQL + """
SELECT question_id, CAST(position AS INTEGER) AS position, tx_id, date, description, amount FROM (
  SELECT *, row_number() OVER (PARTITION BY question_id ORDER BY amount DESC, rank) AS position
  FROM hits) WHERE position <= 5"""


INDEX_STATS_SQL = with_ledger("""
SELECT encoder, count(*) AS documents, (list(tx_id ORDER BY row_seq))[1:3] AS sample_ids,
       first(date ORDER BY row_seq) AS first_date,
       first(description ORDER BY row_seq) AS first_description,
       first(amount ORDER BY row_seq) AS first_amount
FROM idx GROUP BY encoder""", INDEX_CTE)


# ------------------------------------------------------- approximate search

CELLS_PATH_CONF = "spark.txnspark.cellsPath"


def vector_cells(spark: SparkSession, tables_dir: str, cells: int | None = None,
                 out_path: str | None = None) -> DataFrame:
    """Partition the index vectors into cells by k-means: one row per index
    row with its ``cell_id`` and its squared distance to the cell centre.

    With ``out_path`` the cell model is also written there, for the
    approximate search to reuse through ``spark.txnspark.cellsPath``.
    """
    from txnspark.operators.vector_cells import fit_cells, write_cells

    idx = _with_tx_num(indexed(spark, tables_dir))
    assigned, centers = fit_cells(idx, cells)
    if out_path:
        write_cells(assigned, centers, out_path)
    spark_centers = spark.createDataFrame(
        [(i, [float(x) for x in c]) for i, c in enumerate(centers)], "cell_id int, centroid array<double>")
    from txnspark.operators.vector_cells import _sq_distance
    return assigned.join(F.broadcast(spark_centers), "cell_id").select(
        "tx_id", "line_id", F.col("cell_id").cast("int").alias("cell_id"),
        _sq_distance(F.col("centroid"), F.col("embedding")).alias("distance_to_centre"))


def knn_join_approx(spark: SparkSession, tables_dir: str, nprobe: int | None = None) -> DataFrame:
    """Approximate filtered k nearest indexed rows per question, probing only
    the nearest k-means cells; distances of returned rows are exact."""
    from txnspark.operators.vector_cells import nearest_approx

    idx = _with_tx_num(indexed(spark, tables_dir))
    filters = question_filters_of(tables.questions(spark, tables_dir), True)
    near = nearest_approx(idx, filters, nprobe, cells_path=spark.conf.get(CELLS_PATH_CONF, None))
    ids = idx.select(F.col("row_seq").alias("tx_num"), "tx_id")
    return near.join(ids, "tx_num").select("question_id", "rank", "tx_id", "distance")


def encoder_of(spark: SparkSession, tables_dir: str):
    """The text encoder that the ``encoder_tokens`` table describes."""
    return token_encoder(tables.read_table(spark, tables_dir, "encoder_tokens"))


def embed_text(spark: SparkSession, tables_dir: str, make_encoder=None, encoder_name: str = "custom") -> DataFrame:
    """Encode every ledger document and every question text with one encoder.

    Returns ``(kind, item_id, encoder, embedding)`` with kind ``document``
    (item_id is the tx_id) or ``question`` (the question id).  By default
    texts are encoded with the ``encoder_tokens`` table; ``make_encoder`` plugs in
    another sentence encoder, built once per task on the executors and fed in
    Arrow batches (see :func:`txnspark.functions.encoders.encode_with`).
    """
    t = ledger_frame(spark, tables_dir)
    docs = t.select(F.lit("document").alias("kind"), F.col("tx_id").alias("item_id"),
                    document(t).alias("text"))
    qs = tables.questions(spark, tables_dir).select(
        F.lit("question").alias("kind"), F.col("question_id").cast("string").alias("item_id"), "text")
    vectors = encode_with("text", make_encoder=make_encoder) if make_encoder else encoder_of(spark, tables_dir)("text")
    return docs.unionByName(qs).select(
        "kind", "item_id", F.lit(encoder_name if make_encoder else TOKEN_ENCODER).alias("encoder"), vectors.alias("embedding"))
