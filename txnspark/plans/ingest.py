"""Statement-file jobs: from uploaded files of mixed layouts to transactions.

Two profiles, as in the original applications:

* strict (the multi-file loader): date, description and amount roles are
  required, dates prefer day-first, a debit/credit pair beats an amount
  column, other columns are dropped, duplicates across files are removed
  (the smallest path wins), text is upper-cased and lines are labelled
  Credit or Debit;
* lenient (the single-file app): each file alone, every input column and
  duplicate kept, dates prefer month-first, an amount column beats a
  debit/credit pair, lines are labelled Income, Expense or Zero.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnspark.functions.dates import LENIENT, STRICT, calendar_columns, parse_date
from txnspark.functions.money import MONEY, TOTAL, exact_mean, parse_amount
from txnspark.functions.money import net_debit_credit as credit_minus_debit
from txnspark.functions.text import clean_lenient, clean_strict, has_visible
from txnspark.operators import mapping as M
from txnspark.operators.sequence import number_rows
from txnspark.plans.ledger import income_expense_label
from txnspark.session import fresh_folder
from txnspark.sources import statements as ST
from txnspark.sources import tables, uploads
from txnspark.sources.sinks import read_written, write_partitioned, write_table

TX_DDL = ("row_seq bigint, account_id bigint, file_id bigint, record_no int, date timestamp_ntz, "
          "description string, amount decimal(18,2), source_file string, month string, year int, "
          "day_of_week string, is_weekend boolean, transaction_type string")
TX_COLUMNS = ["row_seq", "account_id", "file_id", "record_no", "date", "description", "amount",
              "source_file", "month", "year", "day_of_week", "is_weekend", "transaction_type"]


def _files(spark, tables_dir):
    return tables.stmt_files(spark, tables_dir)


def parsed_files(spark: SparkSession, tables_dir: str, cap: int = ST.DEFAULT_CAP,
                 materialize: bool = False) -> DataFrame:
    """Parsed records and header rows of every admitted file.  With
    ``materialize`` the parse is checkpointed so jobs that use it several
    times decode each file once."""
    parsed = ST.parse(_files(spark, tables_dir), cap)
    return parsed.checkpoint(eager=True) if materialize else parsed


# ------------------------------------------------------------ admission

def admit_files(spark: SparkSession, tables_dir: str, cap: int = ST.DEFAULT_CAP) -> DataFrame:
    """Per file: extension, status (admitted, too_large, unsupported), reader."""
    return ST.admit(_files(spark, tables_dir), cap)


ADMIT_FILES_SQL = """
SELECT file_id, path, ext AS extension, status,
       CASE WHEN status = 'admitted' THEN CASE ext WHEN 'csv' THEN 'csv' WHEN 'txt' THEN 'text'
            WHEN 'xlsx' THEN 'xlsx' END END AS reader
FROM (SELECT *, CASE WHEN length > 52428800 THEN 'too_large'
                     WHEN ext IN ('csv', 'txt', 'xlsx') THEN 'admitted' ELSE 'unsupported' END AS status
      FROM (SELECT file_id, path, length,
                   CASE WHEN contains(split_part(path, '/', -1), '.')
                        THEN lower(split_part(split_part(path, '/', -1), '.', -1)) ELSE '' END AS ext
            FROM stmt_files))"""


def _admitted(spark, tables_dir, reader: str, cap: int = ST.DEFAULT_CAP) -> DataFrame:
    return _files(spark, tables_dir).where(ST.admitted_reader(cap) == reader)


def scan_csv_encodings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per admitted CSV file: UTF-8 when its bytes are valid UTF-8, else
    ISO-8859-1; whether it starts with a BOM; decoded length without BOM."""
    f = _admitted(spark, tables_dir, "csv")
    valid = F.is_valid_utf8("content")
    bom = F.substring("content", 1, 3) == F.unhex(F.lit("EFBBBF"))
    text = F.when(valid, F.decode("content", "UTF-8")).otherwise(F.decode("content", "ISO-8859-1"))
    chars = F.length(text) - F.when(valid & bom, 1).otherwise(0)
    return f.select("file_id", F.when(valid, "UTF-8").otherwise("ISO-8859-1").alias("encoding"),
                    F.coalesce(bom, F.lit(False)).alias("has_bom"), chars.cast("long").alias("chars"))


def scan_delimited_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per admitted UTF-8 ``.txt`` file: tab separator if a tab occurs, else
    comma; and its data-record count."""
    f = _admitted(spark, tables_dir, "text").where(F.is_valid_utf8("content"))
    sep = f.select("file_id", F.when(F.instr(F.decode("content", "UTF-8"), "\t") > 0, "\t")
                   .otherwise(",").alias("separator"))
    counts = _records_of(spark, tables_dir, ["text"]).groupBy("file_id").agg(
        F.count(F.lit(1)).alias("records"))
    return sep.join(counts, "file_id", "left").select(
        "file_id", "separator", F.coalesce("records", F.lit(0)).cast("long").alias("records"))


def _records_of(spark, tables_dir, readers: list[str]) -> DataFrame:
    return ST.records(ST.parse(_files(spark, tables_dir).where(ST.admitted_reader().isin(*readers))))


def scan_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every data record of every admitted delimited file, bound to the
    file's own header: ``(file_id, record_no, header, cells)``."""
    return _records_of(spark, tables_dir, ["csv", "text"])


def scan_xlsx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every data row of the first sheet of every admitted workbook."""
    return _records_of(spark, tables_dir, ["xlsx"])


# ------------------------------------------------------------ column roles

def _headers(spark, tables_dir, parsed=None):
    return ST.headers(parsed if parsed is not None else parsed_files(spark, tables_dir))


def detect_columns_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per readable file, the strict loader's date, description and amount
    headers (lower-cased and trimmed)."""
    d = M.detect_strict(_headers(spark, tables_dir))
    return d.select("file_id", "date_col", "description_col", "amount_col")


def detect_columns_lenient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per readable file, the single-file app's five role headers."""
    d = M.detect_lenient(_headers(spark, tables_dir))
    return d.select("file_id", "date_col", "description_col", "amount_col", "debit_col", "credit_col")


def _lenient_roles(spark, tables_dir, parsed=None) -> DataFrame:
    d = M.detect_lenient(_headers(spark, tables_dir, parsed))
    return M.apply_overrides(d, tables.mapping_overrides(spark, tables_dir))


def override_mapping(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detected lenient roles with users' column choices applied."""
    return _lenient_roles(spark, tables_dir).select(
        "file_id", "date_col", "description_col", "amount_col", "debit_col", "credit_col", "overridden")


def validate_mapping(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per readable file and profile: whether the required roles exist, and
    which are missing."""
    parsed = parsed_files(spark, tables_dir, materialize=True)
    strict = M.detect_strict(_headers(spark, tables_dir, parsed)).select(
        "file_id", F.lit("strict").alias("profile"), M.missing_strict().alias("missing"))
    lenient = _lenient_roles(spark, tables_dir, parsed).select(
        "file_id", F.lit("lenient").alias("profile"), M.missing_lenient().alias("missing"))
    return strict.unionByName(lenient).select(
        "file_id", "profile", F.col("missing").isNull().alias("valid"), "missing")


# ------------------------------------------------------------ cell parsing

def _cell(pos_col: str) -> Column:
    return F.element_at(F.col("cells"), F.col(pos_col))


def parse_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's strict date cell parsed under both profiles."""
    parsed = parsed_files(spark, tables_dir, materialize=True)
    roles = M.detect_strict(_headers(spark, tables_dir, parsed)).where(F.col("date_pos").isNotNull())
    recs = ST.records(parsed).join(roles.select("file_id", "date_pos"), "file_id")
    raw = _cell("date_pos")
    return recs.select("file_id", "record_no", raw.alias("raw"),
                       parse_date(raw, STRICT).alias("date_strict"),
                       parse_date(raw, LENIENT).alias("date_lenient"))


def parse_amounts(spark: SparkSession, tables_dir: str, parens_negative: bool = False) -> DataFrame:
    """Each record's strict amount cell parsed to cents."""
    parsed = parsed_files(spark, tables_dir, materialize=True)
    roles = M.detect_strict(_headers(spark, tables_dir, parsed)).where(F.col("amount_pos").isNotNull())
    recs = ST.records(parsed).join(roles.select("file_id", "amount_pos"), "file_id")
    raw = _cell("amount_pos")
    return recs.select("file_id", "record_no", raw.alias("raw"),
                       parse_amount(raw, parens_negative).alias("amount"))


def net_debit_credit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credit minus debit for records of files with both lenient roles."""
    parsed = parsed_files(spark, tables_dir, materialize=True)
    roles = M.detect_lenient(_headers(spark, tables_dir, parsed)).where(
        F.col("debit_pos").isNotNull() & F.col("credit_pos").isNotNull())
    recs = ST.records(parsed).join(roles.select("file_id", "debit_pos", "credit_pos"), "file_id")
    debit, credit = parse_amount(_cell("debit_pos")), parse_amount(_cell("credit_pos"))
    return recs.select("file_id", "record_no", debit.alias("debit"), credit.alias("credit"),
                       credit_minus_debit(debit, credit).alias("amount"))


# ------------------------------------------------------------ strict ingest

def per_file(rows: DataFrame) -> DataFrame:
    """A side of a join that has one row per file, looked up by hash after a shuffle.

    Spark judges the size of parsed records by that of the file list they came from.  Left to
    choose, it takes them for a small table and collects them to the driver to broadcast them.
    """
    return rows.hint("shuffle_hash")


def judged_records(parsed: DataFrame) -> DataFrame:
    """Every record with its parsed fields and the first strict rule it breaks.

    ``reason`` is ``missing columns``, ``bad date``, ``bad amount``, ``blank
    description`` or null.
    """
    roles = M.detect_strict(ST.headers(parsed)).withColumn("missing", M.missing_strict())
    recs = ST.records(parsed).join(
        per_file(roles.select("file_id", "missing", "date_pos", "description_pos", "amount_pos", "debit_pos", "credit_pos")),
        "file_id")
    pair = F.col("debit_pos").isNotNull() & F.col("credit_pos").isNotNull()
    amount = F.when(pair, credit_minus_debit(parse_amount(_cell("debit_pos")), parse_amount(_cell("credit_pos")))) \
        .otherwise(parse_amount(_cell("amount_pos")))
    desc = _cell("description_pos")
    rows = recs.select("file_id", "record_no", "cells", "missing", parse_date(_cell("date_pos"), STRICT).alias("date"),
                       desc.alias("description"), amount.cast(MONEY).alias("amount"))
    reason = (F.when(F.col("missing").isNotNull(), "missing columns").when(F.col("date").isNull(), "bad date")
              .when(F.col("amount").isNull(), "bad amount")
              .when(F.col("description").isNotNull() & ~has_visible("description"), "blank description"))
    return rows.withColumn("reason", reason).drop("missing")


def strict_rows(parsed: DataFrame, files: DataFrame) -> DataFrame:
    """The records that break no strict rule, before cross-file
    de-duplication.  Keeps ``path`` and ``account_id`` for what follows."""
    rows = judged_records(parsed).where("reason is null").drop("reason", "cells")
    return rows.join(per_file(files.select("file_id", "account_id", "path")), "file_id")


def rejected_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record that the strict ingest leaves out, with the reason.

    ``reason`` is as in :func:`judged_records`, or ``duplicate``; then
    ``kept_file_id`` and ``kept_record_no`` name the record that was kept instead.
    """
    files = _files(spark, tables_dir).select("file_id", "account_id", "path")
    judged = judged_records(parsed_files(spark, tables_dir, materialize=True)).checkpoint()
    good = judged.where("reason is null").join(files, "file_id")
    kept = dedupe_files(good).select(
        *[F.col(c).alias(f"kept_{c}") for c in ("account_id", "date", "description", "amount", "file_id", "record_no")])
    same = F.lit(True)
    for c in ("account_id", "date", "description", "amount"):
        same = same & F.col(c).eqNullSafe(F.col(f"kept_{c}"))
    copies = good.join(kept, same).where("file_id != kept_file_id or record_no != kept_record_no")
    none = F.lit(None)
    return judged.where("reason is not null").select(
        "file_id", "record_no", "reason", "cells", none.cast("long").alias("kept_file_id"),
        none.cast("int").alias("kept_record_no")).unionByName(copies.select(
            "file_id", "record_no", F.lit("duplicate").alias("reason"), "cells", "kept_file_id", "kept_record_no"))


def dedupe_files(rows: DataFrame) -> DataFrame:
    """One row per (account, date, description as read, amount); the row of
    the smallest path, then smallest record number, is kept."""
    key = ["account_id", "date", "description", "amount"]
    kept = rows.groupBy(*key).agg(F.min(F.struct("path", "record_no", "file_id")).alias("__k"))
    return kept.select(*key, F.col("__k.path").alias("path"), F.col("__k.record_no").alias("record_no"),
                       F.col("__k.file_id").alias("file_id"))


def finish_strict(kept: DataFrame) -> DataFrame:
    """Sequence, clean and enrich de-duplicated strict rows."""
    order = [F.col("date").asc(), F.col("description").asc_nulls_first(), F.col("amount").asc(),
             F.col("account_id").asc()]
    return enrich_strict(number_rows(kept, order, "row_seq"))


def enrich_strict(numbered: DataFrame) -> DataFrame:
    """Clean the text and add calendar fields, file name and Credit/Debit."""
    cal = calendar_columns("date")
    return numbered.select(
        "row_seq", "account_id", "file_id", "record_no", "date",
        clean_strict("description").alias("description"), "amount",
        ST.file_name("path").alias("source_file"),
        *[cal[k].alias(k) for k in ("month", "year", "day_of_week", "is_weekend")],
        F.when(F.col("amount") > 0, "Credit").otherwise("Debit").alias("transaction_type"))


def status_table(parsed: DataFrame, files: DataFrame, surviving: DataFrame,
                 cap: int = ST.DEFAULT_CAP) -> DataFrame:
    """One status row per uploaded file: too_large, unsupported, error (no
    header, undecodable, unopenable, or missing strict roles), empty, loaded."""
    admitted = ST.admit(files, cap).select("file_id", "path", F.col("status").alias("admission"))
    head = parsed.where(F.col("record_no") == 0).select("file_id", "header", F.col("error").alias("read_error"))
    roles = M.detect_strict(head.where(F.col("header").isNotNull())).select(
        "file_id", M.missing_strict().alias("missing"))
    counts = surviving.groupBy("file_id").agg(F.count(F.lit(1)).alias("n"))
    t = (admitted.join(per_file(head), "file_id", "left").join(per_file(roles), "file_id", "left")
         .join(per_file(counts), "file_id", "left"))
    error = (F.when(F.col("read_error").isNotNull(), F.concat(F.lit("Failed to parse file: "), F.col("read_error")))
             .when(F.col("header").isNull(), F.lit("Failed to parse file: file could not be read"))
             .when(F.col("missing").isNotNull(), F.concat(F.lit(M.MISSING_PREFIX), F.col("missing"))))
    status = (F.when(F.col("admission") != "admitted", F.col("admission"))
              .when(error.isNotNull(), "error")
              .when(F.coalesce(F.col("n"), F.lit(0)) == 0, "empty").otherwise("loaded"))
    return t.select("file_id", "path", status.alias("status"),
                    F.when(status.isin("loaded", "empty"), F.coalesce(F.col("n"), F.lit(0))).cast("long").alias("n_rows"),
                    F.when(status == "error", error).alias("error"))


def ingest_statements_strict(spark: SparkSession, tables_dir: str, out_path: str | None = None,
                             cap: int = ST.DEFAULT_CAP) -> DataFrame:
    """Load every uploaded statement file into one clean, de-duplicated
    transaction table.

    Files are read by their own layouts; a failing file only gets an
    ``error`` status.  The transactions are written partitioned by year to
    ``<out>/transactions`` and the per-file status to ``<out>/status``;
    the written transactions are returned.
    """
    return ingest_files_strict(_files(spark, tables_dir), out_path or fresh_folder(spark, "statements"), cap)


def ingest_folder(spark: SparkSession, folder: str, out_path: str | None = None,
                  cap: int = ST.DEFAULT_CAP, excel_dates: bool = False) -> DataFrame:
    """The strict ingest over a folder of uploaded statement files.

    Returns the transactions with the ``path`` of their file, relative to the folder.  Every
    file below the folder gets a status, also hidden and empty ones.
    """
    out = out_path or fresh_folder(spark, "statements")
    files = uploads.number_uploads(uploads.list_uploads(spark, folder))
    parsed = ST.parse(uploads.with_content(files, folder, cap), cap, excel_dates=excel_dates)
    return with_paths(store_strict(parsed, files, out, cap), files)


def with_paths(transactions: DataFrame, files: DataFrame) -> DataFrame:
    """Transactions with the ``path`` of their file in place of its ``file_id``."""
    return transactions.join(per_file(files.select("file_id", "path")), "file_id").select(
        *["path" if c == "file_id" else c for c in TX_COLUMNS])


def ingest_workbooks(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """The strict ingest of Excel workbooks whose dates are real date cells.

    Writes the same tables as :func:`ingest_statements_strict`; a workbook that
    can't be opened only gets a status.
    """
    files = tables.read_table(spark, tables_dir, "workbooks").select(
        F.col("workbook_id").alias("file_id"), "account_id", "path", "modified_at",
        F.octet_length("content").cast("long").alias("length"), "content")
    loaded = ingest_files_strict(files, out_path or fresh_folder(spark, "workbooks"), excel_dates=True)
    return loaded.withColumnRenamed("file_id", "workbook_id")


def ingest_files_strict(files: DataFrame, out: str, cap: int = ST.DEFAULT_CAP,
                        excel_dates: bool = False) -> DataFrame:
    """Strict ingest of a statement-file table; writes ``<out>/status`` and
    ``<out>/transactions`` (partitioned by year) and returns the latter.

    With ``excel_dates``, numbers in date-formatted workbook cells are dates."""
    return store_strict(ST.parse(files, cap, excel_dates=excel_dates), files, out, cap)


def store_strict(parsed: DataFrame, files: DataFrame, out: str, cap: int = ST.DEFAULT_CAP) -> DataFrame:
    """Write the status and transaction tables of parsed files; returns the transactions."""
    spark = files.sparkSession
    parsed = parsed.checkpoint(eager=True)
    # The per-file rules feed both the status table and the de-duplication.
    rows = strict_rows(parsed, files).checkpoint(eager=True)
    write_table(status_table(parsed, files, rows, cap), f"{out}/status")
    # Numbering range-partitions the rows by date, so they are already
    # clustered by year for the partitioned write.
    write_partitioned(finish_strict(dedupe_files(rows)), f"{out}/transactions", "year", clustered=True)
    return read_written(spark, f"{out}/transactions", TX_DDL).select(*TX_COLUMNS)


def ingest_status(spark: SparkSession, tables_dir: str, out_path: str | None = None,
                  cap: int = ST.DEFAULT_CAP) -> DataFrame:
    """One status row per uploaded file, written to ``out_path``."""
    out = out_path or fresh_folder(spark, "ingest-status")
    files = _files(spark, tables_dir)
    parsed = ST.parse(files, cap).checkpoint(eager=True)
    write_table(status_table(parsed, files, strict_rows(parsed, files), cap), out)
    return spark.read.parquet(out)


# ------------------------------------------------------------ lenient ingest

def lenient_rows(parsed: DataFrame, overrides: DataFrame) -> DataFrame:
    """Each file alone as the single-file app loads it."""
    roles = M.apply_overrides(M.detect_lenient(ST.headers(parsed)), overrides)
    roles = roles.where(F.col("description_pos").isNotNull()
                        & (F.col("amount_pos").isNotNull()
                           | (F.col("debit_pos").isNotNull() & F.col("credit_pos").isNotNull())))
    recs = ST.records(parsed).join(
        roles.select("file_id", "date_pos", "description_pos", "amount_pos", "debit_pos", "credit_pos"),
        "file_id")
    amount = F.when(F.col("amount_pos").isNotNull(), parse_amount(_cell("amount_pos"))) \
        .otherwise(credit_minus_debit(parse_amount(_cell("debit_pos")), parse_amount(_cell("credit_pos"))))
    has_date = F.col("date_pos").isNotNull()
    date = F.when(has_date, parse_date(_cell("date_pos"), LENIENT))
    n = F.size("header")
    # Later fields win when a header name repeats.
    entries = F.filter(
        F.transform(F.sequence(F.lit(1), n), lambda i: F.struct(
            F.element_at("header", i).alias("key"), F.element_at("cells", i).alias("value"),
            F.exists(F.slice("header", i + 1, F.greatest(n - i, F.lit(0))),
                     lambda h: h == F.element_at("header", i)).alias("shadowed"))),
        lambda e: ~e["shadowed"] & e["key"].isNotNull())
    cells = F.map_from_entries(F.transform(entries, lambda e: F.struct(e["key"], e["value"])))
    rows = recs.select(
        "file_id", "record_no", date.alias("date"),
        clean_lenient(_cell("description_pos")).alias("description"),
        amount.cast(MONEY).alias("amount"), cells.alias("cells"), has_date.alias("__has_date"))
    rows = rows.where(~F.col("__has_date") | (F.col("date").isNotNull() & F.col("amount").isNotNull()))
    return rows.select("file_id", "record_no", "date", "description", "amount",
                       income_expense_label().alias("transaction_type"), "cells")


def ingest_statement_lenient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every file loaded alone by the single-file app's rules."""
    return lenient_rows(parsed_files(spark, tables_dir, materialize=True),
                        tables.mapping_overrides(spark, tables_dir))


def file_summary_lenient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file with rows: transactions, net amount and mean amount."""
    rows = ingest_statement_lenient(spark, tables_dir)
    return rows.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast(TOTAL).alias("net_amount"),
        F.count("amount").alias("__n")).select(
        "file_id", "transactions", "net_amount",
        F.when(F.col("__n") > 0, exact_mean("net_amount", "__n")).alias("mean_amount"))


# ------------------------------------------------------------ profiling

_INT = r"^\s*[+-]?[0-9]+\s*$"
_NUM = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def profile_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per readable file and header position: name, row count, width,
    non-null count and the inferred column type (int64, float64, object)."""
    parsed = parsed_files(spark, tables_dir, materialize=True)
    heads = ST.headers(parsed)
    cols = heads.select("file_id", F.size("header").alias("n_columns"),
                        F.posexplode("header").alias("p", "column_name"))
    cells = ST.records(parsed).select("file_id", F.posexplode("cells").alias("p", "v"))
    stats = cells.groupBy("file_id", "p").agg(
        F.count("v").alias("non_null"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("v").isNotNull() & ~F.col("v").rlike(_INT)).alias("non_int"),
        F.count_if(F.col("v").isNotNull() & ~F.col("v").rlike(_NUM)).alias("non_num"))
    rows_per_file = ST.records(parsed).groupBy("file_id").agg(F.count(F.lit(1)).alias("file_rows"))
    t = cols.join(stats, ["file_id", "p"], "left").join(rows_per_file, "file_id", "left")
    rows = F.coalesce(F.col("file_rows"), F.lit(0))
    non_null = F.coalesce(F.col("non_null"), F.lit(0))
    inferred = (F.when(rows == 0, "object").when((non_null > 0) & (non_null == rows) & (F.coalesce(F.col("non_int"), F.lit(0)) == 0), "int64")
                .when(F.coalesce(F.col("non_num"), F.lit(0)) == 0, "float64").otherwise("object"))
    return t.select("file_id", (F.col("p") + 1).cast("int").alias("position"), "column_name",
                    rows.cast("long").alias("rows"), F.col("n_columns").cast("int").alias("n_columns"),
                    non_null.cast("long").alias("non_null"), inferred.alias("inferred_type"))
