"""Reference SQL fragments shared by the jobs' DuckDB statements.

Each job module states, next to its code, a DuckDB statement over the same
tables (registered as views under their names) that computes the same rows;
the tests run both and compare.  These fragments hold the definitions that
many of those statements share.
"""

# Unicode White_Space as an RE2 class, and its complement.
WS = r"[\t\n\x0B\f\r\x{85}\p{Z}]"
VISIBLE = r"[^\t\n\x0B\f\r\x{85}\p{Z}]"


def trim_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WS}+|{WS}+$', '', 'g')"


def upper_sql(expr: str) -> str:
    # Full case mapping: sharp s becomes SS, not the capital sharp s.
    return f"replace(upper({expr}), 'ẞ', 'SS')"


# Lines with a posting time and an amount, copies kept, description trimmed.
LOADED_CTE = f"""
loaded AS (
  SELECT line_id, account_id, source_file, line_no, posted_at,
         {trim_sql('description')} AS description, amount, ingested_at
  FROM txn_lines
  WHERE posted_at IS NOT NULL AND amount IS NOT NULL
)"""

# The clean transaction ledger.
LEDGER_CTE = f"""
valid AS (
  SELECT * FROM txn_lines
  WHERE posted_at IS NOT NULL AND amount IS NOT NULL
    AND (description IS NULL OR regexp_matches(description, '{VISIBLE}'))
),
kept AS (
  SELECT * FROM (
    SELECT line_id, account_id, source_file, posted_at, description, amount,
           row_number() OVER (PARTITION BY account_id, posted_at, description, amount
                              ORDER BY source_file, line_id) AS pick
    FROM valid) WHERE pick = 1
),
seq AS (
  SELECT *, row_number() OVER (ORDER BY posted_at, description ASC NULLS FIRST,
                                        amount, account_id) - 1 AS row_seq
  FROM kept
),
ledger AS (
  SELECT line_id, row_seq, 'tx_' || CAST(row_seq AS VARCHAR) AS tx_id, account_id,
         posted_at AS date, {upper_sql(trim_sql('description'))} AS description,
         amount, source_file, strftime(posted_at, '%Y-%m') AS month,
         CAST(year(posted_at) AS INTEGER) AS year, dayname(posted_at) AS day_of_week,
         isodow(posted_at) >= 6 AS is_weekend,
         CASE WHEN amount > 0 THEN 'Credit' ELSE 'Debit' END AS transaction_type
  FROM seq
)"""


def with_ledger(select: str, *extra_ctes: str) -> str:
    ctes = ",\n".join([LEDGER_CTE.strip(), *[c.strip() for c in extra_ctes]])
    return f"WITH {ctes}\n{select}"


def with_loaded(select: str, *extra_ctes: str) -> str:
    ctes = ",\n".join([LOADED_CTE.strip(), *[c.strip() for c in extra_ctes]])
    return f"WITH {ctes}\n{select}"


def categorize_sql(expr: str, rules) -> str:
    """CASE expression applying an ordered keyword rule list."""
    parts = []
    for category, keywords in rules:
        words = [k for k in keywords if k]
        if not words:
            continue
        cond = " OR ".join(f"contains(lower({expr}), '{w}')" for w in words)
        parts.append(f"WHEN {cond} THEN '{category}'")
    return f"CASE WHEN {expr} IS NULL THEN 'Other' " + " ".join(parts) + " ELSE 'Other' END"
