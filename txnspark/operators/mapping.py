"""Binding roles (date, description, amount, debit, credit) to file headers.

Each file's header is an array; a role's column is found with array
expressions on that one row (no explode, no join, no shuffle): for the
role's patterns in order, the first pattern contained in some header decides
and the leftmost such header wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnspark.functions.text import trim_ws

# Header patterns of the multi-file loader (strict), in priority order,
# matched against the lower-cased, trimmed header.
STRICT_PATTERNS = {
    "date": ["date"],
    "description": ["description", "desc", "memo", "transaction", "details", "payee", "merchant"],
    "amount": ["amount", "debit", "credit", "value", "sum"],
}

# Header patterns of the single-file app (lenient), in priority order,
# matched against the lower-cased header.
LENIENT_PATTERNS = {
    "date": ["date"],
    "description": ["description", "desc", "memo", "transaction", "details", "payee", "merchant",
                    "reference"],
    "amount": ["amount", "value", "sum", "total"],
    "debit": ["debit", "withdrawal", "outgoing", "expense"],
    "credit": ["credit", "deposit", "incoming", "income"],
}

STRICT_ROLES = ["date", "description", "amount"]
LENIENT_ROLES = ["date", "description", "amount", "debit", "credit"]
MISSING_PREFIX = "Failed to parse file: Could not identify required columns: "


def strict_names(header: Column) -> Column:
    """Headers as the strict loader sees them: lower-cased and trimmed."""
    return F.transform(header, lambda h: F.lower(trim_ws(h)))


def role_position(names: Column, patterns: list[str]) -> Column:
    """1-based position of the role's column in ``names`` (null if none)."""
    pos = F.lit(None).cast("int")
    for p in reversed(patterns):
        hit = F.array_position(F.transform(names, lambda h: F.coalesce(h.contains(p), F.lit(False))), True)
        pos = F.when(hit > 0, hit.cast("int")).otherwise(pos)
    return pos


def detect_strict(headers: DataFrame) -> DataFrame:
    """``(file_id, header, <role>_pos, <role>_col)`` for date, description and
    amount; names are lower-cased and trimmed."""
    names = strict_names(F.col("header"))
    cols = []
    for role in STRICT_ROLES:
        pos = role_position(names, STRICT_PATTERNS[role])
        cols += [pos.alias(f"{role}_pos"), F.element_at(names, pos).alias(f"{role}_col")]
    # A separate pair of headers equal to 'debit' and 'credit' overrides the
    # amount column with credit minus debit.
    debit = F.array_position(names, "debit").cast("int")
    credit = F.array_position(names, "credit").cast("int")
    return headers.select(
        "file_id", "header", *cols,
        F.when(debit > 0, debit).alias("debit_pos"), F.when(credit > 0, credit).alias("credit_pos"))


def detect_lenient(headers: DataFrame) -> DataFrame:
    """``(file_id, header, <role>_pos, <role>_col)`` for the five roles;
    matching is on the lower-cased header, names are as written."""
    lowered = F.transform(F.col("header"), lambda h: F.lower(h))
    cols = []
    for role in LENIENT_ROLES:
        pos = role_position(lowered, LENIENT_PATTERNS[role])
        cols += [pos.alias(f"{role}_pos"), F.element_at(F.col("header"), pos).alias(f"{role}_col")]
    return headers.select("file_id", "header", *cols)


def apply_overrides(detected: DataFrame, overrides: DataFrame) -> DataFrame:
    """Replace detected date, description and amount columns by users'
    choices that name one of the file's headers (case and surrounding white
    space ignored; the leftmost such header).  Adds ``overridden``."""
    chosen = (overrides.where(F.col("role").isin("date", "description", "amount"))
              .select("file_id", "role", "column_name")
              .groupBy("file_id")
              .agg(*[F.max(F.when(F.col("role") == r, F.col("column_name"))).alias(f"__ov_{r}")
                     for r in ("date", "description", "amount")]))
    out = detected.join(chosen, "file_id", "left")
    names = F.transform(F.col("header"), lambda h: F.lower(trim_ws(h)))
    replaced = []
    for role in ("date", "description", "amount"):
        ov = F.lower(trim_ws(F.col(f"__ov_{role}")))
        hit = F.array_position(names, ov).cast("int")
        use = ov.isNotNull() & (ov != "") & (hit > 0)
        out = out.withColumn(f"{role}_pos", F.when(use, hit).otherwise(F.col(f"{role}_pos"))) \
                 .withColumn(f"{role}_col", F.when(use, F.element_at("header", hit)).otherwise(F.col(f"{role}_col"))) \
                 .withColumn(f"__used_{role}", use.cast("int"))
        replaced.append(F.coalesce(F.col(f"__used_{role}"), F.lit(0)))
    total = replaced[0] + replaced[1] + replaced[2]
    return out.withColumn("overridden", total.cast("int")).drop(
        *[c for c in out.columns if c.startswith("__")])


def missing_strict() -> Column:
    """Comma-joined strict roles that have no column (null if none)."""
    parts = [F.when(F.col(f"{r}_pos").isNull(), F.lit(r)) for r in STRICT_ROLES]
    joined = F.concat_ws(", ", *parts)
    return F.when(joined != "", joined)


def missing_lenient() -> Column:
    """'description' and/or 'amount' when the lenient requirements fail."""
    desc = F.when(F.col("description_pos").isNull(), F.lit("description"))
    amt = F.when(F.col("amount_pos").isNull()
                 & (F.col("debit_pos").isNull() | F.col("credit_pos").isNull()), F.lit("amount"))
    joined = F.concat_ws(", ", desc, amt)
    return F.when(joined != "", joined)
