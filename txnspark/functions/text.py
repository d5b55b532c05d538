"""Text cleaning for merchant descriptions and search terms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters, as a Java regex class: ASCII tab to
# carriage return, NEL (U+0085) and every separator (\p{Z}: space, no-break
# space, the U+2000 block, line/paragraph separators, ideographic space).
WHITE_SPACE = r"[\t\n\x0B\f\r\x{85}\p{Z}]"
VISIBLE = r"[^\t\n\x0B\f\r\x{85}\p{Z}]"


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c) -> Column:
    """Remove leading and trailing Unicode white space; keep inner spacing."""
    return F.regexp_replace(col_(c), f"^{WHITE_SPACE}+|{WHITE_SPACE}+$", "")


def has_visible(c) -> Column:
    """True when the text holds at least one non-white-space character."""
    return col_(c).rlike(VISIBLE)


def keep_description(c) -> Column:
    """Row filter: a missing description stays, an empty or blank one goes."""
    c = col_(c)
    return c.isNull() | has_visible(c)


def clean_lenient(c) -> Column:
    """The simple app's cleaning: trimmed, case kept."""
    return trim_ws(c)


def clean_strict(c) -> Column:
    """The multi-file loader's cleaning: trimmed, then upper-cased by full
    Unicode case mapping (``ß`` becomes ``SS``)."""
    return F.upper(trim_ws(c))
