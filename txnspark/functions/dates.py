"""Dates: statement date text, calendar fields and relative periods."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from txnspark.functions.text import col_, trim_ws

# English three-letter month abbreviations, January first.
MONTH_ABBREVIATIONS = ["jan", "feb", "mar", "apr", "may", "jun",
                       "jul", "aug", "sep", "oct", "nov", "dec"]

_ISO = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[ T]([0-9]{2}):([0-9]{2})(?::([0-9]{2}))?)?$"
_SLASH = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"
_NAMED = r"^([0-9]{1,2}) ([A-Za-z]{3}) ([0-9]{4})$"

STRICT = "strict"
LENIENT = "lenient"


def _int(text: Column, pattern: str, group: int) -> Column:
    return F.regexp_extract(text, pattern, group).try_cast("int")


def _month_number(name: Column) -> Column:
    expr = F.lit(None).cast("int")
    for i, abbr in reversed(list(enumerate(MONTH_ABBREVIATIONS, start=1))):
        expr = F.when(F.lower(name) == abbr, F.lit(i)).otherwise(expr)
    return expr


def _timestamp(y, m, d, hh=None, mi=None, ss=None) -> Column:
    zero = F.lit(0)
    return F.try_make_timestamp_ntz(
        years=y, months=m, days=d,
        hours=hh if hh is not None else zero,
        mins=mi if mi is not None else zero,
        secs=(ss if ss is not None else zero).cast("decimal(16,6)"),
    )


def parse_date(raw, profile: str = STRICT) -> Column:
    """Statement date text to ``timestamp_ntz``, row by row.

    Accepted forms: ``yyyy-MM-dd`` with an optional `` HH:mm[:ss]`` or
    ``THH:mm[:ss]``; ``d/M/yyyy`` or ``M/d/yyyy`` (one or two digit parts);
    ``d MMM yyyy`` with English month abbreviations in any case.  ISO is tried
    first; the strict profile then prefers day-first, the lenient profile
    month-first.  A form only matches a date that exists; otherwise null.
    """
    text = trim_ws(col_(raw))
    iso = F.when(
        text.rlike(_ISO) & (F.coalesce(_int(text, _ISO, 6), F.lit(0)) < 60),
        _timestamp(_int(text, _ISO, 1), _int(text, _ISO, 2), _int(text, _ISO, 3),
                   F.coalesce(_int(text, _ISO, 4), F.lit(0)),
                   F.coalesce(_int(text, _ISO, 5), F.lit(0)),
                   F.coalesce(_int(text, _ISO, 6), F.lit(0))),
    )
    a, b, y = _int(text, _SLASH, 1), _int(text, _SLASH, 2), _int(text, _SLASH, 3)
    is_slash = text.rlike(_SLASH)
    day_first = F.when(is_slash, _timestamp(y, b, a))
    month_first = F.when(is_slash, _timestamp(y, a, b))
    named = F.when(
        text.rlike(_NAMED),
        _timestamp(_int(text, _NAMED, 3),
                   _month_number(F.regexp_extract(text, _NAMED, 2)),
                   _int(text, _NAMED, 1)),
    )
    if profile == STRICT:
        return F.coalesce(iso, day_first, month_first, named)
    if profile == LENIENT:
        return F.coalesce(iso, month_first, day_first, named)
    raise ValueError(f"unknown date profile {profile!r}")


def month_text(ts) -> Column:
    """``yyyy-MM`` of a timestamp or date."""
    return F.date_format(col_(ts), "yyyy-MM")


def day_name(ts) -> Column:
    """Full English day name, Monday to Sunday."""
    return F.date_format(col_(ts), "EEEE")


def is_weekend(ts) -> Column:
    """Saturday or Sunday (``weekday`` counts Monday as 0)."""
    return F.weekday(col_(ts)) >= 5


def calendar_columns(ts="date") -> dict[str, Column]:
    return {
        "month": month_text(ts),
        "year": F.year(col_(ts)),
        "day_of_week": day_name(ts),
        "is_weekend": is_weekend(ts),
    }


# Named periods counted back from an as-of date.
PRESETS = ["All Time", "Last 30 Days", "Last 90 Days", "This Year", "Last Year"]


def preset_bounds(preset: str, as_of) -> tuple[Column | None, Column | None]:
    """Inclusive calendar-date bounds of a named period; ``None`` is unbounded."""
    a = col_(as_of) if not isinstance(as_of, str) else F.lit(as_of).cast("date")
    if preset == "All Time":
        return None, None
    if preset == "Last 30 Days":
        return F.date_sub(a, 30), a
    if preset == "Last 90 Days":
        return F.date_sub(a, 90), a
    if preset == "This Year":
        return F.trunc(a, "year"), a
    if preset == "Last Year":
        start = F.add_months(F.trunc(a, "year"), -12)
        return start, F.date_sub(F.trunc(a, "year"), 1)
    raise ValueError(f"unknown period preset {preset!r}; expected one of {PRESETS}")


def timestamp_window(ts, start, end, year_col: str | None = None) -> Column:
    """``start <= to_date(ts) <= end`` written on the raw timestamp
    (``ts >= start`` and ``ts < end + 1 day``) so Parquet can skip row
    groups, plus an optional redundant year range for partition pruning.
    ``None`` bounds are open; ``start > end`` keeps nothing."""
    t = col_(ts)
    cond = F.lit(True)
    if start is not None:
        cond = cond & (t >= F.to_timestamp_ntz(start.cast("date")))
        if year_col:
            cond = cond & (F.col(year_col) >= F.year(start))
    if end is not None:
        cond = cond & (t < F.to_timestamp_ntz(F.date_add(end.cast("date"), 1)))
        if year_col:
            cond = cond & (F.col(year_col) <= F.year(end))
    return cond
