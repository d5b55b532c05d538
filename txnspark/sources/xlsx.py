"""Minimal reader for the first worksheet of an ``.xlsx`` workbook.

Runs inside executor tasks on one file's bytes.  An ``.xlsx`` file is a zip
of XML parts; only what statement exports use is read: shared strings,
inline strings, formula strings, booleans and numbers (as written, or as
dates where the cell's format shows one).
"""

from __future__ import annotations

import datetime as dt
import io
import re
import zipfile
import xml.etree.ElementTree as ET

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "pr": "http://schemas.openxmlformats.org/package/2006/relationships"}
_REF = re.compile(r"([A-Z]+)([0-9]+)")


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(el) -> str:
    """The stored string: plain text or its formatted runs, without phonetic hints."""
    return "".join(t.text or "" for path in ("m:t", "m:r/m:t") for t in el.findall(path, _NS))


def _first_sheet_path(zf: zipfile.ZipFile) -> str:
    wb = ET.fromstring(zf.read("xl/workbook.xml"))
    sheet = wb.find("m:sheets/m:sheet", _NS)
    rid = sheet.get(f"{{{_NS['r']}}}id")
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.findall("pr:Relationship", _NS):
        if rel.get("Id") == rid:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else "xl/" + target
    raise ValueError("first worksheet not found")


#: Built-in formats that show a day, month or year.
_DATE_FORMATS = {*range(14, 18), 22, *range(27, 32), 36, *range(50, 59)}
#: Text that a format shows as it stands, and its conditions and colours.
_LITERAL = re.compile(r'"[^"]*"|\\.|[_*].|\[(?!h+\])[^\]]*\]', re.I)
#: AM/PM, and minutes: an m or mm after hours or before seconds.
_TIME = re.compile(r"am/pm|a/p|(?<=h)[^a-z]*mm?(?!m)|(?<!m)mm?(?=[^a-z]*s)", re.I)


def shows_date(number_format: str) -> bool:
    """Whether a cell format shows a day, month or year."""
    return bool(re.search("[dmy]", _TIME.sub(" ", _LITERAL.sub(" ", number_format)), re.I))


def _date_styles(zf: zipfile.ZipFile) -> set[int]:
    """Numbers of the cell styles whose format shows a date."""
    if "xl/styles.xml" not in zf.namelist():
        return set()
    styles = ET.fromstring(zf.read("xl/styles.xml"))
    own = {int(f.get("numFmtId")): f.get("formatCode", "") for f in styles.findall("m:numFmts/m:numFmt", _NS)}
    formats = [int(x.get("numFmtId", 0)) for x in styles.findall("m:cellXfs/m:xf", _NS)]
    return {i for i, n in enumerate(formats) if (shows_date(own[n]) if n in own else n in _DATE_FORMATS)}


def _first_day(zf: zipfile.ZipFile) -> dt.datetime:
    """The day that the workbook counts as 0."""
    properties = ET.fromstring(zf.read("xl/workbook.xml")).find("m:workbookPr", _NS)
    from_1904 = properties is not None and properties.get("date1904") in ("1", "true")
    return dt.datetime(1904, 1, 1) if from_1904 else dt.datetime(1899, 12, 30)


def _as_date(days: str, first: dt.datetime) -> str | None:
    try:
        return str(first + dt.timedelta(seconds=int(float(days) * 86400 + 0.5)))
    except (ValueError, OverflowError):
        return None


def read_first_sheet(content: bytes, dates: bool = False) -> list[list[str | None]]:
    """Rows of the first worksheet as lists of cell texts (``None`` for
    missing cells), skipping rows without any value.

    With ``dates``, a number whose format shows a date becomes ``yyyy-MM-dd HH:mm:ss``,
    and an error counts as missing."""
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        shared = []
        if "xl/sharedStrings.xml" in zf.namelist():
            sst = ET.fromstring(zf.read("xl/sharedStrings.xml"))
            shared = [_text(si) for si in sst.findall("m:si", _NS)]
        sheet = ET.fromstring(zf.read(_first_sheet_path(zf)))
        styles, first = (_date_styles(zf), _first_day(zf)) if dates else (set(), None)
    rows = []
    for row in sheet.iter(f"{{{_NS['m']}}}row"):
        cells: dict[int, str] = {}
        for i, c in enumerate(row.findall("m:c", _NS)):
            ref = c.get("r")
            m = _REF.match(ref) if ref else None
            col = _column_index(m.group(1)) if m else (max(cells) + 1 if cells else i)
            kind = c.get("t")
            if kind == "inlineStr":
                is_ = c.find("m:is", _NS)
                value = _text(is_) if is_ is not None else None
            else:
                v = c.find("m:v", _NS)
                value = v.text if v is not None else None
                if value is not None and kind == "s":
                    value = shared[int(value)]
                elif value is not None and kind == "b":
                    value = "TRUE" if value == "1" else "FALSE"
                elif kind == "e" and dates:
                    value = None
                elif value is not None and kind in (None, "n") and int(c.get("s", 0)) in styles:
                    value = _as_date(value, first)
            if value is not None and value != "":
                cells[col] = value
        if cells:
            width = max(cells) + 1
            rows.append([cells.get(j) for j in range(width)])
    return rows
