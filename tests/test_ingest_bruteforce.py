"""The strict statement ingest against a plain-Python computation of the
same rules over the same files."""

import csv
import datetime as dt
import io
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pandas as pd
import pytest

from tests import sqlcheck
from txnspark.plans import ingest as I
from txnspark.sources.xlsx import read_first_sheet

WS = "\t\n\x0b\x0c\r \x85\xa0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B)) + "\u2028\u2029\u202f\u205f\u3000"
CAP = 52_428_800
MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]
STRICT = {"date": ["date"],
          "description": ["description", "desc", "memo", "transaction", "details", "payee", "merchant"],
          "amount": ["amount", "debit", "credit", "value", "sum"]}


def strip(s):
    return s.strip(WS)


def rows_of(content, ext):
    if ext == "xlsx":
        try:
            return read_first_sheet(content), None
        except Exception:
            return None, "unopenable"
    try:
        text = content.decode("utf-8")
    except UnicodeDecodeError:
        if ext == "txt":
            return None, "not utf-8"
        text = content.decode("latin-1")
    text = text[1:] if text.startswith("\ufeff") else text
    sep = "\t" if ext == "txt" and "\t" in text else ","
    return [r for r in csv.reader(io.StringIO(text, newline=""), delimiter=sep) if r], None


def amount(raw):
    if raw is None:
        return None
    t = strip(re.sub(r"[$,()]", "", raw))
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", t):
        return None
    try:
        v = Decimal(t).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return v if abs(v) < Decimal(10) ** 16 else None


def stamp(y, m, d, hh=0, mi=0, ss=0):
    try:
        return dt.datetime(y, m, d, hh, mi, ss)
    except ValueError:
        return None


def date_strict(raw):
    if raw is None:
        return None
    t = strip(raw)
    m = re.fullmatch(r"([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[ T]([0-9]{2}):([0-9]{2})(?::([0-9]{2}))?)?", t)
    if m:
        return stamp(*(int(x) if x else 0 for x in m.groups()))
    m = re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", t)
    if m:
        a, b, y = map(int, m.groups())
        return stamp(y, b, a) or stamp(y, a, b)
    m = re.fullmatch(r"([0-9]{1,2}) ([A-Za-z]{3}) ([0-9]{4})", t)
    if m and m.group(2).lower() in MONTHS:
        return stamp(int(m.group(3)), MONTHS.index(m.group(2).lower()) + 1, int(m.group(1)))
    return None


def role(names, patterns):
    for p in patterns:
        for i, h in enumerate(names):
            if p in h:
                return i
    return None


def brute(tables_dir):
    files = pd.read_parquet(f"{tables_dir}/stmt_files.parquet")
    status, rows = {}, []
    for f in files.itertuples():
        name = f.path.rsplit("/", 1)[-1]
        ext = name.rsplit(".", 1)[-1].lower() if "." in name else ""
        if f.length > CAP:
            status[f.file_id] = ("too_large", None)
            continue
        if ext not in ("csv", "txt", "xlsx"):
            status[f.file_id] = ("unsupported", None)
            continue
        recs, err = rows_of(bytes(f.content), ext)
        if err or not recs:
            status[f.file_id] = ("error", None)
            continue
        header = ["" if h is None else h for h in recs[0]]
        names = [strip(h.lower()) for h in header]
        pos = {r: role(names, STRICT[r]) for r in STRICT}
        if any(v is None for v in pos.values()):
            status[f.file_id] = ("error", None)
            continue
        debit = names.index("debit") if "debit" in names else None
        credit = names.index("credit") if "credit" in names else None
        n = 0
        for no, r in enumerate(recs[1:], start=1):
            cells = [(v if v != "" else None) for v in r[:len(header)]] + [None] * (len(header) - len(r))
            d = date_strict(cells[pos["date"]])
            if debit is not None and credit is not None:
                a = (amount(cells[credit]) or Decimal("0.00")) - (amount(cells[debit]) or Decimal("0.00"))
            else:
                a = amount(cells[pos["amount"]])
            desc = cells[pos["description"]]
            if d is None or a is None or (desc is not None and strip(desc) == ""):
                continue
            n += 1
            rows.append((f.account_id, d, desc, a, f.path, no, f.file_id))
        status[f.file_id] = ("empty" if n == 0 else "loaded", n)
    best = {}
    for r in rows:
        k = (r[0], r[1], r[2], r[3])
        if k not in best or (r[4], r[5]) < (best[k][4], best[k][5]):
            best[k] = r
    ordered = sorted(best.values(), key=lambda r: (r[1], r[2] is not None, (r[2] or "").encode(), r[3], r[0]))
    out = set()
    for seq, (acct, d, desc, a, path, no, fid) in enumerate(ordered):
        out.add((seq, acct, fid, no, d, None if desc is None else strip(desc).upper(), a,
                 path.rsplit("/", 1)[-1], d.strftime("%Y-%m"), d.year, d.strftime("%A"), d.weekday() >= 5,
                 "Credit" if a > 0 else "Debit"))
    return out, status


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_strict_ingest_matches_plain_python(spark, scale):
    d = sqlcheck.data_dir(scale)
    want_rows, want_status = brute(d)
    got = {tuple(r) for r in I.ingest_statements_strict(spark, d).collect()}
    assert got == want_rows
    st = {r.file_id: (r.status, r.n_rows) for r in I.ingest_status(spark, d).collect()}
    assert st == want_status


LENIENT = {"date": ["date"],
           "description": ["description", "desc", "memo", "transaction", "details", "payee", "merchant",
                           "reference"],
           "amount": ["amount", "value", "sum", "total"],
           "debit": ["debit", "withdrawal", "outgoing", "expense"],
           "credit": ["credit", "deposit", "incoming", "income"]}


def date_lenient(raw):
    if raw is None:
        return None
    t = strip(raw)
    m = re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", t)
    if m:
        a, b, y = map(int, m.groups())
        return stamp(y, a, b) or stamp(y, b, a)
    return date_strict(raw)


def brute_lenient(tables_dir):
    files = pd.read_parquet(f"{tables_dir}/stmt_files.parquet")
    ov = pd.read_parquet(f"{tables_dir}/mapping_overrides.parquet")
    choice = {(r.file_id, r.role): r.column_name for r in ov.itertuples()}
    out = set()
    for f in files.itertuples():
        name = f.path.rsplit("/", 1)[-1]
        ext = name.rsplit(".", 1)[-1].lower() if "." in name else ""
        if f.length > CAP or ext not in ("csv", "txt", "xlsx"):
            continue
        recs, err = rows_of(bytes(f.content), ext)
        if err or not recs:
            continue
        header = ["" if h is None else h for h in recs[0]]
        low = [h.lower() for h in header]
        pos = {r: role(low, LENIENT[r]) for r in LENIENT}
        for r in ("date", "description", "amount"):
            c = choice.get((f.file_id, r))
            if c is not None and strip(c) != "":
                hits = [i for i, h in enumerate(header) if strip(h).lower() == strip(c).lower()]
                if hits:
                    pos[r] = hits[0]
        if pos["description"] is None or (pos["amount"] is None and (pos["debit"] is None or pos["credit"] is None)):
            continue
        for no, r in enumerate(recs[1:], start=1):
            cells = [(v if v != "" else None) for v in r[:len(header)]] + [None] * (len(header) - len(r))
            d = date_lenient(cells[pos["date"]]) if pos["date"] is not None else None
            if pos["amount"] is not None:
                a = amount(cells[pos["amount"]])
            else:
                a = (amount(cells[pos["credit"]]) or Decimal("0.00")) - (amount(cells[pos["debit"]]) or Decimal("0.00"))
            if pos["date"] is not None and (d is None or a is None):
                continue
            desc = cells[pos["description"]]
            kind = "Income" if a is not None and a > 0 else "Expense" if a is not None and a < 0 else "Zero"
            mapping = {}
            for h, v in zip(header, cells):
                mapping[h] = v
            out.add((f.file_id, no, d, None if desc is None else strip(desc), a, kind,
                     tuple(sorted(mapping.items(), key=lambda kv: kv[0]))))
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_lenient_ingest_matches_plain_python(spark, scale):
    d = sqlcheck.data_dir(scale)
    got = {(r.file_id, r.record_no, r.date, r.description, r.amount, r.transaction_type,
            tuple(sorted(r.cells.items(), key=lambda kv: kv[0])))
           for r in I.ingest_statement_lenient(spark, d).collect()}
    assert got == brute_lenient(d)
