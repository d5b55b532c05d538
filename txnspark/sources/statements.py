"""Uploaded statement files: admission, decoding and record parsing.

The file table holds one row per upload with its bytes.  Admission looks
only at ``path`` and ``length`` (the content column is never read for it).
Parsing runs on executors with ``mapInPandas``: each task decodes and parses
whole files (bounded by the size cap) with Python's RFC 4180 ``csv`` reader or
the ``.xlsx`` reader, binding cells by each file's own header, and emits one
row per data record plus one header row per file (``record_no = 0``) that
carries the header, or the reason the file could not be read.
"""

from __future__ import annotations

import csv
import io
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnspark.session import ship_package

DEFAULT_CAP = 52_428_800  # bytes; larger uploads are refused
READERS = {"csv": "csv", "txt": "text", "xlsx": "xlsx"}

PARSED_SCHEMA = ("file_id long, record_no int, header array<string>, cells array<string>, "
                 "error string")
PARSED_COLUMNS = ["file_id", "record_no", "header", "cells", "error"]
CELLS_PER_BATCH = 20_000  # cells that leave a task together
BYTES_PER_BATCH = 1 << 20  # file bytes that enter a Python worker together, a larger file alone
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def extension(path) -> Column:
    """Lower-cased text after the last dot of the file name, '' if none."""
    name = F.substring_index(path if isinstance(path, Column) else F.col(path), "/", -1)
    return F.when(name.contains("."), F.lower(F.substring_index(name, ".", -1))).otherwise(F.lit(""))


def _reader_by_extension() -> Column:
    ext = extension("path")
    reader = F.lit(None).cast("string")
    for e, r in reversed(list(READERS.items())):
        reader = F.when(ext == e, F.lit(r)).otherwise(reader)
    return reader


def admitted_reader(cap: int = DEFAULT_CAP) -> Column:
    """The reader of an admitted file (csv, text or xlsx), else null."""
    return F.when(F.col("length") <= cap, _reader_by_extension())


def admit(files: DataFrame, cap: int = DEFAULT_CAP) -> DataFrame:
    """``(file_id, path, extension, status, reader)``: too_large first, then
    admitted for csv, txt and xlsx, else unsupported.  Content is not read."""
    reader = _reader_by_extension()
    status = (F.when(F.col("length") > cap, "too_large")
              .when(reader.isNotNull(), "admitted").otherwise("unsupported"))
    return files.select("file_id", "path", extension("path").alias("extension"), status.alias("status"),
                        F.when(status == "admitted", reader).alias("reader"))


def file_name(path) -> Column:
    return F.substring_index(path if isinstance(path, Column) else F.col(path), "/", -1)


# ------------------------------------------------------------ executor side

def _decode(content: bytes, reader: str) -> tuple[str | None, str | None]:
    """Text of a delimited file, or an error.  CSV falls back to Latin-1 when
    not valid UTF-8; ``.txt`` must be UTF-8.  A leading BOM is dropped."""
    try:
        text = content.decode("utf-8")
    except UnicodeDecodeError:
        if reader == "text":
            return None, "text file is not valid UTF-8"
        text = content.decode("latin-1")
    if text.startswith("\ufeff"):
        text = text[1:]
    return text, None


def separator_of(text: str, reader: str) -> str:
    return "\t" if reader == "text" and "\t" in text else ","


def _records(text: str, sep: str) -> list[list[str]]:
    # A field may be as long as a whole admitted file (an unclosed quote).
    if csv.field_size_limit() < len(text) + 1:
        csv.field_size_limit(len(text) + 1)
    # Records end at LF or CRLF.  A carriage return of its own is part of a cell, so a
    # character that the text doesn't have stands in for it while the reader runs.
    stand_in = next(c for c in map(chr, range(0xE000, 0xF900)) if c not in text)
    text = re.sub("\r(?!\n)", stand_in, text)
    reader = csv.reader(io.StringIO(text, newline=""), delimiter=sep, quotechar='"',
                        doublequote=True, strict=False)
    return [[cell.replace(stand_in, "\r") for cell in r] for r in reader if r]


def parse_file(content: bytes | None, reader: str) -> tuple[list[str] | None, list[list[str | None]], str | None]:
    """(header, data records bound to the header, error) of one file."""
    if content is None:
        return None, [], "file content could not be read"
    if reader in ("xlsx", "dated xlsx"):
        try:
            from txnspark.sources.xlsx import read_first_sheet
            rows = read_first_sheet(content, dates=reader == "dated xlsx")
        except Exception as exc:
            return None, [], f"workbook cannot be opened: {type(exc).__name__}"
    else:
        text, err = _decode(content, reader)
        if err:
            return None, [], err
        try:
            rows = _records(text, separator_of(text, reader))
        except csv.Error as exc:
            return None, [], f"malformed delimited text: {exc}"
    if not rows:
        return None, [], "file has no header record"
    header = ["" if h is None else h for h in rows[0]]
    width = len(header)
    out = []
    for r in rows[1:]:
        cells = [(v if v != "" else None) for v in r[:width]]
        cells += [None] * (width - len(cells))
        out.append(cells)
    return header, out, None


def _parsed_rows(pdf: pd.DataFrame) -> Iterator[tuple]:
    """The header row and the data records of each file, one file in memory at a time."""
    for file_id, content, reader in zip(pdf["file_id"], pdf["content"], pdf["reader"]):
        header, records, error = parse_file(bytes(content) if content is not None else None, reader)
        yield file_id, 0, header, None, error
        for i, cells in enumerate(records, start=1):
            yield file_id, i, header, cells, None


def _small_batches(spark) -> None:
    """Let the session hand Python at most ``BYTES_PER_BATCH`` at a time, or one row."""
    size = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    if not 0 < size(spark.conf.get(_BATCH_BYTES)) <= BYTES_PER_BATCH:
        spark.conf.set(_BATCH_BYTES, BYTES_PER_BATCH)


def _parse_batches(batches):
    # Thousands of small files arrive together, and their records take far more memory than their
    # bytes, so the output is cut by its number of cells, wherever files end.
    for pdf in batches:
        rows, cells = [], 0
        for row in _parsed_rows(pdf):
            rows.append(row)
            cells += 1 + len(row[2] or ())
            if cells >= CELLS_PER_BATCH:
                yield pd.DataFrame(rows, columns=PARSED_COLUMNS)
                rows, cells = [], 0
        if rows:
            yield pd.DataFrame(rows, columns=PARSED_COLUMNS)


def parse(files: DataFrame, cap: int = DEFAULT_CAP, partitions: int | None = None,
          excel_dates: bool = False) -> DataFrame:
    """Parse every admitted file: ``(file_id, record_no, header, cells, error)``.

    Row ``record_no = 0`` exists for every admitted file and holds its header
    (null when unreadable) and error; rows from 1 are data records.  When the
    file table arrives in fewer partitions than the cluster has cores, files
    are spread over tasks by ``file_id``; otherwise the scan's own splits are
    kept and no file bytes are shuffled.  Files enter a Python worker by the
    megabyte (``spark.sql.execution.arrow.maxBytesPerBatch`` is lowered to that in the session), and
    records leave in batches of bounded size, so its memory doesn't grow with the number of files.  With ``excel_dates``, numbers in
    date-formatted workbook cells are read as ``yyyy-MM-dd HH:mm:ss`` and errors as null.
    """
    spark = files.sparkSession
    ship_package(spark)
    _small_batches(spark)
    n = partitions or spark.sparkContext.defaultParallelism
    reader = admitted_reader(cap)
    if excel_dates:
        reader = F.when(reader == "xlsx", "dated xlsx").otherwise(reader)
    todo = files.select("file_id", "content", reader.alias("reader")) \
        .where(F.col("reader").isNotNull())
    if todo.rdd.getNumPartitions() < n:
        todo = todo.repartition(n, "file_id")
    return todo.mapInPandas(_parse_batches, PARSED_SCHEMA)


def records(parsed: DataFrame) -> DataFrame:
    """Data records only: ``(file_id, record_no, header, cells)``."""
    return parsed.where(F.col("record_no") > 0).select("file_id", "record_no", "header", "cells")


def headers(parsed: DataFrame) -> DataFrame:
    """One row per readable file: ``(file_id, header)``."""
    return parsed.where((F.col("record_no") == 0) & F.col("header").isNotNull()).select("file_id", "header")


FILE_SCHEMA = ("file_id long, account_id long, path string, modified_at timestamp_ntz, length long, "
               "content binary")
