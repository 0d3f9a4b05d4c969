"""Grids (a header list and ragged string rows) rendered as CSV text and as JSON text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CRLF = "\r\n"


def csv_cell(cell: Column) -> Column:
    """Minimal quoting: only cells holding ',', '"', CR or LF are quoted; inner quotes doubled."""
    quoted = F.concat(F.lit('"'), F.replace(cell, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(cell.isNull(), F.lit("")).when(cell.rlike('[,"\r\n]'), quoted).otherwise(cell)


def csv_line(row: Column) -> Column:
    """One CSV record with its CRLF; a record of one empty cell is written as '""'."""
    lone_empty = (F.size(row) == 1) & (F.coalesce(F.get(row, 0), F.lit("")) == "")
    body = F.when(lone_empty, F.lit('""')).otherwise(F.array_join(F.transform(row, csv_cell), ","))
    return F.concat(body, F.lit(CRLF))


def grid_csv(headers: Column, rows: Column) -> Column:
    """Header record then one record per row, each ended by CRLF."""
    lines = F.concat(F.array(csv_line(F.coalesce(headers, F.array().cast("array<string>")))),
                     F.transform(F.coalesce(rows, F.array().cast("array<array<string>>")), csv_line))
    return F.array_join(lines, "")


def grid_to_json(arr: Column) -> Column:
    """Compact JSON text of an array, nulls as null, non-ASCII kept."""
    return F.to_json(arr, {"ignoreNullFields": "false"})


def headers_from_json(text: Column) -> Column:
    return F.from_json(text, "array<string>")


def rows_from_json(text: Column) -> Column:
    return F.from_json(text, "array<array<string>>")
