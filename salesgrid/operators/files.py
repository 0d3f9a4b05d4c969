"""Scanned landing files, publication catalogs and model-level facts from PDF grids.

Binary files are described once (name, SHA-256, size, media type) and then only the
description travels: comparisons with stored hashes and expected file names never
move file contents.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesgrid.functions.numbers import pdf_share, pdf_units
from salesgrid.functions.periods import MONTHS, filename_period
from salesgrid.functions.text import strip
from salesgrid.functions.urls import percent_decode
from salesgrid.operators.merge import round_half_up, upsert

# Media types by lower-cased file suffix; any other suffix is read as PNG.
MEDIA_TYPES = {
    "png": "image/png",
    "jpg": "image/jpeg",
    "jpeg": "image/jpeg",
    "gif": "image/gif",
    "webp": "image/webp",
    "pdf": "application/pdf",
}
DEFAULT_MEDIA_TYPE = "image/png"
PUBLICATION_TEMPLATE = "{month}_{year}_new_vehicle_market_summary.pdf"
PUBLICATION_BASE = "https://www.motor-council.test/library/publication/"
PUBLICATION_YEARS = [2024, 2023, 2022]
PUBLICATIONS_DIR = "/landing/publications/"

# Header words of each column role of a publication grid, in the order roles are tried.
ROLE_WORDS = [
    ("make", ["make", "manufacturer", "brand"]),
    ("model", ["model", "nameplate"]),
    ("segment", ["segment", "category", "type"]),
    ("fuel", ["fuel", "powertrain"]),
    ("units", ["unit", "sales", "volume", "total"]),
    ("share", ["share", "%", "percent"]),
]
NOT_A_MODEL_MAKE = ["", "total", "grand total"]


def file_name_in(path: Column) -> Column:
    """The decoded last segment of a path."""
    return percent_decode(F.substring_index(path, "/", -1))


def media_type(name: Column) -> Column:
    """The media type that a file name's suffix stands for."""
    suffix = F.when(name.contains("."), F.lower(F.substring_index(name, ".", -1)))
    return F.coalesce(F.create_map(*[F.lit(x) for kv in MEDIA_TYPES.items() for x in kv])[suffix], F.lit(DEFAULT_MEDIA_TYPE))


def file_names(binary_files: DataFrame) -> DataFrame:
    """The distinct names of all files, read from their paths alone."""
    return binary_files.select("path").distinct().select(file_name_in(F.col("path")).alias("filename")).distinct()


def file_manifest(binary_files: DataFrame) -> DataFrame:
    """One row per distinct (path, modification_time, content): name, SHA-256, size, media type."""
    described = binary_files.select(
        "path", "modification_time",
        file_name_in(F.col("path")).alias("filename"),
        F.sha2("content", 256).alias("file_hash"),
        F.length("content").cast("long").alias("size_bytes"),
    )
    return described.withColumn("media_type", media_type(F.col("filename"))).dropDuplicates(["path", "modification_time", "file_hash"])


def latest_file_hash(manifest: DataFrame) -> DataFrame:
    pdfs = manifest.filter(F.col("media_type") == "application/pdf")
    return pdfs.groupBy("filename").agg(F.max_by(F.struct("file_hash", "modification_time"),
                                                 F.struct("modification_time", "path", "file_hash")).alias("w")).select(
        "filename", F.col("w.file_hash").alias("file_hash"), F.col("w.modification_time").alias("downloaded_at"))


def changed_files(manifest: DataFrame, mode: str = "incremental") -> DataFrame:
    """Publication downloads to load: all in full mode; else those whose content changed since the previous one.

    The previous download of a file is found without a window per file name, which
    would put a much re-downloaded file in one task: downloads are numbered over the
    whole table in (filename, time, path, hash) order, where range partitioning splits a
    hot file name across buckets, and each download is joined to the number before it.
    """
    from salesgrid.operators.sequence import global_sequence

    pdfs = manifest.filter(F.col("media_type") == "application/pdf").select(
        "filename", "path", "modification_time", "file_hash", "size_bytes")
    if mode == "full":
        return pdfs
    numbered = global_sequence(pdfs, ["filename", "modification_time", "path", "file_hash"], "_seq")
    previous = numbered.select((F.col("_seq") + 1).alias("_seq"), F.col("filename").alias("_prev_name"),
                               F.col("file_hash").alias("_prev_hash"))
    joined = numbered.join(previous, "_seq", "left")
    changed = (F.col("_prev_name").isNull() | (F.col("_prev_name") != F.col("filename"))
               | (F.col("_prev_hash") != F.col("file_hash")))
    return joined.filter(changed).select("filename", "path", "modification_time", "file_hash", "size_bytes")


def publication_catalog(spark: SparkSession, names: DataFrame | None, years: Sequence[int] = PUBLICATION_YEARS,
                        months: Sequence[str] = MONTHS, year: int | None = None, month: str | None = None,
                        template: str = PUBLICATION_TEMPLATE, base: str = PUBLICATION_BASE) -> DataFrame:
    """Expected publication files, years x months, and which are among ``names``; a given year or month replaces its list."""
    years = [year] if year is not None else list(years)
    months = [month] if month is not None else list(months)
    known = [m for m in months if m in MONTHS]
    params = spark.createDataFrame([(y,) for y in years], "year int")
    month_arr = F.array(*[F.struct(F.lit(m).alias("name"), F.lit(MONTHS.index(m) + 1).alias("num")) for m in known]) \
        if known else F.array().cast("array<struct<name:string,num:int>>")
    rows = params.select("year", F.explode(month_arr).alias("m"))
    prefix, rest = template.split("{month}", 1)
    middle, suffix = rest.split("{year}", 1)
    filename = F.concat(F.lit(prefix), F.col("m.name"), F.lit(middle), F.col("year").cast("string"), F.lit(suffix))
    out = rows.select("year", F.col("m.name").alias("month_name"), F.col("m.num").alias("month_num"),
                      filename.alias("filename"))
    out = out.withColumn("url", F.concat(F.lit(base), F.col("filename")))
    if names is None:
        return out.withColumn("on_disk", F.lit(False))
    on_disk = names.select("filename").distinct().withColumn("on_disk", F.lit(True))
    return out.join(on_disk, "filename", "left").select(
        "year", "month_name", "month_num", "filename", "url", F.coalesce("on_disk", F.lit(False)).alias("on_disk"))


# ---------------------------------------------------------------- publication grids

def with_roles(grids: DataFrame, header: Column) -> DataFrame:
    """Adds the column index of each role by the words of ``header``; null roles when neither make nor units is found."""
    header = F.transform(F.coalesce(header, F.array().cast("array<string>")), lambda h: strip(F.lower(F.coalesce(h, F.lit("")))))

    def role_of(h: Column) -> Column:
        role = F.lit(None).cast("string")
        for name, words in reversed(ROLE_WORDS):
            role = F.when(reduce(or_, (h.contains(word) for word in words)), name).otherwise(role)
        return role

    def last_with(role: str) -> Column:
        return F.array_max(F.transform(F.filter("_roles", lambda r: r["role"] == role), lambda r: r["i"]))

    staged = grids.withColumn("_roles", F.transform(header, lambda h, i: F.struct(i.alias("i"), role_of(h).alias("role"))))
    columns = {role: last_with(role) for role, _ in ROLE_WORDS}
    usable = columns["make"].isNotNull() | columns["units"].isNotNull()
    return staged.withColumns({f"{role}_col": F.when(usable, column) for role, column in columns.items()}).drop("_roles")


def header_roles(pdf_tables: DataFrame) -> DataFrame:
    """The role columns of each publication grid, whose first row is its header."""
    roles = with_roles(pdf_tables.dropDuplicates(), F.get("cells", 0))
    return roles.select("filename", "page_no", "table_no", "extracted_at", "cells", *(f"{role}_col" for role, _ in ROLE_WORDS))


def model_sales_facts(roles: DataFrame) -> DataFrame:
    """One fact per data row of a grid with roles, dated by the publication file name."""
    usable = roles.filter((F.col("make_col").isNotNull() | F.col("units_col").isNotNull()) & (F.size("cells") >= 2))
    year, month = filename_period(F.col("filename"))
    rows = usable.select("*", year.alias("year"), month.alias("month"),
                         F.posexplode("cells").alias("row_idx", "_r")).filter(F.col("row_idx") > 0)
    r = F.col("_r")
    rows = rows.filter(F.exists(r, lambda c: strip(F.coalesce(c, F.lit(""))) != ""))

    def text(role: str) -> Column:
        idx = F.col(f"{role}_col")
        return F.when(idx.isNotNull() & (idx < F.size(r)), strip(F.coalesce(F.get(r, idx), F.lit("")))).otherwise(F.lit(""))

    facts = rows.select(
        "filename", "page_no", "table_no", "extracted_at", F.col("row_idx").cast("int").alias("row_idx"),
        "year", "month", text("make").alias("make"), text("model").alias("model"), text("segment").alias("segment"),
        text("fuel").alias("fuel_type"), pdf_units(text("units")).alias("units_sold"),
        pdf_share(text("share")).alias("market_share"),
    )
    return facts.filter(~F.lower("make").isin(NOT_A_MODEL_MAKE))


def merge_model_sales(facts: DataFrame) -> DataFrame:
    """model_sales: one row per (year, month, make, model, segment), the last fact in source order winning."""
    merged = upsert(
        facts.withColumn("publication_filename", F.col("filename")),
        key=["year", "month", "make", "model", "segment"],
        values=["fuel_type", "units_sold", "market_share", "publication_filename"],
        order=["extracted_at", "filename", "page_no", "table_no", "row_idx"],
    )
    return merged.select("year", "month", "make", "model", "segment", "fuel_type", "units_sold",
                         round_half_up(F.col("market_share"), 5, 2).alias("market_share"), "publication_filename")


def publications(manifest: DataFrame) -> DataFrame:
    """Publication PDFs under the publications folder, with their decoded file name."""
    return manifest.filter(F.col("path").contains(PUBLICATIONS_DIR) & F.lower("path").endswith(".pdf"))


def document_text(page_texts: DataFrame) -> DataFrame:
    """One text per (filename, extracted_at): non-empty pages joined by a blank line, plus the ordered page list."""
    pages = page_texts.dropDuplicates()
    grouped = pages.groupBy("filename", "extracted_at").agg(
        F.array_sort(F.collect_list(F.struct("page_no", F.coalesce("text", F.lit("")).alias("text")))).alias("_p"))
    texts = F.transform("_p", lambda p: p["text"])
    return grouped.select(
        "filename", "extracted_at",
        F.array_join(F.filter(texts, lambda t: t != ""), "\n\n").alias("text"),
        texts.alias("pages"), F.size("_p").alias("page_count"),
    )


def stored_publications(downloads: DataFrame, facts: DataFrame) -> DataFrame:
    """publications: files that yielded facts, with their latest download's hash, size and time; parsed is true."""
    yielded = facts.select("filename").distinct()
    latest = downloads.groupBy("filename").agg(F.max_by(
        F.struct("file_hash", "size_bytes", "modification_time"), F.struct("modification_time", "path")).alias("w"))
    year, month = filename_period(F.col("filename"))
    return latest.join(yielded, "filename", "left_semi").select(
        year.alias("year"), month.alias("month"), "filename",
        F.concat(F.lit(PUBLICATION_BASE), F.col("filename")).alias("url"),
        F.col("w.file_hash").alias("file_hash"), F.col("w.size_bytes").alias("file_size_bytes"),
        F.col("w.modification_time").alias("downloaded_at"), F.lit(True).alias("parsed"),
    )
