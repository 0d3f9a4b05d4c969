"""Flash-report pages -> dated sections, classified tables, header grids and monthly facts.

A report page holds ``h3`` flash headings ("Flash report, March 2024"), each followed by
paragraphs, a vehicle-type table and a make table. Older pages have no heading and one
wide make table. All of the extraction below is per page: the flattened document
(``salesgrid.functions.html``) is walked with array expressions, so this stage is
narrow and scales with the number of pages. Outputs are exploded only at the end.

Page level columns built here (see ``report_structure``):

``sections``  array of struct(section_idx, year, month, heading, paragraphs, headless,
              tables: array of struct(table_idx, kind, rows, header_grid, layout,
              make_facts, type_facts))
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesgrid.functions.html import descendants, is_complete, parse_documents, stage, text_of
from salesgrid.functions.numbers import lenient_int, percent
from salesgrid.functions.periods import heading_period, month_label, year_word
from salesgrid.functions.text import strip
from salesgrid.session import small_table

# Header words of a make table's make column.
MAKE_HEADERS = ["maker/brand", "maker", "brand", "make"]
# Make cells that are not makes.
NOT_A_MAKE = ["nan", "maker/brand", "-"]
# Vehicle-type cells that are not types.
NOT_A_TYPE = ["type", "-", "nan"]
# How many columns after a data column may hold its share, prior-year and y-o-y cells.
COMPANION_SCAN = 5

PAGE_COLUMNS = ["page_id", "url", "run_id", "fetched_at"]


def complete_pages(report_pages: DataFrame) -> DataFrame:
    """Report pages that were fetched to the end; cut-off and failed fetches give nothing."""
    return report_pages.filter(is_complete(F.col("html"))).select(*PAGE_COLUMNS, "html")


def parsed_pages(report_pages: DataFrame) -> DataFrame:
    """Complete pages with their flattened document; repeated deliveries are parsed as they come."""
    return parse_documents(complete_pages(report_pages))


# ---------------------------------------------------------------- table structure

def _cell(nodes: Column, frags: Column, c: Column) -> Column:
    def span(name: str) -> Column:
        value = c["attrs"][name].try_cast("int")
        return F.when(value >= 1, value).otherwise(F.lit(1))
    return F.struct(
        (c["tag"] == "th").alias("th"),
        text_of(frags, c).alias("text"),
        span("colspan").alias("cs"),
        span("rowspan").alias("rs"),
    )


def table_rows(nodes: Column, frags: Column, table: Column) -> Column:
    """Every ``tr`` of the table as the list of its ``td``/``th`` cells (physical positions)."""
    trs = F.filter(descendants(nodes, table), lambda n: n["tag"] == "tr")
    return F.transform(
        trs,
        lambda tr: F.transform(
            F.filter(descendants(nodes, tr), lambda n: n["tag"].isin("td", "th")),
            lambda c: _cell(nodes, frags, c),
        ),
    )


def header_text(nodes: Column, frags: Column, table: Column) -> Column:
    """Texts of all ``th`` cells joined by single spaces, lower-cased."""
    ths = F.filter(descendants(nodes, table), lambda n: n["tag"] == "th")
    return F.lower(F.array_join(F.transform(ths, lambda n: text_of(frags, n)), " "))


def table_kind(th_text: Column) -> Column:
    """'type' for a vehicle-type table, 'make' for a make table, else 'other'."""
    return (
        F.when(th_text.contains("type") & ~th_text.contains("maker") & ~th_text.contains("brand"), "type")
        .when(th_text.contains("maker") | th_text.contains("brand") | th_text.contains("make"), "make")
        .otherwise("other")
    )


# ---------------------------------------------------------------- header grid (span expansion)

def with_header_grid(tables: DataFrame) -> DataFrame:
    """Adds ``header_grid``: the dense grid of a make table's header rows (rows holding a ``th``).

    Cells are placed row by row at the next slot not filled from above; each fills
    rowspan x colspan slots, clipped to the grid; a cell with no free slot is dropped.
    The state is a flat slot array folded over the cells with ``aggregate``.
    """
    hdr = F.filter("rows", lambda r: F.exists(r, lambda c: c["th"]))
    staged = tables.withColumn("_hdr", F.when(F.col("kind") == "make", hdr))
    staged = staged.withColumn("_h", F.size("_hdr")).withColumn(
        "_w",
        F.coalesce(F.array_max(F.transform(
            "_hdr", lambda r: F.aggregate(r, F.lit(0), lambda acc, c: acc + c["cs"]))), F.lit(0)),
    ).withColumn("_cells", F.flatten(F.transform(
        "_hdr", lambda r, i: F.transform(r, lambda c: F.struct(
            i.alias("r"), c["text"].alias("text"), c["cs"].alias("cs"), c["rs"].alias("rs"))))))
    width = F.col("_w")
    zero = F.struct(
        F.array_repeat(F.lit(None).cast("string"), F.greatest(F.col("_h"), F.lit(0)) * width).alias("slots"),
        F.lit(-1).alias("row"),
        F.lit(0).alias("col"),
    )

    def place(state: Column, c: Column) -> Column:
        start = F.when(state["row"] == c["r"], state["col"]).otherwise(F.lit(0))
        free = F.transform(
            F.slice(state["slots"], c["r"] * width + F.least(start, width) + 1, F.greatest(width - start, F.lit(0))),
            lambda x: x.isNull(),
        )
        offset = F.when(start < width, F.array_position(free, True)).otherwise(F.lit(0))
        col = start + offset - 1
        filled = F.transform(
            state["slots"],
            lambda x, k: F.when(
                (F.floor(k / width) >= c["r"]) & (F.floor(k / width) < c["r"] + c["rs"])
                & (k % width >= col) & (k % width < col + c["cs"]),
                c["text"],
            ).otherwise(x),
        )
        return F.struct(
            F.when(offset > 0, filled).otherwise(state["slots"]).alias("slots"),
            c["r"].alias("row"),
            F.when(offset > 0, col + c["cs"]).otherwise(width).cast("int").alias("col"),
        )

    staged = stage(staged)
    staged = stage(staged.withColumn("_slots", F.aggregate("_cells", zero, place)["slots"]))
    grid = F.when(
        F.col("_h") > 0,
        F.transform(F.sequence(F.lit(0), F.col("_h") - 1), lambda r: F.slice("_slots", r * width + 1, width)),
    )
    return stage(staged.withColumn("header_grid", grid).drop("_hdr", "_h", "_w", "_cells", "_slots"))


# ---------------------------------------------------------------- period columns of a make table

def with_make_layout(tables: DataFrame) -> DataFrame:
    """Adds ``layout`` = struct(make_col, columns) for make tables, null without a make column.

    ``columns`` lists every data column (a 20dd year in the top row and a month label in
    the bottom row) with the first share, prior-year and year-on-year column found in the
    next five columns; the scan stops at any other month label.
    """
    grid = F.col("header_grid")
    width = F.coalesce(F.size(F.get(grid, 0)), F.lit(0))
    staged = tables.withColumn(
        "_cols", F.when(width > 0, F.sequence(F.lit(0), width - 1)).otherwise(F.array().cast("array<int>")))
    top = F.get(grid, 0)
    bottom = F.get(grid, F.size(grid) - 1)
    staged = staged.withColumn("_make_col", F.array_min(F.filter(
        "_cols", lambda c: F.exists(grid, lambda r: F.lower(F.coalesce(F.get(r, c), F.lit(""))).isin(MAKE_HEADERS)))))
    staged = staged.withColumn("_info", F.transform("_cols", lambda c: F.struct(
        c.alias("col"),
        year_word(F.coalesce(F.get(top, c), F.lit(""))).alias("year"),
        month_label(F.coalesce(F.get(bottom, c), F.lit(""))).alias("month"),
        strip(F.lower(F.coalesce(F.get(bottom, c), F.lit("")))).alias("label"),
    )))
    staged = stage(staged)
    info = F.col("_info")

    def companions(d: Column) -> Column:
        window = F.filter(info, lambda j: (j["col"] > d["col"]) & (j["col"] <= d["col"] + COMPANION_SCAN))
        classified = F.transform(window, lambda j: F.struct(
            j["col"].alias("col"),
            F.coalesce(j["label"].contains("share") & (j["year"] == d["year"]), F.lit(False)).alias("share"),
            F.coalesce((j["month"] == d["month"]) & (j["year"] < d["year"]), F.lit(False)).alias("prev"),
            (j["label"].contains("y-o-y") | j["label"].contains("yoy")).alias("yoy"),
            j["month"].isNotNull().alias("month"),
        ))
        ranked = F.transform(classified, lambda k: F.struct(
            k["col"].alias("col"),
            k["share"].alias("share"),
            (~k["share"] & k["prev"]).alias("prev"),
            (~k["share"] & ~k["prev"] & k["yoy"]).alias("yoy"),
            (~k["share"] & ~k["prev"] & ~k["yoy"] & k["month"]).alias("stop"),
        ))
        stop = F.coalesce(
            F.array_min(F.transform(F.filter(ranked, lambda k: k["stop"]), lambda k: k["col"])),
            F.lit(2**31 - 1),
        )

        def first(flag: str) -> Column:
            return F.array_min(F.transform(F.filter(ranked, lambda k: k[flag] & (k["col"] < stop)), lambda k: k["col"]))

        return F.struct(
            d["col"].alias("col_idx"), d["year"].alias("year"), d["month"].alias("month"),
            first("share").alias("share_idx"), first("prev").alias("prev_year_idx"), first("yoy").alias("yoy_idx"),
        )

    data_cols = F.transform(F.filter(info, lambda c: c["year"].isNotNull() & c["month"].isNotNull()), companions)
    layout = F.when(F.col("_make_col").isNotNull(), F.struct(F.col("_make_col").alias("make_col"), data_cols.alias("columns")))
    return stage(staged.withColumn("layout", layout).drop("_cols", "_make_col", "_info"))


def _cell_text(row: Column, idx: Column) -> Column:
    """Text of the cell at a physical position, or null outside the row."""
    return F.when(idx.isNotNull() & (idx < F.size(row)), F.get(row, idx)["text"])


def with_make_facts(tables: DataFrame) -> DataFrame:
    """Adds ``make_facts``: each valid row x data column of a make table, with its raw cell texts.

    Numbers are read after the facts are exploded to rows, where the readers run in
    generated code instead of inside interpreted lambdas.
    """
    layout = F.col("layout")
    make_col = layout["make_col"]
    staged = stage(tables.withColumn("_comparative", F.filter(F.transform(layout["columns"], lambda d: d["prev_year_idx"]), lambda x: x.isNotNull())))

    def facts_of_row(r: Column, i: Column) -> Column:
        make = F.get(r, make_col)["text"]
        valid = (
            (F.size(r) > make_col) & (make != "")
            & ~F.lower(make).isin(NOT_A_MAKE) & ~make.rlike(r"(?U)^\d+$")
        )
        facts = F.transform(
            F.filter(layout["columns"], lambda d: d["col_idx"] < F.size(r)),
            lambda d: F.struct(
                i.alias("row_idx"), d["col_idx"].alias("col_idx"), d["year"].alias("year"), d["month"].alias("month"),
                make.alias("make"),
                F.get(r, d["col_idx"])["text"].alias("units_text"),
                _cell_text(r, d["share_idx"]).alias("share_text"),
                _cell_text(r, d["prev_year_idx"]).alias("prev_text"),
                _cell_text(r, d["yoy_idx"]).alias("yoy_text"),
                F.array_contains(F.col("_comparative"), d["col_idx"]).alias("is_comparative"),
            ),
        )
        return F.when(valid, facts)

    usable = (F.col("kind") == "make") & layout.isNotNull() & (F.size("rows") >= 2)
    per_row = F.filter(F.transform("rows", facts_of_row), lambda x: x.isNotNull())
    facts = F.when(usable, F.flatten(per_row))
    return stage(staged.withColumn("make_facts", facts).drop("_comparative"))


def with_type_facts(tables: DataFrame) -> DataFrame:
    """Adds ``type_facts`` of a vehicle-type table; the period is the section's, added later."""
    staged = tables.withColumn(
        "_hdr", F.when(F.col("kind") == "type", F.transform(F.get("rows", 0), lambda c: F.lower(c["text"]))))
    header = F.col("_hdr")
    n = F.size(header)
    staged = staged.withColumn("_idx", F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>")))

    def has_type(i: Column) -> Column:
        return F.get(header, i).contains("type")

    def is_yoy_word(i: Column) -> Column:
        return F.get(header, i).contains("y-o-y") | F.get(header, i).contains("yoy")

    def is_share_word(i: Column) -> Column:
        return F.get(header, i).contains("share")

    staged = staged.withColumn("_type_found", F.array_max(F.filter("_idx", has_type))).withColumn(
        "_yoy", F.array_max(F.filter("_idx", lambda i: ~has_type(i) & is_yoy_word(i)))
    ).withColumn("_periodic", F.filter("_idx", lambda i: ~has_type(i) & ~is_yoy_word(i) & ~is_share_word(i) & (
        month_label(F.get(header, i)).isNotNull() | year_word(F.get(header, i)).isNotNull())))
    staged = stage(staged)
    found = F.col("_type_found")
    staged = staged.withColumn("_type_col", F.coalesce(found, F.lit(0))).withColumn(
        "_cur", F.when(found.isNull() & F.get("_periodic", 0).isNull() & (n > 1), F.lit(1)).otherwise(F.get("_periodic", 0))
    ).withColumn(
        "_prior", F.when(found.isNull() & F.get("_periodic", 1).isNull() & (n > 2), F.lit(2)).otherwise(F.get("_periodic", 1))
    )
    staged = stage(staged)
    type_col = F.col("_type_col")

    def fact(r: Column, i: Column) -> Column:
        label = F.get(r, type_col)["text"]
        keep = (i > 0) & (F.size(r) > type_col) & (label != "") & ~F.lower(label).isin(NOT_A_TYPE)
        return F.when(keep, F.struct(
            i.alias("row_idx"),
            label.alias("vehicle_type"),
            _cell_text(r, F.col("_cur")).alias("units_text"),
            _cell_text(r, F.col("_prior")).alias("prev_text"),
            _cell_text(r, F.col("_yoy")).alias("yoy_text"),
        ))

    facts = F.when((F.col("kind") == "type") & (F.size("rows") >= 2),
                   F.filter(F.transform("rows", fact), lambda f: f.isNotNull()))
    return stage(staged.withColumn("type_facts", facts).drop("_hdr", "_idx", "_type_found", "_yoy", "_periodic",
                                                             "_type_col", "_cur", "_prior"))


# ---------------------------------------------------------------- sections and tables of a page

def _section_frame(parsed: DataFrame) -> DataFrame:
    """Page rows with ``secs`` (kept flash sections), ``headless`` and ``ptables`` (assigned tables)."""
    nodes = F.col("doc.nodes")
    frags = F.col("doc.frags")
    h3s = F.transform(
        F.filter(nodes, lambda n: n["tag"] == "h3"),
        lambda n: F.struct(
            n["idx"].alias("idx"), n["parent"].alias("parent"),
            F.coalesce(F.get(nodes, n["parent"])["end"], F.size(nodes) - 1).alias("parent_end"),
            text_of(frags, n).alias("text"),
        ),
    )
    df = stage(parsed.select(*PAGE_COLUMNS, "doc", h3s.alias("h3s")))
    h3 = F.col("h3s")

    def dated(h: Column) -> Column:
        year, month = heading_period(h["text"])
        return F.struct(h["idx"].alias("idx"), h["parent"].alias("parent"), h["parent_end"].alias("parent_end"),
                        h["text"].alias("text"), year.alias("year"), month.alias("month"))

    flash = F.filter(F.transform(F.filter(h3, lambda h: F.lower(h["text"]).contains("flash")), dated),
                     lambda h: h["year"].isNotNull() & h["month"].isNotNull())
    df = df.withColumn("has_flash", F.exists(h3, lambda h: F.lower(h["text"]).contains("flash"))).withColumn(
        "_flash", flash)

    def bounds(h: Column) -> Column:
        stop = F.coalesce(
            F.array_min(F.transform(F.filter(h3, lambda g: (g["parent"] == h["parent"]) & (g["idx"] > h["idx"])),
                                    lambda g: g["idx"])),
            h["parent_end"] + 1,
        )
        return F.struct(h["idx"].alias("lo"), stop.alias("hi"), h["parent"].alias("parent"), h["text"].alias("heading"),
                        h["year"].alias("year"), h["month"].alias("month"))

    df = stage(df)
    df = stage(df.withColumn("_bounds", F.transform("_flash", bounds)))

    def section(b: Column) -> Column:
        span = F.slice(nodes, b["lo"] + 2, F.greatest(b["hi"] - b["lo"] - 1, F.lit(0)))
        members = F.filter(span, lambda n: n["parent"] == b["parent"])
        paragraphs = F.filter(
            F.transform(F.filter(members, lambda n: n["tag"] == "p"), lambda n: text_of(frags, n)),
            lambda x: x != "",
        )
        divs = F.transform(F.filter(members, lambda n: n["tag"] == "div"),
                           lambda n: F.struct(n["idx"].alias("idx"), n["end"].alias("end")))
        return b.withField("paragraphs", paragraphs).withField("divs", divs)

    df = df.withColumn("secs", F.when(F.col("has_flash"), F.transform("_bounds", section)))
    tabs = F.transform(F.filter(nodes, lambda n: n["tag"] == "table"),
                       lambda n: F.struct(n["idx"].alias("idx"), n["end"].alias("end"), n["parent"].alias("parent")))
    df = stage(df.withColumn("_tabs", tabs))
    df = stage(df.withColumn("headless", ~F.col("has_flash") & (F.size("_tabs") > 0)))

    def owner(t: Column) -> Column:
        hits = F.filter(
            F.sequence(F.lit(0), F.greatest(F.size("secs") - 1, F.lit(0))),
            lambda i: (i < F.size("secs")) & (
                ((t["parent"] == F.get("secs", i)["parent"]) & (t["idx"] > F.get("secs", i)["lo"])
                 & (t["idx"] < F.get("secs", i)["hi"]))
                | F.exists(F.get("secs", i)["divs"], lambda d: (t["idx"] > d["idx"]) & (t["idx"] <= d["end"]))
            ),
        )
        sec = F.when(F.col("headless"), F.lit(0)).when(F.col("has_flash"), F.get(hits, 0))
        return t.withField("section_idx", sec)

    df = stage(df.withColumn("_owned", F.filter(F.transform("_tabs", owner), lambda t: t["section_idx"].isNotNull())))
    owned = F.col("_owned")
    ptables = F.transform(owned, lambda t: F.struct(
        t["section_idx"].alias("section_idx"),
        F.size(F.filter(owned, lambda u: (u["section_idx"] == t["section_idx"]) & (u["idx"] < t["idx"]))).alias("table_idx"),
        table_kind(header_text(nodes, frags, t)).alias("kind"),
        table_rows(nodes, frags, t).alias("rows"),
    ))
    df = df.withColumn("ptables", ptables)
    return df.select(*PAGE_COLUMNS, "h3s", "has_flash", "headless", "secs", "ptables")


def with_layouts(tables: DataFrame) -> DataFrame:
    """Adds ``header_grid`` and ``layout`` to every table.

    Pages repeat few headers, so both are worked out once for each distinct header and looked up by its hash.
    """
    header = F.when(F.col("kind") == "make", F.filter("rows", lambda r: F.exists(r, lambda c: c["th"])))
    hashed = stage(tables.withColumn("_header", header)).withColumn(
        "_key", F.when(F.col("_header").isNotNull(), F.struct(F.xxhash64("_header").alias("a"), F.hash("_header").alias("b"))))
    distinct = hashed.where("_key is not null").groupBy("_key").agg(F.any_value("_header").alias("rows")).withColumn("kind", F.lit("make"))
    layouts = small_table(with_make_layout(with_header_grid(distinct)).select("_key", "header_grid", "layout"))
    return hashed.drop("_header").join(layouts, "_key", "left").drop("_key")


def report_tables(pages: DataFrame) -> DataFrame:
    """One row per table of a section, with header grid, layout and facts; ``year`` and ``month`` are the section's."""
    tables = pages.select(*PAGE_COLUMNS, "headless", "secs", F.explode("ptables").alias("t")).select(
        *PAGE_COLUMNS, "headless", "t.section_idx", "t.table_idx", "t.kind", "t.rows",
        *(F.get("secs", F.col("t.section_idx"))[c].alias(c) for c in ("year", "month")))
    return with_type_facts(with_make_facts(with_layouts(tables)))


class ReportDocs:
    """The parsed report pages and everything extracted from them, shared by the report outputs.

    ``pages``: one row per delivered complete page with its sections.
    ``tables``: one row per table of a section (flash sections and headless section 0).
    ``facts``: the same tables with nothing but their facts, which are a fraction of their cells.
    ``headless``: the period of each headless page that yields facts.
    """

    def __init__(self, report_pages: DataFrame):
        from salesgrid.session import cut_lineage

        # The parsed pages feed every output; they are written once to the checkpoint
        # folder so the Python pass over HTML never runs twice.
        self.pages = cut_lineage(_section_frame(parsed_pages(report_pages)))

    @cached_property
    def tables(self) -> DataFrame:
        from salesgrid.session import cut_lineage

        return cut_lineage(report_tables(self.pages))

    @cached_property
    def facts(self) -> DataFrame:
        from salesgrid.session import cut_lineage

        return cut_lineage(report_tables(self.pages).select(
            *PAGE_COLUMNS, "headless", "section_idx", "table_idx", "year", "month", "make_facts", "type_facts"))

    @cached_property
    def headless(self) -> DataFrame:
        makes = _make_rows(self.facts.filter(F.col("headless")))
        first = (
            makes.groupBy("page_id")
            .agg(F.min_by(F.struct("year", "month"), F.struct("table_idx", "row_idx", "col_idx")).alias("p"))
            .select("page_id", F.col("p.year").alias("year"), F.col("p.month").alias("month"))
        )
        make_counts = makes.groupBy("page_id", "table_idx").agg(
            F.count_distinct("row_idx", "col_idx").alias("m"))
        per_table = (
            self.facts.filter(F.col("headless"))
            .groupBy("page_id", "table_idx")
            .agg(F.max(F.size(F.coalesce("type_facts", F.array()))).alias("t"))
            .join(make_counts, ["page_id", "table_idx"], "left")
            .select("page_id", "table_idx", F.coalesce("m", F.lit(0)).alias("m"), "t")
        )
        counts = (
            per_table.groupBy("page_id")
            .agg(
                F.count(F.lit(1)).cast("int").alias("table_count"),
                F.sum("m").cast("long").alias("make_facts"),
                F.sum("t").cast("long").alias("type_facts"),
            )
            .filter((F.col("make_facts") + F.col("type_facts")) > 0)
        )
        return counts.join(first, "page_id", "left").select(
            "page_id",
            F.coalesce("year", F.lit(0)).alias("year"),
            F.coalesce("month", F.lit(0)).alias("month"),
            "table_count", "make_facts", "type_facts",
        )


# ---------------------------------------------------------------- outputs

def report_sections(docs: ReportDocs) -> DataFrame:
    """One row per dated flash section: heading, period, paragraphs and table count."""
    p = docs.pages.filter(F.col("has_flash"))
    counts = F.col("ptables")
    s = p.select("page_id", "ptables", F.posexplode("secs").alias("section_idx", "s"))
    return s.select(
        "page_id", F.col("section_idx").cast("int").alias("section_idx"), F.col("s.year").alias("year"),
        F.col("s.month").alias("month"), F.col("s.heading").alias("heading"),
        F.col("s.paragraphs").alias("paragraphs"),
        F.size(F.filter(counts, lambda t: t["section_idx"] == F.col("section_idx"))).alias("table_count"),
    ).dropDuplicates(["page_id", "section_idx"])


def commentary_rows(docs: ReportDocs) -> DataFrame:
    """Sections with paragraphs, their commentary text and the page's fetch columns."""
    s = docs.pages.filter(F.col("has_flash")).select(*PAGE_COLUMNS, F.posexplode("secs").alias("section_idx", "s"))
    return s.filter(F.size("s.paragraphs") > 0).select(
        *PAGE_COLUMNS, F.col("section_idx").cast("int").alias("section_idx"), F.col("s.year").alias("year"),
        F.col("s.month").alias("month"), F.col("s.heading").alias("report_date"),
        F.array_join("s.paragraphs", "\n\n").alias("commentary"), F.col("url").alias("source_url"),
    )


def section_commentary(docs: ReportDocs) -> DataFrame:
    return commentary_rows(docs).select(
        "page_id", "section_idx", "year", "month", "report_date", "commentary", "source_url"
    ).dropDuplicates(["page_id", "section_idx"])


def _kept_tables(docs: ReportDocs) -> DataFrame:
    """Tables of flash sections, and of headless sections that yield facts."""
    flash = docs.tables.filter(~F.col("headless"))
    headless = docs.tables.filter(F.col("headless")).join(docs.headless.select("page_id"), "page_id", "left_semi")
    return flash.unionByName(headless)


def classify_report_tables(docs: ReportDocs) -> DataFrame:
    return _kept_tables(docs).select("page_id", "section_idx", "table_idx", "kind").dropDuplicates(
        ["page_id", "section_idx", "table_idx"])


def header_grids(docs: ReportDocs) -> DataFrame:
    return _kept_tables(docs).filter((F.col("kind") == "make") & (F.size("header_grid") > 0)).select(
        "page_id", "section_idx", "table_idx", "header_grid",
    ).dropDuplicates(["page_id", "section_idx", "table_idx"])


def period_columns(docs: ReportDocs) -> DataFrame:
    t = _kept_tables(docs).filter((F.col("kind") == "make") & F.col("layout").isNotNull())
    return t.select(
        "page_id", "section_idx", "table_idx", F.col("layout.make_col").alias("make_col"),
        F.explode("layout.columns").alias("c"),
    ).select(
        "page_id", "section_idx", "table_idx", "make_col", "c.col_idx", "c.year", "c.month",
        "c.share_idx", "c.prev_year_idx", "c.yoy_idx",
    ).dropDuplicates(["page_id", "section_idx", "table_idx", "col_idx"])


def _make_rows(tables: DataFrame) -> DataFrame:
    """Make facts as rows with their numbers read; facts without units are dropped."""
    raw = tables.select(*PAGE_COLUMNS, "section_idx", "table_idx", F.explode("make_facts").alias("f"))
    facts = raw.select(
        *PAGE_COLUMNS, "section_idx", "table_idx", "f.row_idx", "f.col_idx", "f.year", "f.month", "f.make",
        lenient_int(F.col("f.units_text")).alias("units_sold"),
        percent(F.col("f.share_text")).alias("market_share"),
        lenient_int(F.col("f.prev_text")).alias("units_sold_prev_year"),
        percent(F.col("f.yoy_text")).alias("yoy_pct"),
        F.col("url").alias("source_url"), "f.is_comparative",
    )
    return facts.filter(F.col("units_sold").isNotNull())


def make_facts_rows(docs: ReportDocs) -> DataFrame:
    """Every make fact before any merge, with the page's fetch columns; repeated deliveries repeat."""
    return _make_rows(docs.facts)


MAKE_FACT_COLUMNS = [
    "page_id", "section_idx", "table_idx", "row_idx", "col_idx", "year", "month", "make", "units_sold",
    "market_share", "units_sold_prev_year", "yoy_pct", "source_url", "is_comparative",
]


def make_sales_facts(docs: ReportDocs) -> DataFrame:
    return make_facts_rows(docs).select(*MAKE_FACT_COLUMNS).dropDuplicates(
        ["page_id", "section_idx", "table_idx", "row_idx", "col_idx"])


def type_facts_rows(docs: ReportDocs) -> DataFrame:
    """Every vehicle-type fact, dated by its section (a headless section by its first make fact)."""
    columns = [*PAGE_COLUMNS, "section_idx", "table_idx"]
    facts = docs.facts.select(*columns, "headless", "year", "month", F.explode("type_facts").alias("f")).select(
        *columns, "f.row_idx", "f.vehicle_type",
        lenient_int(F.col("f.units_text")).alias("units_sold"),
        lenient_int(F.col("f.prev_text")).alias("units_sold_prev_year"),
        percent(F.col("f.yoy_text")).alias("yoy_pct"),
        F.col("url").alias("source_url"), "year", "month", "headless",
    )
    flash = facts.filter(~F.col("headless")).drop("headless")
    headless = facts.filter(F.col("headless")).drop("year", "month", "headless")
    return flash.unionByName(headless.join(docs.headless.select("page_id", "year", "month"), "page_id"))


TYPE_FACT_COLUMNS = [
    "page_id", "section_idx", "table_idx", "row_idx", "year", "month", "vehicle_type", "units_sold",
    "units_sold_prev_year", "yoy_pct", "source_url",
]


def type_sales_facts(docs: ReportDocs) -> DataFrame:
    return type_facts_rows(docs).select(*TYPE_FACT_COLUMNS).dropDuplicates(
        ["page_id", "section_idx", "table_idx", "row_idx"])


def headless_sections(docs: ReportDocs) -> DataFrame:
    return docs.headless.select("page_id", "year", "month", "table_count", "make_facts", "type_facts")


def heading_periods(docs: ReportDocs) -> DataFrame:
    texts = docs.pages.select(F.explode(F.transform("h3s", lambda h: h["text"])).alias("text")).distinct()
    year, month = heading_period(F.col("text"))
    return texts.select("text", year.alias("year"), month.alias("month"))


# ---------------------------------------------------------------- legacy page readers

SCRIPT_BLOCK = r"Data(\d{4}) = \[([^\]]*)\]"
MIN_UNITS_DIGITS = 3
ALIGNED_TABLES = list(range(1, 22, 2))


def script_series(parsed: DataFrame) -> DataFrame:
    """Monthly totals from ``DataYYYY = [...]`` chart blocks in page scripts: month and units alternate by line."""
    from salesgrid.functions.text import nfkc

    scripts = parsed.select("page_id", F.posexplode(F.transform(
        F.filter("doc.nodes", lambda n: (n["tag"] == "script") & n["raw"].isNotNull()), lambda n: n["raw"])
    ).alias("script_idx", "_s"))
    blocks = scripts.select(
        "page_id", "script_idx",
        F.arrays_zip(F.regexp_extract_all("_s", F.lit(SCRIPT_BLOCK), 1).alias("y"),
                     F.regexp_extract_all("_s", F.lit(SCRIPT_BLOCK), 2).alias("b")).alias("_blocks"),
    )
    b = blocks.select("page_id", "script_idx", F.posexplode("_blocks").alias("block_idx", "_b"))
    b = b.select("page_id", "script_idx", "block_idx", F.col("_b.y").alias("_y"), nfkc(F.col("_b.b")).alias("_text"))
    runs = F.filter(F.transform(F.split("_text", "\n"), lambda line: F.regexp_extract(strip(line), "([0-9]+)", 1)),
                    lambda r: r != "")
    b = b.select("page_id", "script_idx", "block_idx", F.col("_y").cast("int").alias("year"), runs.alias("_runs"))
    n_pairs = F.floor(F.size("_runs") / 2).cast("int")
    pairs = F.when(n_pairs > 0, F.transform(F.sequence(F.lit(0), n_pairs - 1), lambda i: F.struct(
        i.alias("pair_idx"), F.get("_runs", i * 2).alias("m"), F.get("_runs", i * 2 + 1).alias("u"))))
    p = b.select("page_id", "script_idx", "block_idx", "year", F.explode(F.coalesce(pairs, F.array())).alias("p"))
    p = p.filter(F.length("p.u") >= MIN_UNITS_DIGITS)
    facts = p.select("page_id", "year", F.col("p.m").try_cast("int").alias("month"),
                     F.col("p.u").try_cast("long").alias("units"), "script_idx", "block_idx",
                     F.col("p.pair_idx").alias("pair_idx"))
    return facts.groupBy("page_id", "year", "month").agg(
        F.max_by("units", F.struct("script_idx", "block_idx", "pair_idx")).alias("units"))


def align_tables(parsed: DataFrame) -> DataFrame:
    """Tables 1, 3, ..., 21 of a page side by side by row position, each padded to its width."""
    nodes = F.col("doc.nodes")
    frags = F.col("doc.frags")
    tables = F.filter(nodes, lambda n: n["tag"] == "table")
    picked = F.filter(F.transform(tables, lambda t, i: F.struct(i.alias("i"), t.alias("t"))),
                      lambda x: F.array_contains(F.lit(ALIGNED_TABLES), x["i"]))
    staged = stage(parsed.select("page_id", F.transform(picked, lambda x: F.transform(
        table_rows(nodes, frags, x["t"]), lambda r: F.transform(r, lambda c: c["text"]))).alias("_t")))
    staged = stage(staged.select("page_id", F.transform("_t", lambda t: F.struct(
        t.alias("rows"), F.coalesce(F.array_max(F.transform(t, lambda r: F.size(r))), F.lit(0)).alias("w"))).alias("_t")))
    height = F.coalesce(F.array_max(F.transform("_t", lambda t: F.size(t["rows"]))), F.lit(0))
    out = staged.filter(F.size("_t") > 0).select(
        "page_id", "_t", F.explode(F.when(height > 0, F.sequence(F.lit(0), height - 1)).otherwise(
            F.array().cast("array<int>"))).alias("row_idx"))

    def padded(t: Column) -> Column:
        row = F.coalesce(F.get(t["rows"], F.col("row_idx")), F.array().cast("array<string>"))
        pad = F.array_repeat(F.lit(None).cast("string"), F.greatest(t["w"] - F.size(row), F.lit(0)))
        return F.concat(row, pad)

    return out.select("page_id", F.col("row_idx").cast("int").alias("row_idx"),
                      F.flatten(F.transform("_t", padded)).alias("cells")).dropDuplicates(["page_id", "row_idx"])


def header_cells(parsed: DataFrame) -> DataFrame:
    """Distinct texts of the ``th`` cells of every table."""
    nodes = F.col("doc.nodes")
    frags = F.col("doc.frags")
    ths = F.filter(nodes, lambda n: n["tag"] == "th")
    return parsed.select(F.explode(F.transform(ths, lambda n: text_of(frags, n))).alias("text")).distinct()


class LoadedPages:
    """Landed report pages: ``pages`` numbered in fetch order, ``errors`` the failed fetches."""

    def __init__(self, report_pages: DataFrame):
        self.report_pages = report_pages

    @cached_property
    def pages(self) -> DataFrame:
        """Distinct pages with content. Only their times and ids are sorted; the HTML moves once, to its number."""
        from salesgrid.operators.sequence import global_sequence

        good = self.report_pages.filter(F.col("html").isNotNull()).select(*PAGE_COLUMNS, "html")
        numbers = global_sequence(good.select("fetched_at", "page_id").distinct(), ["fetched_at", "page_id"], "fetch_seq")
        return good.dropDuplicates(["page_id"]).join(numbers.drop("fetched_at"), "page_id")

    @cached_property
    def errors(self) -> DataFrame:
        return self.report_pages.filter(F.col("html").isNull()).select(
            F.lit("report_page").alias("source"), F.col("page_id").alias("item_id"), F.col("url").alias("item"),
            F.lit("fetch failed: no page content").alias("message"),
        ).dropDuplicates(["source", "item_id"])


def load_report_pages(report_pages: DataFrame) -> LoadedPages:
    return LoadedPages(report_pages)
