"""Writes pages to web archives (WARC) and reads such archives back, in parts that any task can take.

A large archive can only be read in parallel if a task can find the next record from anywhere. It looks for
the line that opens every record, but a page may quote that line. So each candidate only states where its
successor would have to begin, and following those pointers from the start of the file tells the records from
the quotes. Pointers are followed by doubling, not one after another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesgrid.llm.tables import new_folder, table, written

OPENING = "WARC/1.0\r\n"
END = "\r\n\r\n"


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 of UTF-8 bytes in upper-case base32: each 10 hex digits make 8 of base32."""
    digits = [F.lpad(F.conv(F.substring(F.sha1(payload.cast("binary")), 10 * i + 1, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def page_uri(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))


def revisits(pages: DataFrame, least_bytes: int) -> DataFrame:
    """Pages whose payload another page with a smaller id has too: ``page_id`` and the smallest such id."""
    same = pages.where((F.octet_length("payload") >= least_bytes) & F.col("page_id").isNotNull())
    same = written(same.select("page_id", base32_sha1(F.col("payload")).alias("digest")), "digests")
    first = same.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last")).where("refers_to < last")
    return same.join(first, "digest").where("page_id <> refers_to").select("page_id", "refers_to").distinct()


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", least_bytes: int = 0) -> None:
    """Writes a record for each of ``pages`` (``page_id``, ``url``, ``html``) to archive files in ``folder``.

    Of pages with equal html of at least ``least_bytes``, that with the smallest id gets a response record, the
    others revisit it without repeating the html. Null html counts as empty. A null url is left out, and white
    space in a url is escaped. Rows without an id always get a response record. Of rows that repeat an id
    with different html, all revisit if one does, so ids should be unique.
    """
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("payload"))
    known = written(revisits(pages, least_bytes), "revisits")
    payload = F.when(F.col("refers_to").isNull(), F.col("payload")).otherwise("")
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.octet_length("payload"), F.lit(END)
    )
    block = F.concat(http, payload)
    head = F.concat_ws(
        "\r\n",
        F.concat(F.lit("WARC-Type: "), F.when(F.col("refers_to").isNull(), "response").otherwise("revisit")),
        F.concat(F.lit("WARC-Record-ID: "), page_uri(F.col("page_id"))),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"\s", "%20")),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), base32_sha1(F.col("payload"))),
        F.when(F.col("refers_to").isNotNull(), F.concat(F.lit("WARC-Refers-To: "), page_uri(F.col("refers_to")))),
        F.when(F.col("refers_to").isNotNull(), F.lit("WARC-Profile: http://netpreserve.org/warc/1.0/revisit/identical-payload-digest")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block)),
    )
    # The writer ends each row with the second of the two line ends that close a record.
    record = F.concat(F.lit(OPENING), head, F.lit(END), block, F.lit("\r\n"))
    pages.join(known, "page_id", "left").select(record).write.option("lineSep", "\r\n").text(folder)


def header(name: str) -> Column:
    return F.nullif(F.regexp_extract("head", rf"(?im)^{name}:[ \t]*([^\r\n]*)", 1), F.lit(""))


def sections(spark: SparkSession, folder: str) -> DataFrame:
    """What lies between the opening lines in all archives, as a table, with its place and where its record would end.

    ``at`` is the byte at which a section begins and ``next`` that at which the following record's would.
    """
    read = spark.read.option("lineSep", OPENING).text(folder).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("row"), "value", F.substring_index("value", END, 1).alias("head"),
    )
    whole = F.octet_length("head") + header("Content-Length").cast("long") + 2 * len(END) + len(OPENING)
    return written(read.withColumns({"size": F.octet_length("value") + len(OPENING), "whole": whole}).drop("head"), "sections", "zstd")


def with_offsets(sections: DataFrame) -> DataFrame:
    """Adds ``at`` and ``next``: sizes are summed within each split, then over the splits of a file."""
    before = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = sections.groupBy("file", "split").agg(F.sum("size").alias("bytes"))
    splits = splits.select("file", "split", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("base"))
    inside = Window.partitionBy("file", "split").orderBy("row").rowsBetween(Window.unboundedPreceding, 0)
    placed = sections.select("file", "split", "row", "size", "whole", F.sum("size").over(inside).alias("end"))
    at = F.col("base") + F.col("end") - F.col("size")
    return placed.join(splits, ["file", "split"]).select("file", "row", at.alias("at"), (at + F.col("whole")).alias("next"))


def reachable(chains: DataFrame) -> DataFrame:
    """Those of ``chains`` (``file``, ``start``, ``next``) that the first one of their file leads to.

    Each round doubles how far the pointers reach.
    """
    reached = chains.where(F.col("start") == len(OPENING)).select("file", "start")
    jumps = written(chains.join(chains.select("file", F.col("start").alias("next")), ["file", "next"], "left_semi"), "jumps")
    while not jumps.isEmpty():
        further = reached.join(jumps, ["file", "start"]).select("file", F.col("next").alias("start"))
        reached = written(reached.union(further).distinct(), "reached")
        onward = jumps.select("file", F.col("start").alias("next"), F.col("next").alias("after"))
        jumps = written(jumps.join(onward, ["file", "next"]).select("file", "start", F.col("after").alias("next")), "jumps")
    return reached


def true_records(candidates: DataFrame) -> DataFrame:
    """Gives every candidate the ``record`` it belongs to, by where that begins, and how many ``parts`` that has.

    Candidates that lead straight to their neighbour form chains, and only jumps over a neighbour link chains, so
    an archive without quoted opening lines is a single chain.
    """
    in_file = Window.partitionBy("file").orderBy("at")
    linked = candidates.withColumn("linked", F.coalesce(F.lead("at").over(in_file) == F.col("next"), F.lit(False)))
    linked = written(linked, "linked")
    targets = linked.where("not linked and next is not null").select("file", F.col("next").alias("at"), F.lit(True).alias("target")).distinct()
    starts = F.coalesce("target", ~F.lag("linked").over(in_file), F.lit(True))
    chained = linked.join(targets, ["file", "at"], "left").withColumn("start", F.when(starts, F.col("at")))
    chained = written(chained.withColumn("start", F.max("start").over(in_file)), "chained")
    chains = chained.groupBy("file", "start").agg(F.max_by("next", "at").alias("next"))
    real = reachable(chains).withColumn("real", F.lit(True))
    owned = chained.join(real, ["file", "start"], "left").withColumn("record", F.max(F.when(F.col("real"), F.col("at"))).over(in_file))
    return owned.withColumn("parts", F.count("*").over(Window.partitionBy("file", "record"))).select("file", "row", "at", "record", "parts")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the archives in ``folder``: their header fields, the HTTP header and the payload.

    Archives are uncompressed and hold HTTP responses and revisits of text. What follows a broken record in its
    file can't be told from its payload and counts as part of it.
    """
    landed = sections(spark, folder)
    owners = true_records(with_offsets(landed))
    # Nearly every record is one section; only the others are put together.
    split = written(owners.where("parts > 1 or record is null"), "split-records")
    whole = landed.join(split.select("row"), "row", "left_anti").select("value")
    parts = landed.join(split.where("record is not null"), ["row", "file"]).groupBy("file", "record")
    joined = parts.agg(F.array_sort(F.collect_list(F.struct("at", "value"))).alias("parts"))
    value = whole.union(joined.select(F.array_join("parts.value", OPENING)))
    body = value.select("value", F.substring_index("value", END, 1).alias("head"))
    body = body.withColumn("block", F.expr(f"substring(value, length(head) + {len(END) + 1}, length(value) - length(head) - {2 * len(END)})"))
    body = body.withColumn("http", F.substring_index("block", END, 1))
    return body.select(
        F.lower(header("WARC-Type")).alias("record_type"),
        header("WARC-Record-ID").alias("record_id"),
        header("WARC-Target-URI").alias("url"),
        header("WARC-Refers-To").alias("refers_to"),
        header("WARC-Payload-Digest").alias("payload_digest"),
        "http",
        F.expr(f"substring(block, length(http) + {len(END) + 1})").alias("payload"),
    )


def page_number(uri: Column) -> Column:
    return F.regexp_extract(uri, r"^<urn:page:(\d+)>$", 1).try_cast("long")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archives all pages and says what the archives hold for each.

    Size and digest of a response are those of the payload read; a revisit states them in its headers.
    """
    folder = new_folder(spark, "archives")
    write_archives(table(spark, root, "pages"), folder)
    records = read_archives(spark, folder)
    response = F.col("record_type") == "response"
    stated = F.regexp_extract("http", r"(?im)^Content-Length:[ \t]*(\d+)", 1).cast("long")
    return records.select(
        page_number(F.col("record_id")).alias("page_id"),
        F.when(response, F.octet_length("payload").cast("long")).otherwise(stated).alias("payload_bytes"),
        F.when(response, base32_sha1(F.col("payload"))).otherwise(F.substring_index("payload_digest", ":", -1)).alias("payload_digest"),
        "record_type",
        page_number(F.col("refers_to")).alias("refers_to"),
    )
