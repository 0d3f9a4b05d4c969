import base64
import hashlib

from salesgrid.llm.archives import OPENING, archived_pages, read_archives, write_archives


def record(text, kind="response", number=1):
    block = f"HTTP/1.1 200 OK\r\n\r\n{text}"
    return f"{OPENING}WARC-Type: {kind}\r\nWARC-Record-ID: <urn:page:{number}>\r\nContent-Length: {len(block.encode())}\r\n\r\n{block}\r\n\r\n"


def round_trip(spark, rows, folder):
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), str(folder))
    return {r.record_id: r for r in read_archives(spark, str(folder)).collect()}


def test_pages_come_back_whole(spark, tmp_path):
    quoted = record("<p>é</p>", number=2)
    rows = [
        (1, "http://a/ b\n", "<p>é</p>"), (2, None, quoted), (3, "http://c", quoted * 3 + OPENING), (4, "http://d", OPENING * 5),
        (5, "http://e", None), (6, "http://f", ""), (7, "http://g", "<p>é</p>"), (8, "http://h", "x\r\n\r\ny\r\n"), (9, "http://i", "long " * 400_000),
    ]
    out = round_trip(spark, rows, tmp_path / "a")
    assert len(out) == len(rows)
    revisits = {6: 5, 7: 1}
    for number, _, html in rows:
        r = out[f"<urn:page:{number}>"]
        assert r.payload_digest == "sha1:" + base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()
        if number in revisits:
            assert (r.record_type, r.refers_to, r.payload) == ("revisit", f"<urn:page:{revisits[number]}>", "")
        else:
            assert (r.record_type, r.refers_to, r.payload) == ("response", None, html or "")
    assert out["<urn:page:1>"].url == "http://a/%20b%20"


def test_records_are_found_from_anywhere_in_a_large_file(spark, tmp_path):
    texts = [f"page {i} " + (record("inner", number=i) if i % 3 == 0 else "") + "x" * (i * 37 % 900) for i in range(400)]
    (tmp_path / "one.warc").write_bytes("".join(record(t, number=i) for i, t in enumerate(texts)).encode())
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        out = {r.record_id: r.payload for r in read_archives(spark, str(tmp_path)).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert out == {f"<urn:page:{i}>": t for i, t in enumerate(texts)}


def test_no_pages(spark, tmp_path):
    assert round_trip(spark, [], tmp_path / "a") == {}


def test_archived_pages_match_the_table(spark, smallest):
    pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{smallest}/pages.parquet").collect()}
    out = archived_pages(spark, smallest).collect()
    assert len(out) == len(pages)
    for r in out:
        digest = base64.b32encode(hashlib.sha1(pages[r.page_id]).digest()).decode()
        assert (r.payload_bytes, r.payload_digest) == (len(pages[r.page_id]), digest)
