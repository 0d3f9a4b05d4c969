import zlib

from pyspark.sql import functions as F

from salesgrid.llm.sharding import shard


def placed(spark, rows, shards, **options):
    docs = spark.createDataFrame(rows, "doc_id long, text string, _slot string")
    return shard(docs, shards, **options).collect()


def test_shards_are_even_gapless_and_keep_equal_texts_together(spark):
    rows = [(i, f"{i % 700} " * (i % 7 + 1), "x") for i in range(4000)] + [(9000, None, None), (None, "", None)]
    out = placed(spark, rows, 5)
    assert len(out) == len(rows)
    sizes, slots, homes = {}, {}, {}
    for r in out:
        assert r._size == len((r.text or "").encode()) + 8
        sizes[r._shard] = sizes.get(r._shard, 0) + r._size
        slots.setdefault(r._shard, []).append(r._slot)
        homes.setdefault(r.text, set()).add(r._shard)
    assert sorted(sizes) == [0, 1, 2, 3, 4]
    assert max(sizes.values()) - min(sizes.values()) < 0.02 * sum(sizes.values()) / 5
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sum(len(h) > 1 for h in homes.values()) <= 4


def test_a_text_that_fills_several_shards_is_parted(spark):
    out = placed(spark, [(i, "the same text", None) for i in range(900)] + [(i, str(i), None) for i in range(900, 1000)], 4)
    sizes = {}
    for r in out:
        sizes[r._shard] = sizes.get(r._shard, 0) + r._size
    assert len(sizes) == 4 and max(sizes.values()) < 1.05 * min(sizes.values())


def test_small_pieces_do_not_change_the_slots(spark):
    rows = [(i, f"text {i}", None) for i in range(500)]
    whole = {r.doc_id: (r._shard, r._slot) for r in placed(spark, rows, 2)}
    pieces = {r.doc_id: r._shard for r in placed(spark, rows, 2, piece_bytes=1000)}
    assert set(whole) == set(pieces) and sum(whole[i][0] != pieces[i] for i in pieces) < 10


def test_empty_repeated_and_huge_rows(spark):
    assert placed(spark, [], 3) == []
    same = placed(spark, [(1, "copy", None)] * 6, 3)
    assert len(same) == 6 and len({r._shard for r in same}) == 1
    huge = placed(spark, [(1, "x" * 1_000_000, None), (2, "y", None), (3, "é", None)], 3)
    assert sorted(r._size for r in huge) == [9, 10, 1_000_008]


def test_checksum_is_unsigned(spark):
    row = spark.createDataFrame([("héllo",)], "text string").select(F.crc32("text")).first()
    assert row[0] == zlib.crc32("héllo".encode())
