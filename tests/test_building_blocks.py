import random

from salesgrid.operators.merge import keep_latest, upsert
from salesgrid.operators.sequence import global_sequence


def test_global_sequence_matches_sort(spark):
    rng = random.Random(7)
    rows = [(rng.choice(["a", "b", None]), rng.randint(0, 5), i) for i in range(500)]
    df = spark.createDataFrame(rows, "k string, t int, id long")
    got = {r.id: r.seq for r in global_sequence(df, ["k", "t", "id"], "seq").collect()}
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0] or "", r[1], r[2]))
    assert got == {r[2]: i + 1 for i, r in enumerate(ordered)}


def test_keep_latest_keeps_null_keys(spark):
    rows = [(1, "img", 0, "a"), (2, "img", 0, "b"), (3, None, 0, "c"), (4, None, 0, "d"), (5, "img", None, "e")]
    df = spark.createDataFrame(rows, "id long, image string, idx int, v string")
    got = sorted(r.id for r in keep_latest(df, ["image", "idx"], ["id"]).collect())
    assert got == [2, 3, 4, 5]


def test_upsert_last_wins_with_nulls_and_first_insert_only(spark):
    rows = [("k", 1, "x", "s1"), ("k", 3, None, "s3"), ("k", 2, "y", "s2"), ("k", 3, None, "s3")]
    df = spark.createDataFrame(rows, "key string, t int, v string, slug string")
    out = upsert(df, ["key"], ["v"], ["t"], insert_only=["slug"]).collect()
    assert [(r.key, r.v, r.slug) for r in out] == [("k", None, "s1")]
