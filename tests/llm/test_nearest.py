import numpy as np

from salesgrid.llm.nearest import nearest, nearest_embeddings


def brute_force(rows, queries, k):
    usable = [(i, np.floor(1024 * np.array(v, float)).astype(int)) for i, v in rows if i is not None and v and None not in v and np.isfinite(v).all()]
    out = {}
    for q, x in usable:
        if q in queries:
            scored = sorted((-int(x @ y), i) for i, y in usable if i != q and len(y) == len(x))
            out |= {(q, rank): (i, -s) for rank, (s, i) in enumerate(scored[:k], 1)}
    return out


def found(spark, table, queries, **options):
    vectors = spark.createDataFrame(table, "id long, vector array<float>")
    asked = vectors.where(vectors.id.isin(list(queries)))
    return {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in nearest(vectors, asked, **options).collect()}


def test_equals_brute_force(spark):
    rng = np.random.default_rng(2)
    rows = [(i, (rng.normal(size=20) * rng.lognormal()).astype(np.float32).tolist()) for i in range(900)]
    rows += [(1000 + i, rows[i % 3][1]) for i in range(40)]
    queries = set(range(0, 1000, 50)) | {1000}
    assert found(spark, rows, queries, k=10, rows=100, query_rows=7) == brute_force(rows, queries, 10)


def test_odd_vectors(spark):
    rows = [
        (1, [1.0, 2.0]), (2, [0.5, -1.0]), (3, None), (4, []), (5, [1.0, None]), (6, [1.0, float("nan")]), (7, [float("inf"), 1.0]),
        (8, [1.0]), (9, [2.0]), (None, [9.0, 9.0]), (10, [0.0, 0.0]), (11, [0.0, 0.0]),
    ]
    assert found(spark, rows, range(20)) == brute_force(rows, range(20), 10)
    assert found(spark, [], [1]) == {} == found(spark, [(1, [1.0])], [1])


def test_repeated_rows(spark):
    rows = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [3.0, 0.0]), (2, [3.0, 0.0])]
    assert found(spark, rows, [1]) == {(1, 1): (2, 1024 * 3072)}


def test_embeddings(spark, smallest):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{smallest}/embeddings.parquet").collect()]
    expected = brute_force(rows, {i for i, _ in rows if i % 100 == 0}, 10)
    assert {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in nearest_embeddings(spark, smallest).collect()} == expected
