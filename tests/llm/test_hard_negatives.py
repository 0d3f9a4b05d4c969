import numpy as np

from salesgrid.llm.hard_negatives import cover_tree, hard_negatives


def brute_force(rows, anchors, positives=5, negatives=10):
    usable = [
        (i, label, np.floor(256 * np.array(v, float)).astype(int)) for i, label, v in rows
        if None not in (i, label, v) and v and None not in v and np.isfinite(v).all()
    ]
    out = {}
    for a, a_label, x in usable:
        if a not in anchors:
            continue
        scored = sorted((-int(x @ y), i, label) for i, label, y in usable if i != a and len(y) == len(x))
        for p, positive, _ in [s for s in scored if s[2] == a_label][:positives]:
            fit = [(i, -n) for n, i, label in scored if label != a_label and 30 * -p <= 100 * -n <= 90 * -p]
            out |= {(a, positive, rank): (i, -p, n) for rank, (i, n) in enumerate(fit[:negatives], 1)}
    return out


def found(spark, table, anchors, **options):
    vectors = spark.createDataFrame([(*r, 1) for r in table], "id long, label int, vector array<float>, anchor_id int")
    mined = hard_negatives(vectors, vectors.where(vectors.id.isin(list(anchors))), **options).collect()
    return {(r.anchor_id, r.positive_id, r["rank"]): (r.negative_id, r.positive_score, r.negative_score) for r in mined}


def test_equals_brute_force(spark):
    rng = np.random.default_rng(6)
    centers = rng.normal(size=(12, 10))
    rows = []
    for i in range(1500):
        vector = (centers[i % 12] + rng.normal(size=10) * rng.choice([0.01, 0.3])) * rng.lognormal()
        rows.append((i, int(rng.integers(4)), vector.astype(np.float32).tolist()))
    rows += [(2000 + i, i % 2, rows[0][2]) for i in range(300)]
    anchors = set(range(0, 1500, 60)) | {2000}
    expected = brute_force(rows, anchors)
    assert len(expected) > 500
    assert found(spark, rows, anchors, rows=400, anchor_rows=7) == expected


def test_odd_rows(spark):
    rows = [
        (1, 0, [1.0, 2.0]), (2, 0, [0.5, 1.0]), (3, 1, [0.5, 0.5]), (4, None, [0.5, 0.5]), (5, 1, None), (6, 1, []), (7, 1, [1.0, None]),
        (8, 1, [float("nan"), 1.0]), (None, 1, [0.5, 0.5]), (9, 1, [0.1]), (10, 0, [-3.0, 0.0]), (11, 1, [0.0, 0.0]), (12, 0, [0.0, 0.0]), (13, 2, [0.5, 0.5]),
    ]
    anchors = range(20)
    expected = brute_force(rows, anchors)
    assert expected and found(spark, rows, anchors) == expected
    assert found(spark, [], [1]) == {} == found(spark, rows[:1], [1])


def test_repeated_rows(spark):
    rows = [(1, 0, [1.0]), (1, 0, [1.0]), (2, 0, [2.0]), (2, 0, [2.0]), (3, 1, [1.0]), (3, 1, [1.0])]
    assert found(spark, rows, [1]) == {(1, 2, 1): (3, 256 * 512, 256 * 256)}


def test_nodes_cover_their_points():
    rng = np.random.default_rng(1)
    points = rng.normal(size=(700, 3))
    points[:100] = points[0]
    points /= np.linalg.norm(points, axis=1)[:, None]
    order, nodes = cover_tree(points)
    assert sorted(order) == list(range(700))

    def below(node):
        span = range(nodes["begin"][node], nodes["end"][node])
        return [order[i] for i in span] if nodes["leaf"][node] else [p for child in span for p in below(child)]

    for node in range(len(nodes["center"])):
        covered = below(node)
        assert (np.arccos(np.clip(points[covered] @ points[nodes["center"][node]], -1, 1)) <= nodes["angle"][node] + 1e-7).all()
    assert len(below(0)) == 700
