import random
import re
from fractions import Fraction

from salesgrid.llm.near_duplicates import near_duplicates


def shingles(text, length):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return frozenset()
    return frozenset(tuple(words[i: i + length]) for i in range(max(1, len(words) - length + 1)))


def brute_force(rows, length):
    sets = {i: shingles(t, length) for i, t in rows}
    component = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                linked = sets[a] and sets[b] and 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])
                if linked and component[b] < component[a]:
                    component[a], changed = component[b], True
    return {i: (len(sets[i]), component[i]) for i in sets}


def found(spark, rows, length=4):
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, node int")
    return near_duplicates(docs, length=length).collect()


def edited(words, edits, rng):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.random()}"
    return " ".join(words)


def test_equals_brute_force(spark):
    rng = random.Random(5)
    base = [f"w{rng.randrange(50)}" for _ in range(120)]
    rows = [(i, edited(base, rng.randrange(6), rng)) for i in range(40)]
    rows += [(100 + i, edited(edited(base[:60], 0, rng).split(), i % 4, rng)) for i in range(20)]
    rows += [(200 + i, " ".join(f"x{rng.randrange(9)}" for _ in range(rng.randrange(7)))) for i in range(60)]
    rows += [(300, None), (301, ""), (302, " \n\t"), (303, "One  two"), (304, "one\ttwo "), (305, "É é"), (306, "é é"), (307, "one two x")]
    expected = brute_force(rows, 4)
    out = found(spark, rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in out} == expected
    assert all(r.kept == (r.doc_id == r.component_id) for r in out)


def test_repeated_and_missing_ids(spark):
    out = found(spark, [(1, "a b c d e"), (1, "a b c d e"), (2, "a b c d e"), (None, "a b c d e")], length=5)
    assert sorted((r.doc_id or 0, r.component_id, r.kept) for r in out) == [(0, None, True), (1, 1, True), (1, 1, True), (2, 1, False)]
    assert found(spark, []) == []


def test_very_long_text(spark):
    long = " ".join(str(i) for i in range(300_000))
    out = {r.doc_id: r for r in found(spark, [(1, long), (2, long + " end"), (3, "x" * 3_000_000)])}
    assert out[1].n_shingles == 299_997 and out[2].component_id == 1 and out[3].component_id == 3


def test_lower_similarity_links_more(spark):
    docs = spark.createDataFrame([(1, "a b c d e f g h"), (2, "a b c d e f g x y z")], "doc_id long, text string")
    assert near_duplicates(docs, length=1, similarity=Fraction(9, 10)).where("kept").count() == 2
    assert near_duplicates(docs, length=1, similarity=Fraction(6, 10)).where("kept").count() == 1


def test_links_whose_signatures_differ_much(spark):
    """Pairs of exactly the wanted similarity whose signatures make them look less alike than most such pairs."""
    words = {i: [f"w{i}x{j}" for j in range(50)] for i in (4680, 6180, 7652, 7798, 8146, 10251)}
    rows = [row for i, w in words.items() for row in ((i, " ".join(w[:45])), (i + 100_000, " ".join(w[5:])))]
    assert {r.doc_id: r.component_id for r in found(spark, rows, length=1)} == {i: i % 100_000 for i, _ in rows}
