import random
import re

import numpy as np
import xxhash

from salesgrid.llm import fingerprints as P


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    grams = [" ".join(words[i: i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64(g.encode(), seed=42).intdigest() for g in grams]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def smallest_reachable(codes):
    """Brute force over ``codes``, a mapping from id to fingerprint."""
    component, changed = {i: i for i in codes}, True
    near = {i: [j for j in codes if (codes[i] ^ codes[j]).bit_count() <= 3] for i in codes}
    while changed:
        changed = False
        for i in codes:
            least = min(component[j] for j in near[i])
            if least < component[i]:
                component[i], changed = least, True
    return component


def test_fingerprints_and_components_equal_brute_force(spark):
    rng = random.Random(3)
    base = [f"w{rng.randrange(400)}" for _ in range(400)]
    rows = []
    for i in range(120):
        words = list(base)
        for _ in range(i % 6):
            words[rng.randrange(len(words))] = f"new{rng.random()}"
        rows.append((i, " ".join(words)))
    rows += [(500 + i, " ".join(f"x{rng.randrange(3)}" for _ in range(rng.randrange(6)))) for i in range(60)]
    rows += [(700, None), (701, ""), (702, " \n\x0b"), (703, "É é É"), (704, "One  TWO"), (705, "one\ttwo "), (706, "a b c d"), (707, "x" * 2_000_000)]
    rows += [(800 + i, " ".join(str(j) for j in range(i, 100_000))) for i in range(2)]
    docs = spark.createDataFrame([(*r, 0, 0) for r in rows], "doc_id long, text string, code int, shelf int")
    codes = {i: plain_fingerprint(text) for i, text in rows}
    found = {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in P.similar_fingerprints(docs).collect()}
    component = smallest_reachable(codes)
    assert found == {i: (codes[i], component[i]) for i in codes}
    assert 20 < len(set(component.values())) < len(rows) - 60


def test_links_join_exactly_what_differs_in_three_bits(spark):
    """Chains of flips over leading and trailing bits, among strangers at a distance of four."""
    rng = random.Random(8)
    codes = {}
    for i in range(300):
        center = rng.getrandbits(64)
        for j, n in enumerate((0, 3, 4, 2)):
            codes[10 * i + j] = center ^ sum(1 << b for b in rng.sample(range(64), n))
    signed = np.array(list(codes.values()), np.uint64).view(np.int64).tolist()
    links = P.meetings(P.shelved(spark.createDataFrame([(c,) for c in signed], "code long"))).collect()
    component, changed = {c: c for c in signed}, True
    while changed:
        changed = False
        for r in links:
            least = min(component[r.a], component[r.b])
            changed |= component[r.a] != component[r.b]
            component[r.a] = component[r.b] = least
    groups = {}
    for i, c in zip(codes, signed, strict=True):
        groups.setdefault(component[c], []).append(i)
    expected = {}
    for i, c in smallest_reachable(codes).items():
        expected.setdefault(c, []).append(i)
    assert sorted(groups.values()) == sorted(expected.values())


def test_repeated_missing_and_no_rows(spark):
    docs = spark.createDataFrame([(2, "a b c d"), (2, "a b c d"), (3, "A b c d"), (None, "a b c d")], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.component_id) for r in P.similar_fingerprints(docs).collect()) == [(0, None), (2, 2), (2, 2), (3, 2)]
    assert P.similar_fingerprints(docs.limit(0)).collect() == []
