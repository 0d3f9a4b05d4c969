import hashlib
import random
from collections import defaultdict

from salesgrid.llm.prefix_tree import prefix_tree

SCHEMA = "conv_id long, turn long, role string, text string, depth int, a string"


def brute_force(sequences):
    """Every node of ``sequences`` (id to list of role and text), counted one by one."""
    members = defaultdict(list)
    for i, said in sequences.items():
        for depth in range(len(said) + 1):
            members[tuple(said[:depth])].append(i)
    out = {}
    for node, ids in members.items():
        below = [n for n in members if n[: len(node)] == node]
        ends = ",".join(str(i) for i in sorted(ids) if len(sequences[i]) == len(node))
        out[min(ids), len(node)] = (
            min(members[node[:-1]]) if node else None, len(ids), sum(len(n) == len(node) + 1 for n in below),
            sum(not any(len(m) == len(n) + 1 and m[: len(n)] == n for m in below) for n in below),
            sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n), hashlib.sha256(ends.encode()).hexdigest(),
        )
    return out


def found(spark, rows, ids=None):
    more = None if ids is None else spark.createDataFrame([(i,) for i in ids], "conv_id long")
    tree = prefix_tree(spark.createDataFrame([(*r, 7, "x") for r in rows], SCHEMA), more).collect()
    out = {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, r.ends_sha256) for r in tree}
    assert len(out) == len(tree)
    return out


def test_equals_brute_force(spark):
    """Made-up chats of few different turns, so that many begin alike."""
    rng = random.Random(4)
    sequences = {i: [("user" if t % 2 else "assistant", rng.choice(["yes", "né", ""])) for t in range(rng.randrange(7))] for i in range(-40, 160)}
    sequences |= {10_000 + 700 * i: [("user", "hello")] for i in range(40)}
    rows = [(i, 3 * t, *said) for i, turns in sequences.items() for t, said in enumerate(turns)]
    rng.shuffle(rows)
    assert found(spark, rows, sequences) == brute_force(sequences)
    without_empty = {i: s for i, s in sequences.items() if s}
    assert found(spark, rows) == brute_force(without_empty)


def test_odd_rows(spark):
    rows = [(1, None, None, "first"), (1, 0, "user", None), (2, 5, "", "first"), (2, 6, "user", ""), (None, 1, "user", "lost"), (3, 1, "u", "x" * 1_000_000)]
    expected = {1: [("", "first"), ("user", "")], 2: [("", "first"), ("user", "")], 3: [("u", "x" * 1_000_000)]}
    assert found(spark, rows) == brute_force(expected)


def test_repeated_turns_and_no_rows(spark):
    twice = [(i, 1, "user", text) for i in (1, 2) for text in ("a", "b", "a")]
    tree = found(spark, twice)
    assert {depth: n for (_, depth), (_, n, *_) in tree.items()} == {0: 2, 1: 2, 2: 2, 3: 2}
    assert found(spark, []) == {}
    assert found(spark, [], [4, 9]) == brute_force({4: [], 9: []})
