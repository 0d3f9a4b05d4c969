"""Mines hard negatives: rows of another label that score high for an anchor, but clearly below its positives.

Candidates are lifted onto a sphere by one more component that makes up for their missing length, so that the inner
product with an anchor depends only on the angle between them. Blocks of candidates are kept as cover trees, one per
label: each node covers its points within an angle that shrinks from level to level. For an anchor, that angle bounds
the scores below a node. A search goes down the most promising nodes first, leaves out those that lie outside the
wanted window of scores or can't reach the best found so far, and scores the points of the leaves exactly.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesgrid.llm.nearest import usable
from salesgrid.llm.tables import LARGE_ROWS, written

#: Points below which a node isn't split, and nodes that are opened at a time.
LEAF, OPENED = 16, 32
#: Blocks of anchors whose best results a task keeps in mind.
REMEMBERED = 64
LOWEST, HIGHEST = -(2**63), 2**63 - 1

Arrays = dict[str, np.ndarray]


def packed(arrays: Arrays) -> bytes:
    file = io.BytesIO()
    np.savez(file, **arrays)
    return file.getvalue()


def unpacked(data: bytes) -> Arrays:
    with np.load(io.BytesIO(data)) as arrays:
        return dict(arrays)


def blocks(table: DataFrame, rows: int, name: str, build=lambda arrays: arrays) -> DataFrame:
    """``table`` in blocks of up to ``rows`` whose ``vector`` has equal length, each a row of packed arrays."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list[Arrays]] = {}

        def full(size: int, least: int) -> Iterator[pa.RecordBatch]:
            if sum(len(part["vector"]) for part in waiting[size]) >= least:
                parts = waiting.pop(size)
                whole = {column: np.concatenate([part[column] for part in parts]) for column in parts[0]}
                for at in range(0, len(whole["vector"]), rows):
                    block = packed(build({column: values[at: at + rows] for column, values in whole.items()}))
                    yield pa.RecordBatch.from_arrays([pa.array([block], pa.binary())], [name])

        for batch in batches:
            lists = batch.column("vector")
            sizes, flat = lists.value_lengths().to_numpy(), lists.flatten().to_numpy()
            begin = np.cumsum(sizes) - sizes
            for size in np.unique(sizes).tolist():
                same = sizes == size
                part = {c: batch.column(c).to_numpy()[same] for c in batch.schema.names if c != "vector"}
                waiting.setdefault(size, []).append(part | {"vector": flat[begin[same][:, None] + np.arange(size)]})
                yield from full(size, rows)
        for size in list(waiting):
            yield from full(size, 1)

    return table.mapInArrow(pack, f"{name} binary")


def cover_tree(points: np.ndarray) -> tuple[np.ndarray, Arrays]:
    """A tree over ``points`` of unit length: the order in which its leaves hold them, and its nodes, breadth first.

    A node covers its points within ``angle`` of ``center``. Its children have centers that are more than half as far
    from each other, measured straight, and cover what lies within that. ``begin`` and ``end`` say which nodes are
    the children, or, for a ``leaf``, which points it holds.
    """
    groups, order, nodes, placed, at = [np.arange(len(points))], [], [], 0, 0
    while at < len(groups):
        members = groups[at]
        at += 1
        gap = 1 - (points[members] @ points[members[0]]).min()
        leaf = len(members) <= LEAF or gap < 1e-12
        begin = placed if leaf else len(groups)
        if leaf:
            order.append(members)
            placed += len(members)
        else:
            # A quarter of the squared distance is half the distance. The first center is the node's own.
            rest = members
            while len(rest):
                near = 1 - points[rest] @ points[rest[0]] <= gap / 4
                near[0] = True
                groups.append(rest[near])
                rest = rest[~near]
        nodes.append((members[0], np.arccos(np.clip(1 - gap, -1, 1)), begin, placed if leaf else len(groups), leaf))
    center, angle, begin, end, leaf = (np.array(c) for c in zip(*nodes, strict=True))
    return np.concatenate(order), {"center": center, "angle": angle, "begin": begin, "end": end, "leaf": leaf}


def forest(block: Arrays) -> Arrays:
    """A block of candidates (``id``, ``label``, ``vector``) as cover trees, one for each label."""
    parts, base, n_nodes = [], 0, 0
    for label in np.unique(block["label"]):
        rows = np.flatnonzero(block["label"] == label)
        vectors = block["vector"][rows].astype(np.float64)
        lengths = np.linalg.norm(vectors, axis=1)
        radius = lengths.max() or 1.0
        lifted = np.column_stack([vectors, np.sqrt(np.maximum(radius**2 - lengths**2, 0))]) / radius
        order, nodes = cover_tree(lifted)
        shift = np.where(nodes["leaf"], base, n_nodes)
        parts.append({
            "id": block["id"][rows][order], "vector": block["vector"][rows][order], "root_label": label[None], "root": np.array([n_nodes]),
            "direction": lifted[nodes["center"], :-1], "angle": nodes["angle"], "radius": np.full(len(shift), radius),
            "begin": nodes["begin"] + shift, "end": nodes["end"] + shift, "leaf": nodes["leaf"],
        })
        base, n_nodes = base + len(rows), n_nodes + len(shift)
    return {name: np.concatenate([part[name] for part in parts]) for name in parts[0]}


def spread(begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """All whole numbers of several ranges."""
    counts = end - begin
    return np.repeat(begin - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


def better(best: tuple[np.ndarray, np.ndarray], ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best of both, each id once, ties by smaller id."""
    ids, scores = np.concatenate([best[0], ids]), np.concatenate([best[1], scores])
    order = np.lexsort((ids, -scores))
    order = order[np.sort(np.unique(ids[order], return_index=True)[1])[:k]]
    return ids[order], scores[order]


def descend(
    trees: Arrays, roots: np.ndarray, anchor: int, vector: np.ndarray, low: np.ndarray, high: np.ndarray, bests: list[tuple[np.ndarray, np.ndarray]], k: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """``bests``, the best found in each window of scores from ``low`` to ``high``, improved by what lies below ``roots``."""
    aim = vector.astype(np.float64)
    length = np.linalg.norm(aim)
    aim /= length or 1.0

    def least() -> np.ndarray:
        """What a score must reach in each window to be among the best."""
        return np.array([max(start, best[1][-1]) if len(best[1]) == k else start for start, best in zip(low, bests, strict=True)])

    def bounds(nodes: np.ndarray) -> np.ndarray:
        """The nodes with the highest and the lowest score each may hold."""
        away = np.arccos(np.clip(trees["direction"][nodes] @ aim, -1, 1))
        scale, angle = length * trees["radius"][nodes], trees["angle"][nodes]
        slack = 1 + 1e-7 * scale
        return np.stack([nodes, scale * np.cos(np.maximum(away - angle, 0)) + slack, scale * np.cos(np.minimum(away + angle, np.pi)) - slack])

    front = bounds(roots)
    while front.size:
        front = front[:, ((front[1][:, None] >= least()) & (front[2][:, None] <= high)).any(axis=1)]
        front = front[:, np.argsort(-front[1])]
        now, front = front[0, :OPENED].astype(np.int64), front[:, OPENED:]
        leaf = trees["leaf"][now]
        points = spread(trees["begin"][now[leaf]], trees["end"][now[leaf]])
        scores = trees["vector"][points] @ vector
        fit = (scores >= least()[:, None]) & (scores <= high[:, None]) & (trees["id"][points] != anchor)
        for window in np.flatnonzero(fit.any(axis=1)):
            bests[window] = better(bests[window], trees["id"][points[fit[window]]], scores[fit[window]], k)
        below = spread(trees["begin"][now[~leaf]], trees["end"][now[~leaf]])
        front = np.concatenate([front, bounds(below)], axis=1)
    return bests


def search(trees: DataFrame, wanted: DataFrame, k: int, same_label: bool, block: int) -> DataFrame:
    """The ``k`` best candidates for each row of ``wanted``: ``anchor_id``, ``positive_id``, ``rank``, ``id``, ``score``.

    ``wanted`` has these ids, the anchor's ``label`` and ``vector``, and the window from ``low`` to ``high``. Every block of
    it meets every block of candidates. A task goes on with the best of earlier blocks, so it leaves out ever more
    and sends each row's best only once.
    """
    # The windows of an anchor lie side by side, so one descent serves them all.
    wanted = wanted.repartition("anchor_id").sortWithinPartitions("anchor_id")
    asked = written(blocks(wanted, block, "asked"), "asked", **LARGE_ROWS).withColumn("number", F.monotonically_increasing_id())

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[int, tuple[Arrays, list]] = {}

        def results(number: int) -> pa.RecordBatch:
            asked, bests = known.pop(number)
            counts = [len(ids) for ids, _ in bests]
            columns = [np.repeat(asked[c], counts) for c in ("anchor_id", "positive_id")]
            columns += [np.concatenate(part) for part in zip(*bests, strict=True)]
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["anchor_id", "positive_id", "id", "score"])

        for batch in batches:
            for number, asked, trees in zip(*(batch.column(c) for c in ("number", "asked", "trees")), strict=True):
                number, trees = number.as_py(), unpacked(trees.as_py())
                if number not in known:
                    if len(known) == REMEMBERED:
                        yield results(next(iter(known)))
                    asked = unpacked(asked.as_py())
                    none = np.empty(0, np.int64), np.empty(0, np.int64)
                    known[number] = asked, [none] * len(asked["label"])
                asked, bests = known[number]
                if asked["vector"].shape[1] != trees["vector"].shape[1]:
                    continue
                anchors = asked["anchor_id"]
                begin = np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1]))
                for row, end in zip(begin, np.append(begin[1:], len(anchors)), strict=True):
                    roots = trees["root"][(trees["root_label"] == asked["label"][row]) == same_label]
                    low, high = asked["low"][row:end], asked["high"][row:end]
                    bests[row:end] = descend(trees, roots, anchors[row], asked["vector"][row], low, high, bests[row:end], k)
        for number in list(known):
            yield results(number)

    found = asked.crossJoin(trees).mapInArrow(meet, "anchor_id long, positive_id long, id long, score long")
    found = found.groupBy("anchor_id", "positive_id", "id").agg(F.max("score").alias("score"))
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90,
    scale: float = 256, rows: int = 4096, anchor_rows: int = 256,
) -> DataFrame:
    """The best ``negatives`` for each of the best ``positives`` of each anchor.

    ``vectors`` and ``anchors`` have ``id``, ``label`` and ``vector``; labels are whole numbers. Components are multiplied by
    ``scale`` and rounded down, so scores, which are inner products, are exact whole numbers; they must fit 64 bits.
    Higher scores come first, equal ones by smaller id. Positives are the first other rows of the anchor's label.
    Negatives are the first rows of other labels whose score is ``low`` to ``high`` percent of the positive's; a
    positive with a score below zero has none.

    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``. Rows without id or label, and
    vectors that are null, empty or hold null or non-finite components take no part, and only vectors of equal length
    are compared. Candidates that share an id count once in a list, with the best score; of anchors that share one, the
    smallest label and vector is taken. Empty tables give an empty result; other columns are ignored.
    """
    spark = vectors.sparkSession
    whole = F.transform("vector", lambda x: F.floor(x.cast("double") * scale))

    def usable_rows(table: DataFrame) -> DataFrame:
        table = table.where(usable(F.col("vector")) & F.col("id").isNotNull() & F.col("label").isNotNull())
        return table.select(F.col("id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), whole.alias("vector"))

    # Many small partitions would make many small trees.
    vectors = usable_rows(vectors)
    parts = max(spark.sparkContext.defaultParallelism, -(-vectors.count() // rows))
    trees = written(blocks(vectors.coalesce(parts), rows, "trees", forest), "trees", **LARGE_ROWS)

    anchors = written(
        usable_rows(anchors).groupBy(F.col("id").alias("anchor_id")).agg(F.min(F.struct("label", "vector")).alias("row"))
        .select("anchor_id", "row.label", "row.vector"),
        "anchors",
    )
    all_scores = anchors.select("*", F.lit(-1).cast("long").alias("positive_id"), F.lit(LOWEST).alias("low"), F.lit(HIGHEST).alias("high"))
    near = search(trees, all_scores, positives, True, anchor_rows).select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    near = written(near.where("positive_score >= 0"), "positives")

    least, most = F.expr(f"({low} * positive_score + 99) div 100"), F.expr(f"{high} * positive_score div 100")
    windows = near.join(anchors, "anchor_id").select("anchor_id", "positive_id", "label", "vector", least.alias("low"), most.alias("high"))
    found = search(trees, windows.where("low <= high"), negatives, False, anchor_rows)
    return found.join(near, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
