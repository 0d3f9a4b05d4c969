"""Finds which beginnings conversations have in common, as a tree of prefixes.

Training on conversations that start alike repeats the same tokens. The tree says where they part, how many share
each beginning, and how many bytes are saved if every shared turn is computed once.

Equal conversations are collapsed first into one weighted sequence with a list of who ends there. Sequences that
begin no longer one are the leaves. Everything else is sums over the prefixes of the weighted sequences. Texts are
hashed where they are read and never shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesgrid.llm.tables import look_up, written

#: What names a node: its depth and 128 bits of hash over the turns that lead to it.
NODE = ["depth", "a", "b"]
#: Ids that are listed together before the lists of a node are strung together. As ids are whole numbers and each
#: conversation has one, a span bounds the length of such a list.
ID_SPAN = 1024


def paths(turns: DataFrame) -> DataFrame:
    """The node that each turn leads to, with the node before it (``parent_a``, ``parent_b``) and the turn's ``bytes``."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    said = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.octet_length(text).cast("long").alias("bytes"),
        F.xxhash64(role, text).alias("said_a"), F.xxhash64(F.lit(1), role, text).alias("said_b"),
    )
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "said_a", "said_b")
    placed = said.withColumn("depth", F.row_number().over(order).cast("long"))
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    for side in ("a", "b"):
        own = F.xxhash64("depth", f"said_{side}")
        placed = placed.withColumn(f"own_{side}", own).withColumn(side, F.bit_xor(f"own_{side}").over(so_far))
        placed = placed.withColumn(f"parent_{side}", F.col(side).bitwiseXOR(F.col(f"own_{side}")))
    return placed.select("conv_id", *NODE, "parent_a", "parent_b", "bytes")


def id_list_hashes(ends: DataFrame) -> DataFrame:
    """SHA-256 (``ends_sha256``) of the ascending, comma-joined ``conv_id`` of every node of ``ends``.

    Ids are joined by spans first, so that a node where very many end sends few rows to the task that hashes them.
    """
    span = F.floor(F.col("conv_id") / ID_SPAN)
    listed = F.array_join(F.array_sort(F.collect_list("conv_id")), ",")
    pieces = ends.groupBy(*NODE, span.alias("span")).agg(listed.alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row(node: tuple[int, int, int], hashed: str) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([x]) for x in (*node, hashed)], [*NODE, "ends_sha256"])

        node, state, done = None, None, []
        for batch in batches:
            for *key, ids in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if tuple(key) == node:
                    state.update(b"," + ids.encode())
                    continue
                if node:
                    done.append((*node, state.hexdigest()))
                node, state = tuple(key), hashlib.sha256(ids.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done, strict=True)], [*NODE, "ends_sha256"])
                done = []
        if node:
            yield row(node, state.hexdigest())

    ordered = pieces.repartition(*NODE).sortWithinPartitions(*NODE, "span").select(*NODE, "ids")
    return ordered.mapInArrow(digest, "depth long, a long, b long, ends_sha256 string")


def saved_below(prefixes: DataFrame, leaves: DataFrame, nodes: DataFrame) -> DataFrame:
    """``saved_tokens`` of every node: what its subtree saves.

    Each node counts for one of the leaves below it, its ``owner``. What a leaf owns is the last part of its path, so a
    running sum from the leaf upwards, added up over all leaves below a node, counts every node of the subtree once.
    """
    owned = nodes.select(F.col("owner").alias("conv_id"), "depth", ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved"))
    upwards = Window.partitionBy("conv_id").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    on_leaves = prefixes.join(leaves, "conv_id", "left_semi").join(owned, ["conv_id", "depth"], "left")
    summed = on_leaves.withColumn("saved", F.sum(F.coalesce("saved", F.lit(0))).over(upwards))
    return summed.groupBy(*NODE).agg(F.sum("saved").alias("saved_tokens"))


def with_parents(nodes: DataFrame) -> DataFrame:
    """Adds ``parent_conv_id``, the ``conv_id`` of the node before."""
    parents = nodes.where("n_children > 0").select(
        (F.col("depth") + 1).alias("depth"), F.col("a").alias("parent_a"), F.col("b").alias("parent_b"),
        F.col("conv_id").alias("parent_conv_id"), F.col("n_children").alias("wanted"),
    )
    return look_up(nodes, parents, ["depth", "parent_a", "parent_b"], "wanted", "left")


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``conversations`` may name more of them by ``conv_id``, such as those without turns. Columns:

    - ``conv_id``: the smallest id that starts so; ``depth``: its number of turns, 0 for the root of all;
    - ``parent_conv_id``: ``conv_id`` of the beginning one turn shorter, null for the root;
    - ``n_convs``, ``n_children``, ``n_leaves``: conversations that start so, ways in which they go on, and ends below
      that nothing goes on from;
    - ``saved_tokens``: bytes saved in this node and all below, if each turn is kept once instead of in every conversation;
    - ``ends_sha256``: hash of the ids that end here, ascending and joined by commas.

    Turns are ordered by ``turn``, null first; rows of equal ``turn`` are turns of their own, in an order that depends only on
    what they say. A null role or text counts as empty. Rows without a ``conv_id`` take no part. An empty table gives an
    empty result; other columns are ignored.
    """
    steps = written(paths(turns), "paths")
    last = steps.groupBy("conv_id").agg(F.max(F.struct(*NODE)).alias("last")).select("conv_id", "last.*")
    if conversations is not None:
        named = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        bare = named.join(last, "conv_id", "left_anti").select("conv_id", *(F.lit(0).cast("long").alias(c) for c in NODE))
        last = last.union(bare)
    last = written(last, "ends")

    sequences = written(last.groupBy(*NODE).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("weight")), "sequences")
    weights = sequences.select("conv_id", "weight", F.col("depth").alias("length"))
    zero = F.lit(0).cast("long")
    roots = weights.select("conv_id", *(zero.alias(c) for c in (*NODE, "parent_a", "parent_b", "bytes")), "weight", "length")
    prefixes = written(steps.join(weights, "conv_id").unionByName(roots), "prefixes")

    inner = prefixes.where("depth < length").select(*NODE).distinct()
    leaves = written(sequences.join(inner, NODE, "left_anti").select("conv_id"), "leaves")
    marked = prefixes.join(leaves.select("conv_id", F.col("conv_id").alias("leaf")), "conv_id", "left")
    nodes = marked.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.sum("weight").alias("n_convs"), F.count("leaf").alias("n_leaves"), F.min("leaf").alias("owner"),
        *(F.max(c).alias(c) for c in ("parent_a", "parent_b", "bytes")),
    )
    nodes = written(nodes, "nodes")

    children = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("parent_a").alias("a"), F.col("parent_b").alias("b"))
    whole = (
        nodes.join(saved_below(prefixes, leaves, nodes), NODE)
        .join(children.agg(F.count("*").alias("n_children")), NODE, "left")
        .join(id_list_hashes(last), NODE, "left")
        .withColumn("n_children", F.coalesce("n_children", zero))
        .withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)))
    )
    return with_parents(written(whole, "tree")).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"
    )
