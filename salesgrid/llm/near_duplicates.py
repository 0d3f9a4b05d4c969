"""Finds near-duplicate documents by min-max hashing and exact confirmation.

Each text becomes its set of word shingles. One hash function gives two signature values, the smallest and
the largest hash of the set, so a signature costs half the hash evaluations of plain minwise hashing. Texts
that agree on all values of some band meet in a bucket. Candidates from the buckets are confirmed on the
whole shingle sets, and confirmed links join texts into components.

Texts with equal sets are one node throughout, however many copies there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesgrid.llm.components import components
from salesgrid.llm.tables import table, written
from salesgrid.llm.text_bytes import distinct, mix, runs, shingle_hashes, word_hashes

#: Hash functions, each giving two values; bands, and values to a band. Sets that are 0.8 alike share none of
#: the bands with a chance of 3 in a million.
FUNCTIONS, BANDS, BAND = 96, 24, 4
#: How far below the wanted similarity the signatures may put a pair that is still confirmed exactly. They err
#: by 0.037 on average for sets that are 0.8 alike, and by more than this with a chance of 1 in a million.
SLACK = 0.2

#: Bins into which the shingles of a text are counted to bound how much two sets differ.
BINS = 1024

SIGNATURE = "row long, text_hash long, n_shingles long, node long, bands array<long>, bits array<long>"


def shingle_sets(column: pa.Array, length: int) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    for rows, data, at in runs(column):
        yield rows, *distinct(*shingle_hashes(*word_hashes(data, at), length))


def set_names(sets: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each whole set."""
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(sets ^ np.uint64(0xD6E8FEB86659FD93)), dtype=np.uint64)])
    return mix(sums[begin[1:]] - sums[begin[:-1]] + np.diff(begin).astype(np.uint64)).view(np.int64)


def min_max_values(sets: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """The smallest and largest value of each set, which must not be empty, under every hash function."""
    hashes, at = (sets >> np.uint64(32)).astype(np.uint32), begin[:-1]
    seeds = mix(np.arange(1, 2 * FUNCTIONS + 1, dtype=np.uint64)).astype(np.uint32).reshape(2, FUNCTIONS)
    values = np.empty((len(at), 2 * FUNCTIONS), np.uint32)
    for i, (flip, factor) in enumerate(seeds.T):
        permuted = (hashes ^ flip) * (factor | np.uint32(1))
        values[:, 2 * i] = np.minimum.reduceat(permuted, at)
        values[:, 2 * i + 1] = np.maximum.reduceat(permuted, at)
    return values


def band_hashes(values: np.ndarray) -> np.ndarray:
    bands = values[:, : BANDS * BAND].reshape(len(values), BANDS, BAND)
    hashes = np.broadcast_to(np.arange(bands.shape[1], dtype=np.uint64), bands.shape[:2])
    for i in range(BAND):
        hashes = mix((hashes << np.uint64(1)) + hashes + bands[:, :, i])
    return hashes.view(np.int64)


def value_bits(values: np.ndarray) -> np.ndarray:
    """Two bits of every value, packed into longs: enough to estimate how alike two sets are."""
    high = mix(values.astype(np.uint64))
    bits = np.stack([high & np.uint64(1), (high >> np.uint64(1)) & np.uint64(1)], axis=2).astype(np.uint8)
    return np.packbits(bits.reshape(len(values), 4 * FUNCTIONS), axis=1).view(np.int64)


def signatures(docs: DataFrame, length: int) -> DataFrame:
    """Signatures of ``docs`` (``row``, ``text``, ``text_hash``), without bands where a text has no words."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, sets, begin in shingle_sets(batch.column(1), length):
                sizes = np.diff(begin)
                some = sizes > 0
                values = min_max_values(sets, np.append(begin[:-1][some], len(sets))) if some.any() else np.empty((0, 2 * FUNCTIONS), np.uint32)
                lists = []
                for longs in (band_hashes(values), value_bits(values)):
                    ends = np.concatenate([[0], np.cumsum(some)]) * longs.shape[1]
                    lists.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(longs.ravel())))
                columns = [batch.column(0)[rows], batch.column(2)[rows], pa.array(sizes), pa.array(set_names(sets, begin)), *lists]
                yield pa.RecordBatch.from_arrays(columns, ["row", "text_hash", "n_shingles", "node", "bands", "bits"])

    return docs.mapInArrow(sign, SIGNATURE)


def odd_bins(sets: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """One bit for each of ``BINS`` bins, packed into longs: whether it holds an odd number of the set's shingles."""
    bins = np.zeros((len(begin) - 1, BINS // 64), np.uint64)
    text, place = np.repeat(np.arange(len(bins)), np.diff(begin)), sets % np.uint64(BINS)
    np.bitwise_xor.at(bins, (text, (place >> np.uint64(6)).astype(np.int64)), np.uint64(1) << (place & np.uint64(63)))
    return bins.view(np.int64)


def whole_sets(docs: DataFrame, length: int) -> DataFrame:
    """The shingle set of every distinct text of ``docs`` (``row``, ``text``): ``node``, ``shingles`` and ``odd``, its odd bins."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, sets, begin in shingle_sets(batch.column(1), length):
                lists = pa.ListArray.from_arrays(pa.array(begin, pa.int32()), pa.array(sets.view(np.int64)))
                odd = odd_bins(sets, begin)
                odd = pa.ListArray.from_arrays(pa.array(np.arange(len(odd) + 1) * odd.shape[1], pa.int32()), pa.array(odd.ravel()))
                yield pa.RecordBatch.from_arrays([pa.array(set_names(sets, begin)), lists, odd], ["node", "shingles", "odd"])

    return docs.mapInArrow(hashed, "node long, shingles array<long>, odd array<long>").dropDuplicates(["node"])


def plausible(a: Column, b: Column, similarity: float) -> Column:
    """Whether the signatures allow the wanted similarity."""
    longs = 2 * 2 * FUNCTIONS // 64
    differing = sum(F.bit_count(a[i].bitwiseXOR(b[i])) for i in range(longs))
    return differing <= (1 - similarity + SLACK) * 64 * longs / 2


def bucket_leaders(members: DataFrame) -> DataFrame:
    """Pairs each member of a bucket with the one of the earliest document, and with one drawn by hash."""
    first, drawn = F.struct("doc_id", "node"), F.struct(F.xxhash64("node", "bucket"), "node")
    leaders = members.groupBy("bucket").agg(
        F.count("*").alias("n"), F.min(first).alias("first"), F.min(drawn).alias("drawn")
    ).where("n > 1")
    return members.join(leaders, "bucket").select(
        F.col("node").alias("a"), F.explode(F.array("first.node", "drawn.node")).alias("b")
    )


def could_link(shared_a: Column, shared_b: Column, sizes: Column, similarity: Fraction) -> Column:
    """Whether sets of ``sizes`` together can be alike enough if they have no more in common than either bound."""
    p, q = similarity.numerator, similarity.denominator
    return F.least(shared_a, shared_b) * (p + q) >= sizes * p


def could_agree(odd_a: Column, odd_b: Column, sizes: Column, similarity: Fraction) -> Column:
    """Whether sets of ``sizes`` together can be alike enough by their odd bins.

    A bin that is odd in one set and even in the other holds a shingle that only one of them has, so the sets differ in
    at least as many shingles as there are such bins. No pair that is alike enough is ruled out.
    """
    p, q = similarity.numerator, similarity.denominator
    differing = sum(F.bit_count(odd_a[i].bitwiseXOR(odd_b[i])) for i in range(BINS // 64))
    return differing * (p + q) <= sizes * (q - p)


def strays(members: DataFrame, nodes: DataFrame, homes: DataFrame, sets_of: Callable[[DataFrame], DataFrame], similarity: Fraction) -> tuple[DataFrame, DataFrame]:
    """Pairs that the leaders left open, and the shingle sets of their nodes.

    Where a bucket still holds several components, every member outside the first one's component is paired
    with the members of other components. Large groups of texts that are somewhat but not enough alike would
    make this every pair of them. Two exact bounds rule out almost all of these before they leave the join: the
    shingles that no other member has, which a text can't have in common with any, and the odd bins of both sets.
    """
    at_home = written(
        members.join(homes, "node", "left").select("bucket", "node", "doc_id", F.coalesce("component", "node").alias("home")),
        "members",
    )
    mixed = at_home.groupBy("bucket").agg(
        F.count("*").alias("n"), F.min("home").alias("low"), F.max("home").alias("high"),
        F.min(F.struct("doc_id", "home")).alias("first"),
    ).where("n > 2 and low <> high").select("bucket", F.col("first.home").alias("main"))
    mixed = written(at_home.join(mixed, "bucket").select("bucket", "node", "home", "main"), "mixed")

    sets = written(sets_of(mixed.select("node").distinct()), "mixed-sets")
    own = (
        sets.select("node", F.explode("shingles").alias("shingle"))
        .groupBy("shingle").agg(F.min("node").alias("node"), F.max("node").alias("other")).where("node = other")
        .groupBy("node").agg(F.count("*").alias("own"))
    )
    size = F.size("shingles")
    bounds = sets.join(own, "node", "left").select("node", "odd", size.alias("size"), (size - F.coalesce("own", F.lit(0))).alias("shared"))
    smallest_partner = F.col("size") * (1 + float(similarity))
    bounds = written(bounds.where(could_link(F.col("shared"), F.col("shared"), smallest_partner - 1, similarity)), "bounds")
    able = mixed.join(bounds.join(nodes.select("node", "bits", "bands"), "node"), "node")
    columns = ("node", "home", "size", "shared", "odd", "bits", "bands")
    left = able.where("home <> main").select("bucket", *(F.col(c).alias(f"{c}_a") for c in columns))
    right = able.select("bucket", *(F.col(c).alias(f"{c}_b") for c in columns))
    sizes = F.col("size_a") + F.col("size_b")
    can = could_link(F.col("shared_a"), F.col("shared_b"), sizes, similarity) & could_agree(F.col("odd_a"), F.col("odd_b"), sizes, similarity)
    near = plausible(F.col("bits_a"), F.col("bits_b"), float(similarity))
    # A pair that shares several buckets is taken from the first of them.
    once = F.get(F.array_intersect("bands_a", "bands_b"), 0) == F.col("bucket")
    pairs = left.join(right, "bucket").where((F.col("home_a") != F.col("home_b")) & can & near & once)
    return pairs.select(F.col("node_a").alias("a"), F.col("node_b").alias("b")), sets


def candidates(pairs: DataFrame, nodes: DataFrame, similarity: Fraction) -> DataFrame:
    """Each of ``pairs`` once, without those that the signatures rule out."""
    pairs = pairs.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    bits = nodes.select("node", "bits")
    near = plausible(F.col("bits_a"), F.col("bits_b"), float(similarity))
    paired = pairs.join(bits.toDF("a", "bits_a"), "a").join(bits.toDF("b", "bits_b"), "b")
    return written(paired.where(near).select("a", "b"), "pairs")


def confirmed(pairs: DataFrame, sets: DataFrame, similarity: Fraction) -> DataFrame:
    """Those of ``pairs`` whose whole shingle sets are alike enough."""
    shared = F.size(F.array_intersect("set_a", "set_b"))
    alike = could_link(shared, shared, F.size("set_a") + F.size("set_b"), similarity)
    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("node").alias(side), F.col("shingles").alias(f"set_{side}")), side)
    return pairs.where(alike).select("a", "b")


def near_duplicates(
    docs: DataFrame, text: str = "text", row_id: str = "doc_id", length: int = 5, similarity: Fraction = Fraction(4, 5)
) -> DataFrame:
    """One row per document: its id, ``n_shingles``, ``component_id``, ``text_hash`` and whether it is ``kept``.

    Two documents are linked if their sets of ``length``-word shingles have a Jaccard similarity of at least
    ``similarity``. A component is named by its smallest id, and that document is kept. Words are what stands
    between ASCII spaces, with A-Z in lower case; a text of fewer words is one shingle. Null texts and texts
    without words are linked with nothing. Rows that share an id are judged each by its own text. Rows with a
    null id are linked with nothing and kept. An empty table gives an empty result.
    """
    docs = docs.select(F.col(row_id).cast("long").alias("row"), F.col(text).alias("text"), F.xxhash64(text).alias("text_hash"))
    signed = written(signatures(docs, length), "signatures")
    worded = signed.where("n_shingles > 0 and row is not null")
    nodes = written(
        worded.groupBy("node").agg(F.min(F.struct("row", "bands", "bits")).alias("first"))
        .select("node", F.col("first.row").alias("doc_id"), "first.bands", "first.bits"),
        "nodes",
    )
    members = nodes.select("node", "doc_id", F.explode("bands").alias("bucket"))

    def sets_of(wanted: DataFrame) -> DataFrame:
        wanted = written(nodes.join(wanted, "node").select("node", F.col("doc_id").alias("row")), "wanted")
        texts = docs.join(wanted.select("row").distinct(), "row", "left_semi")
        return whole_sets(texts, length).join(wanted, "node", "left_semi")

    pairs = candidates(bucket_leaders(members), nodes, similarity)
    sets = written(sets_of(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()), "sets")
    links = written(confirmed(pairs, sets, similarity), "near-links")
    pairs, sets = strays(members, nodes, components(links), sets_of, similarity)
    homes = components(links.union(confirmed(candidates(pairs, nodes, similarity), sets, similarity)))

    at_home = nodes.join(homes, "node", "left").select("node", "doc_id", F.coalesce("component", "node").alias("component"))
    names = at_home.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = written(at_home.join(names, "component").select("node", "component_id"), "named")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id"))
    return signed.drop("bands", "bits").join(named, "node", "left").select(
        F.col("row").alias(row_id), "n_shingles", F.when(F.col("row").isNotNull(), F.coalesce(component, "row")).alias("component_id"),
        "text_hash",
    ).withColumn("kept", F.coalesce(F.col(row_id) == F.col("component_id"), F.lit(True)))


def document_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Components of near-duplicate documents on four-word shingles."""
    return near_duplicates(table(spark, root, "documents"), length=4)
