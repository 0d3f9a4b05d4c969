"""Splits a corpus into shards of nearly equal bytes by a histogram sort.

Every row gets a 64-bit key. The driver proposes key boundaries, the tasks count the exact bytes below
each, and the driver moves the proposals closer until every shard boundary is within tolerance. Only then
do the rows move, once, straight to their place.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesgrid.llm.tables import table, written

LOWEST, HIGHEST = -(2**63), 2**63 - 1
#: The low bits of a key tell rows of equal text apart.
ROW_BITS = 24


@dataclass
class Cut:
    """A boundary being searched: the keys around it and the bytes and rows that lie below them."""

    target: float
    low: int = LOWEST
    high: int = HIGHEST
    below_low: tuple[int, int] = (0, 0)
    below_high: tuple[int, int] = (0, 0)
    key: int | None = None
    below: tuple[int, int] = (0, 0)

    def narrow(self, key: int, below: tuple[int, int]) -> None:
        if below[0] <= self.target and key > self.low:
            self.low, self.below_low = key, below
        elif below[0] > self.target and key < self.high:
            self.high, self.below_high = key, below

    def settle(self, tolerance: float) -> None:
        """Takes the nearer side once it is close enough, or once no key lies between the two."""
        key, below = min(
            ((self.low, self.below_low), (self.high, self.below_high)), key=lambda side: abs(side[1][0] - self.target)
        )
        if abs(below[0] - self.target) <= tolerance or self.high - self.low <= 1:
            self.key, self.below = key, below


def sort_key(text: Column, row_id: Column) -> Column:
    """Rows of equal text are neighbours in key order, yet a boundary can still part them."""
    group = F.xxhash64(text).bitwiseAND(F.lit(-(2**ROW_BITS)))
    return group.bitwiseOR(F.shiftrightunsigned(F.xxhash64(row_id), 64 - ROW_BITS))


def text_bytes(text: Column) -> Column:
    """Bytes a row takes in a shard: its UTF-8 text and an 8-byte id."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 8


def proposals(cuts: list[Cut], probes: int) -> list[int]:
    """Keys to count next: evenly spaced between the sides of every open cut.

    While a gap spans several texts the keys stay on the edges between texts, so that rows of equal text
    are parted only if they alone outweigh the tolerance.
    """
    gaps: dict[tuple[int, int], int] = {}
    for cut in cuts:
        gaps[cut.low, cut.high] = gaps.get((cut.low, cut.high), 0) + probes
    keys = set()
    for (low, high), n in gaps.items():
        for i in range(1, n + 1):
            key = low + (high - low) * i // (n + 1)
            edge = key >> ROW_BITS << ROW_BITS
            keys.add(edge if low < edge else key if high - low <= 2**ROW_BITS else min(edge + 2**ROW_BITS, high - 1))
    return sorted(k for k in keys if LOWEST < k < HIGHEST)


def count_below(keys: DataFrame, probes: list[int]) -> list[tuple[int, int]]:
    """Exact bytes and rows whose key is smaller than each probe; tasks send one row per used interval."""
    edges = np.array(probes, dtype=np.int64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size, rows = np.zeros(len(edges) + 1, np.int64), np.zeros(len(edges) + 1, np.int64)
        for batch in batches:
            at = np.searchsorted(edges, batch.column(0).to_numpy(), side="right")
            np.add.at(size, at, batch.column(1).to_numpy())
            rows += np.bincount(at, minlength=len(rows))
        used = np.flatnonzero(rows)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(size[used]), pa.array(rows[used])], ["at", "size", "rows"])

    counted = keys.mapInArrow(count, "at long, size long, rows long").groupBy("at").agg(F.sum("size"), F.sum("rows"))
    totals = np.zeros((len(edges) + 1, 2), np.int64)
    for at, size, rows in counted.collect():
        totals[at] = size, rows
    return [(int(a), int(b)) for a, b in totals.cumsum(axis=0)[:-1]]


def find_cuts(keys: DataFrame, targets: list[float], total: tuple[int, int], tolerance: float, probes: int) -> list[Cut]:
    cuts = [Cut(t, below_high=total) for t in targets]
    while open_cuts := [c for c in cuts if c.key is None]:
        asked = proposals(open_cuts, probes)
        for key, below in zip(asked, count_below(keys, asked) if asked else [], strict=True):
            for cut in open_cuts:
                cut.narrow(key, below)
        for cut in open_cuts:
            cut.settle(tolerance)
    return cuts


def shard(
    docs: DataFrame, shards: int, text: str = "text", row_id: str = "doc_id", tolerance: float = 0.005,
    piece_bytes: int = 64 << 20, max_pieces: int = 4096, probes: int = 16,
) -> DataFrame:
    """Adds ``_size``, ``_shard`` (from 0) and ``_slot`` (gapless from 0 in each shard) to every row of ``docs``.

    Shards follow each other in key order and differ from an equal share of the bytes by ``tolerance`` of a
    share, or by one row where rows are larger than that. Rows of equal text stay together unless that would
    break the tolerance. Null texts count as empty ones. Rows equal in both text and id can't be told apart
    and share a shard. An empty table gives an empty result. Columns of ``docs`` that have these names are
    replaced.

    A shard is dealt out in pieces of about ``piece_bytes``, each sorted by one task; ``max_pieces`` bounds
    what the driver keeps track of, and with it the number of tasks of the exchange.
    """
    keyed = docs.withColumns({"_size": text_bytes(F.col(text)), "_key": sort_key(F.col(text), F.col(row_id))})
    keys = written(keyed.select("_key", "_size"), "shard-keys")
    size, rows = keys.agg(F.coalesce(F.sum("_size"), F.lit(0)), F.count("*")).first()
    per_shard = max(1, min(max_pieces // shards, -(-size // (shards * piece_bytes))))
    pieces = shards * per_shard
    targets = [size * i / pieces for i in range(1, pieces)]
    cuts = find_cuts(keys, targets, (size, rows), tolerance * size / shards, probes) if rows else []

    edges = np.maximum.accumulate(np.array([c.key for c in cuts], dtype=np.int64))
    before = np.array([0, *np.maximum.accumulate([c.below[1] for c in cuts] or [0])][: pieces], dtype=np.int64)
    first = before - np.repeat(before[::per_shard], per_shard)[: len(before)]

    @F.pandas_udf("piece int, shard int, first long")
    def place(key: pd.Series) -> pd.DataFrame:
        piece = np.searchsorted(edges, key.to_numpy(), side="right")
        return pd.DataFrame({"piece": piece, "shard": piece // per_shard, "first": first[piece]})

    in_piece = Window.partitionBy("_place.piece").orderBy("_key", row_id)
    return (
        keyed.withColumn("_place", place("_key"))
        .withColumn("_slot", F.col("_place.first") + F.row_number().over(in_piece) - 1)
        .withColumn("_shard", F.col("_place.shard"))
        .drop("_place", "_key")
    )


def document_shards(spark: SparkSession, root: str, shards: int = 24) -> DataFrame:
    """The shard and slot of every document, with the size and checksum of its text."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    return shard(docs.withColumn("text_crc32", F.crc32("text")), shards).select(
        "doc_id",
        F.col("_size").alias("size"),
        "text_crc32",
        F.lit("bytes").alias("law"),
        F.col("_shard").alias("shard"),
        F.col("_slot").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )
