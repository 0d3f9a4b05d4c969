"""Groups documents whose SimHash fingerprints differ in few bits, by hashing balls around the fingerprints.

A fingerprint is a majority vote of the hashes of a text's word shingles. Two fingerprints that differ in at
most three bits meet in the middle: a variant of one with at most two bits flipped equals a variant of the other
with at most one. Fingerprints at a distance of three have one even and one odd number of set bits, so only the
even ones need variants with two flips.

Variants are too many to be sent one by one. They are dealt to shelves by their leading bits, a fingerprint
travels once to every shelf that holds some of its variants, and the variants are made there.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from salesgrid.llm.components import components
from salesgrid.llm.tables import table, written
from salesgrid.llm.text_bytes import mix

BITS = 64
#: Leading bits that name a shelf. A fingerprint goes to 116 shelves of a million on average.
SHELF_BITS = 20
#: Fingerprints matched at a time in a task, and hashes counted at a time for a text.
SHELF_ROWS, VOTES = 1 << 20, 1 << 16

LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
ONE = np.uint64(1)


def shingles(text: bytes, length: int) -> Iterator[bytes]:
    """Every ``length`` consecutive words of ``text``, joined by spaces; all words if there are fewer."""
    words = text.translate(LOWER).split()
    if 0 < len(words) < length:
        return iter([b" ".join(words)])
    return map(b" ".join, zip(*(words[i:] for i in range(length)), strict=False))


def fingerprint(text: bytes | None, length: int = 3) -> int:
    """The bits set in over half of the XXH64 hashes (seed 42) of the shingles; 0 for a text without words."""
    hashes = map(partial(xxh64_intdigest, seed=42), shingles(text or b"", length))
    votes, total = np.zeros(BITS, np.int64), 0
    while len(some := np.fromiter(islice(hashes, VOTES), ">u8")):
        votes += np.unpackbits(some.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
        total += len(some)
    return int.from_bytes(np.packbits(2 * votes > total).tobytes(), "big")


def fingerprints(docs: DataFrame, length: int) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) as ``doc_id`` and ``code``, the fingerprint as a signed long."""

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = np.fromiter((fingerprint(text.as_py(), length) for text in batch.column(1)), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(codes.view(np.int64))], ["doc_id", "code"])

    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(vote, "doc_id long, code long")


def flips(bits: int, most: int) -> list[np.ndarray]:
    """Masks that flip 0, 1, ... ``most`` of the lowest ``bits`` bits."""
    single = ONE << np.arange(bits, dtype=np.uint64)
    a, b = np.triu_indices(bits, 1)
    return [np.zeros(1, np.uint64), single, single[a] | single[b]][: most + 1]


def odd(codes: np.ndarray) -> np.ndarray:
    return np.bitwise_count(codes) % 2 == 1


def shelved(codes: DataFrame) -> DataFrame:
    """Each of ``codes`` once for every ``shelf`` that holds some of its variants."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        masks = flips(SHELF_BITS, 2)
        for batch in batches:
            values = batch.column(0).to_numpy().view(np.uint64)
            for part, most in ((values[odd(values)], 1), (values[~odd(values)], 2)):
                reach = np.concatenate(masks[: most + 1])
                for at in range(0, len(part), 4096):
                    some = part[at: at + 4096]
                    shelves = (some >> np.uint64(BITS - SHELF_BITS))[:, None] ^ reach
                    columns = [shelves.ravel().astype(np.int32), np.repeat(some, len(reach)).view(np.int64)]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["shelf", "code"])

    return codes.mapInArrow(deal, "shelf int, code long")


def variants(codes: np.ndarray, shelves: np.ndarray, total: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The variants of ``codes`` on the given shelves with ``total`` flipped bits, and the codes they come from."""
    low = BITS - SHELF_BITS
    spent = np.bitwise_count((codes >> np.uint64(low)) ^ shelves)
    for used, masks in enumerate(reversed(flips(low, total))):
        some = spent == used
        moved = (shelves[some] << np.uint64(low)) | (codes[some] & ((ONE << np.uint64(low)) - ONE))
        for mask in masks:
            yield moved ^ mask, codes[some]


def met(codes: np.ndarray, shelves: np.ndarray) -> np.ndarray:
    """Pairs of codes that differ in up to three bits and meet on these shelves, linking all that do.

    Codes with a variant of at most one flip in common differ in two bits at most. Those that reach the variant by
    two flips are even, and differ from each of the others in three bits at most. So every code that reaches a
    variant is linked with one that is near it, its leader, and no others need be paired.
    """
    near = [np.concatenate(parts) for parts in zip(*variants(codes, shelves, 0), *variants(codes, shelves, 1), strict=True)]
    order = np.lexsort((mix(near[1]), near[0]))
    places, reached_by = near[0][order], near[1][order]
    first = np.concatenate([[True], places[1:] != places[:-1]])[: len(places)]
    leaders = reached_by[first]
    pairs = [np.stack([reached_by, leaders[np.cumsum(first) - 1]])]
    places = places[first]

    # Most variants with two flips meet nothing: a table of hashed places rules them out.
    size = np.uint64(max(10, 3 + len(places).bit_length()))
    taken = np.zeros(1 << int(size), bool)
    taken[mix(places) >> (np.uint64(BITS) - size)] = True
    even = ~odd(codes)
    for far, sources in variants(codes[even], shelves[even], 2):
        maybe = taken[mix(far) >> (np.uint64(BITS) - size)]
        far, sources = far[maybe], sources[maybe]
        at = np.minimum(np.searchsorted(places, far), len(places) - 1)
        meet = places[at] == far
        pairs.append(np.stack([sources[meet], leaders[at[meet]]]))
    found = np.concatenate(pairs, axis=1)
    found = np.unique(found[:, found[0] != found[1]], axis=1)
    return found[:, np.bitwise_count(found[0] ^ found[1]) <= 3]


def meetings(shelved: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) between codes, from whole shelves that follow each other."""

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple[np.ndarray, np.ndarray]] = []

        def links(shelves: np.ndarray, codes: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(side) for side in met(codes, shelves).view(np.int64)], ["a", "b"])

        for batch in batches:
            waiting.append((batch.column(0).to_numpy().astype(np.uint64), batch.column(1).to_numpy().view(np.uint64)))
            if sum(len(codes) for _, codes in waiting) >= SHELF_ROWS:
                shelves, codes = (np.concatenate(parts) for parts in zip(*waiting, strict=True))
                whole = np.searchsorted(shelves, shelves[-1])
                waiting = [(shelves[whole:], codes[whole:])]
                if whole:
                    yield links(shelves[:whole], codes[:whole])
        if waiting:
            yield links(*(np.concatenate(parts) for parts in zip(*waiting, strict=True)))

    return shelved.repartition("shelf").sortWithinPartitions("shelf").mapInArrow(match, "a long, b long")


def similar_fingerprints(docs: DataFrame, text: str = "text", row_id: str = "doc_id", length: int = 3) -> DataFrame:
    """One row per document: its id, ``fingerprint`` as 16 hex digits, and ``component_id``.

    Documents are linked if their fingerprints differ in at most three bits; a component is named by its smallest
    id. Words are what stands between ASCII spaces, with A-Z in lower case. Null texts and texts without words have
    the fingerprint zero, which links like any other. Equal fingerprints are one node, however many documents
    share them. Rows that share an id are judged each by its own text; rows without an id are linked with
    nothing. An empty table gives an empty result; other columns are ignored.
    """
    docs = docs.select(F.col(row_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    coded = written(fingerprints(docs, length), "fingerprints")
    firsts = written(coded.where("doc_id is not null").groupBy("code").agg(F.min("doc_id").alias("doc_id")), "codes")
    links = meetings(shelved(firsts.select("code")))
    # Names that are spread out let the components contract fast; near codes would merge into long chains.
    names = firsts.withColumn("node", F.xxhash64("code"))
    homes = components(links.select(F.xxhash64("a").alias("a"), F.xxhash64("b").alias("b")))
    homes = names.join(homes, "node", "left").select("code", "doc_id", F.coalesce("component", "node").alias("component"))
    smallest = homes.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = written(homes.join(smallest, "component").select("code", "component_id"), "named")
    return coded.join(named, "code", "left").select(
        F.col("doc_id").alias(row_id),
        F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"),
    )


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all documents and the components of similar ones."""
    return similar_fingerprints(table(spark, root, "documents"))
