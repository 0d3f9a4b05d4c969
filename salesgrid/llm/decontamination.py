"""Finds benchmark passages in documents, also slightly altered ones.

A passage with a few edits still shares most of its q-grams with the original, and they lie on nearby
diagonals: their place in the text less their place in the passage hardly changes. So the tasks count the
shared q-grams in overlapping bands of diagonals, keep the bands that hold as many as the permitted edits
would leave, and align only those.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesgrid.llm.tables import table, written
from salesgrid.llm.text_bytes import BASE, SPACE, runs

#: Bytes of a q-gram; they fill one 64-bit number.
Q = 8
#: Bits of the table that tells most other q-grams apart before the exact lookup.
SIEVE_BITS = 20
#: Every kind of white space as a space; positions stay.
PLAIN = np.where(SPACE, ord(" "), np.arange(256)).astype(np.uint8)
#: Letters and digits that make up words with their neighbours.
WORD = np.array([chr(i).isascii() and chr(i).isalnum() for i in range(256)])
#: Positions looked at together, so that the 8-byte numbers stay small.
WINDOW = 1 << 16


def grams(data: np.ndarray) -> np.ndarray:
    """The q-gram at each position as one number."""
    if len(data) < Q:
        return np.empty(0, np.uint64)
    codes = data.astype(np.uint64)
    for step in (1, 2, 4):
        codes = codes[:-step] | codes[step:] << np.uint64(8 * step)
    return codes


def sieve_slot(codes: np.ndarray) -> np.ndarray:
    return (codes * np.uint64(BASE)) >> np.uint64(64 - SIEVE_BITS)


class Passages:
    """The q-grams of all benchmark passages, with how many edits each passage may have."""

    def __init__(self, ids: list[int], texts: list[str], edits: float):
        self.ids = np.array(ids, np.int64)
        self.texts = [PLAIN[np.frombuffer(t.encode(), np.uint8)] for t in texts]
        size = np.array([len(t) for t in self.texts], np.int64)
        self.budget = np.minimum((size * edits).astype(np.int64), (size - Q) // Q)
        self.longest = int(size.max())
        self.least = size - Q + 1 - Q * self.budget
        codes = [grams(t) for t in self.texts]
        owner = np.repeat(np.arange(len(codes)), [len(c) for c in codes])
        place = np.concatenate([np.arange(len(c)) for c in codes])
        codes = np.concatenate(codes)
        order = np.argsort(codes, kind="stable")
        self.owner, self.place = owner[order], place[order]
        self.codes, self.begin = np.unique(codes[order], return_index=True)
        self.end = np.append(self.begin[1:], len(codes))
        self.sieve = np.zeros(1 << SIEVE_BITS, bool)
        self.sieve[sieve_slot(self.codes)] = True

    def shared(self, data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of q-grams that some passage has, and which of ``codes`` each is."""
        where, which = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for start in range(0, len(data), WINDOW):
            codes = grams(data[start: start + WINDOW + Q - 1])
            maybe = np.flatnonzero(self.sieve[sieve_slot(codes)])
            found = np.minimum(np.searchsorted(self.codes, codes[maybe]), len(self.codes) - 1)
            same = self.codes[found] == codes[maybe]
            where.append(start + maybe[same])
            which.append(found[same])
        where, which = np.concatenate(where), np.concatenate(which)
        whole = where + Q <= at[np.searchsorted(at, where, side="right")]
        return where[whole], which[whole]

    def regions(self, data: np.ndarray, at: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """Text, passage, and first and last diagonal of every band that shares enough q-grams."""
        where, which = self.shared(data, at)
        times = self.end[which] - self.begin[which]
        entry = np.repeat(self.begin[which] - (np.cumsum(times) - times), times) + np.arange(times.sum())
        owner, text = self.owner[entry], np.searchsorted(at, where, side="right") - 1
        diagonal = np.repeat(where - at[text] + self.longest, times) - self.place[entry]
        bands = len(data) + self.longest + 1
        key = (np.repeat(text, times) * len(self.ids) + owner) * bands + diagonal // (self.budget[owner] + 1)
        key, count = np.unique(key, return_counts=True)
        # A match keeps within two neighbouring bands, as no more edits than a band is wide can shift it.
        both = count + np.append(np.where(np.diff(key) == 1, count[1:], 0), 0)[: len(key)]
        before = np.append(True, np.diff(key) != 1)[: len(key)]
        owner = key // bands % len(self.ids)
        for band in np.flatnonzero((both >= self.least[owner]) | before & (count >= self.least[owner])):
            width = self.budget[owner[band]] + 1
            low = key[band] % bands * width - self.longest
            yield key[band] // bands // len(self.ids), owner[band], low, low + 2 * width - 1


class ShortPassages:
    """Passages shorter than a q-gram, which are matched exactly, as whole words."""

    def __init__(self, ids: list[int], texts: list[str]):
        self.ids, self.by_size = ids, {}
        for i, text in enumerate(texts):
            plain = PLAIN[np.frombuffer(text.encode(), np.uint8)].tobytes()
            self.by_size.setdefault(len(plain), {}).setdefault(int.from_bytes(plain, "little"), []).append(i)

    def places(self, data: np.ndarray, at: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Text, passage and the byte after it for every place."""
        for start in range(0, len(data), WINDOW):
            codes = grams(np.append(data[start: start + WINDOW + Q - 1], np.zeros(Q, np.uint8)))[: min(WINDOW, len(data) - start)]
            for size, wanted in self.by_size.items():
                some = codes & np.uint64(2 ** (8 * size) - 1)
                for place in np.flatnonzero(np.isin(some, np.array(list(wanted), np.uint64))).tolist():
                    begin, end = start + place, start + place + size
                    text = int(np.searchsorted(at, begin, side="right")) - 1
                    joined = (begin > at[text] and WORD[data[begin - 1]] and WORD[data[begin]]) or (end < at[text + 1] and WORD[data[end - 1]] and WORD[data[end]])
                    if end <= at[text + 1] and not joined:
                        yield from ((text, i, end - int(at[text])) for i in wanted[int(some[place])])


def fewest_edits(passage: np.ndarray, text: np.ndarray, budget: int) -> tuple[int, int]:
    """Edits that turn the passage into some stretch of ``text``, if within budget, and where that stretch ends.

    ``text`` reaches only as far beyond the passage's length as the band of diagonals is wide, so each row of
    the alignment is one short array.
    """
    if (exact := text.tobytes().find(passage.tobytes())) >= 0:
        return 0, exact + len(passage)
    spare = max(0, len(text) - len(passage)) + 2 * budget + 1
    padded = np.zeros(len(passage) + spare, np.uint8)
    padded[budget: budget + len(text)] = text
    steps, costs = np.arange(spare), np.zeros(spare, np.int64)
    for i, byte in enumerate(passage):
        changed = costs + (padded[i: i + spare] != byte)
        left_out = np.append(costs[1:], len(passage)) + 1
        costs = np.minimum.accumulate(np.minimum(changed, left_out) - steps) + steps
    best = int(costs.argmin())
    return int(costs[best]), min(len(passage) + best - budget, len(text))


def find_passages(docs: DataFrame, items: list[tuple[int, str]], edits: float) -> DataFrame:
    """Matches of ``items`` in ``docs`` (``id``, ``text``): ``item_id``, the ``edits`` and the byte at which the passage ends."""
    long, short = ([item for item in items if (len(item[1].encode()) >= Q) == wanted] for wanted in (True, False))
    passages = Passages(*zip(*long, strict=True), edits) if long else None
    words = ShortPassages(*zip(*short, strict=True)) if short else None

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best: dict[tuple[int, int], tuple[int, int]] = {}

            def match(row: int, item: int, edits: int, end: int) -> None:
                best[row, item] = min(best.get((row, item), (edits, end)), (edits, end))

            for rows, data, at in runs(batch.column(1)):
                data = PLAIN[data]
                for text, owner, end in words.places(data, at) if words else ():
                    match(rows.start + text, words.ids[owner], 0, end)
                for text, owner, low, high in passages.regions(data, at) if passages else ():
                    passage, own = passages.texts[owner], data[at[text]: at[text + 1]]
                    budget = int(passages.budget[owner])
                    start = max(0, low - budget)
                    edits, end = fewest_edits(passage, own[start: high + budget + len(passage)], budget)
                    if edits <= budget:
                        match(rows.start + int(text), int(passages.ids[owner]), edits, start + end)
            row, item = (np.array([k[i] for k in best], np.int64) for i in (0, 1))
            edits, end = ([v[i] for v in best.values()] for i in (0, 1))
            columns = [batch.column(0).take(pa.array(row)), pa.array(item), pa.array(edits, pa.int32()), pa.array(end, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "item_id", "edits", "ends_at"])

    return docs.mapInArrow(find, "id long, item_id long, edits int, ends_at long")


def contaminated(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", row_id: str = "doc_id", edits: float = 0.05, block: int = 20_000
) -> DataFrame:
    """One row for every document and benchmark passage in it: id, ``item_id``, ``edits`` and ``ends_at``.

    ``benchmark`` has ``item_id`` and ``text``. A passage may differ by ``edits`` per byte, in letter case
    and in the kind of white space. Passages shorter than a q-gram must stand in the text exactly, and as whole words.
    ``ends_at`` counts UTF-8 bytes of the text in lower case. Null texts match nothing, and neither do passages that
    are null or blank. Repeated rows match each for themselves; passages that share an id count once.

    The benchmark is searched for in blocks of ``block`` passages, with one pass over the documents per block. Its
    matches are written before the next block is read, so the driver and the tasks hold one block at a time.
    """
    docs = docs.where(F.col(text).isNotNull()).select(F.col(row_id).cast("long").alias("id"), F.lower(text).alias("text"))
    items = benchmark.where("trim(text) <> ''").select(F.col("item_id").cast("long"), F.lower("text")).toLocalIterator()
    found = docs.sparkSession.createDataFrame([], "id long, item_id long, edits int, ends_at long")
    while some := [tuple(item) for item in islice(items, block)]:
        found = found.union(written(find_passages(docs, some, edits), "passages-found"))
    return found.withColumnRenamed("id", row_id)


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """The documents that hold passages of the benchmark."""
    return contaminated(table(spark, root, "documents"), table(spark, root, "benchmark"))
