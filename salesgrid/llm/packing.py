"""Packs tokenized documents into training sequences of several permitted lengths.

Best fit: the longest pieces come first, and each goes where it leaves the least room. Where none has room,
a new sequence opens with the length that costs least per token it can still expect to hold. At the end
every sequence shrinks to the shortest permitted length that holds its contents.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesgrid.llm.tables import table, written

LENGTHS = (1024, 2048, 4096)
#: How the vocabulary's texts are parted before their bytes are merged into tokens.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_50k.tiktoken"
PIECES = "doc_id long, piece int, first_token long, token_ids array<int>"
PLACES = "number long, sequence long, sequence_length int, offset int"


@lru_cache(maxsize=1)
def encoding(path: str) -> tiktoken.Encoding:
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def sequence_cost(length: int) -> float:
    """What a sequence costs to train on, in tokens: attention grows with its square, and each has a fixed share."""
    return length * (1 + length / 32768) + 128


def best_fit(tokens: np.ndarray, lengths: Sequence[int], cost: Callable[[int], float] = sequence_cost) -> pd.DataFrame:
    """The sequence, its length and the offset in it for each piece; none may exceed the longest length."""
    sequence, offset = np.zeros(len(tokens), np.int64), np.zeros(len(tokens), np.int64)
    filled: list[int] = []
    by_room: dict[int, list[int]] = {}
    rooms = 0  # bit r is set where some sequence has room for r more tokens
    left = int(tokens.sum())
    for piece in np.argsort(-tokens, kind="stable"):
        need = int(tokens[piece])
        if fitting := rooms >> need:
            room = need + (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room = min((n for n in lengths if n >= need), key=lambda n: cost(n) / min(n, left))
            chosen = len(filled)
            filled.append(0)
        sequence[piece], offset[piece] = chosen, filled[chosen]
        filled[chosen] += need
        left -= need
        by_room.setdefault(room - need, []).append(chosen)
        rooms |= 1 << room - need
    permitted = np.sort(np.array(lengths))
    sizes = permitted[np.searchsorted(permitted, np.array(filled, np.int64))]
    return pd.DataFrame({"sequence": sequence, "sequence_length": sizes[sequence], "offset": offset})


def tokenized(docs: DataFrame, vocabulary: str, longest: int) -> DataFrame:
    """The tokens of ``docs`` (``doc_id``, ``text``) in pieces of up to ``longest``; each document ends with one more token."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoding(vocabulary)
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
                tokens = np.array([*words.encode_ordinary(text.as_py()), words.n_vocab], np.int32)
                begin = np.arange(0, len(tokens), longest)
                lists = pa.ListArray.from_arrays(pa.array(np.append(begin, len(tokens)), pa.int32()), pa.array(tokens))
                columns = [pa.array([doc_id.as_py()] * len(begin), pa.int64()), pa.array(np.arange(len(begin)), pa.int32()), pa.array(begin), lists]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "first_token", "token_ids"])

    return docs.where("text <> ''").mapInArrow(encode, PIECES)


def pack(
    docs: DataFrame, vocabulary: str, text: str = "text", row_id: str = "doc_id", lengths: Sequence[int] = LENGTHS,
    cost: Callable[[int], float] = sequence_cost, block: int = 20_000,
) -> DataFrame:
    """Where every token of ``docs`` goes: one row for each piece of a document.

    A document longer than the longest permitted sequence is cut into pieces of that length and a rest; all
    others stay whole. ``token_ids`` are the ``tokens`` tokens of the piece from ``first_token`` on, and ``sequence``,
    ``sequence_length`` and ``offset`` say where they go; what no piece fills is padding. Each document ends with one
    token past the vocabulary, which parts it from the next. Null and empty texts take no place. Repeated rows are
    packed each for itself. An empty table gives an empty result.

    The pieces are dealt at random into blocks of about ``block``, and each block is packed by one task:
    enough pieces to leave hardly any room, whatever the size of the corpus.
    """
    docs = docs.select(F.col(row_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    pieces = tokenized(docs, vocabulary, max(lengths)).withColumn("tokens", F.size("token_ids"))
    pieces = written(pieces.withColumn("number", F.monotonically_increasing_id()), "pieces", "zstd")
    blocks = -(-pieces.count() // block) or 1

    def place(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        placed = best_fit(rows["tokens"].to_numpy(), lengths, cost)
        return placed.assign(number=rows["number"], sequence=placed["sequence"] * blocks + key[0])[["number", "sequence", "sequence_length", "offset"]]

    dealt = pieces.select("number", "tokens", F.pmod(F.xxhash64("number"), F.lit(blocks)).alias("block"))
    places = written(dealt.groupBy("block").applyInPandas(place, PLACES), "places")
    return pieces.join(places, "number").select(
        F.col("doc_id").alias(row_id), "piece", "first_token", "tokens", "sequence", "sequence_length", "offset", "token_ids"
    )


def vocabulary_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into training sequences."""
    return pack(table(spark, root, "documents"), vocabulary_path())
