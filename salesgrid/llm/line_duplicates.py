"""Removes passages that recur across a corpus, by windows of three consecutive lines.

Every three consecutive lines of a document are hashed together. Where a window has occurred before, all
its lines go; overlapping windows thereby remove a passage of any length as a whole. Every line that goes
has an equal one that stays.

Sentences count as lines of their own, since many texts hold a whole paragraph, or all they have, on one line.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesgrid.llm.tables import look_up, table, written
from salesgrid.llm.text_bytes import BASE, mix, runs, span_hashes, spans

LINE_ENDS = np.isin(np.arange(256), [10, 13])
#: What ends a sentence, with closing quotes and brackets, and the space up to the next one.
SENTENCE_END = re.compile(
    """(?:(?:\\.|!|\\?|…|؟|۔|।)(?:"|'|\\)|\\]|»|”|“|’)*(?=[ \\t])|(?:。|！|？)(?:」|』|”|’|）)*)([ \\t]*)""".encode()
)


def line_spans(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the lines and sentences of all texts of a run begin and end, and the number of the line each is on."""
    starts, ends = spans(data, at, LINE_ENDS)
    raw, texts = data.tobytes(), zip(at[:-1].tolist(), at[1:].tolist(), strict=True)
    gaps = [gap.span(1) for begin, stop in texts for gap in SENTENCE_END.finditer(raw, begin, stop)]
    end, start = np.array(gaps, np.int64).reshape(-1, 2).T
    line = np.searchsorted(starts, start, side="right") - 1
    within = (starts[line] < end) & (start < ends[line])
    all_starts = np.sort(np.concatenate([starts, start[within]]))
    return all_starts, np.sort(np.concatenate([ends, end[within]])), np.searchsorted(starts, all_starts, side="right")


def window_hashes(docs: DataFrame, lines: int, least: int) -> DataFrame:
    """Hashes of every ``lines`` consecutive lines of ``docs`` (``id``, ``text_hash``, ``text``), numbered in ``at``.

    Windows within which sentences end are left out if they have fewer than ``least`` bytes.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, at in runs(batch.column(2)):
                starts, ends, line = line_spans(data, at)
                hashes, first = span_hashes(data, starts, ends), np.searchsorted(starts, at)
                counts = np.maximum(np.diff(first) - lines + 1, 0)
                number = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
                begin, row = np.repeat(first[:-1], counts) + number, rows.start + np.repeat(np.arange(len(counts)), counts)
                last = begin + lines - 1
                counted = (ends[last] - starts[begin] >= least) | (line[last] - line[begin] == lines - 1)
                begin, number, row = begin[counted], number[counted], pa.array(row[counted])
                windows = sum((hashes[begin + i] * np.uint64(pow(BASE, i + 1, 2**64)) for i in range(lines)), np.uint64(0))
                columns = [batch.column(0).take(row), batch.column(1).take(row), pa.array(number, pa.int32())]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(mix(windows).view(np.int64))], ["id", "text_hash", "at", "window"])

    return docs.mapInArrow(hashed, "id long, text_hash long, at int, window long")


def without_windows(texts: pa.Array, repeated: pa.Array, lines: int) -> tuple[pa.Array, pa.Array]:
    """``texts`` without the lines of their ``repeated`` windows, and how many lines each lost; else nulls."""
    kept, lost = [], []
    for text, windows in zip(texts, repeated, strict=True):
        if not windows.is_valid:
            kept.append(None)
            lost.append(None)
            continue
        data, windows = np.frombuffer(text.as_py().encode(), np.uint8), np.array(windows.as_py())
        starts, ends, _ = line_spans(data, np.array([0, len(data)]))
        covered = np.zeros(len(starts) + 1, np.int64)
        np.add.at(covered, windows, 1)
        np.add.at(covered, windows + lines, -1)
        gone = np.cumsum(covered)[:-1] > 0
        following = np.append(starts[1:], len(data))
        stays = np.ones(len(data), bool)
        for first, last in np.flatnonzero(np.diff(gone, prepend=False, append=False)).reshape(-1, 2) - [0, 1]:
            start, end = starts[first], following[last]
            # What follows a passage that began within a line stays on a line of its own.
            if first and not LINE_ENDS[data[ends[first - 1]: start]].any() and LINE_ENDS[data[ends[last]: end]].any():
                start, end = ends[first - 1], ends[last]
            stays[start:end] = False
        kept.append(data[stays].tobytes().decode())
        lost.append(int(gone.sum()))
    return pa.array(kept, pa.string()), pa.array(lost, pa.int32())


def drop_repeated_lines(docs: DataFrame, text: str = "text", row_id: str = "doc_id", lines: int = 3, least: int = 24) -> DataFrame:
    """``docs`` with every repeated passage of at least ``lines`` lines cut from ``text`` but for its first place.

    Adds ``lines_removed``, replacing a column of that name. Places are ordered by id, then by position. Lines
    end at line feeds, carriage returns and the ends of sentences; empty ones don't count and go with the
    passage around them. Passages within which sentences end count from ``least`` bytes on, so that initials and
    abbreviations alone are none; with 0 every repeated passage goes. Texts that are null or have fewer lines stay as
    they are. Rows equal in id and text are one place and stay alike. An empty table gives an empty result.
    """
    places = docs.select(F.col(row_id).cast("long").alias("id"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("text"))
    windows = written(window_hashes(places.where("text is not null"), lines, least), "windows")
    place = F.struct("id", "text_hash", "at")
    first = windows.groupBy("window").agg(F.min(place).alias("first"), F.max(place).alias("last"), F.count("*").alias("n"))
    first = written(first.where("first <> last").drop("last"), "first-places")
    later = look_up(windows, first, ["window"], "n").where(place > F.col("first"))
    repeated = written(later.groupBy("id", "text_hash").agg(F.collect_set("at").alias("repeated")), "repeated")

    @F.arrow_udf("struct<text:string,lost:int>")
    def cut(texts: pa.Array, windows: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(without_windows(texts, windows, lines), ["text", "lost"])

    # All columns of the documents travel as one, so none of their names can clash with those added here.
    rows = docs.select(F.struct("*").alias("row"), F.col(row_id).cast("long").alias("id"), F.xxhash64(text).alias("text_hash"))
    repeated = repeated.withColumnsRenamed({"id": "in_id", "text_hash": "in_hash"})
    same_place = F.col("id").eqNullSafe(F.col("in_id")) & (F.col("text_hash") == F.col("in_hash"))
    # What recurs grows with the corpus, so it is merged with the texts at every size and never broadcast.
    joined = rows.join(repeated.hint("merge"), same_place, "left")
    whole = F.col("row").getField(text)
    # Spark would cut every text once more, by a second Python worker for each task, for a filter on the new columns.
    joined = joined.withColumn("rest", cut.asNondeterministic()(whole, F.col("repeated")))
    return joined.select(
        *(F.col("row").getField(c).alias(c) for c in docs.columns if c not in (text, "lines_removed")),
        F.when(F.col("repeated").isNull(), whole).otherwise(F.col("rest.text")).alias(text),
        F.coalesce("rest.lost", F.lit(0)).alias("lines_removed"),
    ).select(*(c for c in docs.columns if c != "lines_removed"), "lines_removed")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages that an earlier place already holds."""
    return drop_repeated_lines(table(spark, root, "documents").select("doc_id", "text"))
