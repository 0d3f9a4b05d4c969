"""Tells the language of texts by averaged embeddings of hashed subwords.

Every three and four consecutive bytes of a text pick an embedding by hash; their mean goes through a
linear softmax. Embeddings and softmax are trained together by stochastic gradient descent in numpy on a
bounded sample of labelled texts. As the model is linear in the mean, both collapse into one table of
scores per subword, which is all that the tasks need.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesgrid.llm.tables import table
from salesgrid.llm.text_bytes import LOWER, runs

BUCKETS = 4096
#: ASCII letters in lower case and all bytes of other letters stay; everything else parts words.
LETTERS = np.where((LOWER >= 128) | ((LOWER >= ord("a")) & (LOWER <= ord("z"))), LOWER, ord(" ")).astype(np.uint8)


@dataclass(frozen=True)
class LanguageModel:
    """``scores`` has a row per subword bucket and a column per language; texts under ``least`` are rejected."""

    languages: tuple[str, ...]
    scores: np.ndarray
    bias: np.ndarray
    least: float

    def probabilities(self, means: np.ndarray) -> np.ndarray:
        return softmax(means + self.bias)


def softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(axis=1, keepdims=True))
    return powers / powers.sum(axis=1, keepdims=True)


def subwords(data: np.ndarray, at: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For three and for four bytes: the buckets of all subwords in a run, and where each text's begin.

    Texts get a space before and after. Places where a subword would run into the next text hold ``BUCKETS``.
    """
    data = LETTERS[np.insert(data, at, ord(" "))].astype(np.uint32)
    at = at + np.arange(len(at))
    code = data[:-2] | data[1:-1] << np.uint32(8) | data[2:] << np.uint32(16) if len(data) > 2 else data[:0]
    for length in (3, 4):
        if length == 4:
            code = code[:-1] | data[3:] << np.uint32(24) if len(data) > 3 else data[:0]
        buckets = np.full(len(data), BUCKETS, np.int32)
        buckets[: len(code)] = (code * np.uint32(0x9E3779B1)) >> np.uint32(20)
        for back in range(length - 1):
            buckets[np.maximum(at[1:] - back, at[:-1])] = BUCKETS
        yield buckets[:-1], at


def mean_scores(column: pa.Array, scores: np.ndarray) -> np.ndarray:
    """The mean of ``scores`` over all subwords of each text; zero where there are none."""
    scores = np.vstack([scores, np.zeros(scores.shape[1])])
    out = np.zeros((len(column), scores.shape[1]))
    for rows, data, at in runs(column):
        count = np.zeros(len(at) - 1)
        for buckets, begin in subwords(data, at):
            out[rows] += np.add.reduceat(scores[buckets], begin[:-1], axis=0)
            count += np.add.reduceat(buckets < BUCKETS, begin[:-1], dtype=np.int64)
        out[rows] /= np.maximum(count, 1)[:, None]
    return out


def subword_shares(column: pa.Array) -> np.ndarray:
    """How often each bucket occurs in each text, as shares of all its subwords."""
    out = np.zeros((len(column), BUCKETS), np.float32)
    for rows, data, at in runs(column, limit=0):
        for buckets, _ in subwords(data, at):
            out[rows.start] += np.bincount(buckets, minlength=BUCKETS + 1)[:BUCKETS]
    return out / np.maximum(out.sum(axis=1, keepdims=True), 1)


def training_sample(labelled: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Subword shares and languages of ``size`` different texts of ``labelled`` (``text``, ``lang``), drawn by hash."""
    drawn = labelled.select("text", "lang", F.xxhash64("text").alias("at"))
    cut = drawn.select("at").distinct().orderBy("at").limit(size).agg(F.max("at")).first()[0]

    def shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [r.tobytes() for r in subword_shares(batch.column(0))]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), batch.column(1)], ["shares", "lang"])

    sample = drawn.where(F.col("at") <= F.lit(cut)).dropDuplicates(["at"]).select("text", "lang")
    sample = sample.mapInArrow(shares, "shares binary, lang string")
    rows = sorted(sample.collect())
    return np.array([np.frombuffer(r[0], np.float32) for r in rows]).reshape(-1, BUCKETS), np.array([r[1] for r in rows])


def train(shares: np.ndarray, labels: np.ndarray, width: int = 16, epochs: int = 40, rate: float = 20.0, lost: float = 0.002) -> LanguageModel:
    """Fits embeddings and softmax on four fifths of the rows and calibrates them on the rest.

    Calibration scales the scores so that the probabilities fit the held-back rows, then sets the bound under
    which a text is rejected: it would lose ``lost`` of the texts whose language was told rightly, and is never
    above one half.
    """
    if not len(labels):
        return LanguageModel((), np.empty((BUCKETS, 0)), np.empty(0), 0.0)
    rng = np.random.default_rng(0)
    languages, y = np.unique(labels, return_inverse=True)
    order = rng.permutation(len(y))
    held, learnt = order[: len(y) // 5], order[len(y) // 5:]
    embeddings = rng.normal(0, 0.1, (BUCKETS, width)).astype(np.float32)
    weights, bias = np.zeros((width, len(languages)), np.float32), np.zeros(len(languages), np.float32)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for batch in np.array_split(rng.permutation(learnt), max(1, len(learnt) // 32)):
            hidden = shares[batch] @ embeddings
            error = softmax(hidden @ weights + bias)
            error[np.arange(len(batch)), y[batch]] -= 1
            error /= max(1, len(batch))
            into_hidden = error @ weights.T
            weights -= step * hidden.T @ error
            bias -= step / 20 * error.sum(axis=0)
            embeddings -= step * shares[batch].T @ into_hidden
    scores, held_y = embeddings @ weights, y[held]
    raw = shares[held] @ scores + bias
    scales = np.geomspace(0.1, 10, 41)
    misfit = [-np.log(softmax(raw * s)[np.arange(len(held)), held_y] + 1e-12).sum() for s in scales]
    scale = scales[int(np.argmin(misfit))] if len(held) else 1.0
    sure = softmax(raw * scale)
    right = sure.max(axis=1)[sure.argmax(axis=1) == held_y]
    least = min(0.5, float(np.quantile(right, lost))) if len(right) else 0.0
    return LanguageModel(tuple(languages.tolist()), scores * scale, bias * scale, least)


def learn_languages(labelled: DataFrame, sample: int = 3000) -> LanguageModel:
    """A model from ``labelled`` (``text``, ``lang``); rows without letters or language teach nothing.

    ``sample`` bounds how many texts are learnt from, and so the memory of the driver.
    """
    shares, labels = training_sample(labelled.where(F.col("lang").isNotNull() & has_letter(F.col("text"))), sample)
    return train(shares, labels)


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Adds ``lang_pred``, ``score`` (its probability) and ``rejected`` to every row of ``docs``.

    Texts that are null or hold no letter get ``und``, score 0 and are rejected, and so do all texts if the
    model has learnt no language. Repeated rows are judged alike. Columns of ``docs`` that have these names are replaced.
    """
    if not model.languages:
        return docs.withColumns({"lang_pred": F.lit("und"), "score": F.lit(0.0), "rejected": F.lit(True)})

    @F.arrow_udf("struct<lang:string,score:double>")
    def tell(column: pa.Array) -> pa.Array:
        chances = model.probabilities(mean_scores(column, model.scores))
        best = chances.argmax(axis=1)
        langs = pa.array(model.languages, pa.string()).take(pa.array(best))
        return pa.StructArray.from_arrays([langs, pa.array(chances.max(axis=1))], ["lang", "score"])

    lettered = has_letter(F.col(text))
    # Spark would tell every text once more, by a second Python worker for each task, for a filter on the new columns.
    return docs.withColumn("_told", tell.asNondeterministic()(F.col(text))).withColumns({
        "lang_pred": F.when(lettered, F.col("_told.lang")).otherwise("und"),
        "score": F.when(lettered, F.col("_told.score")).otherwise(0.0),
        "rejected": ~lettered | (F.col("_told.score") < model.least),
    }).drop("_told")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learnt from three quarters of them; ``held_out`` marks the others."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 4 == 2
    docs = table(spark, root, "documents").withColumn("held_out", held_out)
    model = learn_languages(docs.where(~F.col("held_out")))
    return identify(docs, model).select("doc_id", "held_out", "lang_pred", "score", "rejected")
