"""Scores the quality of texts by a sparse ensemble of rules.

Small decision trees are grown on statistics of labelled texts. Every path in them is a rule such as "over a
tenth symbols and few distinct words". A logistic regression with an absolute penalty weighs the rules and
leaves most of them out. The rest becomes one Spark column expression that can be read and reviewed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add, and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesgrid.llm.tables import table, written
from salesgrid.llm.text_bytes import distinct, runs, word_hashes

BYTES = np.arange(256)
#: Kinds of bytes whose share of a text is a statistic.
SHARES = {
    "upper": (BYTES >= ord("A")) & (BYTES <= ord("Z")),
    "lower": (BYTES >= ord("a")) & (BYTES <= ord("z")),
    "other_letters": BYTES >= 128,
    "digits": (BYTES >= ord("0")) & (BYTES <= ord("9")),
    "sentence_marks": np.isin(BYTES, list(b".,;:?'\"-")),
    "exclamations": BYTES == ord("!"),
    "symbols": np.isin(BYTES, list(b"#$%&*+/<=>@\\^_`|~()[]{}")),
    "line_ends": BYTES == ord("\n"),
}
STATISTICS = (*SHARES, "log_size", "word_size", "distinct_words")


@dataclass(frozen=True)
class Condition:
    statistic: str
    above: bool
    bound: float

    def column(self, stats: Column) -> Column:
        return stats[self.statistic] > self.bound if self.above else stats[self.statistic] <= self.bound

    def holds(self, stats: np.ndarray) -> np.ndarray:
        return (stats[:, STATISTICS.index(self.statistic)] > self.bound) == self.above


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleModel:
    """The log-odds of good quality are ``base`` plus the weights of all rules that hold."""

    base: float
    weights: tuple[tuple[Rule, float], ...]

    def score(self, stats: Column) -> Column:
        terms = [
            F.when(reduce(and_, (c.column(stats) for c in rule)), F.lit(weight)).otherwise(0.0) for rule, weight in self.weights
        ]
        return 1 / (1 + F.exp(-reduce(add, terms, F.lit(self.base))))


def text_statistics(column: pa.Array) -> np.ndarray:
    """A row of ``STATISTICS`` for each text; empty and null texts have zeros."""
    out = np.zeros((len(column), len(STATISTICS)))
    for rows, data, at in runs(column):
        size = np.diff(at)
        some = size > 0
        begin = at[:-1][some]
        if not len(begin):
            continue
        counted = np.zeros((len(size), len(STATISTICS)))
        for i, kind in enumerate(SHARES.values()):
            counted[some, i] = np.add.reduceat(kind[data], begin, dtype=np.int64) / size[some]
        words, first = word_hashes(data, at)
        n_words = np.diff(first)
        n_distinct = np.diff(distinct(words, first)[1])
        counted[:, len(SHARES)] = np.log1p(size)
        counted[:, len(SHARES) + 1] = size / np.maximum(n_words, 1)
        counted[:, len(SHARES) + 2] = n_distinct / np.maximum(n_words, 1)
        out[rows] = counted
    return out


def statistics(text: str) -> Column:
    """The statistics of a text column, as a struct."""

    @F.arrow_udf(f"struct<{','.join(f'{name}:double' for name in STATISTICS)}>")
    def read(texts: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays([pa.array(values) for values in text_statistics(texts).T.copy()], list(STATISTICS))

    return read(F.col(text))


def grow(stats: np.ndarray, good: np.ndarray, rng: np.random.Generator, depth: int = 3, path: Rule = ()) -> list[Rule]:
    """The paths to all nodes of a tree that parts good from bad texts, each split drawn from a few statistics."""
    rules = [path] if path else []
    if depth == 0 or len(good) < 20 or good.min() == good.max():
        return rules
    best = (0.0, None, None)
    for at in rng.choice(len(STATISTICS), 4, replace=False):
        values = stats[:, at]
        for bound in np.unique(np.quantile(values, np.linspace(0.03, 0.97, 24))):
            low = values <= bound
            n = low.sum()
            if 0 < n < len(good):
                gain = n * (good[low].mean() - good.mean()) ** 2 + (len(good) - n) * (good[~low].mean() - good.mean()) ** 2
                best = max(best, (gain, at, bound), key=lambda split: split[0])
    _, at, bound = best
    if at is None:
        return rules
    for above in (False, True):
        side = (stats[:, at] > bound) == above
        rules += grow(stats[side], good[side], rng, depth - 1, (*path, Condition(STATISTICS[at], above, float(bound))))
    return rules


def lasso_logistic(x: np.ndarray, y: np.ndarray, penalty: float, steps: int = 600) -> tuple[float, np.ndarray]:
    """Base and weights of a logistic regression with an absolute penalty, by accelerated proximal gradient."""
    rate = 4 * len(y) / (np.linalg.norm(x, 2) ** 2 + len(y))
    weights = ahead = np.zeros(x.shape[1])
    share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    base = float(np.log(share / (1 - share)))
    for step in range(steps):
        error = 1 / (1 + np.exp(-(x @ ahead + base))) - y
        base -= rate * error.mean()
        moved = ahead - rate * (x.T @ error) / len(y)
        new = np.sign(moved) * np.maximum(np.abs(moved) - rate * penalty, 0)
        ahead = new + step / (step + 3) * (new - weights)
        weights = new
    return float(base), weights


def fit_rules(stats: np.ndarray, good: np.ndarray, trees: int = 40, penalty: float = 0.0005) -> RuleModel:
    """A model from rows of ``STATISTICS`` and whether each is good (1) or bad (0)."""
    if not len(good):
        return RuleModel(0.0, ())
    rng = np.random.default_rng(0)
    rules: dict[Rule, np.ndarray] = {}
    for _ in range(trees):
        drawn = rng.integers(0, len(good), min(len(good), 2000))
        for rule in grow(stats[drawn], good[drawn], rng):
            rules[rule] = reduce(and_, (c.holds(stats) for c in rule))
    kept = {held.tobytes(): rule for rule, held in sorted(rules.items(), key=lambda r: -len(r[0]))}
    rules = {rule: rules[rule] for rule in kept.values()}
    x = np.array(list(rules.values()), float).reshape(len(rules), len(good)).T
    base, weights = lasso_logistic(x, good, penalty) if rules else (lasso_logistic(np.zeros((len(good), 1)), good, 1.0)[0], [])
    return RuleModel(base, tuple((rule, float(w)) for rule, w in zip(rules, weights, strict=True) if w))


def learn_quality(docs: DataFrame, labels: DataFrame, text: str = "text", sample: int = 8000) -> RuleModel:
    """A model from ``labels`` (``doc_id``, ``quality`` 0 or 1) of ``docs``; rows without text or label teach nothing.

    ``docs`` has each id once. At most ``sample`` labels are used, drawn by hash. That bounds the memory of the driver and what is
    broadcast to find their texts.
    """
    drawn = labels.where("quality in (0, 1) and doc_id is not null").select("doc_id", "quality")
    drawn = written(drawn.orderBy(F.xxhash64("doc_id", F.lit("sample")), "quality").limit(sample), "labels")
    rows = docs.select("doc_id", text).join(F.broadcast(drawn), "doc_id").where(F.col(text).isNotNull())
    rows = sorted(map(tuple, rows.select(statistics(text).alias("s"), "quality").select("s.*", "quality").collect()))
    rows = np.array(rows, float).reshape(-1, len(STATISTICS) + 1)
    return fit_rules(rows[:, :-1], rows[:, -1])


def score_quality(docs: DataFrame, model: RuleModel, text: str = "text") -> DataFrame:
    """Adds ``score``, the chance that a text is good, replacing a column of that name.

    Null texts are scored like empty ones. Repeated rows score alike.
    """
    return docs.withColumn("_statistics", statistics(text)).withColumn("score", model.score(F.col("_statistics"))).drop("_statistics")


def document_quality(spark: SparkSession, root: str, good_from: float = 0.3) -> DataFrame:
    """The quality of every document, learnt from four fifths of the labels; ``held_out`` marks the others."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0
    docs = table(spark, root, "documents").select("doc_id", "text")
    model = learn_quality(docs, table(spark, root, "labels").where(~held_out))
    scored = score_quality(docs, model).withColumn("held_out", held_out)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= good_from).cast("int").alias("predicted"))
