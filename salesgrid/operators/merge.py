"""Keyed merges: the last row in a given order wins, nulls included.

Stored tables in this library are the result of replaying every extracted row, in
source order, as an upsert on the table's natural key. Instead of replaying row by
row, one aggregation picks per key the greatest row by the order columns:
``max_by(struct(values), struct(order))``. ``max_by`` is a declarative aggregate,
so Spark combines partial results before the shuffle and a hot key never ships
more than one partial row per task. Insert-only columns keep the value of the
earliest row (``min_by``). The merge is idempotent: merging the same rows again, in
any order or with repeated rows, gives the same table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _order_struct(order: Sequence[str | Column]) -> Column:
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    return F.struct(*[c.alias(f"o{i}") for i, c in enumerate(cols)])


def upsert(
    rows: DataFrame,
    key: Sequence[str],
    values: Sequence[str],
    order: Sequence[str | Column],
    insert_only: Sequence[str] = (),
) -> DataFrame:
    """One row per ``key``: ``values`` from the last row by ``order``, ``insert_only`` from the first.

    ``order`` must be a total order of the rows of a key (end it with a unique id) so
    that the winner does not depend on partitioning.
    """
    o = _order_struct(order)
    aggs = [F.max_by(F.struct(*[F.col(v) for v in values]), o).alias("_last")]
    if insert_only:
        aggs.append(F.min_by(F.struct(*[F.col(v) for v in insert_only]), o).alias("_first"))
    merged = rows.groupBy(*key).agg(*aggs)
    out = [F.col(k) for k in key]
    out += [F.col(f"_last.{v}").alias(v) for v in values]
    out += [F.col(f"_first.{v}").alias(v) for v in insert_only]
    return merged.select(*out)


def keep_latest(rows: DataFrame, key: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """Whole rows, one per ``key`` (the greatest by ``order``); rows with a null key part all stay."""
    has_null = F.lit(False)
    for k in key:
        has_null = has_null | F.col(k).isNull()
    nulls = rows.filter(has_null)
    cols = rows.columns
    o = _order_struct(order)
    winners = (
        rows.filter(~has_null)
        .groupBy(*key)
        .agg(F.max_by(F.struct(*[F.col(c) for c in cols]), o).alias("_row"))
        .select("_row.*")
    )
    return winners.unionByName(nulls)


def round_half_up(col: Column, precision: int, scale: int) -> Column:
    """Decimal rounding half away from zero, as a stored NUMERIC(p, s) column does."""
    exact = col.try_cast(f"decimal(38,{scale + 9})")
    return F.round(exact, scale).try_cast(f"decimal({precision},{scale})")
