"""Dense 1-based sequence numbers over a whole table, computed without a single-task window.

The rows are range-partitioned on the order columns and written to the checkpoint
folder, so every later job sees the same buckets. Each bucket numbers its own rows;
the per-bucket counts (one row per bucket) give each bucket's offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesgrid.session import cut_lineage


def global_sequence(df: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """Adds ``name``: the 1-based rank of each row in ``order`` (which must be unique per row)."""
    parts = max(1, df.sparkSession.sparkContext.defaultParallelism)
    bucketed = cut_lineage(
        df.repartitionByRange(parts, *[F.col(c).asc_nulls_first() for c in order])
        .withColumn("_bucket", F.spark_partition_id())
    )
    counts = bucketed.groupBy("_bucket").count()
    offsets = counts.select(
        "_bucket",
        F.coalesce(
            F.sum("count").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    numbered = bucketed.withColumn(
        "_n", F.row_number().over(Window.partitionBy("_bucket").orderBy(*[F.col(c).asc_nulls_first() for c in order]))
    )
    # One row per bucket: bounded by the partition count, so broadcasting it is safe.
    return (
        numbered.join(F.broadcast(offsets), "_bucket")
        .withColumn(name, (F.col("_offset") + F.col("_n")).cast("long"))
        .drop("_bucket", "_offset", "_n")
    )
