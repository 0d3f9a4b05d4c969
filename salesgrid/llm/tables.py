"""Intermediate tables in the shared folder, written once and read back with pruned columns."""

from __future__ import annotations

import uuid

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesgrid.session import shared_dir


def new_folder(spark: SparkSession, name: str) -> str:
    """A path in the shared folder that no other run uses."""
    return shared_dir(spark, f"{name}-{uuid.uuid4().hex}")


#: For rows of megabytes. By default a hundred of them are held before their size is looked at, by writers and so by readers.
LARGE_ROWS = {"parquet.page.size.row.check.min": "1", "parquet.block.size": str(16 << 20)}


def written(df: DataFrame, name: str, compression: str = "snappy", **options: str) -> DataFrame:
    """``df`` as a Parquet table in the shared folder.

    The table cuts the lineage, survives lost executors, and tells the optimizer its true size, so that
    a later join broadcasts it only when it is small.
    """
    path = new_folder(df.sparkSession, name)
    df.write.options(**options).parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Keys with the most rows, which are looked up in a broadcast table.
HOT_KEYS = 1000


def look_up(rows: DataFrame, values: DataFrame, on: Sequence[str], weight: str, how: str = "inner") -> DataFrame:
    """``rows`` joined with ``values``, which has each key ``on`` once and in ``weight`` how many rows want it.

    The keys that most rows want are looked up in a broadcast table of ``HOT_KEYS`` rows. Any other key has at most a
    thousandth of all rows, so the merge of the rest has no hot key.
    """
    on = list(on)
    hot = F.broadcast(written(values.orderBy(F.desc(weight), *on).limit(HOT_KEYS).drop(weight), "hot-keys"))
    others = rows.join(hot.select(*on), on, "left_anti").join(values.drop(weight).hint("merge"), on, how)
    return rows.join(hot, on).unionByName(others)


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")
