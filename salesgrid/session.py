"""Spark session defaults and the shared folder used to cut lineage."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC timestamps, adaptive execution for skewed
# merges, and Arrow for the one Python pass over HTML.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}

#: Into how many partitions pages are dealt before their HTML is parsed. Unset, they are parsed where they were
#: read, which suits inputs of many files; a single small file would keep all but a few cores idle.
PARSE_PARTITIONS = "spark.salesgrid.parsePartitions"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "salesgrid") -> SparkSession:
    """A session with the defaults above; used by tests and local runs."""
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config(PARSE_PARTITIONS, str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", "8g")
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder that ``spark.checkpoint.dir`` names.

    Where it is unset, a session on one machine gets a fresh folder; a cluster has no folder that all its
    machines share by default, so there it is an error.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        current = spark.sparkContext._jsc.sc().getCheckpointDir()
        current = current.get() if current.isDefined() else None
    if not current and not re.match(r"local(\[[^-]|$)", spark.sparkContext.master):
        raise ValueError("spark.checkpoint.dir must name a folder that the driver and all executors share")
    if not current:
        current = tempfile.mkdtemp(prefix="salesgrid-ckpt-")
        spark.conf.set("spark.checkpoint.dir", current)
    spark.sparkContext.setCheckpointDir(current)
    return current


def shared_dir(spark: SparkSession, name: str) -> str:
    """A sub-folder of the checkpoint folder for written tables of one job run."""
    base = ensure_checkpoint_dir(spark)
    return os.path.join(base, name)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder so later steps do not recompute it."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def small_table(df: DataFrame) -> DataFrame:
    """``df`` as a Parquet table in the checkpoint folder, whose true size decides whether a join broadcasts it."""
    path = shared_dir(df.sparkSession, f"table-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
