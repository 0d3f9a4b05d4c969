"""Turns crawled documents into training sequences, stage by stage.

Each stage takes what its predecessor kept and is written before the next one reads it. All stages take tables with
nulls in any column, more columns of any name, and no rows; all but the last return the columns they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesgrid.llm.decontamination import contaminated
from salesgrid.llm.languages import identify, learn_languages
from salesgrid.llm.line_duplicates import drop_repeated_lines
from salesgrid.llm.near_duplicates import near_duplicates
from salesgrid.llm.packing import pack, vocabulary_path
from salesgrid.llm.tables import table, written


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents whose language can't be told; fills in languages that were missing.

    Texts that are null or hold no letter go. Repeated rows are judged alike.
    """
    rows = docs.select(F.struct("*").alias("row"), "text")
    told = identify(rows, learn_languages(docs)).where("not rejected")
    lang = F.coalesce("row.lang", "lang_pred").alias("lang")
    return told.select(*(lang if c == "lang" else F.col("row").getField(c).alias(c) for c in docs.columns))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cuts passages that an earlier document has; documents of which nothing is left go.

    Null texts stay, and repeated rows stay alike.
    """
    cut = drop_repeated_lines(docs).where("lines_removed = 0 or trim(text) <> ''")
    length = F.when(F.col("lines_removed") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return cut.withColumn("n_chars", length).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps the first document of each group of near duplicates.

    Rows are told apart by id and text. Of rows that repeat both, one stays; rows that share only their id are judged each
    by its own text. Texts that are null or have no words are duplicates of nothing else.
    """
    key = ["doc_id", "text_hash"]
    rows = docs.select(F.struct("*").alias("row"), "doc_id", F.xxhash64("text").alias("text_hash"))
    dropped = written(near_duplicates(docs).where("not kept").select(*key).distinct(), "dropped")
    repeated = rows.where("doc_id is not null").groupBy(*key).agg(F.count("*").alias("n")).where("n > 1").select(*key)
    repeated = written(repeated.join(dropped, key, "left_anti"), "repeated")
    once = rows.join(dropped.union(repeated), key, "left_anti")
    return once.unionByName(rows.join(repeated, key, "left_semi").dropDuplicates(key)).select("row.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents that hold a passage of the benchmark, with every row of their id."""
    leaks = contaminated(docs, table(spark, root, "benchmark")).select("doc_id").distinct()
    return docs.join(written(leaks, "leaks"), "doc_id", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Gives every token of the remaining documents its place in a training sequence; see ``pack``."""
    return pack(docs, vocabulary_path())


STAGES = [
    ("language", keep_known_languages),
    ("repeated passages", cut_repeated_passages),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Applies all stages to the documents under ``root``."""
    docs = table(spark, root, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
