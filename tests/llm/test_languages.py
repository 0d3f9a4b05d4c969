import numpy as np
from pyspark.sql import functions as F

from salesgrid.llm.languages import document_languages, identify, learn_languages

WORDS = {"xx": "bala wuna tiko remu sado", "yy": "ëgrith sklorm brünt fjesk drömp", "zz": "qua oui eau aux ille"}


def texts(n, seed):
    rng = np.random.default_rng(seed)
    return [(" ".join(rng.choice(WORDS[lang].split(), 12)), lang) for lang in WORDS for _ in range(n)]


def test_tells_languages_apart_and_marks_texts_without_letters(spark):
    model = learn_languages(spark.createDataFrame([*texts(60, 1), ("???", "xx"), (None, "yy"), ("bala", None)], "text string, lang string"))
    assert model.languages == ("xx", "yy", "zz") and model.least <= 0.5
    rows = [*texts(20, 2), ("123 !?", "und"), ("", "und"), (None, "und"), ("BALA", "xx"), ("ë", "yy"), ("tiko remu " * 300_000, "xx")]
    out = identify(spark.createDataFrame(rows, "text string, score string"), model).collect()
    assert [r.lang_pred for r in out] == [lang for _, lang in rows]
    assert all(0 <= r.score <= 1 for r in out)
    assert all(r.rejected and r.score == 0 for r in out if r.lang_pred == "und")
    assert not any(r.rejected for r in out[:60])


def test_a_prediction_does_not_depend_on_its_neighbours(spark):
    model = learn_languages(spark.createDataFrame(texts(30, 3), "text string, lang string"))
    alone = identify(spark.createDataFrame([("wuna ba",)], "text string"), model).first()
    among = identify(spark.createDataFrame([("",), ("eau",), ("wuna ba",), ("oui",)], "text string").coalesce(1), model).collect()[2]
    assert abs(alone.score - among.score) < 1e-9


def test_nothing_to_learn_from(spark):
    model = learn_languages(spark.createDataFrame([], "text string, lang string"))
    out = identify(spark.createDataFrame([("bala",)], "text string"), model).first()
    assert (out.lang_pred, out.rejected) == ("und", True)


def test_held_out_accuracy(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    documents = spark.read.parquet(f"{root}/documents.parquet").where("lang is not null").select("doc_id", "lang")
    judged = document_languages(spark, root).where("held_out").join(documents, "doc_id")
    right, kept = judged.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.avg((~F.col("rejected")).cast("int"))).first()
    assert right > 0.98 and kept > 0.98
