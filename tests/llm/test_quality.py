import numpy as np
from pyspark.sql import functions as F

from salesgrid.llm.quality import document_quality, learn_quality, score_quality


def corpus(spark, n=400):
    rng = np.random.default_rng(4)
    rows = []
    for i in range(n):
        words = ["".join(rng.choice(list("abcdefgh"), rng.integers(2, 8))) for _ in range(rng.integers(20, 80))]
        bad = i % 4 == 0
        rows.append((i, " | ".join(words) if bad and i % 8 else "!! ".join(words).upper() if bad else " ".join(words) + ".", int(not bad)))
    return spark.createDataFrame(rows, "doc_id long, text string, quality int")


def test_learns_readable_rules(spark):
    docs = corpus(spark)
    model = learn_quality(docs.where("doc_id < 300"), docs.select("doc_id", "quality"))
    assert 0 < len(model.weights) < 200
    out = score_quality(docs.where("doc_id >= 300"), model).collect()
    assert np.mean([(r.score > 0.5) == bool(r.quality) for r in out]) > 0.97


def test_odd_texts_and_labels(spark):
    docs = corpus(spark, 80).union(spark.createDataFrame([(900, None, 1), (901, "", 0), (902, " ", 1), (0, "again", 1)], "doc_id long, text string, quality int"))
    labels = docs.select("doc_id", F.when(F.col("doc_id") != 5, F.col("quality")).alias("quality"))
    model = learn_quality(docs, labels)
    odd = spark.createDataFrame([(None, "x"), ("", "x"), ("word " * 500_000, "x"), ("???", "x")], "text string, score string")
    assert all(0 <= r.score <= 1 for r in score_quality(odd, model).collect())
    untaught = learn_quality(docs, labels.limit(0))
    assert {r.score for r in score_quality(odd, untaught).collect()} == {0.5}
    one_sided = learn_quality(docs, labels.where("quality = 1"))
    assert all(r.score > 0.9 for r in score_quality(odd, one_sided).collect())


def test_held_out_accuracy(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    judged = document_quality(spark, root).join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id").where("held_out")
    right = judged.groupBy("quality").agg(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).collect()
    assert all(share > 0.85 for _, share in right)
