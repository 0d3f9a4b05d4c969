"""The image-model step with a stand-in model defined here."""

import hashlib
import json
import os
import uuid

from salesgrid.operators import images as I
from salesgrid.plans import articles


def test_one_answer_per_image(spark, data_dir, tmp_path):
    def fake_model(content: bytes, media_type: str) -> str:
        # A stand-in for a hosted model, made up for this test: it reports what it was given.
        if media_type == "image/webp":
            raise ValueError("unsupported")
        return json.dumps({"tables": [], "bytes": len(content), "media_type": media_type})

    root = os.path.join(data_dir, "sf0.01")
    images = articles.article_images(spark, root)
    out = articles.image_model_extraction(spark, root, extractor=fake_model, out_dir=str(tmp_path)).collect()
    assert len(out) == images.select("image_url").distinct().count()
    assert len({r.image_url for r in out}) == len(out)
    for r in out:
        assert (r.response is None) != (r.error is None)
        if r.response is not None:
            assert json.loads(r.response)["bytes"] > 0


def test_no_image_is_sent_twice(spark, data_dir, tmp_path):
    root, sent = os.path.join(data_dir, "sf0.01"), tmp_path / "sent"
    sent.mkdir()

    def fake_model(content: bytes, media_type: str) -> str:
        # A stand-in for a hosted model, made up for this test: it leaves one file for each call.
        with open(sent / f"{hashlib.sha256(content).hexdigest()}-{uuid.uuid4().hex}", "w"):
            return "read"

    recorded = {r.image_hash for r in spark.read.parquet(f"{root}/recorded_replies.parquet").where("reply is not null").collect()}
    first = articles.image_answers(spark, root, fake_model, str(tmp_path / "answers"), portions=2).collect()
    asked = [name.split("-")[0] for name in os.listdir(sent)]
    assert len(asked) == len(set(asked)) and set(asked) == {r.image_hash for r in first if r.image_hash} - recorded != set()
    assert all((r.reply is None) == (r.image_hash is None) for r in first)
    again = articles.image_answers(spark, root, fake_model, str(tmp_path / "answers"), portions=2).collect()
    assert sorted(again) == sorted(first) and len(os.listdir(sent)) == len(asked)


def test_the_latest_download_and_the_latest_text_count(spark):
    files = spark.createDataFrame(
        [(1, "a", 1, b"old"), (2, "a", 2, b"new"), (3, "a", 3, b""), (4, "b", 1, b"")],
        "image_file_id long, image_url string, at long, content binary").selectExpr("*", "timestamp_seconds(at) as downloaded_at")
    assert {r.image_url: r.image_hash for r in I.latest_images(files).collect()} == {"a": hashlib.sha256(b"new").hexdigest(), "b": None}
    replies = spark.createDataFrame(
        [("x", 1, "first", None), ("x", 2, "second", None), ("x", 3, None, "busy"), ("y", 1, None, "busy")],
        "image_hash string, at long, reply string, error string").selectExpr("*", "timestamp_seconds(at) as recorded_at")
    assert {r.image_hash: (r.reply, r.error) for r in I.best_replies(replies).collect()} == {"x": ("second", None), "y": (None, "busy")}
