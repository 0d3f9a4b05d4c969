"""Article images sent to an image-reading model, one answer per image.

The model is a caller-supplied function ``(image bytes, media type) -> answer text``.
Requests are built natively (article images joined to the landed image files by file
name, the latest download of each file), and the function runs once per image inside
``mapInPandas``: a failure, an empty file or a missing file affects that image only and
becomes an ``error`` row. Answers are written out before they are used, because a
retried task would otherwise ask the model again.

Where answers are kept by the hash of an image, it is sent only once, under whatever addresses it is found.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesgrid.operators.files import file_manifest, file_name_in, media_type

IMAGES_DIR = "/landing/images/"
ANSWER_SCHEMA = T.StructType([
    T.StructField("image_url", T.StringType()),
    T.StructField("article_url", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("response", T.StringType()),
    T.StructField("error", T.StringType()),
])

#: An answer kept by the bytes it was given for. Failed calls have an ``error`` and no ``reply``.
REPLIES = "image_hash string, recorded_at timestamp, reply string, error string"

Extractor = Callable[[bytes, str], str]


def no_model(content: bytes, media_type: str) -> str:
    """The extractor used when no model is configured: every image becomes an error row."""
    raise RuntimeError("no image model configured")


def image_requests(images: DataFrame, binary_files: DataFrame) -> DataFrame:
    """One request per distinct image URL: its first article, media type and the bytes of the latest download."""
    manifest = file_manifest(binary_files).filter(F.col("path").contains(IMAGES_DIR))
    latest = manifest.groupBy(F.substring_index("path", "/", -1).alias("name")).agg(
        F.max_by(F.struct("path", "modification_time", "media_type"),
                 F.struct("modification_time", "path")).alias("w"))
    keyed = latest.select("name", F.col("w.path").alias("path"), F.col("w.modification_time").alias("modification_time"),
                          F.col("w.media_type").alias("media_type"))
    files = binary_files.select("path", "modification_time", "content").join(keyed, ["path", "modification_time"])
    firsts = images.groupBy("image_url").agg(
        F.min_by(F.struct(F.col("url").alias("article_url"), "image_filename"),
                 F.struct("fetched_at", "article_page_id", "image_order")).alias("w"))
    wanted = firsts.select("image_url", "w.article_url", F.col("w.image_filename").alias("name"))
    return wanted.join(files.dropDuplicates(["name"]), "name", "left").select(
        "image_url", "article_url", "media_type", "content")


def ask_model(requests: DataFrame, extractor: Extractor = no_model) -> DataFrame:
    """Applies ``extractor`` to each request; failures become error rows and the batch goes on."""
    def run(batches):
        for pdf in batches:
            answers, errors, stamps = [], [], []
            for content, media in zip(pdf["content"], pdf["media_type"]):
                stamps.append(dt.datetime.now(dt.timezone.utc))
                if content is None or len(content) == 0:
                    answers.append(None)
                    errors.append("image file missing or empty")
                    continue
                try:
                    answers.append(extractor(bytes(content), media or "image/png"))
                    errors.append(None)
                except Exception as exc:
                    answers.append(None)
                    errors.append(f"{type(exc).__name__}: {exc}")
            yield pd.DataFrame({"image_url": pdf["image_url"], "article_url": pdf["article_url"],
                                "requested_at": stamps, "response": answers, "error": errors})

    return requests.mapInPandas(run, ANSWER_SCHEMA)


def latest_images(image_files: DataFrame) -> DataFrame:
    """Each image address with the hash of its latest download that isn't empty, if there is one."""
    usable = F.length("content") > 0
    order = F.when(usable, F.struct("downloaded_at", "image_file_id"))
    return image_files.select("image_url", F.when(usable, F.sha2("content", 256)).alias("image_hash"), order.alias("order")).groupBy(
        "image_url").agg(F.max_by("image_hash", "order").alias("image_hash"))


def best_replies(replies: DataFrame) -> DataFrame:
    """One answer per image: the latest that has text, else the latest failure."""
    return replies.groupBy("image_hash").agg(F.max_by(
        F.struct("recorded_at", "reply", "error"), F.struct(F.col("reply").isNotNull(), "recorded_at", "reply", "error")).alias("best")
    ).select("image_hash", "best.*")


def unanswered_images(image_files: DataFrame, images: DataFrame, replies: DataFrame) -> DataFrame:
    """The content of each of ``images`` (``image_hash``) that has no answer yet; failed calls are tried again."""
    answered = replies.where("reply is not null").select("image_hash")
    wanted = images.where("image_hash is not null").select("image_hash").distinct().join(answered, "image_hash", "left_anti")
    named = image_files.select(
        F.sha2("content", 256).alias("image_hash"), media_type(file_name_in(F.col("image_url"))).alias("media_type"), "content")
    return named.join(wanted, "image_hash", "left_semi").dropDuplicates(["image_hash"])


def ask_by_hash(images: DataFrame, extractor: Extractor) -> DataFrame:
    """An answer or error for each row of ``images`` (``image_hash``, ``media_type``, ``content``)."""
    requests = images.select(F.col("image_hash").alias("image_url"), F.lit(None).cast("string").alias("article_url"), "media_type", "content")
    return ask_model(requests, extractor).select(
        F.col("image_url").alias("image_hash"), F.col("requested_at").alias("recorded_at"), F.col("response").alias("reply"), "error")
