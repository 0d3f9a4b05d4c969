"""Image-model answers -> table grids.

An answer is JSON ``{"tables": [{"title", "headers", "rows"}]}``, sometimes wrapped in
a Markdown code fence. Only a strict JSON object counts (double quotes; no single
quotes); anything else gives no grids. The whole step is native: ``try_parse_json``
validates, variant extraction reads the optional keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesgrid.functions.grids import grid_csv
from salesgrid.functions.text import strip

IMAGE_CONFIDENCE = 0.85
FENCE = "```"


def unfence(text: Column) -> Column:
    """Drop a leading code-fence line, and the last line too when it is a closing fence."""
    t = strip(text)
    nl = F.instr(t, "\n")
    body = F.when(nl > 0, F.substring(t, nl + 1, 2**31 - 1)).otherwise(F.lit(""))
    last = F.regexp_extract(body, r"([^\n]*)$", 1)
    trimmed = F.when(strip(last) == FENCE, F.regexp_replace(body, r"\n?[^\n]*$", "")).otherwise(body)
    return F.when(t.startswith(FENCE), trimmed).otherwise(t)


def response_grids(image_responses: DataFrame) -> DataFrame:
    """One row per table of each answer: table_index, headers, rows, csv, method, confidence."""
    answers = image_responses.filter(F.col("response").isNotNull()).select(
        "response_id", "image_url", "article_url", "run_id", "requested_at", "response")
    # Parsed alone, an answer may be followed by more text; as the only element of a list it may not.
    listed = F.try_parse_json(F.concat(F.lit("["), unfence(F.col("response")), F.lit("]")))
    parsed = answers.withColumn("_l", listed).withColumn("_v", F.when(
        F.size(F.expr("try_variant_get(_l, '$', 'array<variant>')")) == 1, F.expr("try_variant_get(_l, '$[0]', 'variant')")))
    tables = F.expr("try_variant_get(_v, '$.tables', 'array<variant>')")
    exploded = parsed.select(
        "response_id", "image_url", "article_url", "run_id", "requested_at",
        F.posexplode(F.coalesce(tables, F.array().cast("array<variant>"))).alias("table_index", "_t"),
    )
    headers = F.coalesce(F.expr("try_variant_get(_t, '$.headers', 'array<string>')"), F.array().cast("array<string>"))
    rows = F.coalesce(F.expr("try_variant_get(_t, '$.rows', 'array<array<string>>')"),
                      F.array().cast("array<array<string>>"))
    out = exploded.select(
        "response_id", "image_url", "article_url", "run_id", "requested_at",
        F.col("table_index").cast("int").alias("table_index"), headers.alias("headers"), rows.alias("rows"),
    )
    return out.withColumn("csv", grid_csv(F.col("headers"), F.col("rows"))).withColumn(
        "method", F.lit("vision_llm")).withColumn("confidence", F.lit(IMAGE_CONFIDENCE).cast("decimal(3,2)"))
