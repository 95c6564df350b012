"""Scoring requests into prediction-log rows.

The same transform serves batch tables and streams: validate the raw text,
classify the valid ones with a saved pipeline, hash the raw text and emit one
log row per valid request.  Rejected requests stay as rows with status 422
(``validate``) and are never scored or logged.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emolens.functions.labels import with_label_name
from emolens.functions.text import clean_text, is_blank_request, text_hash

ACCEPTED, REJECTED = 200, 422


def validate(requests: DataFrame, id_col: str = "request_id", text_col: str = "text") -> DataFrame:
    """Status per request: 422 for a missing, empty or whitespace-only text, else 200."""
    status = F.when(is_blank_request(F.col(text_col)), F.lit(REJECTED)).otherwise(F.lit(ACCEPTED))
    return requests.select(F.col(id_col), status.alias("status"))


def hash_texts(requests: DataFrame, id_col: str = "request_id", text_col: str = "text") -> DataFrame:
    """The stored hash of each request's raw text."""
    return requests.select(F.col(id_col), text_hash(F.col(text_col)).alias("text_hash"))


def score_requests(
    requests: DataFrame,
    model: PipelineModel,
    names: DataFrame,
    id_col: str = "request_id",
    ts_col: str = "ts",
    text_col: str = "text",
    clean: bool = False,
) -> DataFrame:
    """Prediction-log rows (id, ts, text_hash, label, label_id, latency_ms) for the valid requests.

    By default the model sees the raw text, as the endpoint does; with
    ``clean`` it sees the text cleaned like the training posts.  The hash is
    always of the raw text.  A per-request model time does not exist in a
    batch, so ``latency_ms`` is null here.
    """
    valid = requests.filter(~is_blank_request(F.col(text_col))).select(
        F.col(id_col).alias("id"), F.col(ts_col).alias("ts"), F.col(text_col).alias("raw_text")
    )
    model_input = clean_text(F.col("raw_text")) if clean else F.col("raw_text")
    scored = model.transform(valid.withColumn("text", model_input))
    hashed = scored.select("id", "ts", text_hash(F.col("raw_text")).alias("text_hash"), F.col("prediction").cast("int").alias("label_id"))
    return with_label_name(hashed, names).select("id", "ts", "text_hash", "label", "label_id", F.lit(None).cast("double").alias("latency_ms"))
