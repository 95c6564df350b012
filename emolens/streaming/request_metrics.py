"""Streaming request metrics of the scoring endpoint, by 5-minute event-time window.

A 60-minute watermark bounds the state: request ids are deduplicated within
it, and windows older than it are finalized and dropped from the state.  The
query runs in update mode; each micro-batch's updated windows are written to
their own epoch folder (rewritten whole if the epoch is retried), and the
current value of a window is its row from the newest epoch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emolens.operators import requests as req
from emolens.session import fresh_path
from emolens.sources.streams import table_stream
from emolens.streaming.runner import drain
from emolens.streaming.updates import start_updates

WATERMARK = "60 minutes"


def window_counts(requests: DataFrame, watermark: str = WATERMARK) -> DataFrame:
    """Per window: requests, errors and cumulative latency buckets."""
    rows = (
        requests.filter(F.col("handler") == req.PREDICT_HANDLER)
        .select("request_id", "ts", "status", "duration_s")
        .withWatermark("ts", watermark)
        .dropDuplicatesWithinWatermark(["request_id"])
    )
    return rows.groupBy(F.window("ts", req.WINDOW).alias("w")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.count_if(~req.is_success(F.col("status"))).cast("bigint").alias("errors"),
        *[F.count_if(F.col("duration_s") <= b).cast("bigint").alias(f"c{i}") for i, b in enumerate(req.LATENCY_BOUNDS)],
    ).select(F.col("w.start").alias("window_start"), "n", "errors", "c0", "c1", "c2")


def start_request_metrics(requests: DataFrame, updates: str, checkpoint: str, available_now: bool = False):
    """Start keeping per-window request counts current; each micro-batch writes its updated windows."""
    return start_updates(window_counts(requests), updates, checkpoint, available_now)


def current_metrics(spark: SparkSession, updates: str) -> DataFrame:
    """Newest value of every window, with error ratio and bucket-interpolated p50 and p95."""
    rows = spark.read.parquet(updates)
    newest = rows.withColumn("_r", F.row_number().over(Window.partitionBy("window_start").orderBy(F.desc("epoch"))))
    latest = newest.filter("_r = 1")
    counts = [F.col("c0"), F.col("c1"), F.col("c2")]
    return latest.select(
        "window_start",
        "n",
        "errors",
        F.coalesce(F.try_divide(F.col("errors"), F.col("n")), F.lit(0.0)).alias("error_ratio"),
        req.bucket_quantile(0.5, counts, F.col("n")).alias("p50"),
        req.bucket_quantile(0.95, counts, F.col("n")).alias("p95"),
    )


def stream_request_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep request count, error ratio and latency quantiles per window current over the request stream."""
    run = fresh_path(spark, "request-metrics")
    drain(
        start_request_metrics(
            table_stream(spark, tables_dir, "http_requests"), f"{run}/updates", f"{run}/checkpoint", available_now=True
        )
    )
    return current_metrics(spark, f"{run}/updates")
