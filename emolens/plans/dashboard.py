"""The API dashboard refresh: every panel in one job, as one long table.

Panels: latency p50/p95 (bucket interpolation), throughput by status class,
error ratio, predictions per label, total predictions and scrape target
status.  The request panels come from a single scan and one aggregation per
(window, status class); the per-window figures are derived from that small
table.  Output rows: (panel, window_start, series, value); ``window_start``
is null for panels without a time axis.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emolens.operators import counters as cnt
from emolens.operators import predictions as preds
from emolens.operators import requests as req
from emolens.plans.monitoring import http_requests, metric_samples
from emolens.plans.predictions import prediction_log

PANEL_COLUMNS = ["panel", "window_start", "series", "value"]


def _row(panel: str, window_col, series_col, value_col) -> F.Column:
    return F.struct(
        F.lit(panel).alias("panel"),
        (window_col if window_col is not None else F.lit(None).cast("timestamp")).alias("window_start"),
        (series_col if series_col is not None else F.lit(None).cast("string")).alias("series"),
        value_col.cast("double").alias("value"),
    )


def _rows(df: DataFrame, rows: F.Column) -> DataFrame:
    """Explode an array of panel structs into panel rows."""
    return df.select(F.explode(rows).alias("_p")).select("_p.*")


def request_panels(requests: DataFrame) -> DataFrame:
    """Latency p50/p95, throughput per status class and error ratio, from one scan and one aggregation.

    Rows are counted per (window, status class); a second, small aggregation
    per window keeps the per-class counts as an array (at most five status
    classes), and every panel row of the window is exploded from it.
    """
    rows = req.endpoint_requests(requests, columns=["ts", "status", "duration_s"])
    by_class = rows.groupBy(
        req.window_start(F.col("ts")).alias("window_start"), req.status_class(F.col("status")).alias("status")
    ).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(~req.is_success(F.col("status"))).alias("errors"),
        *[F.count_if(F.col("duration_s") <= b).alias(f"c{i}") for i, b in enumerate(req.LATENCY_BOUNDS)],
    )
    per_window = by_class.groupBy("window_start").agg(
        F.sum("n").alias("n"),
        F.sum("errors").alias("errors"),
        *[F.sum(f"c{i}").alias(f"c{i}") for i in range(len(req.LATENCY_BOUNDS))],
        F.collect_list(F.struct("status", "n")).alias("classes"),
    )
    counts = [F.col(f"c{i}") for i in range(len(req.LATENCY_BOUNDS))]
    w = F.col("window_start")
    throughput = F.transform(
        "classes", lambda c: _row("throughput_rps", w, c["status"], c["n"] / float(req.WINDOW_SECONDS))
    )
    fixed = F.array(
        _row("latency_p50", w, None, req.bucket_quantile(0.5, counts, F.col("n"))),
        _row("latency_p95", w, None, req.bucket_quantile(0.95, counts, F.col("n"))),
        _row("error_ratio", w, None, F.col("errors") / F.col("n")),
    )
    return _rows(per_window, F.concat(fixed, throughput))


def prediction_panels(log: DataFrame) -> DataFrame:
    """Predictions per label and their total, from one deduplication and one aggregation."""
    by_label = preds.predictions_by_label(log)
    # One row per predicted class name, bounded by the model's class
    # dictionary: a small table gathered into one array.
    summary = by_label.agg(F.collect_list(F.struct("label", "n")).alias("labels"), F.sum("n").alias("total"))
    per_label = F.transform("labels", lambda r: _row("predictions_by_label", None, r["label"], r["n"]))
    total = F.array(_row("total_predictions", None, None, F.coalesce(F.col("total"), F.lit(0))))
    return _rows(summary, F.concat(per_label, total))


def api_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All dashboard panels, refreshed from the request table, the prediction log and the scraped samples."""
    status = cnt.latest_status(metric_samples(spark, tables_dir))
    return (
        request_panels(http_requests(spark, tables_dir))
        .unionByName(prediction_panels(prediction_log(spark, tables_dir)))
        .unionByName(_rows(status, F.array(_row("target_status", F.col("ts"), F.concat_ws("/", "job", "instance"), F.col("value")))))
    )
