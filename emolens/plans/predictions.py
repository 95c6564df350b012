"""Jobs over the prediction log: counters, daily trend, latency returned, drift sample."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emolens.operators import predictions as ops
from emolens.session import table_path
from emolens.sources.prediction_log import scan_prediction_log as read_log


def prediction_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The prediction log of ``tables_dir`` (missing reads as empty)."""
    return read_log(spark, table_path(tables_dir, "predictions"))


def scan_prediction_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log with its fixed schema; a missing log reads as empty."""
    return prediction_log(spark, tables_dir)


def predictions_by_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct predictions per predicted class name (the per-label counter)."""
    return ops.predictions_by_label(prediction_log(spark, tables_dir))


def total_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct predictions in the log."""
    return ops.total_predictions(prediction_log(spark, tables_dir))


def latest_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest 1,000 predictions by id: the current sample for drift detection."""
    return ops.latest_by_id(prediction_log(spark, tables_dir))


def daily_label_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each predicted class per UTC day."""
    return ops.daily_label_shares(prediction_log(spark, tables_dir))


def response_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged latency and the two-decimal latency returned to the caller, per id."""
    return ops.response_latency(prediction_log(spark, tables_dir))


def repeated_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 most repeated request texts of the log (by hash) and their share of predictions."""
    return ops.repeated_texts(prediction_log(spark, tables_dir))


# Reference SQL (DuckDB dialect, over a ``predictions`` view).
PREDICTIONS_BY_LABEL_SQL = "SELECT label, CAST(count(DISTINCT id) AS BIGINT) AS n FROM predictions GROUP BY label"
TOTAL_PREDICTIONS_SQL = "SELECT CAST(count(DISTINCT id) AS BIGINT) AS n FROM predictions"
LATEST_PREDICTIONS_SQL = "SELECT DISTINCT id, label_id FROM predictions ORDER BY id DESC LIMIT 1000"
DAILY_LABEL_SHARES_SQL = """
WITH d AS (SELECT DISTINCT id, CAST(timezone('UTC', ts) AS DATE) AS day, label_id, label FROM predictions),
c AS (SELECT day, label_id, min(label) AS label, CAST(count(*) AS BIGINT) AS n FROM d GROUP BY day, label_id)
SELECT day, label_id, label, n, n / sum(n) OVER (PARTITION BY day) AS share FROM c
"""
SCAN_PREDICTION_LOG_SQL = "SELECT id, ts, text_hash, label, label_id, latency_ms FROM predictions"

REPEATED_TEXTS_SQL = """
WITH d AS (SELECT DISTINCT id, text_hash FROM predictions),
c AS (SELECT text_hash, CAST(count(*) AS BIGINT) AS n FROM d GROUP BY text_hash)
SELECT text_hash, n, n / (SELECT sum(n) FROM c) AS share FROM c ORDER BY n DESC, text_hash LIMIT 100
"""
