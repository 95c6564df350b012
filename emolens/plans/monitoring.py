"""Dashboard jobs: request metrics of the scoring endpoint and rates of scraped counters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emolens.operators import counters as cnt
from emolens.operators import reconcile
from emolens.operators import requests as req
from emolens.plans.predictions import prediction_log
from emolens.session import table_path


def http_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The HTTP request table."""
    return spark.read.parquet(table_path(tables_dir, "http_requests"))


def metric_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scraped metric samples."""
    return spark.read.parquet(table_path(tables_dir, "metric_samples"))


def failed_predict_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scoring-endpoint requests with a status outside 2xx."""
    return req.failed_requests(http_requests(spark, tables_dir))


def latency_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative duration buckets of scoring requests per 5-minute window."""
    return req.latency_histogram(http_requests(spark, tables_dir))


def latency_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """p50 and p95 interpolated from the latency buckets per 5-minute window."""
    return req.latency_quantiles(req.latency_histogram(http_requests(spark, tables_dir)))


def latency_quantiles_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact p50 and p95 of scoring-request durations per 5-minute window."""
    return req.latency_quantiles_exact(http_requests(spark, tables_dir))


def latency_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate p50 and p95 per instance and hour, rank error well under 1%."""
    return req.latency_quantiles_approx(http_requests(spark, tables_dir))


def request_throughput(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scoring requests per second by status class per 5-minute window."""
    return req.request_throughput(http_requests(spark, tables_dir))


def error_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed share of scoring requests per 5-minute window."""
    return req.error_ratio(http_requests(spark, tables_dir))


def moving_request_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scoring endpoint's metrics over five minutes, renewed every 15 seconds."""
    return req.moving_request_metrics(http_requests(spark, tables_dir))


def instance_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests, error ratio and p95 of the scoring endpoint per serving instance and 5-minute window."""
    return req.instance_health(http_requests(spark, tables_dir))


def daily_latency_objective(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day, the share of scoring requests slower than 1 s and whether 99% stayed under it."""
    return req.daily_latency_objective(http_requests(spark, tables_dir))


def counter_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-second increase of every scraped counter series per 5-minute window."""
    return cnt.counter_rate(metric_samples(spark, tables_dir))


def target_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every outage of each scraped target, with the requests its instance served meanwhile."""
    return cnt.target_outages(metric_samples(spark, tables_dir), http_requests(spark, tables_dir))


def latest_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest up/down state of each scraped target."""
    return cnt.latest_status(metric_samples(spark, tables_dir))


def label_rate_from_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predictions per second by class per window from the per-label counters."""
    samples = metric_samples(spark, tables_dir).filter("metric = 'predictions_by_label_total'")
    return cnt.label_rate(cnt.counter_rate(samples))


def histogram_quantiles_from_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """p50 and p95 of scoring latency per window from the scraped bucket counters."""
    samples = metric_samples(spark, tables_dir).filter("metric = 'http_request_duration_seconds_bucket'")
    return cnt.histogram_quantiles(cnt.counter_rate(samples))


def error_ratio_from_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed share of scoring requests per window from the scraped request counters."""
    samples = metric_samples(spark, tables_dir).filter("metric = 'http_requests_total'")
    return cnt.error_ratio_from_counters(cnt.counter_rate(samples))


def throughput_from_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scoring requests per second by status class per window from the scraped counters."""
    samples = metric_samples(spark, tables_dir).filter("metric = 'http_requests_total'")
    return cnt.throughput_from_counters(cnt.counter_rate(samples))


def reconcile_serving_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answered requests, prediction-log rows and class counters side by side per UTC hour, to find lost log rows."""
    log = prediction_log(spark, tables_dir)
    return reconcile.reconcile_serving_records(http_requests(spark, tables_dir), log, metric_samples(spark, tables_dir))


# Reference SQL (DuckDB dialect, over views of the tables).
_PREDICT_SQL = """
SELECT DISTINCT request_id, ts, instance, status, duration_s,
       to_timestamp(floor(epoch(ts) / 300) * 300) AS window_start
FROM http_requests WHERE handler = '/predict'
"""

FAILED_PREDICT_REQUESTS_SQL = f"SELECT request_id, ts, status FROM ({_PREDICT_SQL}) WHERE status NOT BETWEEN 200 AND 299"

LATENCY_HISTOGRAM_SQL = f"""
SELECT window_start,
       CAST(count(*) FILTER (WHERE duration_s <= 0.1) AS BIGINT) AS le_0_1,
       CAST(count(*) FILTER (WHERE duration_s <= 0.5) AS BIGINT) AS le_0_5,
       CAST(count(*) FILTER (WHERE duration_s <= 1.0) AS BIGINT) AS le_1,
       CAST(count(*) AS BIGINT) AS le_inf
FROM ({_PREDICT_SQL}) GROUP BY window_start
"""


def _quantile_sql(q: float) -> str:
    r = f"({q} * le_inf)"
    return (
        f"CASE WHEN le_0_1 >= {r} THEN 0.1 * {r} / le_0_1 "
        f"WHEN le_0_5 >= {r} THEN 0.1 + 0.4 * ({r} - le_0_1) / (le_0_5 - le_0_1) "
        f"WHEN le_1 >= {r} THEN 0.5 + 0.5 * ({r} - le_0_5) / (le_1 - le_0_5) ELSE 1.0 END"
    )


LATENCY_QUANTILES_SQL = f"SELECT window_start, {_quantile_sql(0.5)} AS p50, {_quantile_sql(0.95)} AS p95 FROM ({LATENCY_HISTOGRAM_SQL})"

LATENCY_QUANTILES_EXACT_SQL = f"""
SELECT window_start, CAST(count(*) AS BIGINT) AS n, quantile_cont(duration_s, 0.5) AS p50,
       quantile_cont(duration_s, 0.95) AS p95
FROM ({_PREDICT_SQL}) GROUP BY window_start
"""

REQUEST_THROUGHPUT_SQL = f"""
SELECT window_start, left(CAST(status AS VARCHAR), 1) || 'xx' AS status, CAST(count(*) AS BIGINT) AS n, count(*) / 300.0 AS rps
FROM ({_PREDICT_SQL}) GROUP BY ALL
"""

ERROR_RATIO_SQL = f"""
SELECT window_start, CAST(count(*) AS BIGINT) AS n,
       CAST(count(*) FILTER (WHERE status NOT BETWEEN 200 AND 299) AS BIGINT) AS errors,
       count(*) FILTER (WHERE status NOT BETWEEN 200 AND 299) / count(*) AS error_ratio
FROM ({_PREDICT_SQL}) GROUP BY window_start
"""

COUNTER_RATE_SQL = """
WITH s AS (
  SELECT metric, job, instance, handler, status, le, label, ts,
         to_timestamp(floor(epoch(ts) / 300) * 300) AS window_start, max(value) AS value
  FROM metric_samples WHERE metric <> 'up' AND CAST(value AS VARCHAR) <> 'nan' GROUP BY ALL),
d AS (
  SELECT *, lag(value) OVER (PARTITION BY metric, job, instance, handler, status, le, label, window_start ORDER BY ts) AS prev
  FROM s),
g AS (
  SELECT metric, job, instance, handler, status, le, label, window_start, count(*) AS n,
         coalesce(sum(CASE WHEN prev IS NULL THEN NULL WHEN value >= prev THEN value - prev ELSE value END), 0) AS increase,
         epoch(max(ts)) - epoch(min(ts)) AS span
  FROM d GROUP BY ALL)
SELECT metric, job, instance, handler, status, le, label, window_start, increase, increase / span AS rate
FROM g WHERE n >= 2
"""

LATEST_STATUS_SQL = """
SELECT job, instance, max(ts) AS ts, arg_max(value, ts) AS value,
       CASE arg_max(value, ts) WHEN 1 THEN 'UP' WHEN 0 THEN 'DOWN' END AS state
FROM metric_samples WHERE metric = 'up' AND CAST(value AS VARCHAR) <> 'nan' GROUP BY job, instance
"""

LABEL_RATE_FROM_COUNTERS_SQL = f"""
SELECT label, window_start, sum(increase) AS increase, sum(rate) AS rate
FROM ({COUNTER_RATE_SQL}) WHERE metric = 'predictions_by_label_total' GROUP BY label, window_start
"""

ERROR_RATIO_FROM_SAMPLES_SQL = f"""
WITH a AS (
  SELECT window_start, sum(increase) AS total, coalesce(sum(increase) FILTER (WHERE status <> '2xx'), 0) AS errors
  FROM ({COUNTER_RATE_SQL}) WHERE metric = 'http_requests_total' AND handler = '/predict' GROUP BY window_start)
SELECT window_start, total, errors, errors / total AS error_ratio FROM a WHERE total > 0
"""

THROUGHPUT_FROM_SAMPLES_SQL = f"""
SELECT window_start, status, sum(rate) AS rate
FROM ({COUNTER_RATE_SQL}) WHERE metric = 'http_requests_total' AND handler = '/predict' GROUP BY window_start, status
"""

HISTOGRAM_QUANTILES_FROM_SAMPLES_SQL = f"""
WITH b AS (
  SELECT window_start,
         sum(increase) FILTER (WHERE le = '0.1') AS c1, sum(increase) FILTER (WHERE le = '0.5') AS c2,
         sum(increase) FILTER (WHERE le = '1.0') AS c3, sum(increase) FILTER (WHERE le = '+Inf') AS c4
  FROM ({COUNTER_RATE_SQL})
  WHERE metric = 'http_request_duration_seconds_bucket' AND handler = '/predict' GROUP BY window_start),
m AS (
  SELECT window_start, c1 AS le_0_1, greatest(c1, c2) AS le_0_5, greatest(c1, c2, c3) AS le_1,
         greatest(c1, c2, c3, c4) AS le_inf
  FROM b WHERE c1 IS NOT NULL AND c2 IS NOT NULL AND c3 IS NOT NULL AND c4 IS NOT NULL)
SELECT window_start, {_quantile_sql(0.5)} AS p50, {_quantile_sql(0.95)} AS p95 FROM m WHERE le_inf > 0
"""

INSTANCE_HEALTH_SQL = f"""
WITH a AS (
  SELECT instance, window_start, CAST(count(*) AS BIGINT) AS n,
         CAST(count(*) FILTER (WHERE status NOT BETWEEN 200 AND 299) AS BIGINT) AS errors,
         count(*) FILTER (WHERE duration_s <= 0.1) AS le_0_1, count(*) FILTER (WHERE duration_s <= 0.5) AS le_0_5,
         count(*) FILTER (WHERE duration_s <= 1.0) AS le_1, count(*) AS le_inf
  FROM ({_PREDICT_SQL}) GROUP BY instance, window_start)
SELECT instance, window_start, n, errors, errors / n AS error_ratio, {_quantile_sql(0.95)} AS p95 FROM a
"""

STREAM_REQUEST_METRICS_SQL = f"""
SELECT e.window_start, e.n, e.errors, e.error_ratio, q.p50, q.p95
FROM ({ERROR_RATIO_SQL}) AS e JOIN ({LATENCY_QUANTILES_SQL}) AS q USING (window_start)
"""

DAILY_LATENCY_OBJECTIVE_SQL = f"""
WITH d AS (
  SELECT CAST(timezone('UTC', ts) AS DATE) AS day, CAST(count(*) AS BIGINT) AS n,
         CAST(count(*) FILTER (WHERE duration_s > 1.0) AS BIGINT) AS slow
  FROM ({_PREDICT_SQL}) GROUP BY 1)
SELECT day, n, slow, slow / n AS slow_share, 1 - slow / n >= 0.99 AS met FROM d
"""

TARGET_OUTAGES_SQL = """
WITH ups AS (SELECT job, instance, ts, max(value) = 0 AS down FROM metric_samples
             WHERE metric = 'up' AND CAST(value AS VARCHAR) <> 'nan' GROUP BY job, instance, ts),
runs AS (SELECT *, min(CASE WHEN NOT down THEN ts END) OVER (
           PARTITION BY job, instance ORDER BY ts ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS up_again FROM ups),
outages AS (SELECT job, instance, up_again, min(ts) AS down_from, count(*) AS samples FROM runs WHERE down GROUP BY ALL)
SELECT job, o.instance, down_from, up_again, samples, count(DISTINCT request_id) AS requests
FROM outages o LEFT JOIN http_requests r
  ON r.instance = o.instance AND r.ts >= o.down_from AND (o.up_again IS NULL OR r.ts < o.up_again)
GROUP BY ALL
"""

MOVING_REQUEST_METRICS_SQL = f"""
WITH starts AS (
  SELECT r.*, to_timestamp(15 * (CAST(floor(epoch(ts) / 15) AS BIGINT) - back)) AS start
  FROM ({_PREDICT_SQL}) r, range(20) AS before(back)),
counts AS (
  SELECT start AS window_start, count(*) AS n, count(*) FILTER (WHERE status BETWEEN 200 AND 299) / 300 AS rps_2xx,
         count(*) FILTER (WHERE status BETWEEN 400 AND 499) / 300 AS rps_4xx, count(*) FILTER (WHERE status BETWEEN 500 AND 599) / 300 AS rps_5xx,
         count(*) FILTER (WHERE status NOT BETWEEN 200 AND 299) / count(*) AS error_ratio, count(*) FILTER (WHERE duration_s <= 0.1) AS le_0_1,
         count(*) FILTER (WHERE duration_s <= 0.5) AS le_0_5, count(*) FILTER (WHERE duration_s <= 1.0) AS le_1, count(*) AS le_inf
  FROM starts GROUP BY start)
SELECT window_start, n, rps_2xx, rps_4xx, rps_5xx, error_ratio, {_quantile_sql(0.5)} AS p50, {_quantile_sql(0.95)} AS p95 FROM counts
"""

STREAM_DASHBOARD_SQL = f"""
WITH rps AS (SELECT window_start, sum(rate) AS rps FROM ({THROUGHPUT_FROM_SAMPLES_SQL}) GROUP BY ALL),
errors AS (SELECT window_start, error_ratio FROM ({ERROR_RATIO_FROM_SAMPLES_SQL})),
latency AS ({HISTOGRAM_QUANTILES_FROM_SAMPLES_SQL}),
answers AS (SELECT window_start, sum(increase) AS predictions FROM ({LABEL_RATE_FROM_COUNTERS_SQL}) GROUP BY ALL)
SELECT window_start, rps, error_ratio, p50, p95, predictions
FROM rps FULL JOIN errors USING (window_start) FULL JOIN latency USING (window_start) FULL JOIN answers USING (window_start)
"""

RECONCILE_SERVING_RECORDS_SQL = """
WITH samples AS (
  SELECT metric, job, instance, handler, status, le, label, ts, max(value) AS value FROM metric_samples
  WHERE metric = 'predictions_by_label_total' AND CAST(value AS VARCHAR) <> 'nan' GROUP BY ALL),
pairs AS (
  SELECT ts, value, lag(value) OVER (PARTITION BY metric, job, instance, handler, status, le, label ORDER BY ts) AS before FROM samples),
records AS (
  SELECT ts, 0 AS answered, 0 AS logged, CASE WHEN value >= before THEN value - before ELSE value END AS counted
  FROM pairs WHERE before IS NOT NULL
  UNION ALL SELECT ts, 1, 0, NULL
  FROM (SELECT DISTINCT request_id, ts FROM http_requests WHERE handler = '/predict' AND status BETWEEN 200 AND 299)
  UNION ALL SELECT ts, 0, 1, NULL FROM (SELECT DISTINCT id, ts FROM predictions))
SELECT to_timestamp(floor(epoch(ts) / 3600) * 3600) AS hour_start, CAST(sum(answered) AS BIGINT) AS answered,
       CAST(sum(logged) AS BIGINT) AS logged, sum(counted) AS counted, CAST(sum(answered) - sum(logged) AS BIGINT) AS unlogged
FROM records GROUP BY 1
"""
