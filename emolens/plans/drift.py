"""Drift jobs: processed-post labels (reference) against the newest predictions (current).

The daily drift job reads the processed table at any folder depth and the
prediction log, tests the label column, and stores the verdict as a JSON
document that the retraining gate reads back.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emolens.functions.labels import with_label_name
from emolens.functions.text import clean_text
from emolens.operators import drift as ops
from emolens.operators.cleaning import BATCH_MIN_LENGTH
from emolens.operators.predictions import distinct_by_id, latest_by_id
from emolens.plans.posts import PROCESSED_POSTS_SQL, processed_dir, processed_posts, read_label_names, read_processed, write_processed
from emolens.plans.training import KINDS, known_classes, metrics_frame, run_kinds
from emolens.plans.predictions import LATEST_PREDICTIONS_SQL, prediction_log
from emolens.session import shared_dir, table_path, work_path
from emolens.sources.verdict import read_gate, read_verdict, write_verdict
from emolens.functions.time import utc_day


def reference_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """True labels of the whole processed post table, as ``label_id``."""
    return processed_posts(spark, tables_dir).select(F.col("label").alias("label_id"))


def current_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted label ids of the newest 1,000 predictions."""
    return latest_by_id(prediction_log(spark, tables_dir)).select("label_id")


def histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aligned reference/current histogram of the label ids."""
    return ops.drift_histogram(reference_labels(spark, tables_dir), current_labels(spark, tables_dir))


def drift_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aligned counts and shares of each label id on the reference and current sides."""
    return histogram(spark, tables_dir).select(
        F.col("value").cast("int").alias("label_id"), "ref_n", "cur_n", "ref_share", "cur_share"
    )


def drift_wasserstein(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalized Wasserstein distance of the label ids; drift at 0.1 or more."""
    s = ops.summarize(histogram(spark, tables_dir))
    return s.select(*ops.wasserstein_columns(s))


def drift_jensen_shannon(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Jensen-Shannon distance of the label shares; drift at 0.1 or more."""
    s = ops.summarize(histogram(spark, tables_dir))
    return s.select(*ops.js_columns(s))


def drift_ks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-sample Kolmogorov-Smirnov test with the asymptotic p-value; drift at p <= 0.05."""
    s = ops.summarize(histogram(spark, tables_dir))
    return s.select(*ops.ks_columns(s))


def drift_chi_square(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chi-square test of current counts against scaled reference shares; drift at p < 0.05."""
    s = ops.summarize(histogram(spark, tables_dir))
    return s.select(*ops.chi_columns(s))


def column_drift(spark: SparkSession, tables_dir: str, method: str | None = None) -> DataFrame:
    """The label column's drift by the automatically chosen (or a forced) method."""
    s = ops.summarize(histogram(spark, tables_dir))
    return s.select(*ops.column_drift_columns("label_id", method))


def feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drift of the label mix, the text length and the model latency, and the verdict that their share gives.

    Labels and lengths of the processed posts are held against the newest
    predictions and the scoring requests, latency against that of all earlier
    predictions.  A column without values on one side is left out.
    """
    shared_dir(spark)
    log = prediction_log(spark, tables_dir)
    newest = latest_by_id(log, columns=("id", "label_id", "latency_ms")).checkpoint()
    earlier = distinct_by_id(log.select("id", "latency_ms")).join(newest.select("id"), "id", "left_anti")
    requests = spark.read.parquet(table_path(tables_dir, "score_requests"))
    lengths = requests.select(F.length(clean_text(F.col("text"))).alias("n")).filter(F.col("n") >= BATCH_MIN_LENGTH)
    posts = processed_posts(spark, tables_dir)
    hist = ops.column_histogram({
        "label_id": (posts.select("label"), newest.select("label_id")),
        "text_length": (posts.select("text_length"), lengths),
        "latency_ms": (earlier.select("latency_ms"), newest.select("latency_ms")),
    })
    found = ops.summarize_columns(hist).filter("n_ref > 0 AND n_cur > 0")
    tested = found.select("column", F.col("n_ref").alias("ref_n"), F.col("n_cur").alias("cur_n"), *ops.column_drift_columns("")[1:])
    share = F.avg(F.col("drifted").cast("double")).over(Window.partitionBy())
    return tested.withColumn("drift_share", share).withColumn("drift_detected", F.col("drift_share") >= ops.DRIFT_SHARE_THRESHOLD)


def verdict_of(reference: DataFrame, log: DataFrame) -> DataFrame:
    """Verdict of one label-column test of ``reference`` against the newest predictions of ``log``."""
    current = latest_by_id(log)
    n_current = current.limit(1).count()
    hist = ops.drift_histogram(reference, current.select("label_id"))
    s = ops.summarize(hist)
    return ops.drift_verdict(s.select(*ops.column_drift_columns("label_id")), n_current)


def drift_verdict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overall verdict: drifted share of tested columns against 0.3, or ``no_predictions``."""
    return verdict_of(reference_labels(spark, tables_dir), prediction_log(spark, tables_dir))


def verdict_path(spark: SparkSession, tables_dir: str) -> str:
    """Where the drift verdict of ``tables_dir`` is stored."""
    return work_path(spark, tables_dir, "drift", "verdict")


def run_drift_report(spark: SparkSession, tables_dir: str, processed: str | None = None) -> DataFrame:
    """The daily job: read the processed table (writing it first if absent), test, store the verdict."""
    folder = processed or processed_dir(spark, tables_dir)
    try:
        reference = read_processed(spark, folder)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err) and "UNABLE_TO_INFER_SCHEMA" not in str(err):
            raise
        folder, _, _ = write_processed(spark, tables_dir, folder)
        reference = read_processed(spark, folder)
    verdict = verdict_of(reference.select(F.col("label").alias("label_id")), prediction_log(spark, tables_dir))
    row = verdict.first()
    path = verdict_path(spark, tables_dir)
    write_verdict(spark, row.asDict(), path)
    return read_verdict(spark, path)


def drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare processed-post labels with the newest 1,000 predictions and store the verdict."""
    return run_drift_report(spark, tables_dir)


def store_drift_verdict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the drift report, store its verdict and read it back as the retraining gate."""
    run_drift_report(spark, tables_dir)
    retrain = read_gate(spark, verdict_path(spark, tables_dir))
    return spark.createDataFrame([(retrain,)], "retrain boolean")


def daily_label_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drift of each UTC day's predicted labels (distinct ids) against the reference labels."""
    log = distinct_by_id(prediction_log(spark, tables_dir).select("id", "ts", "label_id"))
    current = log.select(utc_day(F.col("ts")).alias("day"), "label_id")
    hist = ops.drift_histogram(reference_labels(spark, tables_dir), current, by=["day"])
    s = ops.summarize(hist, by=["day"])
    cols = ops.column_drift_columns("label_id")
    return s.select("day", F.col("n_cur").alias("n"), *[c for c in cols[1:]])


# Reference SQL (DuckDB dialect, over ``posts`` and ``predictions`` views).
REFERENCE_LABELS_SQL = f"SELECT label AS label_id FROM ({PROCESSED_POSTS_SQL})"

DRIFT_HISTOGRAM_SQL = f"""
WITH r AS (SELECT label_id, count(*) AS ref_n FROM ({REFERENCE_LABELS_SQL}) GROUP BY label_id),
c AS (SELECT label_id, count(*) AS cur_n FROM ({LATEST_PREDICTIONS_SQL}) GROUP BY label_id),
h AS (SELECT coalesce(r.label_id, c.label_id) AS label_id, coalesce(ref_n, 0) AS ref_n, coalesce(cur_n, 0) AS cur_n
      FROM r FULL JOIN c ON r.label_id = c.label_id)
SELECT label_id, CAST(ref_n AS BIGINT) AS ref_n, CAST(cur_n AS BIGINT) AS cur_n,
       ref_n / sum(ref_n) OVER () AS ref_share, cur_n / sum(cur_n) OVER () AS cur_share
FROM h
"""

_CDF_SQL = f"""
SELECT *, sum(ref_share) OVER (ORDER BY label_id) AS ref_cdf, sum(cur_share) OVER (ORDER BY label_id) AS cur_cdf,
       lead(label_id) OVER (ORDER BY label_id) - label_id AS step,
       sum(ref_share * label_id) OVER () AS ref_mean
FROM ({DRIFT_HISTOGRAM_SQL})
"""

DRIFT_WASSERSTEIN_SQL = f"""
WITH s AS (SELECT sum(coalesce(abs(ref_cdf - cur_cdf) * step, 0)) AS raw_distance,
                  sqrt(sum(ref_share * (label_id - ref_mean) * (label_id - ref_mean))) AS ref_std
           FROM ({_CDF_SQL}))
SELECT raw_distance, ref_std, raw_distance / greatest(ref_std, 0.001) AS score,
       raw_distance / greatest(ref_std, 0.001) >= 0.1 AS drifted
FROM s
"""

DRIFT_JENSEN_SHANNON_SQL = f"""
WITH h AS (SELECT ref_share AS p, cur_share AS q, (ref_share + cur_share) / 2 AS m FROM ({DRIFT_HISTOGRAM_SQL})),
s AS (SELECT sqrt((sum(CASE WHEN p > 0 THEN p * ln(p / m) ELSE 0 END)
                 + sum(CASE WHEN q > 0 THEN q * ln(q / m) ELSE 0 END)) / 2) AS score FROM h)
SELECT score, score >= 0.1 AS drifted FROM s
"""

DRIFT_KS_SQL = f"""
WITH s AS (SELECT max(abs(ref_cdf - cur_cdf)) AS statistic, sum(ref_n) AS n, sum(cur_n) AS m FROM ({_CDF_SQL})),
x AS (SELECT statistic, sqrt(n * m / (n + m)) * statistic AS x FROM s),
q AS (SELECT statistic, x, 2 * sum(CASE WHEN j % 2 = 1 THEN 1 ELSE -1 END * exp(-2 * j * j * x * x)) AS q
      FROM x, range(1, 100001) AS t(j) GROUP BY statistic, x)
SELECT statistic, CASE WHEN x = 0 THEN 1.0 ELSE least(greatest(q, 0.0), 1.0) END AS p_value,
       CASE WHEN x = 0 THEN 1.0 ELSE least(greatest(q, 0.0), 1.0) END <= 0.05 AS drifted
FROM q
"""


def retrain_if_drifted_on(spark: SparkSession, tables_dir: str, processed: DataFrame) -> DataFrame:
    """Refit both classifiers on ``processed`` (already cleaned) when the stored gate says drift.

    Without drift nothing runs: no model is saved and no run is recorded.
    """
    if not read_gate(spark, verdict_path(spark, tables_dir)):
        return spark.createDataFrame([], "model string, metric string, value double")
    return metrics_frame(spark, run_kinds(spark, tables_dir, KINDS, posts=known_classes(processed)))


def retrain_if_drifted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The retraining flow: drift report, gate, and a refit of both models only on drift."""
    run_drift_report(spark, tables_dir)
    return retrain_if_drifted_on(spark, tables_dir, read_processed(spark, processed_dir(spark, tables_dir)))


def label_share_alerts(spark: SparkSession, tables_dir: str, amount: float = 0.05) -> DataFrame:
    """Days on which a class's predicted share moved by more than ``amount`` from its share in the reference labels."""
    log = distinct_by_id(prediction_log(spark, tables_dir).select("id", "ts", "label_id"))
    current = log.select(utc_day(F.col("ts")).alias("day"), "label_id")
    hist = ops.drift_histogram(reference_labels(spark, tables_dir), current, by=["day"])
    moved = hist.withColumn("change", F.col("cur_share") - F.col("ref_share"))
    moved = moved.withColumn("known", F.sum("ref_n").over(Window.partitionBy("day"))).filter((F.abs("change") > amount) & (F.col("known") > 0))
    named = with_label_name(moved.withColumnRenamed("value", "label_id"), read_label_names(spark, tables_dir))
    return named.select(
        "day", "label_id", "label", F.col("cur_n").alias("n"), F.col("cur_share").alias("share"), "ref_share", "change"
    )


def label_shift_onset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The UTC day from which the daily predicted-label drift stays detected up to the newest day."""
    return ops.shift_onset(daily_label_drift(spark, tables_dir))


LABEL_SHARE_ALERTS_SQL = f"""
WITH r AS (SELECT label_id, count(*) / (SELECT count(*) FROM ({REFERENCE_LABELS_SQL})) AS ref_share
           FROM ({REFERENCE_LABELS_SQL}) GROUP BY label_id),
d AS (SELECT DISTINCT id, CAST(timezone('UTC', ts) AS DATE) AS day, label_id FROM predictions),
c AS (SELECT day, label_id, count(*) AS n FROM d GROUP BY day, label_id),
t AS (SELECT day, sum(n) AS total FROM c GROUP BY day),
k AS (SELECT label_id FROM r UNION SELECT label_id FROM c),
a AS (SELECT t.day, k.label_id, CAST(coalesce(c.n, 0) AS BIGINT) AS n, coalesce(c.n, 0) / t.total AS share,
             coalesce(r.ref_share, 0) AS ref_share
      FROM t CROSS JOIN k LEFT JOIN c ON c.day = t.day AND c.label_id = k.label_id LEFT JOIN r ON r.label_id = k.label_id)
SELECT day, a.label_id, l.name AS label, n, share, ref_share, share - ref_share AS change
FROM a LEFT JOIN label_names l ON l.label_id = a.label_id WHERE abs(share - ref_share) > 0.05
"""


def _chi2_sf_sql(stat: str, dof: str) -> str:
    """P(X >= stat) for chi-square with ``dof`` degrees of freedom, as 1 - P(dof/2, stat/2) by its series."""
    return (
        f"(CASE WHEN {dof} <= 0 OR {stat} <= 0 THEN 1.0::DOUBLE ELSE greatest(least(1 - (SELECT sum(exp(("
        f"{dof} / 2.0 + series.term) * ln({stat} / 2.0) - {stat} / 2.0 - lgamma({dof} / 2.0 + series.term + 1))) "
        f"FROM range(0, 4000) AS series(term)), 1.0::DOUBLE), 0.0::DOUBLE) END)"
    )


_SUMMARY_SQL = f"""
WITH h AS ({DRIFT_HISTOGRAM_SQL}),
c AS (SELECT *, sum(ref_share) OVER (ORDER BY label_id) AS ref_cdf, sum(cur_share) OVER (ORDER BY label_id) AS cur_cdf,
             lead(label_id) OVER (ORDER BY label_id) - label_id AS step,
             sum(ref_share * label_id) OVER () AS ref_mean, sum(ref_n) OVER () AS n_ref, sum(cur_n) OVER () AS n_cur,
             min(label_id) OVER () AS first_value FROM h),
s AS (
  SELECT max(n_ref) AS n_ref, max(n_cur) AS n_cur, count(*) AS k,
         sum(coalesce(abs(ref_cdf - cur_cdf) * step, 0)) AS raw_distance,
         sqrt(sum(ref_share * (label_id - ref_mean) * (label_id - ref_mean))) AS ref_std,
         max(abs(ref_cdf - cur_cdf)) AS ks_stat,
         sqrt(greatest((sum(CASE WHEN ref_share > 0 THEN ref_share * ln(ref_share / ((ref_share + cur_share) / 2)) ELSE 0 END)
                      + sum(CASE WHEN cur_share > 0 THEN cur_share * ln(cur_share / ((ref_share + cur_share) / 2)) ELSE 0 END)) / 2, 0)) AS js,
         sum(CASE WHEN ref_n * n_cur / n_ref > 0 THEN (cur_n - ref_n * n_cur / n_ref) ^ 2 / (ref_n * n_cur / n_ref) ELSE 0 END) AS chi_stat,
         bool_or(ref_n = 0 AND cur_n > 0) AS chi_unseen,
         sum(CASE WHEN label_id = first_value THEN ref_share ELSE 0 END) AS p1,
         sum(CASE WHEN label_id = first_value THEN cur_share ELSE 0 END) AS p2
  FROM c),
z AS (SELECT *, (p1 * n_ref + p2 * n_cur) / (n_ref + n_cur) AS pooled FROM s),
t AS (
  SELECT *,
         CASE WHEN pooled * (1 - pooled) * (1.0 / n_ref + 1.0 / n_cur) > 0
              THEN (p1 - p2) / sqrt(pooled * (1 - pooled) * (1.0 / n_ref + 1.0 / n_cur)) ELSE 0 END AS z,
         sqrt(n_ref * n_cur / (n_ref + n_cur)) * ks_stat AS ks_x
  FROM z)
SELECT *,
       raw_distance / greatest(ref_std, 0.001) AS w_score,
       CASE WHEN chi_unseen THEN 0.0::DOUBLE ELSE {_chi2_sf_sql("chi_stat", "(k - 1)")} END AS chi_p,
       {_chi2_sf_sql("(z * z)", "1")} AS z_p,
       CASE WHEN ks_x = 0 THEN 1.0::DOUBLE ELSE least(greatest(2 * (SELECT sum(CASE WHEN j % 2 = 1 THEN 1 ELSE -1 END * exp(-2 * j * j * ks_x * ks_x))
                                                     FROM range(1, 100001) AS r(j)), 0.0::DOUBLE), 1.0::DOUBLE) END AS ks_p,
       CASE WHEN n_ref > 1000 THEN CASE WHEN k > 5 THEN 'wasserstein' ELSE 'jensenshannon' END
            WHEN k > 5 THEN 'ks' WHEN k >= 3 THEN 'chisquare' ELSE 'z' END AS method
FROM t
"""

DRIFT_CHI_SQUARE_SQL = f"""
SELECT CASE WHEN chi_unseen THEN 'Infinity'::DOUBLE ELSE chi_stat END AS statistic, CAST(k - 1 AS INTEGER) AS dof,
       chi_p AS p_value, chi_p < 0.05 AS drifted
FROM ({_SUMMARY_SQL})
"""

COLUMN_DRIFT_SQL = f"""
WITH m AS (
  SELECT method, CASE method WHEN 'wasserstein' THEN w_score WHEN 'jensenshannon' THEN js WHEN 'ks' THEN ks_p
                             WHEN 'chisquare' THEN chi_p ELSE z_p END AS score
  FROM ({_SUMMARY_SQL}))
SELECT 'label_id' AS "column", method, score,
       CASE WHEN method IN ('wasserstein', 'jensenshannon') THEN score >= 0.1 WHEN method = 'ks' THEN score <= 0.05
            ELSE score < 0.05 END AS drifted
FROM m
"""

DRIFT_VERDICT_SQL = f"""
SELECT avg(CASE WHEN drifted THEN 1.0 ELSE 0.0 END) >= 0.3 AS drift_detected,
       CAST(avg(CASE WHEN drifted THEN 1.0 ELSE 0.0 END) AS DOUBLE) AS drift_share, 0.3::DOUBLE AS threshold,
       CAST(NULL AS VARCHAR) AS reason
FROM ({COLUMN_DRIFT_SQL})
"""
