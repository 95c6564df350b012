import math
from emolens.plans import drift as jobs
from emolens.plans import predictions as logjobs
from tests.conftest import assert_same_rows, duck


def test_log_reports_match_sql(spark, sf_medium):
    con = duck(sf_medium)
    assert_same_rows(logjobs.predictions_by_label(spark, sf_medium), con, logjobs.PREDICTIONS_BY_LABEL_SQL)
    assert_same_rows(logjobs.total_predictions(spark, sf_medium), con, logjobs.TOTAL_PREDICTIONS_SQL)
    assert_same_rows(logjobs.latest_predictions(spark, sf_medium), con, logjobs.LATEST_PREDICTIONS_SQL)
    assert_same_rows(logjobs.daily_label_shares(spark, sf_medium), con, logjobs.DAILY_LABEL_SHARES_SQL)
    assert_same_rows(logjobs.scan_prediction_log(spark, sf_medium), con, logjobs.SCAN_PREDICTION_LOG_SQL)


def test_drift_jobs_match_sql(spark, sf_medium):
    con = duck(sf_medium)
    assert_same_rows(jobs.reference_labels(spark, sf_medium), con, jobs.REFERENCE_LABELS_SQL)
    assert_same_rows(jobs.drift_histogram(spark, sf_medium), con, jobs.DRIFT_HISTOGRAM_SQL)
    assert_same_rows(jobs.drift_wasserstein(spark, sf_medium), con, jobs.DRIFT_WASSERSTEIN_SQL)
    assert_same_rows(jobs.drift_jensen_shannon(spark, sf_medium), con, jobs.DRIFT_JENSEN_SHANNON_SQL)
    assert_same_rows(jobs.drift_ks(spark, sf_medium), con, jobs.DRIFT_KS_SQL)


def chi2_sf_reference(x, k):
    """Survival function by numeric integration of the chi-square density (brute force)."""
    if x <= 0:
        return 1.0
    steps = 200000
    upper = x + 200.0
    h = (upper - x) / steps
    total = 0.0
    for i in range(steps + 1):
        t = x + i * h
        w = 0.5 if i in (0, steps) else 1.0
        total += w * math.exp((k / 2 - 1) * math.log(t) - t / 2 - (k / 2) * math.log(2) - math.lgamma(k / 2))
    return total * h


def test_share_alerts_match_sql(spark, sf_medium):
    assert_same_rows(jobs.label_share_alerts(spark, sf_medium), duck(sf_medium), jobs.LABEL_SHARE_ALERTS_SQL)


def test_newest_ids_among_many_copies(spark):
    log = spark.createDataFrame([(i, i % 3) for i in range(50)] + [(49, 1)] * 500, "id long, label_id int")
    found = logjobs.ops.latest_by_id(log, 5)
    assert sorted(row.id for row in found.collect()) == [45, 46, 47, 48, 49]
    assert logjobs.ops.latest_by_id(log.limit(0), 5).count() == 0


def test_tests_and_verdict_match_sql(spark, sf_medium):
    con = duck(sf_medium)
    assert_same_rows(jobs.drift_chi_square(spark, sf_medium), con, jobs.DRIFT_CHI_SQUARE_SQL)
    assert_same_rows(jobs.column_drift(spark, sf_medium), con, jobs.COLUMN_DRIFT_SQL)
    assert_same_rows(jobs.drift_verdict(spark, sf_medium), con, jobs.DRIFT_VERDICT_SQL)
    assert_same_rows(jobs.drift_report(spark, sf_medium), con, jobs.DRIFT_VERDICT_SQL)


def test_daily_reports_ignore_session_time_zone(spark, sf_small):
    from emolens.plans import monitoring

    def snapshot():
        shares = sorted((r.day, r.label_id, r.n) for r in logjobs.daily_label_shares(spark, sf_small).collect())
        hours = sorted((r.instance, r.hour_start.isoformat(), r.n) for r in monitoring.latency_quantiles_approx(spark, sf_small).selectExpr("instance", "cast(unix_micros(hour_start) as bigint) as us", "n").selectExpr("instance", "timestamp_micros(us) as hour_start", "n").collect())
        return shares, [(i, n) for i, _, n in hours]

    utc = snapshot()
    spark.conf.set("spark.sql.session.timeZone", "America/St_Johns")
    try:
        other = snapshot()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert utc == other
