from pyspark.sql import functions as F

from emolens.operators.counters import counter_rate
from emolens.plans import monitoring as jobs
from tests.conftest import assert_same_rows, duck

CHECKS = [
    ("failed_predict_requests", jobs.FAILED_PREDICT_REQUESTS_SQL),
    ("latency_histogram", jobs.LATENCY_HISTOGRAM_SQL),
    ("latency_quantiles", jobs.LATENCY_QUANTILES_SQL),
    ("latency_quantiles_exact", jobs.LATENCY_QUANTILES_EXACT_SQL),
    ("request_throughput", jobs.REQUEST_THROUGHPUT_SQL),
    ("error_ratio", jobs.ERROR_RATIO_SQL),
    ("counter_rate", jobs.COUNTER_RATE_SQL),
    ("latest_status", jobs.LATEST_STATUS_SQL),
    ("target_outages", jobs.TARGET_OUTAGES_SQL),
    ("label_rate_from_counters", jobs.LABEL_RATE_FROM_COUNTERS_SQL),
    ("error_ratio_from_samples", jobs.ERROR_RATIO_FROM_SAMPLES_SQL),
    ("throughput_from_samples", jobs.THROUGHPUT_FROM_SAMPLES_SQL),
    ("histogram_quantiles_from_samples", jobs.HISTOGRAM_QUANTILES_FROM_SAMPLES_SQL),
    ("reconcile_serving_records", jobs.RECONCILE_SERVING_RECORDS_SQL),
]


def test_monitoring_jobs_match_sql(spark, sf_medium):
    con = duck(sf_medium)
    for name, sql in CHECKS:
        assert_same_rows(getattr(jobs, name)(spark, sf_medium), con, sql), name


def test_monitoring_on_odd_rows(spark):
    import os

    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    con = duck(odd)
    for name, sql in CHECKS:
        assert_same_rows(getattr(jobs, name)(spark, odd), con, sql), name


def test_counter_reset_example(spark):
    import datetime as dt

    t0 = dt.datetime(2026, 9, 30, 23, 0, 0)
    rows = [("c", "j", "i", None, None, None, None, t0 + dt.timedelta(seconds=15 * k), v) for k, v in enumerate([10.0, 25.0, 5.0, 20.0])]
    rows.append(("c", "j", "i", None, None, None, None, t0 + dt.timedelta(seconds=30), 1.0))  # same instant, smaller value
    rows.append(("c", "j", "i", None, None, None, None, t0 + dt.timedelta(seconds=40), float("nan")))
    schema = "metric string, job string, instance string, handler string, status string, le string, label string, ts timestamp, value double"
    r = counter_rate(spark.createDataFrame(rows, schema)).first()
    assert r.increase == 35.0 and r.rate == 35.0 / 45.0


def test_approx_quantiles_rank_error(spark, sf_medium):
    approx = jobs.latency_quantiles_approx(spark, sf_medium)
    reqs = jobs.http_requests(spark, sf_medium).filter(F.col("handler") == "/predict").dropDuplicates(["request_id"])
    reqs = reqs.select("instance", F.date_trunc("hour", "ts").alias("hour_start"), "duration_s")
    joined = reqs.join(approx, ["instance", "hour_start"])
    ranks = joined.groupBy("instance", "hour_start", "n", "p50", "p95").agg(
        F.count_if(F.col("duration_s") < F.col("p50")).alias("lt50"),
        F.count_if(F.col("duration_s") <= F.col("p50")).alias("le50"),
        F.count_if(F.col("duration_s") < F.col("p95")).alias("lt95"),
        F.count_if(F.col("duration_s") <= F.col("p95")).alias("le95"),
        F.count(F.lit(1)).alias("rows"),
    ).collect()
    assert ranks
    for r in ranks:
        assert r.rows == r.n
        for q, lt, le in ((0.5, r.lt50, r.le50), (0.95, r.lt95, r.le95)):
            assert lt <= q * r.n + 0.01 * r.n and le >= q * r.n - 0.01 * r.n


def test_dashboard_panels_agree_with_single_queries(spark, sf_small):
    from emolens.plans import predictions as logjobs
    from emolens.plans.dashboard import api_dashboard

    panels = api_dashboard(spark, sf_small).cache()
    p50 = {r.window_start: r.value for r in panels.filter("panel = 'latency_p50'").collect()}
    want = {r.window_start: r.p50 for r in jobs.latency_quantiles(spark, sf_small).collect()}
    assert p50.keys() == want.keys() and all(abs(p50[k] - want[k]) < 1e-12 for k in want)
    err = {r.window_start: r.value for r in panels.filter("panel = 'error_ratio'").collect()}
    assert err == {r.window_start: r.error_ratio for r in jobs.error_ratio(spark, sf_small).collect()}
    total = panels.filter("panel = 'total_predictions'").first().value
    assert total == logjobs.total_predictions(spark, sf_small).first().n
    assert panels.filter("panel = 'target_status'").count() == jobs.latest_status(spark, sf_small).count()
    rps = {(r.window_start, r.series): r.value for r in panels.filter("panel = 'throughput_rps'").collect()}
    assert rps == {(r.window_start, r.status): r.rps for r in jobs.request_throughput(spark, sf_small).collect()}
    by_label = {r.series: r.value for r in panels.filter("panel = 'predictions_by_label'").collect()}
    assert by_label == {r.label: float(r.n) for r in logjobs.predictions_by_label(spark, sf_small).collect()}


def test_exact_quantiles_brute_force(spark):
    import random

    from emolens.operators.quantiles import exact_quantiles

    random.seed(7)
    rows = []
    for g in range(5):
        n = [1, 2, 3, 50, 400][g]
        vals = [round(random.expovariate(3.0), 4) for _ in range(n)]
        vals += [0.0, 0.0] if g == 3 else []  # zeros and repeated values
        vals += [0.25] * 20 if g == 4 else []
        rows += [(g, v) for v in vals]
    df = spark.createDataFrame(rows, "g int, v double")
    got = {r.g: (r.n, r.p50, r.p95) for r in exact_quantiles(df, ["g"], "v", (0.5, 0.95), ("p50", "p95")).collect()}
    for g in range(5):
        xs = sorted(v for k, v in rows if k == g)
        for q, idx in ((0.5, 1), (0.95, 2)):
            h = (len(xs) - 1) * q
            lo, hi = int(h // 1), -int(-h // 1)
            want = xs[lo] + (h - lo) * (xs[hi] - xs[lo])
            assert abs(got[g][idx] - want) < 1e-12, (g, q)
        assert got[g][0] == len(xs)


def test_instance_health_matches_sql(spark, sf_medium):
    assert_same_rows(jobs.instance_health(spark, sf_medium), duck(sf_medium), jobs.INSTANCE_HEALTH_SQL)


def test_daily_latency_objective_matches_sql(spark, sf_medium):
    assert_same_rows(jobs.daily_latency_objective(spark, sf_medium), duck(sf_medium), jobs.DAILY_LATENCY_OBJECTIVE_SQL)


def test_outage_example(spark):
    import datetime as dt

    from emolens.operators.counters import target_outages

    start = dt.datetime(2026, 9, 1, 23, 59, 30)
    at = [start + dt.timedelta(seconds=15 * i) for i in range(6)]
    values = [1.0, 0.0, 0.0, 1.0, 0.0, float("nan")]
    samples = [("up", "api", "a:1", ts, value) for ts, value in zip(at, values)] + [("up", "api", "a:1", at[1], 0.0)]
    samples = spark.createDataFrame(samples, "metric string, job string, instance string, ts timestamp, value double")
    # Two requests during the first outage, one as it ends, one days after the second began.
    times = [at[1], at[2], at[2], at[3], at[4] + dt.timedelta(days=2)]
    requests = spark.createDataFrame([(i, "a:1", ts) for i, ts in zip((1, 2, 2, 3, 4), times)], "request_id long, instance string, ts timestamp")
    found = [tuple(row) for row in target_outages(samples, requests).orderBy("down_from").collect()]
    assert found == [("api", "a:1", at[1], at[3], 2, 2), ("api", "a:1", at[4], None, 1, 1)]
    assert [row.requests for row in target_outages(samples, requests.limit(0)).collect()] == [0, 0]


def test_moving_windows(spark, sf_medium):
    found = jobs.moving_request_metrics(spark, sf_medium)
    assert_same_rows(found, duck(sf_medium), jobs.MOVING_REQUEST_METRICS_SQL)
    on_the_hour = {r.window_start: (r.n, r.error_ratio) for r in found.collect() if r.window_start.minute % 5 == 0 and r.window_start.second == 0}
    assert on_the_hour == {r.window_start: (r.n, r.error_ratio) for r in jobs.error_ratio(spark, sf_medium).collect()}


def test_counter_gain_belongs_to_the_hour_of_the_later_sample(spark):
    import datetime as dt

    from emolens.operators.reconcile import hourly_increase

    at = [(dt.datetime(2026, 1, 1, 9, 59), 10.0), (dt.datetime(2026, 1, 1, 10, 1), 14.0), (dt.datetime(2026, 1, 1, 10, 2), 3.0)]
    rows = [("predictions_by_label_total", "api", "a", None, None, None, "joy", ts, value) for ts, value in at]
    columns = "metric string, job string, instance string, handler string, status string, le string, label string, ts timestamp, value double"
    found = hourly_increase(spark.createDataFrame(rows, columns)).collect()
    assert [tuple(row) for row in found] == [(dt.datetime(2026, 1, 1, 10), 7.0)]
