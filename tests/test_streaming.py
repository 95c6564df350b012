import os
import tempfile

from pyspark.sql import functions as F

from emolens.plans import monitoring
from emolens.streaming import request_metrics


def same_multiset(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_request_metrics_equal_batch(spark, sf_medium):
    got = {r.window_start: r for r in request_metrics.stream_request_metrics(spark, sf_medium).collect()}
    errors = {r.window_start: r for r in monitoring.error_ratio(spark, sf_medium).collect()}
    quants = {r.window_start: r for r in monitoring.latency_quantiles(spark, sf_medium).collect()}
    assert got.keys() == errors.keys() == quants.keys()
    for k, r in got.items():
        assert (r.n, r.errors) == (errors[k].n, errors[k].errors)
        assert abs(r.error_ratio - errors[k].error_ratio) < 1e-12
        assert abs(r.p50 - quants[k].p50) < 1e-12 and abs(r.p95 - quants[k].p95) < 1e-12
