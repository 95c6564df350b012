import numpy as np
import pytest
from emolens.plans import drift


def frame(spark, values):
    return spark.createDataFrame([(None if v is None else float(v),) for v in values], "value double")


def slow_wasserstein(ref, cur):
    at = np.unique(np.concatenate([ref, cur]))
    gap = np.searchsorted(np.sort(ref), at, "right") / len(ref) - np.searchsorted(np.sort(cur), at, "right") / len(cur)
    return (np.abs(gap[:-1]) * np.diff(at)).sum() / max(ref.std(), 0.001), np.abs(gap).max()


def test_feature_drift_of_the_sample_tables(spark, sf_medium):
    found = {row["column"]: row for row in drift.feature_drift(spark, sf_medium).collect()}
    assert found.keys() == {"label_id", "text_length", "latency_ms"}
    label = drift.column_drift(spark, sf_medium).first()
    assert (found["label_id"].method, found["label_id"].drifted) == (label.method, label.drifted)
    assert found["label_id"].score == pytest.approx(label.score)
    log = {r.id: r.latency_ms for r in drift.prediction_log(spark, sf_medium).select("id", "latency_ms").collect()}
    ids = sorted(log)
    ref, cur = (np.array([log[i] for i in part if np.isfinite(log[i])]) for part in (ids[:-1000], ids[-1000:]))
    row = found["latency_ms"]
    assert (row.ref_n, row.cur_n, row.method) == (len(ref), len(cur), "wasserstein")
    assert row.score == pytest.approx(slow_wasserstein(ref, cur)[0])
    share = sum(row.drifted for row in found.values()) / 3
    assert all(row.drift_share == pytest.approx(share) and row.drift_detected == (share >= 0.3) for row in found.values())
