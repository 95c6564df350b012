import math

import pytest
from pyspark.sql import functions as F

from emolens.operators import features as feat
from emolens.operators.evaluation import accuracy, classification_report, confusion_matrix, macro_f1
from emolens.operators.split import SplitError, stratified_split, holdout_quotas
from emolens.plans import training as jobs
from tests.conftest import assert_same_rows, duck


def quotas(spark, sizes):
    counts = spark.createDataFrame(list(sizes.items()), "label int, n long")
    return {row.label: row.quota for row in holdout_quotas(counts).collect()}


def test_quotas_largest_remainder(spark):
    assert quotas(spark, {0: 5, 1: 5}) == {0: 1, 1: 1}
    assert quotas(spark, {0: 3, 1: 3, 2: 4}) == {0: 1, 1: 0, 2: 1}  # 2 in all; remainders 0.6, 0.6, 0.8
    assert quotas(spark, {0: 10**12, 1: 10**12 + 1}) == {0: 2 * 10**11, 1: 2 * 10**11 + 1}


def test_split_is_exact_and_stable(spark):
    rows = [(i, i % 3 if i % 10 else 7) for i in range(1, 500)]
    df = spark.createDataFrame(rows, "post_id long, label int")
    a = {r.post_id: r.is_test for r in stratified_split(df, bucket_digits=1).collect()}
    b = {r.post_id: r.is_test for r in stratified_split(df.repartition(5).orderBy(F.rand(3)), bucket_digits=2).collect()}
    assert a == b and len(a) == len(rows)
    per_class = {}
    for pid, label in rows:
        per_class.setdefault(label, []).append(a[pid])
    expected = quotas(spark, {k: len(v) for k, v in per_class.items()})
    assert {k: sum(v) for k, v in per_class.items()} == expected
    assert sum(expected.values()) == math.ceil(len(rows) / 5)


def test_split_fails_on_single_row_class(spark):
    df = spark.createDataFrame([(1, 0), (2, 0), (3, 1)], "post_id long, label int")
    with pytest.raises(SplitError):
        stratified_split(df).collect()


def test_split_and_features_match_sql(spark, sf_medium):
    con = duck(sf_medium)
    assert_same_rows(jobs.stratified_split(spark, sf_medium), con, jobs.STRATIFIED_SPLIT_SQL)
    assert_same_rows(jobs.word_ngrams(spark, sf_medium), con, jobs.WORD_NGRAMS_SQL)
    assert_same_rows(jobs.fit_vocabulary(spark, sf_medium), con, jobs.FIT_VOCABULARY_SQL)
    assert_same_rows(jobs.idf_weights(spark, sf_medium), con, jobs.IDF_WEIGHTS_SQL)
    assert_same_rows(jobs.tfidf_vectors(spark, sf_medium), con, jobs.TFIDF_VECTORS_SQL)


def test_ngram_examples(spark):
    df = spark.createDataFrame([(1, "i am so so glad"), (2, "am a cat"), (3, "x"), (4, "Ünï çà_b 42")], "post_id long, text string")
    got = {(r.post_id, r.term): r.n for r in feat.word_ngrams(df).collect()}
    assert {k[1]: v for k, v in got.items() if k[0] == 1} == {"am": 1, "so": 2, "glad": 1, "am so": 1, "so so": 1, "so glad": 1}
    assert {k[1] for k in got if k[0] == 2} == {"am", "cat", "am cat"}
    assert not [k for k in got if k[0] == 3]
    assert {k[1] for k in got if k[0] == 4} == {"ünï", "çà_b", "42", "ünï çà_b", "çà_b 42"}


def test_idf_example(spark):
    vocab = spark.createDataFrame([("a", 0, 1), ("b", 1, 3)], "term string, idx int, df long")
    got = {r.term: r.idf for r in feat.idf_weights(vocab, 3).collect()}
    assert round(got["a"], 6) == 1.693147 and got["b"] == 1.0


def test_metric_examples(spark):
    scored = spark.createDataFrame([(0, 0)] * 3 + [(1, 0)], "label int, prediction int")
    assert accuracy(scored).first()["accuracy"] == 0.75
    assert round(macro_f1(scored).first()["macro_f1"], 6) == 0.428571
    assert sum(r.n for r in confusion_matrix(scored).collect()) == 4
    names = spark.createDataFrame([(0, "a"), (1, "b"), (2, "c")], "label_id int, name string")
    report = {r.row: r for r in classification_report(scored, names).collect()}
    assert report["accuracy"].f1 == 0.75 and report["accuracy"].support == 4 and report["accuracy"].precision is None
    assert report["b"].precision == 0.0 and report["b"].support == 1 and report["c"].support == 0
    assert round(report["macro avg"].f1, 6) == round((6 / 7) / 3, 6)
    assert round(report["weighted avg"].f1, 6) == round(0.75 * 6 / 7, 6)


def test_tfidf_vectors_have_unit_norm(spark, sf_small):
    norms = jobs.tfidf_vectors(spark, sf_small).groupBy("post_id").agg(F.sum(F.col("weight") ** 2).alias("s"))
    assert norms.filter(F.abs(F.col("s") - 1.0) > 1e-9).count() == 0


def test_training_laws(spark, sf_small):
    from emolens.plans.training import (
        evaluate_saved_model,
        save_and_reload_model,
        train_and_evaluate_logreg,
        training_loss_history,
    )

    metrics = {r.metric: r.value for r in train_and_evaluate_logreg(spark, sf_small).collect()}
    split = jobs.stratified_split(spark, sf_small)
    n = split.count()
    assert metrics["n_test"] == math.ceil(n / 5) and metrics["n_train"] == n - metrics["n_test"]
    majority = split.filter("is_test").groupBy("label").count().agg(F.max("count")).first()[0] / metrics["n_test"]
    assert metrics["accuracy"] > majority
    losses = [r.loss for r in training_loss_history(spark, sf_small).orderBy("step").collect()]
    assert 0 < len(losses) <= 1001 and all(math.isfinite(v) and v > 0 for v in losses) and losses[-1] <= losses[0]
    assert save_and_reload_model(spark, sf_small).filter("before <> after").count() == 0
    report = {r.row: r for r in evaluate_saved_model(spark, sf_small).collect()}
    test_rows = jobs.labelled_posts(spark, sf_small).filter("split = 'test'")
    assert report["accuracy"].support == test_rows.count()


def test_run_table_appends(spark, sf_small, tmp_path):
    from emolens.sources.runs import append_runs, read_runs, run_rows

    table = str(tmp_path / "runs")
    append_runs(run_rows(spark, "logreg", {"C": 1.0, "ngram_range": (1, 2)}, {"accuracy": 0.5}, [2.0, 1.0]), table)
    first = read_runs(spark, table).collect()
    append_runs(run_rows(spark, "neural", {"hidden_layers": (64,)}, {"accuracy": 0.6}), table)
    after = read_runs(spark, table).collect()
    assert {repr(r) for r in first} <= {repr(r) for r in after} and len({r.run_id for r in after}) == 2
    logreg = [r for r in after if r.model == "logreg"]
    assert logreg[0].params == {"C": "1.0", "ngram_range": "(1, 2)"}
    assert {(r.metric, r.step) for r in logreg} == {("accuracy", None), ("loss", 0), ("loss", 1)}


def test_logreg_reaches_the_objective_optimum(spark):
    import numpy as np

    from emolens.operators.classifier import fit_logreg

    # made-up posts for the test: three classes with their own words and some overlap
    words = {0: ["gloomy", "tears", "alone"], 1: ["happy", "sunny", "glad"], 2: ["adore", "dear", "glad"]}
    rows = []
    for i in range(150):
        label = i % 3
        w = words[label]
        rows.append((i, f"{w[i % 3]} {w[(i + 1) % 3]} day {words[(label + 1) % 3][i % 2] if i % 5 == 0 else ''}", label))
    df = spark.createDataFrame(rows, "post_id long, text string, label int")
    fitted = fit_logreg(df, params={"max_iter": 1000})
    feats = fitted.model.transform(df).select("features", "label").collect()
    X = np.array([r.features.toArray() for r in feats])
    y = np.array([int(r.label) for r in feats])
    lr = fitted.model.stages[-1]
    W = lr.coefficientMatrix.toArray()  # classes x features
    b = lr.interceptVector.toArray()
    z = X @ W.T + b
    p = np.exp(z - z.max(axis=1, keepdims=True))
    p /= p.sum(axis=1, keepdims=True)
    Y = np.eye(3)[y]
    c = 1.0
    grad_w = c * (p - Y).T @ X + W
    grad_b = c * (p - Y).sum(axis=0)
    scale = max(np.abs(W).max(), 1.0)
    assert np.abs(grad_w).max() < 1e-2 * scale and np.abs(grad_b).max() < 1e-2 * scale


def majority_share(spark, tables_dir):
    test = jobs.stratified_split(spark, tables_dir).filter("is_test")
    return test.groupBy("label").count().agg(F.max("count")).first()[0] / test.count()


def test_vocabulary_chooses_among_ties_by_term(spark):
    posts = spark.createDataFrame([("bb cc dd",), ("bb aa bb",)], "text string")
    found = {row.term: (row.total, row.df, row.idx) for row in feat.fit_vocabulary(feat.term_statistics(posts), 4).collect()}
    assert found == {"aa": (1, 1, 0), "aa bb": (1, 1, 1), "bb": (3, 2, 2), "bb aa": (1, 1, 3)}
    assert feat.fit_vocabulary(feat.term_statistics(posts.limit(0))).count() == 0


def test_terms_are_cut_once(spark):
    posts = spark.createDataFrame([("bb cc dd",)], "text string").repartition(2)
    plan = feat.term_statistics(posts)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract_all") == 1


def test_both_models_share_one_split(spark, sf_small):
    rows = jobs.train_both_models(spark, sf_small).collect()
    found = {(row.model, row.row): row for row in rows}
    assert len(rows) == len(found) == 18
    least = majority_share(spark, sf_small)
    for row in ("joy", "accuracy", "macro avg"):
        assert found["logreg", row].support == found["neural", row].support
    assert all(found[kind, "accuracy"].f1 > least for kind in jobs.KINDS)
    runs = jobs.read_runs(spark, jobs.run_table_path(spark, sf_small))
    assert runs.filter("model = 'neural' AND metric = 'loss'").count() > 1

    promoted = jobs.promote_better_model(spark, sf_small).collect()
    assert sorted(row.model for row in promoted) == ["logreg", "neural"]
    assert max(promoted, key=lambda row: row.macro_f1).macro_f1 == next(row.macro_f1 for row in promoted if row.serving)
    assert jobs.promote_better_model(spark, sf_small).collect() == promoted


def test_tuning_reports_the_choice_once(spark, sf_small):
    rows = jobs.tune_logreg(spark, sf_small).orderBy("c").collect()
    assert [row.c for row in rows] == [0.1, 1.0, 10.0]
    assert rows[0].objective < rows[1].objective < rows[2].objective
    chosen = [row for row in rows if row.chosen]
    assert len(chosen) == 1 and chosen[0].macro_f1 == max(row.macro_f1 for row in rows)
    assert [row.test_accuracy is not None for row in rows] == [row.chosen for row in rows]


def test_only_new_streamed_posts_are_added(spark, sf_small):
    known = spark.createDataFrame([("known text", 1), ("other", 2)], "text string, label int")
    # Made-up posts as the ingest leaves them.
    streamed = [("known text", 3), ("new text", 1), ("new text", 1), ("new text", 2), ("abc", 1), ("odd label", 7)]
    found = jobs.new_streamed_posts(known, spark.createDataFrame(streamed, "text string, label int")).collect()
    assert sorted(tuple(row) for row in found) == [("new text", 1), ("new text", 2)]
    rows = jobs.retrain_with_streamed_posts(spark, sf_small).collect()
    assert [row.label_id for row in sorted(rows)] == list(range(6))
    assert all(row.n_train == row.known - row.n_test + row.added for row in rows)
    total = sum(row.n_test for row in rows)
    assert sum(row.recall * row.n_test for row in rows) / total > majority_share(spark, sf_small)
