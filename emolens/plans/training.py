"""Training jobs: split, featurize, fit, evaluate, save and record both classifiers.

Both models share one stratified 80/20 split of the processed posts (classes
0-5, seed 42).  Features are fitted on the training part only.  Each run
saves its pipeline as one artifact (replacing the previous one) and appends
its parameters, final metrics and per-step losses to the run table.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emolens.operators import features as feat
from emolens.operators.classifier import FittedText, fit_logreg, fit_neural, fit_neural_epochs, predict_classes
from emolens.operators.cleaning import BATCH_MIN_LENGTH
from emolens.operators.evaluation import accuracy as accuracy_of
from emolens.operators.evaluation import classification_report, macro_f1
from emolens.operators.split import stratified_split as split_rows
from emolens.plans.posts import PROCESSED_POSTS_SQL, processed_posts, read_label_names, read_processed, write_processed
from emolens.session import fresh_path, shared_dir, side_by_side, work_path
from emolens.sources.models import load_model, save_model, try_load_model
from emolens.sources.posts import SplitNotFoundError
from emolens.sources.runs import append_runs, read_runs, run_rows
from emolens.streaming.ingest import stream_ingest_posts

KINDS = ("logreg", "neural")
N_CLASSES = 6
TEST_SHARE = "0.2"
SEED = 42


def model_path(spark: SparkSession, tables_dir: str, kind: str) -> str:
    """Where a model kind of ``tables_dir`` is saved."""
    return work_path(spark, tables_dir, "models", kind)


def run_table_path(spark: SparkSession, tables_dir: str) -> str:
    """Where the run table of ``tables_dir`` lives."""
    return work_path(spark, tables_dir, "runs")


def known_classes(posts: DataFrame) -> DataFrame:
    """Posts of the six known classes."""
    return posts.filter(F.col("label").between(0, N_CLASSES - 1))


def labelled_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Processed posts of the six known classes, all published splits merged."""
    return known_classes(processed_posts(spark, tables_dir))


def training_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Processed posts of the published ``train`` split with a known class (the vocabulary's input)."""
    return labelled_posts(spark, tables_dir).filter(F.col("split") == "train")


def holdout_split(posts: DataFrame) -> DataFrame:
    """Posts with ``is_test``: 80/20 by class, seed 42, the same rows for every model."""
    return split_rows(posts, test_share=TEST_SHARE, seed=SEED, keep=["text"])


def fit_kind(train: DataFrame, kind: str, params: dict | None = None) -> FittedText:
    """Fit the linear (``logreg``) or the neural classifier on posts with ``text`` and ``label``."""
    if kind == "logreg":
        return fit_logreg(train, params=params)
    return fit_neural(train, n_classes=N_CLASSES, params=params)


def predictions_of(model: PipelineModel, posts: DataFrame) -> DataFrame:
    """True label and predicted class id of each post."""
    return model.transform(posts.select("text", "label")).select("label", F.col("prediction").cast("int").alias("prediction"))


def scores_of(scored: DataFrame) -> dict[str, float]:
    """Accuracy, macro F1 and row count of scored posts."""
    acc = accuracy_of(scored).first()
    return {"accuracy": float(acc["accuracy"] or 0.0), "macro_f1": float(macro_f1(scored).first()["macro_f1"]), "n": float(acc["n"])}


def evaluate_and_record(
    fitted: FittedText, kind: str, test: DataFrame, names: DataFrame, model_dir: str, run_table: str
) -> tuple[dict[str, float], DataFrame]:
    """Metrics and per-class report on the test posts; saves the model and appends the run."""
    spark = test.sparkSession
    shared_dir(spark)
    scored = predictions_of(fitted.model, test).checkpoint()
    found = scores_of(scored)
    metrics = {"accuracy": found["accuracy"], "macro_f1": found["macro_f1"], "n_train": float(fitted.n_train), "n_test": found["n"]}
    report = classification_report(scored, names)
    save_model(fitted.model, model_dir)
    append_runs(run_rows(spark, kind, fitted.params, metrics, fitted.loss_history), run_table)
    print(f"{kind}: {metrics}")
    report.show(truncate=False)
    return metrics, report


@dataclass
class TrainedKind:
    """A classifier trained on the common split, with its holdout metrics and per-class report."""

    model: PipelineModel
    loss_history: list[float]
    metrics: dict[str, float]
    report: DataFrame


def run_kinds(
    spark: SparkSession, tables_dir: str, kinds: Sequence[str], posts: DataFrame | None = None, run_table: str | None = None
) -> dict[str, TrainedKind]:
    """Split the labelled posts (or ``posts``) once, then fit, evaluate, save and record each kind."""
    posts = labelled_posts(spark, tables_dir) if posts is None else posts
    names = read_label_names(spark, tables_dir)
    run_table = run_table or run_table_path(spark, tables_dir)
    split = holdout_split(posts).persist(StorageLevel.MEMORY_AND_DISK)
    trained = {}
    try:
        fits = side_by_side(spark, lambda kind: fit_kind(split.filter(~F.col("is_test")), kind), kinds)
        for kind, fitted in zip(kinds, fits):
            model_dir = model_path(spark, tables_dir, kind)
            metrics, report = evaluate_and_record(fitted, kind, split.filter("is_test"), names, model_dir, run_table)
            trained[kind] = TrainedKind(fitted.model, fitted.loss_history, metrics, report)
    finally:
        split.unpersist()
    return trained


def metrics_frame(spark: SparkSession, trained: dict[str, TrainedKind]) -> DataFrame:
    """Metric rows (model, metric, value) of each trained kind."""
    rows = [(kind, metric, float(value)) for kind, run in trained.items() for metric, value in run.metrics.items()]
    return spark.createDataFrame(rows, "model string, metric string, value double")


def train_and_evaluate_logreg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit TF-IDF + logistic regression on the 80% part and report holdout metrics."""
    return metrics_frame(spark, run_kinds(spark, tables_dir, ["logreg"]))


def train_and_evaluate_neural(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit TF-IDF + a feed-forward network on the same split and report holdout metrics."""
    return metrics_frame(spark, run_kinds(spark, tables_dir, ["neural"]))


def neural_learning_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train the network in small batches for three epochs; training loss and holdout metrics after each.

    The last epoch's classifier is saved as ``neural_batches`` and recorded with the loss of every epoch.
    """
    kind, curve = "neural_batches", []
    split = holdout_split(labelled_posts(spark, tables_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for fitted in fit_neural_epochs(split.filter(~F.col("is_test")), n_classes=N_CLASSES):
            found = scores_of(predictions_of(fitted.model, split.filter("is_test")).checkpoint())
            curve.append((len(curve) + 1, fitted.n_train, fitted.loss_history[-1], found["accuracy"], found["macro_f1"]))
    finally:
        split.unpersist()
    save_model(fitted.model, model_path(spark, tables_dir, kind))
    metrics = {"accuracy": found["accuracy"], "macro_f1": found["macro_f1"], "n_train": float(fitted.n_train), "n_test": found["n"]}
    append_runs(run_rows(spark, kind, fitted.params, metrics, fitted.loss_history), run_table_path(spark, tables_dir))
    return spark.createDataFrame(curve, "epoch int, n_train bigint, train_loss double, accuracy double, macro_f1 double")


def train_both_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean and split the posts once, train both classifiers, and return their reports side by side."""
    folder, _, _ = write_processed(spark, tables_dir)
    trained = run_kinds(spark, tables_dir, KINDS, posts=known_classes(read_processed(spark, folder)))
    reports = [run.report.select(F.lit(kind).alias("model"), "*") for kind, run in trained.items()]
    return reduce(DataFrame.unionByName, reports)


def saved_model(spark: SparkSession, tables_dir: str, kind: str) -> PipelineModel:
    """The saved model of a kind, trained first when none is saved yet."""
    model = try_load_model(model_path(spark, tables_dir, kind))
    return run_kinds(spark, tables_dir, [kind])[kind].model if model is None else model


def saved_models(spark: SparkSession, tables_dir: str) -> dict[str, PipelineModel]:
    """The saved model of every kind; those not saved yet are trained first, on one split."""
    models = {kind: try_load_model(model_path(spark, tables_dir, kind)) for kind in KINDS}
    missing = [kind for kind, model in models.items() if model is None]
    trained = run_kinds(spark, tables_dir, missing) if missing else {}
    return models | {kind: run.model for kind, run in trained.items()}


def saved_logreg(spark: SparkSession, tables_dir: str) -> PipelineModel:
    """The saved linear model of ``tables_dir``, trained first when none is saved yet."""
    return saved_model(spark, tables_dir, "logreg")


def training_loss_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Objective (mean cross-entropy plus penalty, i.e. divided by C*n) per L-BFGS iteration of the newest linear run."""
    saved_logreg(spark, tables_dir)
    runs = read_runs(spark, run_table_path(spark, tables_dir)).filter((F.col("model") == "logreg") & (F.col("metric") == "loss"))
    # Run ids sort by start time, so the newest run has the largest id.
    newest = runs.agg(F.max("run_id").alias("run_id"))
    return runs.join(newest, "run_id").select(F.col("step").cast("int"), F.col("value").alias("loss"))


def append_run_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train both models into a new run table and return the table after both runs."""
    table = fresh_path(spark, "runs")
    run_kinds(spark, tables_dir, KINDS, run_table=table)
    return read_runs(spark, table)


def serving_path(spark: SparkSession, tables_dir: str) -> str:
    """Where the model published for serving lies, next to the name of its kind."""
    return work_path(spark, tables_dir, "serving")


def published_kind(spark: SparkSession, tables_dir: str) -> str | None:
    """The kind of the model published for serving, if any."""
    try:
        return spark.read.schema("model string").json(f"{serving_path(spark, tables_dir)}/kind").first()["model"]
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def promote_better_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare both saved models on the common test posts and publish the better one.

    The model serving so far stays, untouched, unless the other's macro F1 is higher.
    """
    models = saved_models(spark, tables_dir)
    test = holdout_split(labelled_posts(spark, tables_dir)).filter("is_test").persist(StorageLevel.MEMORY_AND_DISK)
    found = {kind: scores_of(predictions_of(model, test)) for kind, model in models.items()}
    test.unpersist()
    serving = published_kind(spark, tables_dir)
    # Of equal scores the first is taken: the serving model, else the linear one.
    order = sorted(KINDS, key=lambda kind: kind != serving)
    best = max(order, key=lambda kind: found[kind]["macro_f1"])
    if best != serving:
        save_model(models[best], f"{serving_path(spark, tables_dir)}/model")
        spark.createDataFrame([(best,)], "model string").write.mode("overwrite").json(f"{serving_path(spark, tables_dir)}/kind")
    rows = [(kind, int(scores["n"]), scores["accuracy"], scores["macro_f1"], kind == best) for kind, scores in found.items()]
    return spark.createDataFrame(rows, "model string, n bigint, accuracy double, macro_f1 double, serving boolean")


def tune_logreg(spark: SparkSession, tables_dir: str, strengths: Sequence[float] = (0.1, 1.0, 10.0)) -> DataFrame:
    """Choose the linear model's C on the published validation split; report the choice once on the test split."""
    posts = labelled_posts(spark, tables_dir).select("split", "text", "label").persist(StorageLevel.MEMORY_AND_DISK)
    parts = {name: posts.filter(F.col("split") == name) for name in ("train", "validation", "test")}
    sizes = {name: part.count() for name, part in parts.items()}
    if not all(sizes.values()):
        raise SplitNotFoundError(f"a published split has no posts: {sizes}")
    fits = {}
    for c in strengths:
        fitted = fit_kind(parts["train"], "logreg", {"C": c})
        fits[c] = fitted, scores_of(predictions_of(fitted.model, parts["validation"]))
    best = max(sorted(fits), key=lambda c: fits[c][1]["macro_f1"])
    tested = scores_of(predictions_of(fits[best][0].model, parts["test"]))
    posts.unpersist()
    rows = []
    for c, (fitted, checked) in fits.items():
        final = (tested["accuracy"], tested["macro_f1"]) if c == best else (None, None)
        # The recorded loss is the objective divided by C times the training rows.
        objective = fitted.loss_history[-1] * c * fitted.n_train
        metrics = {"validation_accuracy": checked["accuracy"], "validation_macro_f1": checked["macro_f1"], "objective": objective}
        append_runs(run_rows(spark, "logreg-tuning", fitted.params, metrics, fitted.loss_history), run_table_path(spark, tables_dir))
        rows.append((c, *sizes.values(), objective, checked["accuracy"], checked["macro_f1"], c == best, *final))
    counts = "n_train bigint, n_validation bigint, n_test bigint"
    scores = "accuracy double, macro_f1 double, chosen boolean, test_accuracy double, test_macro_f1 double"
    return spark.createDataFrame(rows, f"c double, {counts}, objective double, {scores}")


def new_streamed_posts(known: DataFrame, streamed: DataFrame) -> DataFrame:
    """Distinct (text, label) of streamed posts that batch cleaning would keep and whose text no known post has."""
    usable = known_classes(streamed).filter(F.length("text") >= BATCH_MIN_LENGTH).select("text", "label").distinct()
    return usable.join(known.select("text"), "text", "left_anti")


def retrain_with_streamed_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refit the linear model with the topic's new posts added, and evaluate it on the usual holdout."""
    known = holdout_split(labelled_posts(spark, tables_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    added = new_streamed_posts(known, stream_ingest_posts(spark, tables_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    fitted = fit_kind(known.filter("NOT is_test").select("text", "label").unionByName(added), "logreg")
    names = spark.range(N_CLASSES).select(F.col("id").cast("int").alias("label_id"), F.col("id").cast("string").alias("name"))
    model_dir = model_path(spark, tables_dir, "logreg-streamed")
    _, report = evaluate_and_record(
        fitted, "logreg-streamed", known.filter("is_test"), names, model_dir, run_table_path(spark, tables_dir)
    )
    sizes = known.groupBy("label").agg(F.count(F.lit(1)).alias("known"), F.count_if("is_test").alias("n_test"))
    sizes = sizes.join(added.groupBy("label").agg(F.count(F.lit(1)).alias("added")), "label", "full")
    counts = [F.coalesce(name, F.lit(0)).alias(name) for name in ("known", "added", "n_test")]
    return (
        names.join(sizes, names["label_id"] == sizes["label"], "left").select("label_id", "name", *counts)
        .join(report.withColumnRenamed("row", "name"), "name")
        .select("label_id", "known", "added", (F.col("known") - F.col("n_test") + F.col("added")).alias("n_train"), "n_test", "precision", "recall", "f1")
    )


def predict_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class id and name of every processed post under the saved linear model."""
    names = read_label_names(spark, tables_dir)
    model = saved_logreg(spark, tables_dir)
    return predict_classes(model, processed_posts(spark, tables_dir).select("post_id", "text"), ["post_id"], names)


def save_and_reload_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the linear model, save it over any earlier one, reload it and score every post with both."""
    fitted = run_kinds(spark, tables_dir, ["logreg"])["logreg"].model
    path = model_path(spark, tables_dir, "logreg")
    save_model(fitted, path)
    posts = processed_posts(spark, tables_dir).select("post_id", "text")
    before = fitted.transform(posts).select("post_id", "text", F.col("prediction").cast("int").alias("before"))
    return load_model(path).transform(before).select("post_id", "before", F.col("prediction").cast("int").alias("after"))


def evaluate_saved_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-class report of the saved linear model on the published test split."""
    names = read_label_names(spark, tables_dir)
    model = saved_logreg(spark, tables_dir)
    test = labelled_posts(spark, tables_dir).filter(F.col("split") == "test").select("post_id", "text", "label")
    scored = model.transform(test).select("label", F.col("prediction").cast("int").alias("prediction"))
    return classification_report(scored, names)


def stratified_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """80/20 split of the processed posts of classes 0-5 with exact per-class test quotas."""
    return split_rows(labelled_posts(spark, tables_dir), test_share=TEST_SHARE, seed=SEED)


def word_ngrams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unigram and bigram counts of every processed post."""
    return feat.word_ngrams(processed_posts(spark, tables_dir))


def _vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feat.fit_vocabulary(feat.term_statistics(training_rows(spark, tables_dir)))


def fit_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50,000 most frequent training terms, indexed in code-point order."""
    return _vocabulary(spark, tables_dir).select("term", "total", "idx")


def idf_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Document frequency and smoothed IDF of each vocabulary term over the training rows."""
    return feat.idf_weights(_vocabulary(spark, tables_dir), training_rows(spark, tables_dir).count())


def tfidf_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """L2-normalized TF-IDF weights of every processed post, in long form."""
    idf = idf_weights(spark, tables_dir)
    return feat.tfidf_long(word_ngrams(spark, tables_dir), idf)


# Reference SQL (DuckDB dialect, over ``posts`` and ``label_names`` views) for
# checking the split and feature jobs against an independent engine.
LABELLED_POSTS_SQL = f"SELECT * FROM ({PROCESSED_POSTS_SQL}) WHERE label BETWEEN 0 AND 5"

STRATIFIED_SPLIT_SQL = f"""
WITH k AS (SELECT post_id, label, md5('42:' || CAST(post_id AS VARCHAR)) AS key FROM ({LABELLED_POSTS_SQL})),
tot AS (SELECT count(*) AS n, (count(*) + 4) // 5 AS t FROM k),
c AS (SELECT label, count(*) AS nc FROM k GROUP BY label),
q0 AS (SELECT label, (t * nc) // n AS base, (t * nc) % n AS rem FROM c, tot),
q1 AS (SELECT label, base, row_number() OVER (ORDER BY rem DESC, label) AS r FROM q0),
q AS (SELECT label, base + CASE WHEN r <= (SELECT t FROM tot) - (SELECT sum(base) FROM q0) THEN 1 ELSE 0 END AS quota FROM q1)
SELECT k.post_id, k.label, row_number() OVER (PARTITION BY k.label ORDER BY k.key, k.post_id) <= q.quota AS is_test
FROM k JOIN q USING (label)
"""


def _ngrams_sql(source_sql: str) -> str:
    return f"""
WITH t AS (SELECT post_id, regexp_extract_all(lower(text), '[\\p{{L}}\\p{{N}}_]{{2,}}') AS tok FROM ({source_sql})),
terms AS (
  SELECT post_id, unnest(list_concat(tok, CASE WHEN len(tok) > 1
           THEN list_transform(range(1, len(tok)), lambda i: tok[i] || ' ' || tok[i + 1]) ELSE []::VARCHAR[] END)) AS term
  FROM t)
SELECT post_id, term, CAST(count(*) AS INTEGER) AS n FROM terms GROUP BY post_id, term
"""


WORD_NGRAMS_SQL = _ngrams_sql(PROCESSED_POSTS_SQL)

TRAINING_ROWS_SQL = f"SELECT * FROM ({LABELLED_POSTS_SQL}) WHERE split = 'train'"

VOCABULARY_SQL = f"""
WITH stats AS (SELECT term, sum(n) AS total, count(*) AS df FROM ({_ngrams_sql(TRAINING_ROWS_SQL)}) GROUP BY term),
top AS (SELECT * FROM stats ORDER BY total DESC, term LIMIT 50000)
SELECT term, CAST(total AS BIGINT) AS total, CAST(df AS BIGINT) AS df,
       CAST(row_number() OVER (ORDER BY term) - 1 AS INTEGER) AS idx
FROM top
"""

FIT_VOCABULARY_SQL = f"SELECT term, total, idx FROM ({VOCABULARY_SQL})"

IDF_WEIGHTS_SQL = f"""
SELECT term, idx, df, ln((1 + n) / (1 + df)) + 1 AS idf
FROM ({VOCABULARY_SQL}), (SELECT CAST(count(*) AS DOUBLE) AS n FROM ({TRAINING_ROWS_SQL}))
"""

TFIDF_VECTORS_SQL = f"""
WITH raw AS (
  SELECT g.post_id, g.term, w.idx, g.n * w.idf AS r
  FROM ({WORD_NGRAMS_SQL}) AS g JOIN ({IDF_WEIGHTS_SQL}) AS w USING (term))
SELECT post_id, term, idx, r / sqrt(sum(r * r) OVER (PARTITION BY post_id)) AS weight FROM raw
"""
