"""Text classifiers as MLlib pipelines: TF-IDF features, then a linear or a neural model.

Fitting reads the training rows on the executors; only the vocabulary (at
most ``max_features`` terms), the model coefficients and the metrics reach
the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    LogisticRegression,
    LogisticRegressionModel,
    MultilayerPerceptronClassificationModel,
    MultilayerPerceptronClassifier,
)
from pyspark.ml.feature import IDF, HashingTF, Normalizer
from pyspark.ml.linalg import Matrices, Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emolens.functions.labels import with_label_name
from emolens.operators.batch_training import BATCH_PARAMS, first_weights, train_epoch
from emolens.operators.features import (
    MAX_FEATURES,
    fit_vocabulary,
    term_statistics,
    terms_stage,
    tfidf_stages,
)
from emolens.operators.full_training import train_linear, train_network
from emolens.session import shared_dir

# Settings of the linear model: inverse regularization strength C, iteration
# cap, vocabulary size and word n-gram range.
LOGREG_PARAMS = {"C": 1.0, "max_iter": 1000, "max_features": 50000, "ngram_range": (1, 2)}

# Settings of the neural model: every term is hashed into one of ``width``
# inputs, which keeps the dense first layer small.
NEURAL_PARAMS = {"hidden_layers": (64,), "max_iter": 200, "width": 4096, "ngram_range": (1, 2), "seed": 42}


# Each optimizer iteration sends one gradient per task, as large as the model.
# Small tables fill up to ``FEW_TASKS`` tasks of ``ROWS_PER_TASK`` rows; beyond
# those, tasks grow to ``MOST_ROWS_PER_TASK`` rows before there are more of them.
ROWS_PER_TASK, FEW_TASKS, MOST_ROWS_PER_TASK = 5_000, 64, 250_000

# Training on all rows at once needs hundreds of iterations and little time per row, so
# its gradients cost more than its rows: it takes fewer and larger tasks.
LINEAR_FEW_TASKS, LINEAR_MOST_ROWS_PER_TASK = 12, 1_000_000


@dataclass
class FittedText:
    """A fitted text classifier with what its run record needs."""

    model: PipelineModel
    params: dict
    n_train: int
    loss_history: list[float] = field(default_factory=list)


def fit_tfidf(train: DataFrame, text_col: str = "text", max_features: int = MAX_FEATURES):
    """Vocabulary (in index order) and smoothed IDF list of the training rows, and their count."""
    n_docs = train.count()
    vocab = fit_vocabulary(term_statistics(train, text_col), max_features).select("term", "idx", "df").orderBy("idx").collect()
    terms = [r["term"] for r in vocab]
    idf = [math.log((1.0 + n_docs) / (1.0 + r["df"])) + 1.0 for r in vocab]
    return terms, idf, n_docs


def task_count(n_rows: int, few: int = FEW_TASKS, most_rows: int = MOST_ROWS_PER_TASK) -> int:
    """How many tasks share ``n_rows`` training rows."""
    return max(min(n_rows // ROWS_PER_TASK + 1, few), n_rows // most_rows + 1)


def linear_task_count(n_rows: int) -> int:
    """How many tasks share rows that are all read in each of many iterations."""
    return task_count(n_rows, LINEAR_FEW_TASKS, LINEAR_MOST_ROWS_PER_TASK)


def in_tasks(features: DataFrame, n_tasks: int) -> DataFrame:
    """Feature rows dealt evenly to tasks whose size does not depend on how the input is stored."""
    return features.repartition(n_tasks)


def fit_logreg(
    train: DataFrame,
    text_col: str = "text",
    label_col: str = "label",
    params: dict | None = None,
) -> FittedText:
    """TF-IDF + multinomial L2 logistic regression minimizing ``C * sum(cross-entropy) + |W|^2 / 2``.

    With ``n`` training rows, the mean loss plus ``|W|^2 / (2 * C * n)`` has the
    same optimum.  The fit ends within 0.01 % of it.  Intercepts are free.
    """
    params = {**LOGREG_PARAMS, **(params or {})}
    train = train.select(text_col, F.col(label_col).cast("double").alias("label"))
    terms, idf, n_train = fit_tfidf(train, text_col, params["max_features"])
    stages = tfidf_stages(terms, idf, text_col)
    features = in_tasks(PipelineModel(stages=stages).transform(train).select("features", "label"), linear_task_count(n_train))
    # Classes count from 0.
    n_classes = int(train.agg(F.max("label")).first()[0] or 0) + 1
    penalty = 1.0 / (params["C"] * max(n_train, 1))
    coefficients, intercepts, history = train_linear(features, len(terms), n_classes, penalty, params["max_iter"])
    model = as_linear_model(train.sparkSession, coefficients, intercepts)
    return FittedText(PipelineModel(stages=stages + [model]), params, n_train, history)


def as_linear_model(spark: SparkSession, coefficients: np.ndarray, intercepts: np.ndarray) -> LogisticRegressionModel:
    """The trained coefficients (inputs x classes) as a model: bounds that leave no choice, and no iteration."""
    n_inputs, n_classes = coefficients.shape
    matrix, vector = Matrices.dense(n_classes, n_inputs, coefficients.ravel()), Vectors.dense(intercepts)
    # Two rows that name the number of classes and give every input a spread: one without would get no coefficient.
    rows = [(Vectors.dense(np.full(n_inputs, float(end))), float(end * (n_classes - 1))) for end in (0, 1)]
    bounds = {
        "lowerBoundsOnCoefficients": matrix,
        "upperBoundsOnCoefficients": matrix,
        "lowerBoundsOnIntercepts": vector,
        "upperBoundsOnIntercepts": vector,
    }
    wrap = LogisticRegression(family="multinomial", maxIter=0, standardization=False, **bounds)
    model = wrap.fit(spark.createDataFrame(rows, ["features", "label"]))
    # Else they would be saved with the model, as text.
    for name in bounds:
        model.clear(model.getParam(name))
    return model


def hashed_features(
    train: DataFrame, text_col: str, label_col: str, width: int, tasks_for: Callable[[int], int] = task_count
) -> tuple[list, DataFrame, int]:
    """The network's fitted input stages, the training rows as ``features`` and ``label``, and their count."""
    train = train.select(text_col, F.col(label_col).cast("double").alias("label"))
    hashed = [terms_stage(text_col), HashingTF(numFeatures=width, inputCol="_terms", outputCol="_tf")]
    weighted = Pipeline(stages=[*hashed, IDF(inputCol="_tf", outputCol="_tfidf"), Normalizer(inputCol="_tfidf", outputCol="features")]).fit(train)
    n_train = train.count()
    return weighted.stages, in_tasks(weighted.transform(train).select("features", "label"), tasks_for(n_train)), n_train


def fit_neural(
    train: DataFrame,
    text_col: str = "text",
    label_col: str = "label",
    n_classes: int = 6,
    params: dict | None = None,
) -> FittedText:
    """Hashed TF-IDF + a feed-forward network (sigmoid hidden layers, softmax output) trained by L-BFGS."""
    params = {**NEURAL_PARAMS, **(params or {})}
    stages, features, n_train = hashed_features(train, text_col, label_col, params["width"], linear_task_count)
    layers = [params["width"], *params["hidden_layers"], n_classes]
    weights, history = train_network(features, layers, params["max_iter"], params["seed"])
    return FittedText(PipelineModel(stages=[*stages, as_model(train.sparkSession, weights, layers)]), params, n_train, history)


def as_model(spark: SparkSession, weights: np.ndarray, layers: list[int]) -> MultilayerPerceptronClassificationModel:
    """The trained weights as a model: without an iteration the estimator only wraps them."""
    wrap = MultilayerPerceptronClassifier(layers=layers, maxIter=0, initialWeights=Vectors.dense(weights))
    return wrap.fit(spark.createDataFrame([(Vectors.sparse(layers[0], {}), 0.0)], ["features", "label"]))


def fit_neural_epochs(
    train: DataFrame,
    text_col: str = "text",
    label_col: str = "label",
    n_classes: int = 6,
    epochs: int = 3,
    params: dict | None = None,
) -> Iterator[FittedText]:
    """The network of :func:`fit_neural` trained in small batches: the classifier after each epoch.

    ``loss_history`` holds the mean loss of every epoch so far.
    """
    params = {**NEURAL_PARAMS, **BATCH_PARAMS, "max_iter": epochs, **(params or {})}
    shared_dir(train.sparkSession)
    stages, features, n_train = hashed_features(train, text_col, label_col, params["width"])
    # Rows that arrive in order of class would teach one class after the other.
    features = features.sortWithinPartitions(F.xxhash64(F.unwrap_udt("features"))).checkpoint()
    layers = [params["width"], *params["hidden_layers"], n_classes]
    weights, losses = first_weights(layers, params["seed"]), []
    for _ in range(epochs):
        weights, loss = train_epoch(features, weights, layers, params["batch_size"], params["learning_rate"])
        losses.append(loss)
        yield FittedText(PipelineModel(stages=[*stages, as_model(train.sparkSession, weights, layers)]), params, n_train, list(losses))


def predict_classes(model: PipelineModel, df: DataFrame, keep: list[str], names: DataFrame) -> DataFrame:
    """Class id (highest score, the smaller id on ties) and class name per row."""
    scored = model.transform(df).select(*keep, F.col("prediction").cast("int").alias("label_id"))
    return with_label_name(scored, names)
