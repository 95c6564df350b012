import math

import numpy as np
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from emolens.operators.batch_training import first_weights, train_epoch
from emolens.plans import training


def test_weights_mean_the_same_to_the_saved_network(spark):
    layers, rng = [5, 4, 3], np.random.default_rng(1)
    weights = first_weights(layers, 7) + rng.normal(0, 0.5, 5 * 4 + 4 + 4 * 3 + 3)
    inputs, labels = rng.random((20, 5)), rng.integers(0, 3, 20)
    inputs[0] = 0.0
    rows = [(Vectors.dense(x).toArray(), int(y)) for x, y in zip(inputs, labels)]
    sparse = [(Vectors.sparse(5, [(i, v) for i, v in enumerate(x) if v]), float(y)) for x, y in rows]
    table = spark.createDataFrame(sparse, ["features", "label"]).coalesce(1)
    model = MultilayerPerceptronClassifier(layers=layers, maxIter=0, initialWeights=Vectors.dense(weights)).fit(table)
    want = -np.mean([math.log(row.probability[int(row.label)]) for row in model.transform(table).collect()])
    # All rows in one batch: their loss is that of the weights before any change.
    changed, loss = train_epoch(table, weights, layers, batch_size=20, learning_rate=0.01)
    assert math.isclose(loss, want, rel_tol=1e-9)
    # The first step of the optimizer has the size of the learning rate and lowers the loss.
    assert np.allclose(np.abs(changed - weights)[np.abs(changed - weights) > 1e-4], 0.01, rtol=1e-2)
    assert train_epoch(table, changed, layers, batch_size=20, learning_rate=0.01)[1] < loss
    # Two tasks with the same rows average to what one of them learns.
    twice = spark.createDataFrame(spark.sparkContext.parallelize(sparse * 2, 2), table.schema)
    assert np.allclose(train_epoch(twice, weights, layers, batch_size=20, learning_rate=0.01)[0], changed)


def test_learning_curve(spark, sf_medium):
    split = training.holdout_split(training.labelled_posts(spark, sf_medium))
    shares = [row["count"] for row in split.filter("is_test").groupBy("label").count().collect()]
    curve = training.neural_learning_curve(spark, sf_medium).orderBy("epoch").collect()
    assert [row.epoch for row in curve] == [1, 2, 3]
    assert {row.n_train for row in curve} == {split.filter(~F.col("is_test")).count()}
    assert 0 < curve[2].train_loss < curve[0].train_loss < math.inf
    assert curve[2].accuracy > max(shares) / sum(shares)
    saved = training.saved_model(spark, sf_medium, "neural_batches")
    assert training.scores_of(training.predictions_of(saved, split.filter("is_test")))["accuracy"] == curve[2].accuracy


def test_idle_inputs_move_as_with_dense_updates(spark):
    layers, rng = [30, 4, 3], np.random.default_rng(5)
    weights = first_weights(layers, 3)
    # Made-up rows with two of thirty inputs each, so that most inputs are idle in most batches.
    places = [sorted(rng.choice(30, 2, replace=False).tolist()) for _ in range(60)]
    labels = rng.integers(0, 3, 60)
    rows = [(Vectors.sparse(30, at, [0.6, 0.8]), float(y)) for at, y in zip(places, labels)]
    table = spark.createDataFrame(rows, ["features", "label"]).coalesce(1)
    found, _ = train_epoch(table, weights, layers, batch_size=4, learning_rate=0.01)

    flat, mean, square = weights.copy(), np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, 16):
        x = np.array([row[0].toArray() for row in rows[4 * step - 4 : 4 * step]])
        y = np.eye(3)[labels[4 * step - 4 : 4 * step]]
        first, bias, last, end = np.split(flat, [120, 124, 136])
        hidden = 1 / (1 + np.exp(-(x @ first.reshape(30, 4) + bias)))
        scores = np.exp(hidden @ last.reshape(4, 3) + end)
        error = (scores / scores.sum(axis=1, keepdims=True) - y) / 4
        back = error @ last.reshape(4, 3).T * hidden * (1 - hidden)
        slope = np.concatenate([(x.T @ back).ravel(), back.sum(axis=0), (hidden.T @ error).ravel(), error.sum(axis=0)])
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        flat -= 0.01 * np.sqrt(1 - 0.999**step) / (1 - 0.9**step) * mean / (np.sqrt(square) + 1e-8)
    assert np.allclose(found, flat, atol=1e-5)
