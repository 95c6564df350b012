import math

import numpy as np
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.linalg import Vectors

from emolens.operators.batch_training import first_weights
from emolens.operators.classifier import as_linear_model
from emolens.operators.full_training import loss_and_slope, minimize, packed_blocks, train_linear, train_network
from emolens.operators.sparse_blocks import add_product, entries_of

LAYERS = [5, 4, 3]


def made_up_rows(spark, n: int):
    """Made-up sparse rows in three tasks, some with no input at all; the largest input gives the class."""
    rng = np.random.default_rng(1)
    inputs = rng.random((n, 5)) * (rng.random((n, 5)) < 0.6)
    rows = [(Vectors.sparse(5, [(i, v) for i, v in enumerate(x) if v]), float(x[:3].argmax())) for x in inputs]
    return spark.createDataFrame(spark.sparkContext.parallelize(rows, 3), ["features", "label"])


def test_loss_and_slope_of_all_rows(spark):
    table, weights = made_up_rows(spark, 200), first_weights(LAYERS, 7)
    blocks = packed_blocks(table)
    loss, slope = loss_and_slope(blocks, weights, LAYERS)
    model = MultilayerPerceptronClassifier(layers=LAYERS, maxIter=0, initialWeights=Vectors.dense(weights)).fit(table)
    want = -np.mean([math.log(row.probability[int(row.label)]) for row in model.transform(table).collect()])
    assert math.isclose(loss, want, rel_tol=1e-5)
    for place in (0, 9, 21, 30, len(weights) - 1):
        step = np.zeros_like(weights)
        step[place] = 0.05
        around = [loss_and_slope(blocks, weights + sign * step, LAYERS)[0] for sign in (1, -1)]
        assert math.isclose(slope[place], (around[0] - around[1]) / 0.1, rel_tol=1e-2, abs_tol=1e-4)


def test_training_learns_the_classes(spark):
    _, losses = train_network(made_up_rows(spark, 300), LAYERS, max_iter=60, seed=42)
    assert len(losses) <= 61
    assert all(later <= earlier for earlier, later in zip(losses, losses[1:]))
    assert losses[-1] < 0.2 * losses[0]


def test_linear_steps_shuffle_nothing(spark):
    context = spark.sparkContext
    context.setJobGroup("linear-steps", "linear fit")
    coefficients, intercepts, losses = train_linear(made_up_rows(spark, 300), 5, 3, penalty=0.01, max_iter=50)
    context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    jobs = [tracker.getJobInfo(job) for job in tracker.getJobIdsForGroup("linear-steps")]
    assert len(jobs) >= len(losses) > 2
    assert all(len(job.stageIds) == 1 for job in jobs)
    assert losses[-1] < losses[0]
    model = as_linear_model(spark, coefficients, intercepts)
    assert np.allclose(model.coefficientMatrix.toArray(), coefficients.T) and np.allclose(model.interceptVector.toArray(), intercepts)
    assert not model.isSet("lowerBoundsOnCoefficients")


def test_rare_inputs_take_no_more_steps(spark):
    """Made-up rows in which each input is half as frequent as the one before."""
    rng = np.random.default_rng(3)
    given = rng.random((2_000, 10)) < 0.5 ** np.arange(10)
    labels = (given @ rng.normal(size=(10, 3)) + rng.normal(size=(2_000, 3))).argmax(axis=1)
    rows = [(Vectors.sparse(10, [(int(i), 1.0) for i in np.flatnonzero(x)]), float(label)) for x, label in zip(given, labels)]
    table = spark.createDataFrame(rows, ["features", "label"]).coalesce(2)
    _, _, losses = train_linear(table, 10, 3, penalty=1e-4, max_iter=200)
    _, plain = minimize(table, [10, 3], np.zeros(33), 200, 5e-6, penalty=1e-4)
    assert len(losses) < len(plain)
    assert losses[-1] <= plain[-1] * 1.0001


def test_products_of_rows_with_few_and_many_entries():
    rng = np.random.default_rng(2)
    dense = rng.random((40, 300)) * (rng.random((40, 300)) < np.linspace(0, 0.9, 40)[:, None])
    rows, inputs = np.nonzero(dense)
    matrix, out = rng.random((300, 4)), np.zeros((40, 4))
    add_product(entries_of(rows, inputs, dense[rows, inputs]), matrix, out)
    assert np.allclose(out, dense @ matrix, rtol=1e-5)
