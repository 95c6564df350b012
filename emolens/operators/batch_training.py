"""Training a feed-forward network in small batches, spread over tasks.

In an epoch every task takes its share of the rows through the network batch by
batch and changes its own copy of the weights after each.  Then the copies are
averaged, weighted by their rows, and the next epoch starts from the average.
Tasks don't wait for each other, so a lost one is simply repeated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows between two changes of the weights, and Adam's step size.
BATCH_PARAMS = {"batch_size": 32, "learning_rate": 0.01}


def first_weights(layers: list[int], seed: int) -> np.ndarray:
    """Random weights and zero biases, layer after layer: inputs x outputs, then the biases."""
    rng = np.random.default_rng(seed)
    parts = []
    for inputs, outputs in zip(layers, layers[1:]):
        bound = np.sqrt(6.0 / (inputs + outputs))
        parts += [rng.uniform(-bound, bound, inputs * outputs), np.zeros(outputs)]
    return np.concatenate(parts)


def layer_views(flat: np.ndarray, layers: list[int]) -> list[tuple[np.ndarray, np.ndarray]]:
    """The matrix and the biases of each layer, as views of the flat weights."""
    found, at = [], 0
    for inputs, outputs in zip(layers, layers[1:]):
        end = at + inputs * outputs
        found.append((flat[at:end].reshape(inputs, outputs), flat[end : end + outputs]))
        at = end + outputs
    return found


def losses_and_gradient(net: list, gradient: list, inputs: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """The cross-entropy of each row; fills ``gradient`` with the slope of their mean, layer by layer."""
    outputs = [inputs]
    for matrix, bias in net[:-1]:
        outputs.append(1.0 / (1.0 + np.exp(-(outputs[-1] @ matrix + bias))))
    scores = outputs[-1] @ net[-1][0] + net[-1][1]
    scores -= scores.max(axis=1, keepdims=True)
    logs = scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))
    every = np.arange(len(labels))
    error = np.exp(logs)
    error[every, labels] -= 1.0
    error /= len(labels)
    for i in reversed(range(len(net))):
        gradient[i] = outputs[i].T @ error, error.sum(axis=0)
        if i:
            error = (error @ net[i][0].T) * outputs[i] * (1.0 - outputs[i])
    return -logs[every, labels]


def train_epoch(rows: DataFrame, weights: np.ndarray, layers: list[int], batch_size: int, learning_rate: float) -> tuple[np.ndarray, float]:
    """One pass over ``rows`` (``features`` and ``label``): the new weights and the mean loss.

    The loss is the cross-entropy of each row just before its batch changes the
    weights.  Hidden layers are sigmoid, the last one is softmax.  The partitions
    of ``rows`` are the tasks' shares.  Raises ``ValueError`` if there is no row.
    """

    def share(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flat = weights.copy()
        mean, square = np.zeros_like(flat), np.zeros_like(flat)
        net, means, squares = (layer_views(part, layers) for part in (flat, mean, square))
        gradient: list = [None] * len(net)
        # Adam moves every weight at every step.  An input that does not occur in a batch has no
        # gradient there, so its weights only follow their fading mean: those moves are added up
        # as one factor per input, and made when the input occurs again.
        fade, moves, idle = np.ones(layers[0]), np.zeros(layers[0]), np.zeros(layers[0])

        def catch_up(used: np.ndarray | slice) -> np.ndarray:
            """The weights of these inputs as they are now."""
            slow, fast = 0.999 ** idle[used, None], 0.9 ** idle[used, None]
            m, v = means[0][0][used], squares[0][0][used]
            now = net[0][0][used] - moves[used, None] * m / (np.sqrt(v) + 1e-8)
            means[0][0][used], squares[0][0][used], net[0][0][used] = m * fast, v * slow, now
            fade[used], moves[used], idle[used] = 1.0, 0.0, 0.0
            return now

        def adapt(weight: np.ndarray, m: np.ndarray, v: np.ndarray, slope: np.ndarray, rate: float) -> None:
            m += 0.1 * (slope - m)
            v += 0.001 * (slope * slope - v)
            weight -= rate * m / (np.sqrt(v) + 1e-8)

        steps, n, loss = 0, 0, 0.0
        for batch in batches:
            for start in range(0, len(batch), batch_size):
                part = batch.slice(start, batch_size)
                labels = part["label"].to_numpy(zero_copy_only=False)
                row = pc.list_parent_indices(part["indices"]).to_numpy(zero_copy_only=False)
                used, place = np.unique(part["indices"].flatten().to_numpy(), return_inverse=True)
                inputs = np.zeros((len(part), len(used)))
                inputs[row, place] = part["values"].flatten().to_numpy()
                first = catch_up(used)
                loss += losses_and_gradient([(first, net[0][1]), *net[1:]], gradient, inputs, labels).sum()
                n, steps = n + len(part), steps + 1
                rate = learning_rate * np.sqrt(1.0 - 0.999**steps) / (1.0 - 0.9**steps)
                m, v = means[0][0][used], squares[0][0][used]
                adapt(first, m, v, gradient[0][0], rate)
                net[0][0][used], means[0][0][used], squares[0][0][used] = first, m, v
                adapt(net[0][1], means[0][1], squares[0][1], gradient[0][1], rate)
                for i in range(1, len(net)):
                    for j in (0, 1):
                        adapt(net[i][j], means[i][j], squares[i][j], gradient[i][j], rate)
                fade *= 0.9 / np.sqrt(0.999)
                moves += rate * fade
                idle += 1.0
                fade[used], moves[used], idle[used] = 1.0, 0.0, 0.0
        catch_up(slice(None))
        if n:
            yield pa.RecordBatch.from_pydict({"weights": pa.array([flat], pa.list_(pa.float64())), "n": [n], "loss": [float(loss)]})

    vector = F.unwrap_udt("features")
    sparse = rows.select(F.col("label").cast("int").alias("label"), vector["indices"].alias("indices"), vector["values"].alias("values"))
    shares = sparse.mapInArrow(share, "weights array<double>, n bigint, loss double")
    shares = shares.select(array_to_vector("weights").alias("weights"), "n", "loss")
    found = shares.agg(Summarizer.mean(F.col("weights"), F.col("n").cast("double")).alias("weights"), (F.sum("loss") / F.sum("n")).alias("loss")).first()
    if found["loss"] is None:
        raise ValueError("no rows to train on")
    return found["weights"].toArray(), found["loss"]
