"""Training a classifier on all rows at once, with a distributed gradient.

The classifier is a feed-forward network; without hidden layers it is a linear
model.  The rows are packed once into blocks of sparse entries.  Every optimizer
step sends the weights to the tasks; each task takes its blocks through the network
one by one and returns one gradient, as large as the model.  Nothing is shuffled.
"""

from __future__ import annotations

import pickle
from collections import deque
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from emolens.operators.batch_training import first_weights, layer_views
from emolens.operators.sparse_blocks import BLOCK_ROWS, Block, add_product, block_of

# The optimizer remembers so many earlier steps, and ends when as many together hardly lower the loss.
MEMORY = 10


def packed_blocks(rows: DataFrame) -> RDD[Row]:
    """Pickled blocks of ``rows`` (sparse ``features`` and ``label``), in the same partitions.

    A task reads the blocks of an RDD a few at a time, however many it has.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), BLOCK_ROWS):
                part = batch.slice(start, BLOCK_ROWS)
                row = pc.list_parent_indices(part["indices"]).to_numpy(zero_copy_only=False)
                inputs, values = (part[name].flatten().to_numpy() for name in ("indices", "values"))
                block = block_of(part["label"].to_numpy(), row, inputs, values)
                yield pa.RecordBatch.from_pydict({"block": pa.array([pickle.dumps(block)], pa.binary())})

    vector = F.unwrap_udt("features")
    sparse = rows.select(F.col("label").cast("int").alias("label"), vector["indices"].alias("indices"), vector["values"].alias("values"))
    return sparse.mapInArrow(pack, "block binary").rdd


def add_slope(net: list, totals: list, block: Block) -> float:
    """The summed cross-entropy of a block's rows; adds its slope to ``totals``, layer by layer."""
    every = np.arange(len(block.labels))
    scores = np.tile(net[0][1], (len(every), 1))
    add_product(block.by_row, net[0][0], scores)
    outputs = []
    for matrix, bias in net[1:]:
        outputs.append(1.0 / (1.0 + np.exp(-scores)))
        scores = outputs[-1] @ matrix + bias
    scores -= scores.max(axis=1, keepdims=True)
    logs = scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))
    error = np.exp(logs)
    error[every, block.labels] -= 1.0
    for (matrix, _), (slope, bias_slope), output in zip(net[:0:-1], totals[:0:-1], outputs[::-1]):
        slope += output.T @ error
        bias_slope += error.sum(axis=0)
        error = (error @ matrix.T) * output * (1.0 - output)
    add_product(block.by_input, error, totals[0][0])
    totals[0][1][:] += error.sum(axis=0)
    return -float(logs[every, block.labels].sum(dtype=np.float64))


def loss_and_slope(blocks: RDD[Row], weights: np.ndarray, layers: list[int], penalty: float = 0.0) -> tuple[float, np.ndarray]:
    """Mean cross-entropy of all rows under ``weights``, and its gradient.

    ``penalty / 2`` times the squared weights, without the biases, is added.
    """
    sent = blocks.context.broadcast(weights.astype(np.float32))

    def share(rows: Iterator[Row]) -> Iterator[tuple[np.ndarray, int, float]]:
        net = layer_views(sent.value, layers)
        total = np.zeros(len(sent.value))
        totals = layer_views(total, layers)
        n, loss = 0, 0.0
        for row in rows:
            block = pickle.loads(row["block"])
            loss += add_slope(net, totals, block)
            n += len(block.labels)
        if n:
            yield total.astype(np.float32), n, loss

    found = blocks.mapPartitions(share).collect()
    sent.destroy()
    n = sum(rows for _, rows, _ in found)
    if not n:
        raise ValueError("no rows to train on")
    loss, slope = sum(part for _, _, part in found) / n, sum(part.astype(float) for part, _, _ in found) / n
    if penalty:
        for (matrix, _), (matrix_slope, _) in zip(layer_views(weights, layers), layer_views(slope, layers)):
            loss += penalty / 2.0 * float((matrix * matrix).sum())
            matrix_slope += penalty * matrix
    return loss, slope


def descend(
    evaluate: Callable[[np.ndarray], tuple[float, np.ndarray]], weights: np.ndarray, max_iter: int, tol: float
) -> tuple[np.ndarray, list[float]]:
    """L-BFGS: the weights of the least loss found, and the loss at the start and after every step."""
    loss, slope = evaluate(weights)
    history, steps = [loss], deque(maxlen=MEMORY)
    while len(history) <= max_iter:
        direction, used = -slope, []
        for moved, bent, product in reversed(steps):
            used.append(moved @ direction / product)
            direction = direction - used[-1] * bent
        if steps:
            _, bent, product = steps[-1]
            direction = direction * (product / (bent @ bent))
        for (moved, bent, product), factor in zip(steps, reversed(used)):
            direction = direction + (factor - bent @ direction / product) * moved
        fall = slope @ direction
        size = 1.0 if steps else 1.0 / max(np.sqrt(slope @ slope), 1e-12)
        while True:
            new_loss, new_slope = evaluate(weights + size * direction)
            if new_loss <= loss + 1e-4 * size * fall:
                break
            size /= 4.0
            if size < 1e-6:
                return weights, history
        moved, bent = size * direction, new_slope - slope
        if moved @ bent > 1e-10 * (bent @ bent):
            steps.append((moved, bent, moved @ bent))
        weights, loss, slope = weights + moved, new_loss, new_slope
        history.append(loss)
        if len(history) > MEMORY and history[-1 - MEMORY] - loss <= tol * history[0]:
            break
    return weights, history


def linear_units(blocks: RDD[Row], n_inputs: int, n_classes: int, penalty: float) -> np.ndarray:
    """The unit in which an optimizer should count each weight of a linear model.

    Rare inputs hardly bend the loss, so their coefficients have a longer way to go
    and get a larger unit.  The optimum stays the same, but takes far fewer steps.
    """

    def share(rows: Iterator[Row]) -> Iterator[tuple[np.ndarray, int]]:
        squares, n = np.zeros(n_inputs), 0
        for row in rows:
            block = pickle.loads(row["block"])
            inputs, values = block.by_row.others, block.by_row.values
            squares += np.bincount(inputs, values * values, minlength=n_inputs)
            n += len(block.labels)
        yield squares, n

    found = blocks.mapPartitions(share).collect()
    squares = sum(part for part, _ in found) / max(sum(n for _, n in found), 1)
    # How much the loss bends with a score while all classes are equally likely.
    bend = (n_classes - 1) / n_classes**2
    # The bias is an input that is always 1.  The floor serves inputs that never occur.
    bends = np.maximum(bend * np.append(squares, 1.0) + penalty, 1e-12)
    return np.repeat(bends**-0.25, n_classes)


def minimize(
    rows: DataFrame,
    layers: list[int],
    weights: np.ndarray,
    max_iter: int,
    tol: float,
    penalty: float = 0.0,
    units_of: Callable[[RDD[Row]], np.ndarray] | None = None,
) -> tuple[np.ndarray, list[float]]:
    """Weights of the least penalized loss of ``rows``, searched from ``weights``, and the loss at the start and after every step.

    ``units_of`` the packed rows gives the unit of each weight during the search.
    """
    blocks = packed_blocks(rows).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        units = units_of(blocks) if units_of else np.ones(len(weights))

        def evaluate(at: np.ndarray) -> tuple[float, np.ndarray]:
            loss, slope = loss_and_slope(blocks, at * units, layers, penalty)
            return loss, slope * units

        found, history = descend(evaluate, weights / units, max_iter, tol)
        return found * units, history
    finally:
        blocks.unpersist()


def train_network(rows: DataFrame, layers: list[int], max_iter: int, seed: int, tol: float = 1e-6) -> tuple[np.ndarray, list[float]]:
    """Weights that minimize the mean cross-entropy of ``rows``, and the loss at the start and after every step.

    Hidden layers are sigmoid, the last one is softmax.  Raises ``ValueError`` if there is no row.
    """
    return minimize(rows, layers, first_weights(layers, seed), max_iter, tol)


def train_linear(
    rows: DataFrame, n_inputs: int, n_classes: int, penalty: float, max_iter: int, tol: float = 5e-6
) -> tuple[np.ndarray, np.ndarray, list[float]]:
    """Coefficients (inputs x classes) and intercepts of a softmax regression, and the loss at the start and after every step.

    They minimize the mean cross-entropy plus ``penalty / 2`` times the squared
    coefficients.  Raises ``ValueError`` if there is no row.
    """
    layers = [n_inputs, n_classes]
    start = np.zeros((n_inputs + 1) * n_classes)
    weights, history = minimize(rows, layers, start, max_iter, tol, penalty, lambda blocks: linear_units(blocks, n_inputs, n_classes, penalty))
    return *layer_views(weights, layers)[0], history
