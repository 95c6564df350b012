"""Quality classifier: random-indexing word vectors and a two-layer network."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emolens.llm.samples import labelled_sample
from emolens.llm.words import texts
from emolens.session import table_path

# Words and runs of other signs; all bytes beyond ASCII belong to words.
TOKEN = re.compile(rb"[0-9A-Za-z\x80-\xFF]+|[^\s0-9A-Za-z\x80-\xFF]+")
# Bytes of text tokenized at once.
SLICE = 1 << 20
# Words outside the vocabulary count by their form; a word right after itself also counts as repeated.
FORMS = [b"<upper>", b"<capital>", b"<number>", b"<other>", b"<repeated>"]
VOCABULARY = 20_000
DIMENSIONS, SIGNS_PER_WORD, NEIGHBOURS = 64, 8, 2
HIDDEN, STEPS, RATE, DECAY = 32, 400, 0.01, 1e-3
FOLDS, THRESHOLD = 5, 0.3


def form(token: bytes) -> bytes:
    if token.isupper() and len(token) > 1:
        return b"<upper>"
    if token.istitle():
        return b"<capital>"
    return b"<number>" if token.isdigit() else b"<other>"


def token_numbers(text: bytes, vocabulary: dict[bytes, int]):
    """Yield arrays of vocabulary numbers of a text's tokens, slice by slice."""
    start = 0
    while start < len(text):
        end = text.find(b" ", start + SLICE)
        end = len(text) if end < 0 else end
        tokens = TOKEN.findall(text, start, end)
        numbers = [vocabulary[token] if token in vocabulary else vocabulary[form(token)] for token in tokens]
        yield np.array(numbers + [vocabulary[b"<repeated>"]] * sum(map(eq, tokens, tokens[1:])), np.int64)
        start = end


@dataclass
class QualityModel:
    vocabulary: dict[bytes, int]
    vectors: np.ndarray
    # Means and deviations of the pooled vectors, then weights and offsets of both layers.
    layers: list[np.ndarray] = field(default_factory=list)
    temperature: float = 1.0

    def pooled(self, contents: list[bytes]) -> np.ndarray:
        """The mean word vector of each whole text; zeros without words."""
        found = np.zeros((len(contents), self.vectors.shape[1]))
        for row, text in enumerate(contents):
            total = 0
            for numbers in token_numbers(text, self.vocabulary):
                found[row] += self.vectors[numbers].sum(axis=0)
                total += len(numbers)
            found[row] /= max(total, 1)
        return found

    def probability(self, pooled: np.ndarray) -> np.ndarray:
        if not self.layers:
            return np.zeros(len(pooled))
        return 1 / (1 + np.exp(-np.clip(forward(self.layers, pooled)[1] / self.temperature, -30, 30)))


def forward(layers: list[np.ndarray], pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    mean, deviation, first, first_offset, second, second_offset = layers
    hidden = np.tanh((pooled - mean) / deviation @ first + first_offset)
    return hidden, hidden @ second + second_offset


def word_vectors(contents: list[bytes], seed: int = 42) -> tuple[dict[bytes, int], np.ndarray]:
    """Random indexing: each word's vector sums the sparse random vectors of its neighbours."""
    counts = Counter(token for text in contents for token in TOKEN.findall(text))
    words = FORMS + sorted(counts, key=lambda token: (-counts[token], token))[:VOCABULARY]
    vocabulary = {word: number for number, word in enumerate(words)}
    random = np.random.default_rng(seed)
    index = np.zeros((len(words), DIMENSIONS), np.float32)
    places = random.permuted(np.tile(np.arange(DIMENSIONS), (len(words), 1)), axis=1)[:, :SIGNS_PER_WORD]
    np.put_along_axis(index, places, random.choice([-1, 1], places.shape).astype(np.float32), axis=1)
    vectors = index.copy()
    for text in contents:
        for numbers in token_numbers(text, vocabulary):
            for distance in range(1, NEIGHBOURS + 1):
                np.add.at(vectors, numbers[distance:], index[numbers[:-distance]])
                np.add.at(vectors, numbers[:-distance], index[numbers[distance:]])
    return vocabulary, vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def train_network(pooled: np.ndarray, truth: np.ndarray, weight: np.ndarray, seed: int = 42) -> list[np.ndarray]:
    """Fit both layers to the weighted cross-entropy with Adam."""
    random = np.random.default_rng(seed)
    scaling = [pooled.mean(axis=0), pooled.std(axis=0) + 1e-6]
    weights = [random.normal(0, DIMENSIONS**-0.5, (DIMENSIONS, HIDDEN)), np.zeros(HIDDEN), random.normal(0, HIDDEN**-0.5, HIDDEN), np.zeros(1)]
    inputs = (pooled - scaling[0]) / scaling[1]
    means, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, STEPS + 1):
        hidden, logits = forward(scaling + weights, pooled)
        error = weight * (1 / (1 + np.exp(-np.clip(logits, -30, 30))) - truth)
        back = np.outer(error, weights[2]) * (1 - hidden**2)
        slopes = [inputs.T @ back + DECAY * weights[0], back.sum(axis=0), hidden.T @ error + DECAY * weights[2], error.sum(keepdims=True)]
        for w, mean, square, slope in zip(weights, means, squares, slopes):
            mean += 0.1 * (slope - mean)
            square += 0.001 * (slope**2 - square)
            w -= RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return scaling + weights


def fit_quality(docs: DataFrame, labels: DataFrame, text: str = "text", doc_id: str = "doc_id") -> QualityModel:
    """Learn from a bounded sample of the rows that ``labels`` (``id``, ``label`` 0 or 1) marks.

    Three quarters of the sample train vectors and network, the last quarter sets
    the temperature that makes the probabilities fit.  Without texts of both
    labels every text gets the score 0.
    """
    sample, counts = labelled_sample(docs, labels, text, doc_id)
    contents, truth = [text.encode() for text, _ in sample], np.array([label for _, label in sample], float)
    taken = Counter(label for _, label in sample)
    vocabulary, vectors = word_vectors(contents)
    model = QualityModel(vocabulary, vectors)
    if len(taken) < 2:
        return model
    weight = np.array([counts[label] / taken[label] for _, label in sample])
    pooled, checked = model.pooled(contents), np.arange(len(sample)) % 4 == 3
    layers = train_network(pooled[~checked], truth[~checked], weight[~checked] / weight[~checked].sum())
    _, logits = forward(layers, pooled[checked])

    def loss(temperature):
        return weight[checked] @ np.logaddexp(0, np.where(truth[checked] == 1, -1, 1) * logits / temperature)

    model.layers, model.temperature = layers, float(min(np.geomspace(0.25, 8, 61), key=loss))
    return model


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One row per input row: its id and ``score``, the probability of label 1 for the whole text.

    Null and empty texts are scored as a text whose word vectors cancel out.
    """
    sent = docs.sparkSession.sparkContext.broadcast(vars(model))

    def score(batches):
        model = QualityModel(**sent.value)
        for batch in batches:
            scores = model.probability(model.pooled(texts(batch.column(1))))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["id", "score"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(doc_id, text).mapInArrow(score, f"`{doc_id}` {kind}, score double")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is of good quality, learned from four fifths of the labels."""
    docs, labels = (spark.read.parquet(table_path(tables_dir, name)) for name in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0
    known = labels.filter(~held_out).select(F.col("doc_id").alias("id"), F.col("quality").alias("label"))
    scored = score_quality(docs, fit_quality(docs, known))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
