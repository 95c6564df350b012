"""Toxicity by compression distance.

Two zstandard dictionaries are learned, one from ordinary text and one from the
passages typical of toxic text.  A window of text that the toxic dictionary
compresses better speaks for toxicity, the more so the more bytes it saves.

Toxic words whose parts also stand inside ordinary words compress equally well
with both.  They are told by how they begin: words that begin like many words of
toxic and few of ordinary texts speak for toxicity as well.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emolens.llm.samples import labelled_sample
from emolens.llm.words import texts
from emolens.session import table_path

# About 96 bytes up to the end of a word.
WINDOW = re.compile(rb"(?s).{1,96}\S*")
SPACED_WORD = re.compile(rb"(?:^|\s)\S+")
DICTIONARY_BYTES = 100_000
LEVEL = 6
GRAM = 5
# A toxic passage has character sequences that this share of toxic texts has,
# and this many times more of them than of ordinary texts.
TYPICAL_SHARE, TYPICAL_RATIO = 0.005, 40
# Bytes saved are counted from -1 or less to this many or more.
MOST_SAVED = 10
# A word's first bytes, a space after it included, tell toxic words in these lengths.
START_BYTES = (6, 5, 4)
# Word starts count that this share of toxic texts has.  Their grade is the binary
# logarithm of how many times more frequent they are there than in ordinary texts.
START_SHARE, LEAST_GRADE, MOST_GRADE = 0.01, 2, 6
FOLDS = 5


@dataclass
class ToxicityModel:
    ordinary: bytes
    toxic: bytes
    # Grades of the word starts typical of toxic text.
    starts: dict[bytes, int]
    # How much a window speaks for toxicity for each number of bytes saved, then a word for each grade.
    evidence: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def scorer(self):
        """A function from a text's bytes to its total evidence."""
        count = counter(self.ordinary, self.toxic, self.starts)

        def total(text: bytes) -> float:
            return float(count(text.lower()) @ self.evidence)

        return total

    def probability(self, evidence):
        return 1 / (1 + np.exp(-(self.slope * np.clip(evidence, -30, 30) + self.offset)))


def compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    content = zstandard.ZstdCompressionDict(dictionary or b" ", dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=content, write_content_size=False)


def saved_bytes(text: bytes, ordinary, toxic) -> np.ndarray:
    """Number of windows by the bytes that the toxic dictionary saves, from -1 to ``MOST_SAVED``."""
    saved = [len(ordinary(window.group())) - len(toxic(window.group())) for window in WINDOW.finditer(text)]
    return np.bincount(np.clip(np.array(saved, np.int64), -1, MOST_SAVED) + 1, minlength=MOST_SAVED + 2)


def word_grades(text: bytes, starts: dict[bytes, int]) -> np.ndarray:
    """Number of different words by the grade of their longest known start, 0 without one."""
    grades = [next((starts[word[:n]] for n in START_BYTES if word[:n] in starts), 0) for word in different_words(text)]
    return np.bincount(np.array(grades, np.int64), minlength=MOST_GRADE + 1)


def different_words(text: bytes) -> set[bytes]:
    return {word + b" " for word in text.split()}


def counter(ordinary: bytes, toxic: bytes, starts: dict[bytes, int]):
    """A function from a text's bytes to its numbers of windows by bytes saved and of words by grade."""
    long, short = (compressor(content).compress for content in (ordinary, toxic))
    return lambda text: np.concatenate([saved_bytes(text, long, short), word_grades(text, starts)])


def typical_starts(ordinary: list[bytes], toxic: list[bytes]) -> dict[bytes, int]:
    """The grades of word starts that are more frequent among the words of toxic texts."""

    def spread(texts):
        words, found, holders = 0, Counter(), Counter()
        for text in texts:
            different = different_words(text)
            own = Counter(start for word in different for start in {word[:n] for n in START_BYTES})
            words += len(different)
            found.update(own)
            holders.update(own.keys())
        return words, found, holders

    (all_toxic, in_toxic, holders), (all_ordinary, in_ordinary, _) = spread(toxic), spread(ordinary)
    grades = {
        start: int(math.log2(in_toxic[start] / all_toxic * all_ordinary / (in_ordinary[start] + 1)))
        for start, n in holders.items()
        if all_ordinary and n >= max(3, START_SHARE * len(toxic))
    }
    return {start: min(grade, MOST_GRADE) for start, grade in grades.items() if grade >= LEAST_GRADE}


def toxic_passages(toxic: list[bytes], ordinary: list[bytes]) -> bytes:
    """Word parts typical of toxic texts, each once, the most frequent last (nearest to the text)."""

    def spread(texts):
        found: Counter = Counter()
        for text in texts:
            found.update({text[i : i + GRAM] for i in range(len(text) - GRAM + 1)})
        return found

    in_toxic, in_ordinary = spread(toxic), spread(ordinary)
    typical = {
        gram
        for gram, n in in_toxic.items()
        if n >= max(2, TYPICAL_SHARE * len(toxic)) and n / len(toxic) > TYPICAL_RATIO * (in_ordinary[gram] + 0.5) / (len(ordinary) + 0.5)
    }
    parts: Counter = Counter()
    for text in toxic:
        for word in SPACED_WORD.findall(text):
            if at := [i for i in range(len(word) - GRAM + 1) if word[i : i + GRAM] in typical]:
                parts[word[at[0] : at[-1] + GRAM]] += 1
    return b"".join(part for part, n in reversed(parts.most_common()) if n > 1)


def ordinary_passages(ordinary: list[bytes]) -> bytes:
    """Windows spread evenly over the ordinary texts, as many as fit the dictionary."""
    windows = [window for text in ordinary for window in WINDOW.findall(text)]
    step = -(-sum(map(len, windows)) // DICTIONARY_BYTES)
    return b"".join(windows[:: max(step, 1)])


def dictionaries(ordinary: list[bytes], toxic: list[bytes]) -> tuple[bytes, bytes]:
    """The ordinary and the toxic dictionary.

    Ordinary text lies in both at the same distance from what is compressed, so
    it costs the same with both.
    """
    common = ordinary_passages(ordinary)
    return common, toxic_passages(toxic, ordinary) + common


def learn(ordinary: list[bytes], toxic: list[bytes], share: float) -> ToxicityModel:
    """Fit a model to lower-cased texts of both kinds, where ``share`` of all texts are toxic.

    The evidence is measured on each half of the texts with dictionaries and word
    starts from the other half.
    """
    counts: tuple[list, list] = ([], [])
    for half in (0, 1):
        known = ordinary[half::2], toxic[half::2]
        count = counter(*dictionaries(*known), typical_starts(*known))
        for found, texts in zip(counts, (ordinary, toxic)):
            found += [count(text) for text in texts[1 - half :: 2]]
    counted = [np.array(found) for found in counts]
    evidence = []
    for part in (slice(MOST_SAVED + 2), slice(MOST_SAVED + 2, None)):
        sums = [found[:, part].sum(axis=0) + 1 for found in counted]
        evidence.append(np.log(sums[1] / sums[1].sum()) - np.log(sums[0] / sums[0].sum()))
    model = ToxicityModel(*dictionaries(ordinary, toxic), typical_starts(ordinary, toxic), np.concatenate(evidence))
    totals = np.clip(np.concatenate([found @ model.evidence for found in counted]), -30, 30)
    sizes = [len(found) for found in counted]
    weight = np.repeat([(1 - share) / sizes[0], share / sizes[1]], sizes)
    model.slope, model.offset = logistic_fit(totals, np.repeat([0.0, 1.0], sizes), weight)
    return model


def fit_toxicity(docs: DataFrame, labels: DataFrame, text: str = "text", doc_id: str = "doc_id") -> ToxicityModel:
    """Learn from a bounded sample of the rows that ``labels`` (``id``, ``label`` 0 or 1) marks.

    Without texts of both labels every text gets the score 0.
    """
    sample, counts = labelled_sample(docs, labels, text, doc_id)
    ordinary, toxic = ([text.lower().encode() for text, label in sample if label == kind] for kind in (0, 1))
    if min(len(ordinary), len(toxic)) < 2:
        return ToxicityModel(b"", b"", {}, np.zeros(MOST_SAVED + MOST_GRADE + 3), offset=-np.inf)
    return learn(ordinary, toxic, counts[1] / (counts[0] + counts[1]))


def logistic_fit(x: np.ndarray, truth: np.ndarray, weight: np.ndarray, ridge: float = 1e-3) -> tuple[float, float]:
    """Slope and offset of a weighted logistic regression on one variable, by Newton's method."""
    inputs, found = np.column_stack([x, np.ones(len(x))]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(inputs @ found, -30, 30)))
        slope = inputs.T @ (weight * (p - truth)) + ridge * found
        bend = (inputs * (weight * p * (1 - p))[:, None]).T @ inputs + ridge * np.eye(2)
        found = found - np.linalg.solve(bend, slope)
    return float(found[0]), float(found[1])


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One row per input row: its id and ``score``, the probability that the whole text is toxic.

    Null and empty texts have no window and get the score of a text without evidence.
    """
    sent = docs.sparkSession.sparkContext.broadcast(vars(model))

    def score(batches):
        model = ToxicityModel(**sent.value)
        total = model.scorer()
        for batch in batches:
            scores = model.probability(np.array([total(text) for text in texts(batch.column(1))], float))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["id", "score"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(doc_id, text).mapInArrow(score, f"`{doc_id}` {kind}, score double")


def drop_toxic(docs: DataFrame, model: ToxicityModel, text: str = "text", threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs``, all columns, whose score is below the threshold."""
    sent = docs.sparkSession.sparkContext.broadcast(vars(model))

    def keep(batches):
        model = ToxicityModel(**sent.value)
        total = model.scorer()
        for batch in batches:
            scores = model.probability(np.array([total(content) for content in texts(batch.column(text))], float))
            yield batch.filter(pa.array(scores < threshold))

    return docs.mapInArrow(keep, docs.schema)


def held_out(doc_id: str) -> F.Column:
    """The rows whose labels are never learned from."""
    return F.crc32(F.col(doc_id).cast("string")) % FOLDS == 0


def learned_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A model of ``docs`` and those of their ``labels`` that are not held out."""
    known = labels.filter(~held_out("doc_id")).select(F.col("doc_id").alias("id"), F.col("toxic").alias("label"))
    return fit_toxicity(docs, known)


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is toxic."""
    docs, labels = (spark.read.parquet(table_path(tables_dir, name)) for name in ("documents", "labels"))
    scored = score_toxicity(docs, learned_toxicity(docs, labels))
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
