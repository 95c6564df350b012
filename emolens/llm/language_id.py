"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emolens.llm.samples import labelled_sample
from emolens.session import table_path

BUCKET_BITS = 16
LONGEST_GRAM = 3
# Characters hashed at once.
SLICE = 1 << 20
UNDETERMINED = "und"
FOLDS, HELD_OUT = 3, 1
# Odd multipliers that spread neighbouring characters over 64 bits.
MIXERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


def gram_buckets(text: str):
    """Yield arrays of the buckets of all n-grams of one to ``LONGEST_GRAM`` lower-cased characters."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    for start in range(0, len(codes), SLICE):
        part = codes[start : start + SLICE + LONGEST_GRAM - 1].astype(np.uint64)
        mixed = np.zeros(len(part), np.uint64)
        for n in range(min(LONGEST_GRAM, len(part))):
            mixed = (mixed[: len(part) - n] ^ part[n:]) * MIXERS[n]
            yield (mixed[:SLICE] >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


@dataclass
class LanguageModel:
    languages: list[str]
    # Log probability of each bucket in each language, and of each language.
    grams: np.ndarray
    prior: np.ndarray

    def identify(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; undetermined without a letter."""
        if not self.languages or not text or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        total = self.prior.copy()
        for buckets in gram_buckets(text):
            total += self.grams[buckets].sum(axis=0, dtype=np.float64)
        best = int(total.argmax())
        return self.languages[best], float(1 / np.exp(total - total[best]).sum())


def fit_languages(docs: DataFrame, labels: DataFrame, text: str = "text", doc_id: str = "doc_id") -> LanguageModel:
    """Count the n-grams of a bounded sample of each language in ``labels`` (``id``, ``label``)."""
    sample, rows = labelled_sample(docs, labels, text, doc_id)
    languages = sorted({language for _, language in sample})
    counts = np.ones((1 << BUCKET_BITS, len(languages)))
    for content, language in sample:
        for buckets in gram_buckets(content):
            counts[:, languages.index(language)] += np.bincount(buckets, minlength=1 << BUCKET_BITS)
    prior = np.log(np.array([rows[language] for language in languages], float))
    return LanguageModel(languages, np.log(counts / counts.sum(axis=0)).astype(np.float32), prior)


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One row per input row: its id, ``lang_pred`` and ``score``, the language's probability.

    A text that is null or has no letter is ``und`` with score 0, as is every text
    if the model has learned no language.
    """
    sent = docs.sparkSession.sparkContext.broadcast(vars(model))

    def identify(batches):
        model = LanguageModel(**sent.value)
        for batch in batches:
            found = [model.identify(text) for text in batch.column(1).to_pylist()]
            languages, scores = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(languages, pa.string()), pa.array(scores, pa.float64())], ["id", "lang_pred", "score"]
            )

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(doc_id, text).mapInArrow(identify, f"`{doc_id}` {kind}, lang_pred string, score double")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the languages given for two thirds of them."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % FOLDS == HELD_OUT
    labels = docs.filter(~held_out).select(F.col("doc_id").alias("id"), F.col("lang").alias("label"))
    found = identify_languages(docs, fit_languages(docs, labels))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
