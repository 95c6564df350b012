"""Preparation of a training corpus: from raw documents to subword pieces.

Each stage gets the documents that its predecessor kept, written to and read
from the session's shared folder in between, so that a lost executor never
sets the pipeline back by more than a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emolens.llm import decontamination, exact_dedup, near_dedup, subwords, toxicity
from emolens.llm.tables import stored
from emolens.session import fresh_path, table_path


def without_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are likelier toxic than not."""
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    return toxicity.drop_toxic(docs, toxicity.learned_toxicity(docs, labels))


def without_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.drop_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_dedup.keep_one_of_each(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return decontamination.remove_documents(docs, spark.read.parquet(table_path(tables_dir, "benchmark")))


def in_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode the remaining documents for training, with the text decoded from the pieces.

    The pieces are stored in between, so that a task never has an encoder and a
    decoder in memory at the same time.
    """
    model = subwords.model_path(spark)
    return subwords.decode_pieces(stored(subwords.encode_texts(docs, model), "pieces"), model)


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_copies),
    ("near_dedup", without_near_copies),
    ("decontamination", without_benchmark),
    ("subwords", in_pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pieces and decoded text of every document of ``tables_dir`` that passes all stages."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        path = fresh_path(spark, name)
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
