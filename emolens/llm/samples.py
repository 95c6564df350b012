"""Bounded samples of labelled texts for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows taken of each class, give or take the chance of hashing.
PER_CLASS = 1000
HASHES = 1 << 30


def labelled_sample(docs: DataFrame, labels: DataFrame, text: str, doc_id: str, per_class: int = PER_CLASS):
    """Whole texts of about ``per_class`` rows of each label, and the number of rows of each label.

    ``labels`` has the columns ``id`` and ``label``; rows with a null are left
    out.  The ids' hashes decide which rows are taken, so that the same tables
    always give the same sample.  Returns ``[(text, label)]`` and ``{label: rows}``.
    """
    labels = labels.dropna(subset=["id", "label"])
    counts = {row["label"]: row["count"] for row in labels.groupBy("label").count().collect()}
    limit = F.lit(0)
    for label, rows in counts.items():
        limit = F.when(F.col("label") == label, min(HASHES, per_class * HASHES // rows)).otherwise(limit)
    chosen = labels.filter(F.pmod(F.xxhash64("id"), F.lit(HASHES)) < limit).select("id", "label")
    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).dropna()
    rows = texts.join(F.broadcast(chosen), "id").select("id", "text", "label").collect()
    return [(row["text"], row["label"]) for row in sorted(rows)], counts
