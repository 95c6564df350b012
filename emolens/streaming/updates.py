"""Results that a stream keeps current: every micro-batch writes the rows it changed, and the newest of each key counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from emolens.streaming.runner import start


def start_updates(rows: DataFrame, updates: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Start writing the changed rows of a streaming aggregation to ``updates``.

    Each micro-batch has a folder of its own, which is written anew if the batch is repeated.
    """

    def write(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(f"{updates}/epoch={epoch}")

    return start(rows.writeStream.outputMode("update").foreachBatch(write), checkpoint, available_now=available_now)


def newest(spark: SparkSession, updates: str, keys: Sequence[str]) -> DataFrame:
    """The newest row of every key."""
    rows = spark.read.parquet(updates)
    values = F.struct(*[name for name in rows.columns if name not in (*keys, "epoch")])
    return rows.groupBy(*keys).agg(F.max_by(values, "epoch").alias("newest")).select(*keys, "newest.*")
