"""Streaming scorer and the running per-label prediction counter."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emolens.operators.scoring import score_requests
from emolens.plans.posts import read_label_names
from emolens.plans.training import saved_logreg
from emolens.session import fresh_path
from emolens.sources.prediction_log import LOG_COLUMNS, scan_prediction_log
from emolens.sources.streams import table_stream
from emolens.streaming.runner import drain, start
from emolens.functions.time import utc_day


def start_scoring(requests: DataFrame, model, names: DataFrame, log_path: str, checkpoint: str, available_now: bool = False):
    """Score a request stream and append log rows (partitioned by date) to ``log_path``."""
    rows = score_requests(requests, model, names).select(*LOG_COLUMNS).withColumn("date", utc_day(F.col("ts")))
    writer = rows.writeStream.format("parquet").option("path", log_path).partitionBy("date").outputMode("append")
    return start(writer, checkpoint, available_now=available_now)


def stream_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every request of the request stream into a new log and read the log back."""
    run = fresh_path(spark, "stream-score")
    names = read_label_names(spark, tables_dir)
    model = saved_logreg(spark, tables_dir)
    drain(
        start_scoring(
            table_stream(spark, tables_dir, "score_requests"), model, names, f"{run}/log", f"{run}/checkpoint", available_now=True
        )
    )
    return scan_prediction_log(spark, f"{run}/log")


def label_counts(log_stream: DataFrame) -> DataFrame:
    """Distinct ids per predicted label, over everything the stream has delivered.

    Copies of a row may arrive in different micro-batches, so deduplication
    keeps every id seen in the state store (partitioned by id hash; use the
    RocksDB state store provider for large logs).
    """
    return log_stream.select("id", "label").dropDuplicates(["id"]).groupBy("label").agg(F.count(F.lit(1)).cast("bigint").alias("n"))


def start_label_counts(log_stream: DataFrame, table: str, checkpoint: str, available_now: bool = False):
    """Keep ``table`` equal to the current per-label counts (replaced after every micro-batch)."""

    def replace(batch: DataFrame, _epoch: int) -> None:
        batch.coalesce(1).write.mode("overwrite").parquet(table)

    writer = label_counts(log_stream).writeStream.outputMode("complete").foreachBatch(replace)
    return start(writer, checkpoint, available_now=available_now)


def stream_label_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running per-label prediction counts while the log is read as a stream."""
    run = fresh_path(spark, "label-counts")
    drain(start_label_counts(table_stream(spark, tables_dir, "predictions"), f"{run}/counts", f"{run}/checkpoint", available_now=True))
    return spark.read.parquet(f"{run}/counts").select("label", "n")
