"""The prediction log: one row per answered scoring request, never the raw text.

The log is an append-only Parquet folder partitioned by UTC date, so that
scans of recent days prune whole folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException
from emolens.functions.time import utc_day

LOG_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("text_hash", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("label_id", T.IntegerType()),
        T.StructField("latency_ms", T.DoubleType()),
    ]
)
LOG_COLUMNS = LOG_SCHEMA.fieldNames()


def empty_log(spark: SparkSession) -> DataFrame:
    """An empty table with the log's columns."""
    return spark.createDataFrame([], LOG_SCHEMA)


def scan_prediction_log(spark: SparkSession, path: str) -> DataFrame:
    """The log's rows with the fixed columns; a folder that is empty or does not exist reads as empty."""
    try:
        df = spark.read.schema(LOG_SCHEMA).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return empty_log(spark)
        raise
    return df.select(*LOG_COLUMNS)


def append_prediction_log(rows: DataFrame, path: str) -> None:
    """Append log rows, partitioned by the UTC date of ``ts``."""
    rows.select(*LOG_COLUMNS).withColumn("date", utc_day(F.col("ts"))).write.mode("append").partitionBy("date").parquet(path)
