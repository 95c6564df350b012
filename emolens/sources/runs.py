"""The append-only run table: parameters, final metrics and per-step losses of each training run."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RUN_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("params", T.MapType(T.StringType(), T.StringType())),
        T.StructField("metric", T.StringType()),
        T.StructField("step", T.IntegerType()),
        T.StructField("value", T.DoubleType()),
    ]
)


def params_as_text(params: dict) -> dict[str, str]:
    """Run parameters as text, in the form Python prints them (``1.0``, ``(1, 2)``)."""
    return {str(k): str(v) for k, v in params.items()}


def new_run_id() -> str:
    """A unique run id that sorts by start time (UTC microseconds, then a random suffix)."""
    return f"{time.time_ns() // 1000:017d}-{uuid.uuid4().hex[:12]}"


def run_rows(
    spark: SparkSession,
    model: str,
    params: dict,
    metrics: dict[str, float],
    losses: list[float] | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Rows of one run: final metrics with a null step, then one ``loss`` row per step."""
    run_id = run_id or new_run_id()
    text_params = params_as_text(params)
    rows = [(run_id, model, text_params, k, None, float(v)) for k, v in metrics.items()]
    rows += [(run_id, model, text_params, "loss", i, float(v)) for i, v in enumerate(losses or [])]
    return spark.createDataFrame(rows, RUN_SCHEMA)


def append_runs(rows: DataFrame, table: str) -> None:
    """Append to the run table; earlier runs are never rewritten."""
    rows.coalesce(1).write.mode("append").parquet(table)


def read_runs(spark: SparkSession, table: str) -> DataFrame:
    """The run table with its fixed schema."""
    return spark.read.schema(RUN_SCHEMA).parquet(table)
