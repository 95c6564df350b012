"""Intermediate tables in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from emolens.session import fresh_path


def stored(rows: DataFrame, name: str) -> DataFrame:
    """The rows, written to a table of this run and read back.

    Unlike a checkpoint, the table is compressed and column by column, and Spark
    knows its size when it plans a join with it.
    """
    path = fresh_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)
