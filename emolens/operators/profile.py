"""Raw-data profile: rows and columns per split, label counts per split."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emolens.functions.labels import with_label_name
from emolens.sources.posts import EXPECTED_SPLITS

# Name the profile gives a class id that is not in the dictionary.
UNKNOWN_LABEL_NAME = "empty"


def split_profile(
    posts: DataFrame, expected: Sequence[str] = EXPECTED_SPLITS, split_col: str = "split"
) -> DataFrame:
    """Row count and column list of each expected split; an absent split gets a zero row.

    The counting is one partial aggregation over the split column; the
    expected splits are a literal table joined on the tiny result.
    """
    spark: SparkSession = posts.sparkSession
    data_cols = [c for c in posts.columns if c != split_col]
    counts = posts.filter(F.col(split_col).isin(list(expected))).groupBy(split_col).agg(F.count(F.lit(1)).alias("n"))
    wanted = spark.createDataFrame([(s,) for s in expected], T.StructType([T.StructField(split_col, T.StringType())]))
    n_rows = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    return wanted.join(F.broadcast(counts), split_col, "left").select(
        F.col(split_col).alias("split"),
        n_rows.alias("n_rows"),
        (n_rows > 0).alias("present"),
        F.when(n_rows > 0, F.array(*[F.lit(c) for c in data_cols])).cast("array<string>").alias("columns"),
    )


def label_distribution(
    posts: DataFrame,
    names: DataFrame,
    expected: Sequence[str] = EXPECTED_SPLITS,
    split_col: str = "split",
    label_col: str = "label",
) -> DataFrame:
    """Count and name of each non-null label per expected split, ordered by split and label."""
    counts = (
        posts.filter(F.col(split_col).isin(list(expected)) & F.col(label_col).isNotNull())
        .groupBy(split_col, label_col)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    counts = counts.select(F.col(split_col).alias("split"), F.col(label_col).cast("int").alias("label"), F.col("n").cast("bigint").alias("n"))
    return with_label_name(counts, names, "label", "name", UNKNOWN_LABEL_NAME).select("split", "label", "name", "n").orderBy("split", "label")
