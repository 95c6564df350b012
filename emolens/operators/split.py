"""Reproducible stratified train/test split with exact per-class test quotas.

Rows of a class are ordered by ``md5("<seed>:<id>")`` (then id), and the first
``quota`` rows of each class are test rows.  The order depends only on the seed
and the id, so reruns, repartitioning and reordering give the same split.

At scale no class is sorted as a whole.  Rows are counted per class and per
hash bucket (the first hex digits of the hash); quotas are shared out on those
counts; a bucket that lies wholly before or after its class's quota is decided
without any ranking, and only the at most one boundary bucket per class is
ranked inside itself.  Hot classes are thus spread over many buckets.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emolens.session import shared_dir


class SplitError(ValueError):
    """Raised when a stratified split is impossible (a class with one row)."""


def split_key(id_col: str, seed: int) -> F.Column:
    """The per-row sort key of the split: md5 of '<seed>:<id>'."""
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string")))


def holdout_quotas(class_counts: DataFrame, label_col: str = "label", test_share: float | str = "0.2") -> DataFrame:
    """Test rows (``quota``) of each class with ``n`` rows.

    ceil(share * all) in total: floor shares first, then one more for the
    largest remainders, the smaller class id on ties.  Exact whole numbers.
    """
    share = Fraction(str(test_share))
    everything = Window.partitionBy()
    whole = "decimal(38,0)"
    rows = F.sum("n").over(everything).cast(whole)
    counts = class_counts.withColumn("_all", rows).withColumn(
        "_total", F.expr(f"cast((_all * {share.numerator} + {share.denominator - 1}) div {share.denominator} as {whole})")
    )
    counts = counts.withColumn("_floor", F.expr("_total * n div _all")).withColumn("_rest", F.expr("_total * n % _all"))
    place = F.row_number().over(everything.orderBy(F.desc("_rest"), label_col))
    left = F.col("_total") - F.sum("_floor").over(everything)
    return counts.select(label_col, (F.col("_floor") + (place <= left).cast("int")).cast("bigint").alias("quota"))


def stratified_split(
    df: DataFrame,
    id_col: str = "post_id",
    label_col: str = "label",
    test_share: float | str = "0.2",
    seed: int = 42,
    bucket_digits: int = 4,
    keep: list[str] | None = None,
) -> DataFrame:
    """One row per input row: ``id_col``, ``label_col``, the ``keep`` columns and ``is_test``.

    Fails with ``SplitError`` when a class has a single row.
    """
    keep = [c for c in (keep or []) if c not in (id_col, label_col)]
    keyed = df.select(id_col, label_col, *keep).withColumn("_key", split_key(id_col, seed))
    keyed = keyed.withColumn("_bucket", F.substring("_key", 1, bucket_digits))
    # The keyed rows are read for the counts and again for the split: write them
    # once to the shared checkpoint folder, so that the input is computed once.
    shared_dir(df.sparkSession)
    keyed = keyed.checkpoint(eager=True)
    buckets = keyed.groupBy(label_col, "_bucket").agg(F.count(F.lit(1)).alias("n")).checkpoint(eager=True)
    classes = buckets.groupBy(label_col).agg(F.sum("n").alias("n"))
    single = classes.filter("n < 2").select(label_col).take(1)
    if single:
        raise SplitError(f"class with a single row cannot be stratified: {single[0][0]}")
    # How many of a bucket's rows still fall within its class's quota.
    before = F.sum("n").over(Window.partitionBy(label_col).orderBy("_bucket")) - F.col("n")
    plan = buckets.withColumn("_before", before).join(holdout_quotas(classes, label_col, test_share), label_col)
    plan = plan.select(label_col, "_bucket", "n", (F.col("quota") - F.col("_before")).alias("_left"))
    joined = keyed.join(plan, [label_col, "_bucket"])
    inside = (F.col("_left") > 0) & (F.col("_left") < F.col("n"))
    decided = joined.filter(~inside).select(id_col, label_col, *keep, (F.col("_left") > 0).alias("is_test"))
    rank = F.row_number().over(Window.partitionBy(label_col, "_bucket").orderBy("_key", id_col))
    boundary = joined.filter(inside).select(id_col, label_col, *keep, (rank <= F.col("_left")).alias("is_test"))
    return decided.unionByName(boundary)
