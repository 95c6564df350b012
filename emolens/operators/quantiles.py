"""Exact quantiles per group without gathering a group's values in one task.

``percentile`` merges every value of a group in one task, which a burst
window holding a large share of all rows would turn into one huge task.
Here the values are first counted per group and per narrow log-scale value
bucket (a partial aggregation).  On that small histogram the wanted order
statistics (ranks ``floor(h)`` and ``ceil(h)`` with ``h = (n - 1) q``) are
placed in their buckets; only those few buckets are then ordered, by their
distinct values (duplicates are counted, not sorted).  The bucket function is
monotone in the value, so the ranks are exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emolens.session import shared_dir

# Buckets per factor of two of the value (relative width about 0.3%).
BUCKETS_PER_OCTAVE = 256
_LOWEST = -(2**62)


def value_bucket(v: F.Column, per_octave: int = BUCKETS_PER_OCTAVE) -> F.Column:
    """A bucket number that never decreases as the value grows (zero and below share the lowest)."""
    return F.when(v > 0, F.floor(F.log2(v) * per_octave)).otherwise(F.lit(_LOWEST)).cast("bigint")


def exact_quantiles(
    rows: DataFrame, by: Sequence[str], value: str, qs: Sequence[float], names: Sequence[str], per_octave: int = BUCKETS_PER_OCTAVE
) -> DataFrame:
    """Per group: ``n`` and the linearly interpolated quantile of each ``q`` (named by ``names``)."""
    by = list(by)
    data = rows.select(*by, value).filter(F.col(value).isNotNull()).withColumn("_b", value_bucket(F.col(value), per_octave))
    hist = data.groupBy(*by, "_b").agg(F.count(F.lit(1)).alias("_c"))
    ordered = Window.partitionBy(*by).orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hist = hist.select(
        *by, "_b", "_c", (F.sum("_c").over(ordered) - F.col("_c")).alias("_start"), F.sum("_c").over(Window.partitionBy(*by)).alias("n")
    )
    # The histogram is small and used several times below: compute it once and
    # keep it in the shared checkpoint folder (this also cuts its lineage).
    shared_dir(rows.sparkSession)
    hist = hist.checkpoint(eager=True)
    # Wanted ranks (0-based) of every group.
    groups = hist.select(*by, "n").distinct()
    wanted = []
    for q in qs:
        h = (F.col("n") - 1) * F.lit(float(q))
        wanted += [F.floor(h).cast("bigint"), F.ceil(h).cast("bigint")]
    ranks = groups.select(*by, F.explode(F.array_distinct(F.array(*wanted))).alias("_rank"))
    # Bucket holding each wanted rank (a range match inside each group's small histogram).
    targets = ranks.join(hist.select(*by, "_b", "_start", "_c"), by).filter(
        (F.col("_rank") >= F.col("_start")) & (F.col("_rank") < F.col("_start") + F.col("_c"))
    ).select(*by, "_b", "_start", "_rank")
    # At most two buckets per wanted quantile and group.  Adaptive execution
    # broadcasts this table when its measured size is small and otherwise
    # falls back to a shuffle join (with skew splitting for a hot group).
    buckets = targets.select(*by, "_b", "_start").distinct()
    picked = data.join(buckets, [*by, "_b"])
    # Inside a target bucket, count rows per distinct value (duplicates, such
    # as quantized durations, collapse map-side) and place the wanted ranks on
    # the running counts: only distinct values are ordered, never raw rows.
    per_value = picked.groupBy(*by, "_b", "_start", F.col(value).alias("_v")).agg(F.count(F.lit(1)).alias("_vc"))
    running = Window.partitionBy(*by, "_b").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    spans = per_value.select(
        *by, "_b", "_v", (F.col("_start") + F.sum("_vc").over(running) - F.col("_vc")).alias("_from"), "_vc"
    )
    stats = spans.join(targets.select(*by, "_b", "_rank"), [*by, "_b"]).filter(
        (F.col("_rank") >= F.col("_from")) & (F.col("_rank") < F.col("_from") + F.col("_vc"))
    ).select(*by, "_rank", "_v")
    values = stats.groupBy(*by).agg(F.map_from_entries(F.collect_list(F.struct("_rank", "_v"))).alias("_at"))
    out = groups.join(values, by)
    cols = []
    for q, name in zip(qs, names):
        h = (F.col("n") - 1) * F.lit(float(q))
        lo, hi = F.floor(h).cast("bigint"), F.ceil(h).cast("bigint")
        x_lo, x_hi = F.element_at("_at", lo), F.element_at("_at", hi)
        cols.append((x_lo + (h - lo) * (x_hi - x_lo)).alias(name))
    return out.select(*by, F.col("n").cast("bigint").alias("n"), *cols)
