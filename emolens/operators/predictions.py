"""Reports over the prediction log.

The log may hold exact copies of a row (a record shipped twice), so every
report counts distinct ids.  Deduplication hashes rows by id once; counts per
label or day are then partial aggregations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emolens.functions.numeric import round_exact
from emolens.functions.time import utc_day
from emolens.session import shared_dir

# Size of the current sample for drift detection.
LATEST_SAMPLE = 1000


def distinct_by_id(log: DataFrame, id_col: str = "id") -> DataFrame:
    """One row per id.

    Rows sharing an id are exact copies, so a row-level ``distinct`` removes
    them; it plans as a hash aggregation on the selected columns (a
    ``dropDuplicates`` on the id alone would carry string columns through
    ``first`` and fall back to a sort-based aggregation).
    """
    return log.distinct()


def latest_by_id(
    log: DataFrame, n: int = LATEST_SAMPLE, id_col: str = "id", columns: tuple[str, ...] = ("id", "label_id")
) -> DataFrame:
    """The rows of the ``n`` largest distinct ids.

    The n-th largest distinct id is sought among the ``k`` largest ids, copies
    included, with a larger ``k`` each time that copies crowd them.  The result
    is then a filter ``id >= threshold`` that Parquet statistics push down to
    the scan, and a deduplication of just those rows.
    """
    ids = log.select(id_col).filter(F.col(id_col).isNotNull())
    k = max(2 * n, 1)
    while True:
        counted = ids.orderBy(F.desc(id_col)).limit(k).groupBy(id_col).agg(F.count(F.lit(1)).alias("copies"))
        wanted = F.slice(F.sort_array(F.collect_list(id_col), asc=False), 1, n)
        found = counted.agg(F.sum("copies").alias("seen"), F.count(F.lit(1)).alias("ids"), F.array_min(wanted).alias("threshold")).first()
        if found["ids"] >= n or (found["seen"] or 0) < k:
            break
        k *= 4
    threshold = found["threshold"]
    return distinct_by_id(log.select(*columns).filter(F.col(id_col) >= F.lit(threshold)), id_col)


def predictions_by_label(log: DataFrame) -> DataFrame:
    """Distinct ids per predicted label name."""
    return distinct_by_id(log.select("id", "label")).groupBy("label").agg(F.count(F.lit(1)).cast("bigint").alias("n"))


def total_predictions(log: DataFrame) -> DataFrame:
    """Number of distinct ids."""
    return log.agg(F.count_distinct("id").cast("bigint").alias("n"))


def daily_label_shares(log: DataFrame) -> DataFrame:
    """Per UTC day and class: distinct ids and their share of the day."""
    per_day = (
        distinct_by_id(log.select("id", "ts", "label_id", "label"))
        .groupBy(utc_day(F.col("ts")).alias("day"), "label_id")
        .agg(F.min("label").alias("label"), F.count(F.lit(1)).cast("bigint").alias("n"))
    )
    day_total = F.sum("n").over(Window.partitionBy("day"))
    return per_day.select("day", "label_id", "label", "n", (F.col("n") / day_total).alias("share"))


def response_latency(log: DataFrame) -> DataFrame:
    """Each id's logged latency and the two-decimal value returned to the caller."""
    return distinct_by_id(log.select("id", "latency_ms")).select(
        "id", "latency_ms", round_exact(F.col("latency_ms"), 2).alias("latency_ms_2")
    )


def repeated_texts(log: DataFrame, top: int = 100) -> DataFrame:
    """The ``top`` most repeated request texts (by hash), with their share of all predictions.

    Probes and bots show up as one hash holding a large share.  Counting per
    hash is a partial aggregation, so a hash holding a third of the log is
    combined map-side; the total is one more aggregate over the per-hash
    counts, and only the top-k rows leave the tasks.
    """
    per_hash = distinct_by_id(log.select("id", "text_hash")).groupBy("text_hash").agg(
        F.count(F.lit(1)).cast("bigint").alias("n")
    )
    shared_dir(log.sparkSession)
    per_hash = per_hash.checkpoint()
    total = per_hash.agg(F.sum("n").cast("double")).scalar()
    return per_hash.orderBy(F.desc("n"), F.asc("text_hash")).limit(top).select("text_hash", "n", (F.col("n") / total).alias("share"))
