"""Comparing the records that answered scoring requests leave: the request itself, a log row, a class counter."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emolens.functions.time import utc_hour_start
from emolens.operators.counters import SERIES
from emolens.operators.requests import endpoint_requests, is_success

CLASS_COUNTER = "predictions_by_label_total"


def hourly_increase(samples: DataFrame, metric: str = CLASS_COUNTER) -> DataFrame:
    """``counted`` per UTC hour: what all series of a counter gained since each sample's predecessor.

    A value below its predecessor is a restart from 0.  Samples are compared
    within their hour first; then each hour's first sample is compared with the
    last one before that hour, so that no task orders all samples of a series.
    """

    def gain(before: Column, value: Column) -> Column:
        return F.when(before.isNotNull(), F.when(value >= before, value - before).otherwise(value))

    keys = [*SERIES, "hour_start"]
    rows = (
        samples.filter((F.col("metric") == metric) & ~F.isnan("value"))
        .groupBy(*SERIES, utc_hour_start(F.col("ts")).alias("hour_start"), "ts")
        .agg(F.max("value").alias("value"))
    )
    before = F.lag("value").over(Window.partitionBy(*keys).orderBy("ts"))
    hours = rows.withColumn("gain", gain(before, F.col("value"))).groupBy(*keys).agg(
        F.sum("gain").alias("inside"), F.min_by("value", "ts").alias("first"), F.max_by("value", "ts").alias("last")
    )
    last_before = F.lag("last").over(Window.partitionBy(*SERIES).orderBy("hour_start"))
    entering = hours.withColumn("entering", gain(last_before, F.col("first")))
    gained = F.coalesce(F.col("inside") + F.col("entering"), "inside", "entering")
    return entering.filter(gained.isNotNull()).groupBy("hour_start").agg(F.sum(gained).alias("counted"))


def reconcile_serving_records(requests: DataFrame, log: DataFrame, samples: DataFrame) -> DataFrame:
    """Per UTC hour: requests ``answered``, predictions ``logged`` and ``counted``, and how many log rows are missing.

    An hour without samples to compare has a null ``counted``.
    """
    answered = endpoint_requests(requests.filter(is_success(F.col("status"))), columns=["ts"])
    logged = log.select("id", "ts").distinct()
    hour = utc_hour_start(F.col("ts")).alias("hour_start")
    per_hour = (
        answered.groupBy(hour).agg(F.count(F.lit(1)).alias("answered"))
        .unionByName(logged.groupBy(hour).agg(F.count(F.lit(1)).alias("logged")), allowMissingColumns=True)
        .unionByName(hourly_increase(samples), allowMissingColumns=True)
    )
    none = F.lit(0).cast("bigint")
    sums = per_hour.groupBy("hour_start").agg(
        F.coalesce(F.sum("answered"), none).alias("answered"), F.coalesce(F.sum("logged"), none).alias("logged"), F.sum("counted").alias("counted")
    )
    return sums.withColumn("unlogged", F.col("answered") - F.col("logged"))
