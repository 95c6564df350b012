"""Live views of scraped samples: which targets are up, and the dashboard's panels.

The samples of one series in one window are few, however many series there are.
So the state of a window is simply their set: copies change nothing, neighbours
may arrive in different micro-batches, and a restart goes on where the stream
stopped.  A watermark drops windows that are long over.
"""

from __future__ import annotations

from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from emolens.operators import counters as cnt
from emolens.operators.requests import WINDOW
from emolens.session import fresh_path
from emolens.sources.streams import table_stream
from emolens.streaming.runner import drain
from emolens.streaming.updates import newest, start_updates

# How far samples may lag behind the newest one.
WATERMARK = "10 minutes"
# A target that has sent nothing for this long is silent.
SILENCE = timedelta(minutes=5)
TARGET = ("job", "instance")


def points(samples: DataFrame, keys: tuple[str, ...], width: str, watermark: str = WATERMARK) -> DataFrame:
    """``keys``, ``window_start`` and ``points``: the samples of each series and window in time order.

    NaN samples are left out, and of samples at the same time the largest counts.
    """
    rows = samples.filter(~F.isnan("value")).withWatermark("ts", watermark)
    found = rows.groupBy(F.window("ts", width).alias("window"), *keys).agg(F.sort_array(F.collect_set(F.struct("ts", "value"))).alias("found"))
    def last_of_its_time(point: Column, i: Column) -> Column:
        following = F.get("found", i + 1)
        return following.isNull() | (following["ts"] != point["ts"])

    return found.select(*keys, F.col("window.start").alias("window_start"), F.filter("found", last_of_its_time).alias("points"))


def rates(samples: DataFrame) -> DataFrame:
    """``increase`` and ``rate`` of every counter series and window, as :func:`emolens.operators.counters.counter_rate` defines them."""
    found = points(samples.filter("metric <> 'up'"), cnt.SERIES, WINDOW).filter(F.size("points") > 1)
    steps = F.zip_with(
        F.slice("points", 2, F.size("points") - 1), F.slice("points", 1, F.size("points") - 1),
        lambda point, earlier: F.when(point["value"] >= earlier["value"], point["value"] - earlier["value"]).otherwise(point["value"]),
    )
    increase = F.aggregate(steps, F.lit(0.0), lambda total, step: total + step)
    span = (F.unix_micros(F.element_at("points", -1)["ts"]) - F.unix_micros(F.get("points", F.lit(0))["ts"])) / 1e6
    return found.select(*cnt.SERIES, "window_start", increase.alias("increase"), (increase / span).alias("rate"))


def start_rates(samples: DataFrame, updates: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Start keeping the rates of all counters current."""
    return start_updates(rates(samples), updates, checkpoint, available_now)


def dashboard(spark: SparkSession, updates: str) -> DataFrame:
    """Per window: requests per second ``rps``, ``error_ratio``, latency ``p50`` and ``p95``, and ``predictions``.

    A value without samples in a window is null.
    """
    current = newest(spark, updates, (*cnt.SERIES, "window_start"))
    panels = [
        cnt.throughput_from_counters(current).groupBy("window_start").agg(F.sum("rate").alias("rps")),
        cnt.error_ratio_from_counters(current).select("window_start", "error_ratio"),
        cnt.histogram_quantiles(current),
        cnt.label_rate(current).groupBy("window_start").agg(F.sum("increase").alias("predictions")),
    ]
    return reduce(lambda left, right: left.join(right, "window_start", "full"), panels)


def state_changes(samples: DataFrame) -> DataFrame:
    """Per target and hour: ``changes``, the times at which it went up or down, first sample included, and the ``last`` sample's time."""
    found = points(samples.filter("metric = 'up'"), TARGET, "1 hour")

    def changed(point: Column, i: Column) -> Column:
        earlier = F.get("points", i - 1)
        same = (earlier["value"] == 0) == (point["value"] == 0)
        return (i == 0) | ~same | (point["ts"] > earlier["ts"] + F.lit(SILENCE))

    def change(point: Column, i: Column) -> Column:
        return F.struct(point["ts"].alias("since"), F.when(point["value"] == 0, "DOWN").otherwise("UP").alias("state"))

    def silent(point: Column, i: Column) -> Column:
        return F.get("points", i + 1)["ts"] > point["ts"] + F.lit(SILENCE)

    gaps = F.transform(F.filter("points", silent), lambda point: F.struct((point["ts"] + F.lit(SILENCE)).alias("since"), F.lit("SILENT").alias("state")))
    changes = F.concat(F.transform(F.filter("points", changed), change), gaps)
    return found.select(*TARGET, "window_start", changes.alias("changes"), F.element_at("points", -1)["ts"].alias("last"))


def start_target_states(samples: DataFrame, updates: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Start following the scraped targets."""
    return start_updates(state_changes(samples), updates, checkpoint, available_now)


def target_states(spark: SparkSession, updates: str) -> DataFrame:
    """Every change of a target's state: ``since`` when it was UP, DOWN or SILENT.

    A target is silent as soon as another one reports five minutes after its last sample.
    """
    hours = newest(spark, updates, (*TARGET, "window_start"))
    target = Window.partitionBy(*TARGET)
    following = F.min(F.col("changes")[0]["since"]).over(target.orderBy("window_start").rowsBetween(1, 1))
    clock = hours.agg(F.max("last")).scalar()
    silent = F.struct((F.col("last") + F.lit(SILENCE)).alias("since"), F.lit("SILENT").alias("state"))
    hours = hours.withColumn("quiet", F.coalesce(following, clock) > F.col("last") + F.lit(SILENCE))
    changes = F.when(F.col("quiet"), F.array_append("changes", silent)).otherwise(F.col("changes"))
    changes = hours.select(*TARGET, F.explode(changes).alias("change"))
    earlier = F.lag("state").over(target.orderBy("since"))
    rows = changes.select(*TARGET, "change.*").withColumn("earlier", earlier)
    return rows.filter(F.col("earlier").isNull() | (F.col("earlier") != F.col("state"))).select(*TARGET, "since", "state")


def stream_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dashboard's panels, kept current over the stream of scraped samples."""
    run = fresh_path(spark, "dashboard")
    samples = table_stream(spark, tables_dir, "metric_samples")
    drain(start_rates(samples, f"{run}/updates", f"{run}/checkpoint", available_now=True))
    return dashboard(spark, f"{run}/updates")


def stream_target_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each scraped target went up, down or silent, followed over the stream of samples."""
    run = fresh_path(spark, "target-states")
    samples = table_stream(spark, tables_dir, "metric_samples")
    drain(start_target_states(samples, f"{run}/updates", f"{run}/checkpoint", available_now=True))
    return target_states(spark, f"{run}/updates")


TARGET_STATES_SQL = """
WITH ups AS (SELECT job, instance, ts, max(value) = 0 AS down FROM metric_samples
             WHERE metric = 'up' AND CAST(value AS VARCHAR) <> 'nan' GROUP BY ALL),
near AS (SELECT *, lag(ts) OVER target AS earlier, lag(down) OVER target AS was_down,
                coalesce(lead(ts) OVER target, (SELECT max(ts) FROM ups)) AS later
         FROM ups WINDOW target AS (PARTITION BY job, instance ORDER BY ts))
SELECT job, instance, ts AS since, CASE WHEN down THEN 'DOWN' ELSE 'UP' END AS state
FROM near WHERE earlier IS NULL OR was_down <> down OR ts > earlier + INTERVAL 5 MINUTE
UNION ALL
SELECT job, instance, ts + INTERVAL 5 MINUTE, 'SILENT' FROM near WHERE later > ts + INTERVAL 5 MINUTE
"""
