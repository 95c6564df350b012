"""Rates of scraped counters, allowing for resets, and what the dashboard derives from them.

A series is the metric name plus all its labels (nulls compare equal).  The
samples are hash partitioned once by series and window; deduplication of
repeated scrapes, the ordered ``lag`` over each series window and the
per-window sums then run without further shuffles.  Each (series, window)
group holds only the scrapes of one target in five minutes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emolens.functions.time import utc_day
from emolens.operators.requests import WINDOW, bucket_quantile, window_start

SERIES = ("metric", "job", "instance", "handler", "status", "le", "label")

# The cumulative latency bucket bounds as scraped, in bound order.
BUCKET_BOUNDS = ("0.1", "0.5", "1.0", "+Inf")


def counter_rate(samples: DataFrame, width: str = WINDOW) -> DataFrame:
    """Per series and window: ``increase`` (a drop counts as a reset) and per-second ``rate``.

    NaN samples (stale markers) are ignored; samples of a series at one
    instant count once, the larger value winning.  A window with fewer than
    two samples gives no row.  The rate divides by the observed span between
    the first and last sample, without extrapolating to the window's edges.
    """
    keys = [*SERIES, "window_start"]
    rows = (
        samples.filter((F.col("metric") != "up") & ~F.isnan("value"))
        .select(*SERIES, "ts", "value", window_start(F.col("ts"), width).alias("window_start"))
        .repartition(*keys)
        .groupBy(*keys, "ts")
        .agg(F.max("value").alias("value"))
    )
    ordered = Window.partitionBy(*keys).orderBy("ts")
    prev = F.lag("value").over(ordered)
    step = F.when(prev.isNull(), None).when(F.col("value") >= prev, F.col("value") - prev).otherwise(F.col("value"))
    stepped = rows.select(*keys, "ts", step.alias("inc"))
    agg = stepped.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.coalesce(F.sum("inc"), F.lit(0.0)).alias("increase"),
        F.min("ts").alias("_first"),
        F.max("ts").alias("_last"),
    )
    span = (F.unix_micros("_last") - F.unix_micros("_first")) / 1e6
    return agg.filter(F.col("_n") >= 2).select(*keys, "increase", (F.col("increase") / span).alias("rate"))


def label_rate(rates: DataFrame) -> DataFrame:
    """Predictions per class per window, summed over jobs and instances."""
    return (
        rates.filter(F.col("metric") == "predictions_by_label_total")
        .groupBy("label", "window_start")
        .agg(F.sum("increase").alias("increase"), F.sum("rate").alias("rate"))
    )


def histogram_quantiles(rates: DataFrame, handler: str = "/predict") -> DataFrame:
    """p50 and p95 per window from the increases of the cumulative bucket counters."""
    per_bound = (
        rates.filter((F.col("metric") == "http_request_duration_seconds_bucket") & (F.col("handler") == handler))
        .filter(F.col("le").isin(*BUCKET_BOUNDS))
        .groupBy("window_start")
        .pivot("le", list(BUCKET_BOUNDS))
        .agg(F.sum("increase"))
    )
    raw = [F.col(f"`{b}`") for b in BUCKET_BOUNDS]
    # Counts made non-decreasing in bound order.
    mono = []
    for i in range(len(raw)):
        mono.append(F.greatest(*raw[: i + 1]) if i else raw[0])
    complete = F.lit(True)
    for c in raw:
        complete = complete & c.isNotNull()
    total = mono[-1]
    return per_bound.filter(complete & (total > 0)).select(
        "window_start",
        bucket_quantile(0.5, mono[:-1], total).alias("p50"),
        bucket_quantile(0.95, mono[:-1], total).alias("p95"),
    )


def _request_rates(rates: DataFrame, handler: str) -> DataFrame:
    return rates.filter((F.col("metric") == "http_requests_total") & (F.col("handler") == handler))


def error_ratio_from_counters(rates: DataFrame, handler: str = "/predict") -> DataFrame:
    """Failed share of the handler's requests per window, from the request counters."""
    agg = _request_rates(rates, handler).groupBy("window_start").agg(
        F.sum("increase").alias("total"),
        F.coalesce(F.sum(F.when(F.col("status") != "2xx", F.col("increase"))), F.lit(0.0)).alias("errors"),
    )
    return agg.filter(F.col("total") > 0).select(
        "window_start", "total", "errors", (F.col("errors") / F.col("total")).alias("error_ratio")
    )


def throughput_from_counters(rates: DataFrame, handler: str = "/predict") -> DataFrame:
    """Requests per second by status class per window, summed over instances."""
    return _request_rates(rates, handler).groupBy("window_start", "status").agg(F.sum("rate").alias("rate"))


def latest_status(samples: DataFrame) -> DataFrame:
    """Newest up (1) or down (0) sample of each scraped target."""
    ups = samples.filter((F.col("metric") == "up") & ~F.isnan("value"))
    latest = ups.groupBy("job", "instance").agg(F.max("ts").alias("ts"), F.max_by("value", "ts").alias("value"))
    return latest.select(
        "job", "instance", "ts", "value",
        F.when(F.col("value") == 1, "UP").when(F.col("value") == 0, "DOWN").alias("state"),
    )


def target_outages(samples: DataFrame, requests: DataFrame) -> DataFrame:
    """Each longest run of down samples of a target, until its next up sample, with the requests served meanwhile.

    Runs are found per target and day first, then joined across days, so that
    no task sorts all samples of a target.
    """
    target = ["job", "instance"]

    def day(ts: Column) -> Column:
        return F.unix_date(utc_day(ts))

    ups = samples.filter((F.col("metric") == "up") & ~F.isnan("value")).groupBy(*target, "ts").agg((F.max("value") == 0).alias("down"))
    in_day = Window.partitionBy(*target, "day").orderBy("ts")
    changed = F.col("down") != F.coalesce(F.lag("down").over(in_day), ~F.col("down"))
    runs = ups.withColumn("day", day(F.col("ts"))).withColumn("changed", changed.cast("int"))
    runs = runs.withColumn("run", F.sum("changed").over(in_day)).groupBy(*target, "day", "run").agg(
        F.min("ts").alias("start"), F.first("down").alias("down"), F.count(F.lit(1)).alias("samples")
    )
    later = Window.partitionBy(*target).orderBy("start").rowsBetween(1, Window.unboundedFollowing)
    next_up = F.min(F.when(~F.col("down"), F.col("start"))).over(later)
    outages = runs.withColumn("up_again", next_up).filter("down").groupBy(*target, "up_again").agg(
        F.min("start").alias("down_from"), F.sum("samples").alias("samples")
    )
    # Requests are matched by instance and day, then by their exact time.
    last = requests.agg(F.max("ts")).scalar()
    stop = F.greatest("down_from", F.coalesce("up_again", last))
    days = outages.select(*target, "down_from", "up_again", F.explode(F.sequence(day(F.col("down_from")), day(stop))).alias("day"))
    served = requests.select("instance", "request_id", "ts", day(F.col("ts")).alias("day")).join(days, ["instance", "day"])
    served = served.filter((F.col("ts") >= F.col("down_from")) & (F.col("up_again").isNull() | (F.col("ts") < F.col("up_again"))))
    counts = served.groupBy(*target, "down_from").agg(F.count_distinct("request_id").alias("requests"))
    return outages.join(counts, [*target, "down_from"], "left").select(
        *target, "down_from", "up_again", "samples", F.coalesce("requests", F.lit(0)).alias("requests")
    )
