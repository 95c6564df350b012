"""Request metrics of the scoring endpoint from the HTTP request table.

Windows are tumbling, aligned to the Unix epoch and closed on the left,
``[start, start + width)``, by event time.  Requests shipped twice are
deduplicated by request id first (a shuffle on the evenly spread id), then
every window metric is a partial aggregation, so a burst that crowds one
window is combined map-side before it moves.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from emolens.functions.time import utc_hour_start

# Cumulative latency bucket bounds in seconds, the last one being +Inf.
LATENCY_BOUNDS = (0.1, 0.5, 1.0)
WINDOW = "5 minutes"
WINDOW_SECONDS = 300
PREDICT_HANDLER = "/predict"


def window_start(ts: Column, width: str = WINDOW) -> Column:
    """Start of the epoch-aligned tumbling window holding a timestamp."""
    return F.window(ts, width).start


def is_success(status: Column) -> Column:
    """True for a 2xx status."""
    return status.between(200, 299)


def status_class(status: Column) -> Column:
    """``2xx``, ``4xx``, ... from an integer status code."""
    return F.concat(F.substring(status.cast("string"), 1, 1), F.lit("xx"))


def endpoint_requests(requests: DataFrame, handler: str = PREDICT_HANDLER, columns: Sequence[str] = ()) -> DataFrame:
    """Requests of one handler (matched exactly), each request id once.

    Rows sharing a request id are exact copies, so a row-level ``distinct``
    (a hash aggregation) removes them.
    """
    cols = list(dict.fromkeys(["request_id", *columns]))
    return requests.filter(F.col("handler") == handler).select(*cols).distinct()


def failed_requests(requests: DataFrame, handler: str = PREDICT_HANDLER) -> DataFrame:
    """Requests of the handler whose status is outside 2xx."""
    rows = endpoint_requests(requests.filter(~is_success(F.col("status"))), handler, ["ts", "status"])
    return rows.select("request_id", "ts", "status")


def latency_histogram(requests: DataFrame, bounds: Sequence[float] = LATENCY_BOUNDS, width: str = WINDOW) -> DataFrame:
    """Per window: cumulative counts of durations at or below each bound, and all requests."""
    rows = endpoint_requests(requests, columns=["ts", "duration_s"])
    names = [f"le_{str(b).rstrip('0').rstrip('.').replace('.', '_')}" for b in bounds]
    return rows.groupBy(window_start(F.col("ts"), width).alias("window_start")).agg(
        *[F.count_if(F.col("duration_s") <= b).cast("bigint").alias(n) for b, n in zip(bounds, names)],
        F.count(F.lit(1)).cast("bigint").alias("le_inf"),
    )


def bucket_quantile(q: float, counts: Sequence[Column], total: Column, bounds: Sequence[float] = LATENCY_BOUNDS) -> Column:
    """Quantile interpolated linearly inside the first cumulative bucket reaching ``q * total``.

    The first bucket starts at 0; a rank in the +Inf bucket gives the last finite bound.
    """
    rank = total * q
    result = F.lit(float(bounds[-1]))
    lowers = [0.0, *bounds[:-1]]
    prevs = [F.lit(0.0), *counts[:-1]]
    for lo, hi, c, p in reversed(list(zip(lowers, bounds, counts, prevs))):
        value = F.lit(lo) + F.lit(hi - lo) * (rank - p) / (c - p)
        result = F.when(c >= rank, value).otherwise(result)
    return result


def latency_quantiles(histogram: DataFrame) -> DataFrame:
    """p50 and p95 per window from the cumulative buckets."""
    counts = [F.col("le_0_1"), F.col("le_0_5"), F.col("le_1")]
    return histogram.select(
        "window_start",
        bucket_quantile(0.5, counts, F.col("le_inf")).alias("p50"),
        bucket_quantile(0.95, counts, F.col("le_inf")).alias("p95"),
    )


def latency_quantiles_exact(requests: DataFrame, width: str = WINDOW) -> DataFrame:
    """Exact p50 and p95 per window, linear between the two nearest ranks.

    Computed by distributed selection (``exact_quantiles``), so a burst
    window is never gathered into one task.
    """
    from emolens.operators.quantiles import exact_quantiles

    rows = endpoint_requests(requests, columns=["ts", "duration_s"]).select(
        window_start(F.col("ts"), width).alias("window_start"), "duration_s"
    )
    return exact_quantiles(rows, ["window_start"], "duration_s", (0.5, 0.95), ("p50", "p95"))


def latency_quantiles_approx(requests: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50 and p95 per instance and UTC hour (rank error about ``1/accuracy`` of n).

    The sketches merge map-side, so a busy hour never gathers its raw durations in one task.
    """
    rows = endpoint_requests(requests, columns=["ts", "instance", "duration_s"])
    agg = rows.groupBy("instance", utc_hour_start(F.col("ts")).alias("hour_start")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.percentile_approx("duration_s", [0.5, 0.95], accuracy).alias("_p"),
    )
    return agg.select("instance", "hour_start", "n", F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p95"))


def request_throughput(requests: DataFrame, width: str = WINDOW, window_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Requests and requests per second by status class per window."""
    rows = endpoint_requests(requests, columns=["ts", "status"])
    agg = rows.groupBy(window_start(F.col("ts"), width).alias("window_start"), status_class(F.col("status")).alias("status")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n")
    )
    return agg.select("window_start", "status", "n", (F.col("n") / float(window_seconds)).alias("rps"))


def error_ratio(requests: DataFrame, width: str = WINDOW) -> DataFrame:
    """Requests, failed requests and their ratio per window."""
    rows = endpoint_requests(requests, columns=["ts", "status"])
    agg = rows.groupBy(window_start(F.col("ts"), width).alias("window_start")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.count_if(~is_success(F.col("status"))).cast("bigint").alias("errors"),
    )
    return agg.select("window_start", "n", "errors", F.coalesce(F.try_divide(F.col("errors"), F.col("n")), F.lit(0.0)).alias("error_ratio"))


def moving_request_metrics(requests: DataFrame, window_seconds: int = WINDOW_SECONDS, slide_seconds: int = 15) -> DataFrame:
    """Requests, throughput by status class, error ratio and latency quantiles of overlapping windows.

    A window starts at every multiple of ``slide_seconds``.  Requests are counted
    once, in panes of that length; only the panes' counts are added up for every
    window that holds them.
    """
    status = F.col("status")
    counts = {
        "n": F.count(F.lit(1)),
        **{f"n_{kind}xx": F.count_if(status.between(100 * kind, 100 * kind + 99)) for kind in (2, 4, 5)},
        **{f"c{i}": F.count_if(F.col("duration_s") <= bound) for i, bound in enumerate(LATENCY_BOUNDS)},
    }
    rows = endpoint_requests(requests, columns=["ts", "status", "duration_s"])
    pane = window_start(F.col("ts"), f"{slide_seconds} seconds").alias("pane")
    panes = rows.groupBy(pane).agg(*[count.alias(name) for name, count in counts.items()])
    back = F.array(*[F.lit(timedelta(seconds=s)) for s in range(0, window_seconds, slide_seconds)])
    starts = panes.select(F.explode(back).alias("back"), "*").withColumn("window_start", F.col("pane") - F.col("back"))
    totals = starts.groupBy("window_start").agg(*[F.sum(name).alias(name) for name in counts])
    return totals.select(
        "window_start",
        "n",
        *[(F.col(f"n_{kind}xx") / float(window_seconds)).alias(f"rps_{kind}xx") for kind in (2, 4, 5)],
        ((F.col("n") - F.col("n_2xx")) / F.col("n")).alias("error_ratio"),
        *[bucket_quantile(q, [F.col(f"c{i}") for i in range(len(LATENCY_BOUNDS))], F.col("n")).alias(name) for q, name in ((0.5, "p50"), (0.95, "p95"))],
    )


def instance_health(requests: DataFrame, width: str = WINDOW) -> DataFrame:
    """Per serving instance and window: requests, error ratio and bucket-interpolated p95.

    One partial aggregation per (instance, window); a single misbehaving
    instance shows as a high error ratio or p95 next to healthy peers.
    """
    rows = endpoint_requests(requests, columns=["ts", "instance", "status", "duration_s"])
    agg = rows.groupBy("instance", window_start(F.col("ts"), width).alias("window_start")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.count_if(~is_success(F.col("status"))).cast("bigint").alias("errors"),
        *[F.count_if(F.col("duration_s") <= b).alias(f"c{i}") for i, b in enumerate(LATENCY_BOUNDS)],
    )
    counts = [F.col("c0"), F.col("c1"), F.col("c2")]
    return agg.select(
        "instance",
        "window_start",
        "n",
        "errors",
        (F.col("errors") / F.col("n")).alias("error_ratio"),
        bucket_quantile(0.95, counts, F.col("n")).alias("p95"),
    )


def daily_latency_objective(requests: DataFrame, objective_s: float = 1.0, target_share: float = 0.99) -> DataFrame:
    """Per UTC day: scoring requests, those slower than ``objective_s``, their share, and whether
    at least ``target_share`` of the day's requests met the objective."""
    from emolens.functions.time import utc_day

    rows = endpoint_requests(requests, columns=["ts", "duration_s"])
    agg = rows.groupBy(utc_day(F.col("ts")).alias("day")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.count_if(F.col("duration_s") > objective_s).cast("bigint").alias("slow"),
    )
    slow_share = F.col("slow") / F.col("n")
    return agg.select("day", "n", "slow", slow_share.alias("slow_share"), (1 - slow_share >= target_share).alias("met"))
