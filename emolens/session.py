"""Session construction and the shared working folder.

Jobs that write intermediate or output tables (processed posts, models, run
records, drift verdicts, stream checkpoints) put them under one shared folder
taken from the session setting ``spark.checkpoint.dir``.  On a cluster that
folder must be on shared storage; the session is expected to name it.  Only a
local session without the setting gets a fresh temporary folder.
"""

from __future__ import annotations

import hashlib
import os
import re
import tempfile
import uuid
from collections.abc import Callable, Iterable
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(
    master: str | None = None,
    app_name: str = "emolens",
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on.

    UTC session time, ANSI SQL, adaptive query execution with partition
    coalescing and skew-join splitting, and Arrow for pandas exchange.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        # Checkpoints go when nothing refers to them any more.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        # The label counter keeps every id it has seen, which may exceed the heap.
        "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Read from ``spark.checkpoint.dir``.  When the setting is absent and the
    session runs in local mode, a new temporary folder is made and registered
    as the checkpoint folder; a cluster session without it is an error.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if not root:
        master = spark.sparkContext.master
        if not re.match(r"local(\[|$)", master):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a shared folder before running emolens jobs on a cluster"
            )
        root = tempfile.mkdtemp(prefix="emolens-")
        spark.conf.set(CHECKPOINT_CONF, root)
    root = root.rstrip("/")
    if spark.sparkContext.getCheckpointDir() is None:
        # The setting names the folder but the context was started without it.
        spark.sparkContext.setCheckpointDir(f"{root}/rdd-checkpoints")
    return root


def dataset_key(tables_dir: str) -> str:
    """A short stable key naming one input folder, so outputs of different inputs never mix."""
    norm = os.path.abspath(tables_dir) if "://" not in tables_dir else tables_dir
    return hashlib.sha1(norm.encode("utf-8")).hexdigest()[:12]


def work_path(spark: SparkSession, tables_dir: str, *parts: str) -> str:
    """A fixed location for one kind of output of one input folder."""
    return "/".join([shared_dir(spark), "emolens", dataset_key(tables_dir), *parts])


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A location no other run uses (for per-run scratch tables and stream checkpoints)."""
    return "/".join([shared_dir(spark), "emolens", "runs", uuid.uuid4().hex, *parts])


def table_path(tables_dir: str, name: str) -> str:
    """Location of a named input table inside a tables folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def side_by_side(spark: SparkSession, job: Callable, inputs: Iterable) -> list:
    """``job`` of each input, all at the same time: jobs of many short steps fill each other's gaps."""
    inputs = list(inputs)
    with ThreadPool(max(len(inputs), 1)) as pool:
        return pool.map(inheritable_thread_target(spark)(job), inputs, chunksize=1)
