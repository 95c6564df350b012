import os
import tempfile

import pytest
from pyspark.sql import functions as F

from emolens.plans import monitoring
from emolens.streaming import scrapes
from tests.conftest import assert_same_rows, duck


def test_views_of_the_sample_table(spark, sf_medium):
    assert_same_rows(scrapes.stream_target_states(spark, sf_medium), duck(sf_medium), scrapes.TARGET_STATES_SQL)
    assert_same_rows(scrapes.stream_dashboard(spark, sf_medium), duck(sf_medium), monitoring.STREAM_DASHBOARD_SQL)


def deliver(samples, folder, first, parts):
    """Add the samples to the folder as files in time order."""
    cuts = samples.approxQuantile("seconds", [i / parts for i in range(parts + 1)], 0.0)
    for i, (low, high) in enumerate(zip(cuts, cuts[1:])):
        upper = F.col("seconds") <= high if i == parts - 1 else F.col("seconds") < high
        part = samples.filter((F.col("seconds") >= low) & upper).drop("seconds").coalesce(1)
        scratch = tempfile.mkdtemp(prefix="samples-")
        part.write.mode("overwrite").parquet(scratch)
        name = next(name for name in os.listdir(scratch) if name.endswith(".parquet"))
        os.link(f"{scratch}/{name}", f"{folder}/part-{first + i:03d}.parquet")
