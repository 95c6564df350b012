"""A message topic kept as a folder, streamed by partition and offset without a connector.

The folder holds Parquet files under ``partition=<n>`` with ``offset`` and
``value``.  The stream's checkpoint remembers the next offset of each
partition, not files: old messages may be removed at any time, read or not,
and the folder may be rewritten while no stream reads it.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.dataset as ds
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

# Workers need pyarrow, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TOPIC_SCHEMA = "partition int, offset bigint, value binary"


@dataclass
class OffsetRange(InputPartition):
    """The messages of one file from offset ``first`` up to, but without, ``end``."""

    file: str
    partition: int
    first: int
    end: int


class TopicReader(DataSourceStreamReader):
    """Starts at the earliest message that is left; passes over offsets that are gone."""

    def __init__(self, folder: str):
        self.folder = folder
        self.ranges: dict[str, OffsetRange | None] = {}

    def files(self) -> list[OffsetRange]:
        """The offsets that each file holds, from its footer; every footer is read once."""
        storage, root = fs.FileSystem.from_uri(self.folder)
        found = storage.get_file_info(fs.FileSelector(root, recursive=True, allow_not_found=True))
        paths = [info.path for info in found if re.search(r"/partition=\d+/[^/_.][^/]*\.parquet$", info.path)]
        self.ranges = {path: self.ranges[path] if path in self.ranges else offsets_of(storage, path) for path in paths}
        return [held for held in self.ranges.values() if held]

    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        ends: dict[str, int] = {}
        for held in self.files():
            ends[str(held.partition)] = max(held.end, ends.get(str(held.partition), 0))
        return ends

    def partitions(self, start: dict, end: dict) -> list[OffsetRange]:
        wanted = []
        for held in self.files():
            first = max(held.first, start.get(str(held.partition), 0))
            last = min(held.end, end.get(str(held.partition), 0))
            if first < last:
                wanted.append(OffsetRange(held.file, held.partition, first, last))
        return wanted

    def read(self, partition: OffsetRange) -> Iterator[pa.RecordBatch]:
        # A file that went after the batch was planned fails the batch: its
        # messages may have moved to another file, which the next start finds.
        storage, _ = fs.FileSystem.from_uri(self.folder)
        offset = ds.field("offset")
        inside = (offset >= partition.first) & (offset < partition.end)
        messages = ds.dataset(partition.file, filesystem=storage, format="parquet", partitioning=None)
        for batch in messages.to_batches(columns=["offset", "value"], filter=inside):
            number = pa.array([partition.partition], pa.int32()).take(pa.array([0] * len(batch), pa.int32()))
            columns = [number, batch["offset"].cast(pa.int64()), batch["value"].cast(pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["partition", "offset", "value"])


class TopicSource(DataSource):
    """The ``topic_folder`` format; its option ``path`` names the folder."""

    @classmethod
    def name(cls) -> str:
        return "topic_folder"

    def schema(self) -> str:
        return TOPIC_SCHEMA

    def streamReader(self, schema) -> TopicReader:
        return TopicReader(self.options["path"])


def offsets_of(storage: fs.FileSystem, path: str) -> OffsetRange | None:
    """The range of offsets in a file, or None if it has no message."""
    with storage.open_input_file(path) as opened:
        footer = pq.read_metadata(opened)
    column = footer.schema.names.index("offset")
    groups = [footer.row_group(i).column(column).statistics for i in range(footer.num_row_groups)]
    if not groups:
        return None
    number = int(re.search(r"/partition=(\d+)/", path)[1])
    return OffsetRange(path, number, min(group.min for group in groups), max(group.max for group in groups) + 1)


def write_topic(messages: DataFrame, folder: str, mode: str = "append") -> None:
    """Write messages (``partition``, ``offset``, ``value``) to a topic folder."""
    messages.select("partition", "offset", "value").write.mode(mode).partitionBy("partition").parquet(folder)


def topic_stream(spark: SparkSession, folder: str) -> DataFrame:
    """A topic folder as a stream of ``partition``, ``offset`` and ``value``."""
    spark.dataSource.register(TopicSource)
    return spark.readStream.format(TopicSource.name()).option("path", folder).load()
