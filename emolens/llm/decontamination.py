"""Finding and removing benchmark passages in training documents.

The benchmark's word windows are broadcast as a hash set in blocks of bounded
size, and every document is scanned for them as a whole.
"""

from __future__ import annotations

import re
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emolens.llm.tables import stored
from emolens.llm.words import separating, texts, word_blocks
from emolens.session import shared_dir, table_path

WINDOW_WORDS = 10
# Windows in one broadcast set: about 50 MB in each worker.
BROADCAST_WINDOWS = 200_000

# Every ASCII character but letters and digits separates words.
SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def item_windows(items: DataFrame, text: str, item_id: str, size: int) -> DataFrame:
    """The distinct ``window`` and ``item`` pairs: each run of ``size`` words, or the whole of a shorter item."""

    def split(batches):
        table = separating(SEPARATORS)
        for batch in batches:
            found = set()
            for item, content in zip(batch.column(0).to_pylist(), texts(batch.column(1))):
                for first, words in word_blocks(content, table, size - 1):
                    found.update((b" ".join(words[i : i + size]), item) for i in range(len(words) - size + 1))
                if 0 < first + len(words) < size:
                    found.add((b" ".join(words), item))
            windows, owners = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(windows, pa.binary()), pa.array(owners, pa.string())], ["window", "item"])

    named = items.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("item"), F.col(text).alias("text"))
    return named.mapInArrow(split, "window binary, item string").distinct()


def hits_in(text: bytes, windows: dict[bytes, list[str]], known: set[bytes], lengths: list[int], table: bytes):
    """Number of words, sorted numbers of the words inside a listed window, and the windows' items."""
    hit, items, total = set(), set(), 0
    for first, words in word_blocks(text, table, max(lengths, default=1) - 1):
        total = first + len(words)
        # unknown[i]: how many of the first i words occur in no window.
        unknown = np.zeros(len(words) + 1, np.int64)
        np.cumsum(~np.fromiter(map(known.__contains__, words), bool, len(words)), out=unknown[1:])
        for length in lengths:
            for i in np.flatnonzero(unknown[length:] == unknown[:-length]).tolist() if length <= len(words) else ():
                if owners := windows.get(b" ".join(words[i : i + length])):
                    hit.update(range(first + i, first + i + length))
                    items.update(owners)
    return total, sorted(hit), sorted(items)


def collected(windows: DataFrame) -> list[tuple[bytes, str]]:
    return [(bytes(row.window), row.item) for row in windows.collect()]


def broadcast_sets(items: DataFrame, text: str, item_id: str, size: int, most: int) -> list[DataFrame]:
    """The items' windows in sets of about ``most``, each small enough to send to every task."""
    shared_dir(items.sparkSession)
    windows = item_windows(items, text, item_id, size).checkpoint()
    sets = max(1, -(-windows.count() // most))
    return [windows.filter(F.pmod(F.xxhash64("window"), F.lit(sets)) == number) for number in range(sets)]


def searcher(windows: list[tuple[bytes, str]]):
    """A function that gives :func:`hits_in` a text for the listed windows."""
    table, listed = separating(SEPARATORS), {}
    for window, item in windows:
        listed.setdefault(window, []).append(item)
    known = {word for window in listed for word in window.split()}
    lengths = sorted({window.count(b" ") + 1 for window in listed})
    return lambda text: hits_in(text, listed, known, lengths, table)


def scan(docs: DataFrame, windows: list[tuple[bytes, str]]) -> DataFrame:
    """``docs`` has ``id``, ``text_key`` and ``text``; the text is replaced by ``n_words``, ``hit`` and ``items``."""
    sent = docs.sparkSession.sparkContext.broadcast(windows)

    def search(batches):
        find = searcher(sent.value)
        for batch in batches:
            n_words, hit, items = zip(*rows) if (rows := list(map(find, texts(batch.column("text"))))) else ((), (), ())
            found = [pa.array(n_words, pa.int64()), pa.array(hit, pa.list_(pa.int64())), pa.array(items, pa.list_(pa.string()))]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("text_key"), *found], ["id", "text_key", "n_words", "hit", "items"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(search, f"id {kind}, text_key long, n_words long, hit array<long>, items array<string>")


def find_passages(
    docs: DataFrame,
    items: DataFrame,
    text: str = "text",
    doc_id: str = "doc_id",
    item_text: str = "text",
    item_id: str = "item_id",
    size: int = WINDOW_WORDS,
    broadcast_windows: int = BROADCAST_WINDOWS,
) -> DataFrame:
    """One row per document: its id, ``text_key``, ``n_words``, ``hit`` and ``items``.

    ``hit`` numbers the words that lie inside an occurrence of an item's window,
    ``items`` names the items found.  Null and empty texts have no words, and
    items without words have no window.  A null item id counts as the empty name.
    """
    rows = docs.select(F.col(doc_id).alias("id"), F.xxhash64(text).alias("text_key"), F.col(text).alias("text"))
    sets = broadcast_sets(items, item_text, item_id, size, broadcast_windows)
    if len(sets) == 1:
        found = scan(rows, collected(sets[0]))
    else:
        # A benchmark beyond one broadcast set is searched set by set.
        parts = [scan(rows, collected(part)).distinct().checkpoint() for part in sets]
        merged = reduce(DataFrame.union, parts).groupBy("id", "text_key").agg(
            F.max("n_words").alias("n_words"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("hit")))).alias("hit"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        )
        keys = rows.select(F.col("id").alias("_id"), F.col("text_key").alias("_key"))
        found = keys.join(merged, F.col("_id").eqNullSafe(F.col("id")) & (F.col("_key") == F.col("text_key"))).drop("_id", "_key")
    return found.withColumnRenamed("id", doc_id)


def remove_documents(
    docs: DataFrame,
    items: DataFrame,
    text: str = "text",
    item_text: str = "text",
    size: int = WINDOW_WORDS,
    broadcast_windows: int = BROADCAST_WINDOWS,
) -> DataFrame:
    """The rows of ``docs``, all columns, in which no benchmark passage occurs.

    Rows are dropped where they are read, so no text is shuffled.  A benchmark
    beyond one broadcast set takes a pass over the remaining rows for each set.
    """

    def without(docs: DataFrame, windows: list[tuple[bytes, str]]) -> DataFrame:
        sent = docs.sparkSession.sparkContext.broadcast(windows)

        def keep(batches):
            find = searcher(sent.value)
            for batch in batches:
                yield batch.filter(pa.array([not find(content)[1] for content in texts(batch.column(text))], pa.bool_()))

        return docs.mapInArrow(keep, docs.schema)

    # Only the windows count here, not the items that they come from.
    *earlier, last = broadcast_sets(items.select(F.lit("").alias("item"), F.col(item_text).alias("text")), "text", "item", size, broadcast_windows)
    for part in earlier:
        docs = stored(without(docs, collected(part)), "decontaminated")
    return without(docs, collected(last))


def remove_passages(docs: DataFrame, items: DataFrame, text: str = "text", doc_id: str = "doc_id", **options) -> DataFrame:
    """The rows of ``docs``, all columns, with the words of benchmark passages cut out of their texts."""

    @F.pandas_udf("string")
    def cut(contents, hits):
        def without(content, hit):
            if hit is None or content is None:
                return content
            data, gone, kept, last = content.encode(), set(hit), [], 0
            for number, word in enumerate(WORD.finditer(data.lower())):
                if number in gone:
                    if number - 1 not in gone:
                        kept.append(data[last : word.start()])
                    last = word.end()
            return b"".join([*kept, data[last:]]).decode()

        return pd.Series([without(*row) for row in zip(contents, hits)], dtype=object)

    found = find_passages(docs, items, text, doc_id, **options).filter(F.size("hit") > 0)
    found = found.select(F.col(doc_id).alias("id"), "text_key", "hit").distinct()
    same = docs[doc_id].eqNullSafe(found["id"]) & (F.xxhash64(docs[text]) == found["text_key"])
    columns = [cut(docs[text], found["hit"]).alias(text) if name == text else docs[name] for name in docs.columns]
    return docs.join(found, same, "left").select(columns)


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document is benchmark text, and from which items."""
    docs, items = (spark.read.parquet(table_path(tables_dir, name)) for name in ("documents", "benchmark"))
    return find_passages(docs, items).select(
        "doc_id",
        "n_words",
        F.size("hit").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hit") > 0).alias("contaminated"),
    )
