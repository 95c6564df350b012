"""Documents linked by the words they share: an exact Jaccard join over word shingles.

Two sets of shingles that are similar enough share some of the first shingles of
each, in any fixed order.  That is used twice.

First, every document sends a short prefix in the order of the shingles' hashes.
Most documents hold too few shingles there that occur elsewhere as well, and so
have no partner.  The others are joined with rare shingles first.  A rare
shingle is indexed alone.  Frequent ones fall into classes, and are indexed in
combinations of two from one class; the prefix grows until no partner can escape.

Documents that meet in the index are compared in full, if their places in the two
prefixes leave room for enough common shingles.  All documents at an entry are
compared with one of them first; after that, only those still apart are.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emolens.llm.components import connected_components
from emolens.llm.tables import stored
from emolens.llm.words import portions, separating, texts, word_blocks
from emolens.session import shared_dir, table_path

SHINGLE_WORDS = 5
PERCENT = 80
SPACES = bytes([0x20, *range(0x09, 0x0E)])

# Documents that share a shingle before it counts as frequent.
FREQUENT = 32
# The most hashed ids that are sent to every task (64 MB); more are joined by a shuffle.
SENT_IDS = 1 << 22


def shingle_set(text: bytes, shingle: int, table: bytes) -> np.ndarray:
    """The sorted hashes of a text's distinct shingles; of the whole text if it has fewer words."""
    found, words = [np.zeros(0, np.uint64)], []
    for _, words in word_blocks(text, table, shingle - 1):
        shingles = set(map(b" ".join, zip(*(words[i:] for i in range(shingle)))))
        found.append(np.fromiter(map(xxhash.xxh64_intdigest, shingles), np.uint64, len(shingles)))
    if len(found) == 2 and not len(found[1]) and words:
        found.append(np.array([xxhash.xxh64_intdigest(b" ".join(words))], np.uint64))
    return np.unique(np.concatenate(found))


def unshared(size: int, percent: int) -> int:
    """The most shingles of a set of ``size`` that a linked one can lack."""
    return size - -(-size * percent // 100)


def common(size: int, percent: int) -> int:
    """How many shingles beyond those that a partner can lack a set of ``size`` sends ahead."""
    return unshared(size, percent) // 4 + 1


def head_size(size: int, percent: int) -> int:
    return min(size, unshared(size, percent) + common(size, percent))


def classes(size: int, percent: int) -> list[int]:
    """The numbers of classes that frequent shingles fall into, one for each range of sizes that partners can have.

    The numbers are powers of two near a tenth of the size, so that a class has
    a few shingles of each prefix.  Any two partners have a range in common.
    Very small sets have no classes (0).
    """
    smallest, largest = -(-size * percent // 100), size * 100 // percent
    return [(1 << bits) >> 4 for bits in range(smallest.bit_length(), largest.bit_length() + 1)]


def index_entries(shingles: np.ndarray, documents: np.ndarray, size: int, percent: int, frequent: int) -> dict[int, int]:
    """The index entries of a set: ``shingles`` that other sets have too, the rarest first, of ``size`` in all.

    Each entry comes with the most shingles that the set can share with a
    partner it meets there and at no earlier entry.
    """
    enough = size - unshared(size, percent)
    found: dict[int, int] = {}
    for count in classes(size, percent):
        most, members = len(shingles), {}
        for shingle, n in zip(shingles.tolist(), documents.tolist()):
            if most < enough:
                break
            if n < frequent or not count:
                found[shingle] = max(most, found.get(shingle, 0))
                most -= 1
            else:
                earlier = members.setdefault(shingle % count, [])
                found.update((hash((count, first, shingle)), most) for first in earlier)
                # A partner has to lack all but one shingle of a class to share no combination.
                most -= bool(earlier)
                earlier.append(shingle)
    return found


def sets(docs: DataFrame, text: str, doc_id: str, shingle: int, percent: int, whole: bool) -> DataFrame:
    """``id``, ``size``, ``high`` and ``low`` (a digest of the set) and ``shingles``, all or those sent ahead, of every row."""

    def compute(batches):
        table = separating(SPACES)
        for batch in portions(batches):
            found = [shingle_set(text, shingle, table) for text in texts(batch.column(1))]
            digests = np.array([np.frombuffer(xxhash.xxh3_128_digest(x.tobytes()), np.int64) for x in found]).reshape(-1, 2)
            kept = found if whole else [x[: head_size(len(x), percent)] for x in found]
            offsets = np.cumsum([0, *map(len, kept)])
            shingles = np.concatenate([np.zeros(0, np.uint64), *kept]).view(np.int64)
            columns = [batch.column(0), pa.array([len(x) for x in found], pa.int64()), pa.array(digests[:, 0]), pa.array(digests[:, 1])]
            columns.append(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(shingles)))
            yield pa.RecordBatch.from_arrays(columns, ["id", "size", "high", "low", "shingles"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(doc_id, text).mapInArrow(compute, f"id {kind}, size long, high long, low long, shingles array<long>")


def likely_partnered(heads: DataFrame, percent: int) -> DataFrame:
    """``high``, ``low`` and an ``id`` of every distinct set that shares enough of its head to have a partner."""
    singles = heads.select("low", F.explode("shingles").alias("shingle")).groupBy("shingle")
    singles = singles.agg(F.min("low").alias("low"), F.max("low").alias("last")).filter("low = last")
    singles = singles.groupBy("low").agg(F.count(F.lit(1)).alias("single"))
    # The partner may be smaller, and may then have sent fewer shingles ahead.
    smallest = F.ceil(F.col("size") * percent / 100)
    least = F.floor((smallest - F.ceil(smallest * percent / 100)) / 4) + 1
    distinct = heads.filter("size > 0").groupBy("high", "low").agg(F.min("id").alias("id"), F.first("size").alias("size"), F.first(F.size("shingles")).alias("sent"))
    return distinct.join(singles, "low", "left").filter(F.col("sent") - F.coalesce("single", F.lit(0)) >= least).select("high", "low", "id")


def index(chosen: DataFrame, percent: int, frequent: int) -> DataFrame:
    """``entry``, ``node``, ``size`` and ``most``: the index entries of the sets in ``chosen``."""
    shingles = chosen.select("node", F.explode("shingles").alias("shingle"))
    shared = shingles.groupBy("shingle").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    ordered = shingles.join(shared, "shingle").groupBy("node").agg(F.array_sort(F.collect_list(F.struct("n", "shingle"))).alias("shared"))
    ordered = ordered.join(chosen.select("node", "size"), "node").select("node", "size", "shared")

    def entries(batches):
        for batch in portions(batches):
            columns = [], [], [], []
            for node, size, shared in zip(*(batch.column(i) for i in range(3))):
                n, shingle = (shared.values.field(name).to_numpy() for name in ("n", "shingle"))
                own = index_entries(shingle, n, size.as_py(), percent, frequent)
                for column, values in zip(columns, (own, repeat(node.as_py(), len(own)), repeat(size.as_py(), len(own)), own.values())):
                    column.extend(values)
            yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in columns], ["entry", "node", "size", "most"])

    return ordered.mapInArrow(entries, "entry long, node long, size long, most long")


def linked(pairs: DataFrame, chosen: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` of nodes whose whole sets are similar enough."""
    pairs = stored(pairs.distinct(), "pairs")
    ends = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    # Only the sets to compare are moved.
    ends = F.broadcast(stored(ends, "ends")) if ends.count() <= SENT_IDS else ends
    sets = chosen.join(ends, "node").select("node", "shingles")
    both = F.size(F.array_intersect("left", "right"))
    similar = 100 * both >= percent * (F.size("left") + F.size("right") - both)
    return pairs.join(sets.toDF("a", "left"), "a").join(sets.toDF("b", "right"), "b").filter(similar).select("a", "b")


def possible(most: Column, sizes: Column, percent: int) -> Column:
    """Whether two sets with ``sizes`` shingles together can be linked if they share ``most`` of them."""
    return 100 * most >= percent * (sizes - most)


def similar_documents(
    docs: DataFrame,
    text: str = "text",
    doc_id: str = "doc_id",
    shingle: int = SHINGLE_WORDS,
    percent: int = PERCENT,
    frequent: int = FREQUENT,
) -> DataFrame:
    """One row per input row: its id, ``n_shingles`` and ``component_id``.

    Documents are linked when their sets of shingles have at least ``percent`` %
    of all their shingles in common.  ``component_id`` is the smallest id
    reachable by links, the row's own included; null ids are passed over.
    Null, empty and blank texts have no shingles and no links.
    """
    shared_dir(docs.sparkSession)
    heads = sets(docs, text, doc_id, shingle, percent, whole=False).checkpoint()
    partnered = likely_partnered(heads, percent)

    # Documents whose ids share a hash are read along, which does no harm.
    ids = stored(partnered.select(F.xxhash64("id").alias("picked")).distinct(), "picked")
    ids = F.broadcast(ids) if ids.count() <= SENT_IDS else ids
    picked = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).join(ids, F.xxhash64("id") == F.col("picked"), "left_semi")
    # Hashing 8 bytes is one to one, so nodes differ and are in random order.  Rows that share an id can repeat a set here.
    node = F.xxhash64(F.monotonically_increasing_id())
    chosen = sets(picked, "text", "id", shingle, percent, whole=True).filter("size > 0").withColumn("node", node).drop("id").checkpoint()

    entries = index(chosen, percent, frequent).checkpoint()
    # The set that can share most is the likeliest original of the others.
    hub = F.max(F.struct("most", "size", "node")).alias("hub")
    hubs = entries.groupBy("entry").agg(hub, F.count(F.lit(1)).alias("n")).filter("n > 1").select("entry", "hub")
    met = entries.join(hubs, "entry").filter(F.col("node") != F.col("hub.node"))
    met = met.filter(possible(F.least("most", "hub.most"), F.col("size") + F.col("hub.size"), percent))
    ends = F.least("node", "hub.node").alias("a"), F.greatest("node", "hub.node").alias("b")
    links = linked(met.select(*ends), chosen, percent).checkpoint()

    entries = entries.join(connected_components(links), "node", "left").withColumn("component", F.coalesce("component", "node"))
    ends = F.min("component").alias("first"), F.max("component").alias("last"), F.min("size").alias("smallest")
    apart = entries.groupBy("entry").agg(*ends).filter("first < last").select("entry", "smallest")
    entries = entries.join(apart, "entry").filter(possible(F.col("most"), F.col("size") + F.col("smallest"), percent))
    entries = entries.select("entry", "node", "size", "most", "component").checkpoint()
    others = entries.toDF("entry", "b", "other_size", "other_most", "other")
    met = entries.join(others, "entry").filter("node < b AND component <> other")
    met = met.filter(possible(F.least("most", "other_most"), F.col("size") + F.col("other_size"), percent))
    links = links.union(linked(met.select(F.col("node").alias("a"), "b"), chosen, percent)).checkpoint()

    groups = chosen.select("high", "low", "node").join(connected_components(links), "node").select("high", "low", "component").distinct()
    firsts = heads.filter("size > 0").groupBy("high", "low").agg(F.min("id").alias("first")).checkpoint()
    groups = firsts.join(groups, ["high", "low"], "left").checkpoint()
    lowest = groups.groupBy("component").agg(F.min("first").alias("lowest"))
    groups = groups.join(lowest, "component", "left").select("high", "low", F.coalesce("lowest", "first").alias("component_id"))
    return heads.join(groups, ["high", "low"], "left").select(
        F.col("id").alias(doc_id), F.col("size").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")
    )


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The groups of documents that share at least 80 % of their five-word shingles."""
    return similar_documents(spark.read.parquet(table_path(tables_dir, "documents")))
