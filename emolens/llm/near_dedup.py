"""Near-duplicate documents: SimHash fingerprints linked within a few bits.

Fingerprints are joined by walking a binary trie against itself.  The trie is
cut into subtrees of bounded size, one task each: a subtree's task gets its own
fingerprints and those of later subtrees whose prefix is near enough, so every
near pair meets in exactly one task.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emolens.llm.components import connected_components
from emolens.llm.trie import linked, near_pairs
from emolens.llm.words import separating, texts, word_blocks
from emolens.session import shared_dir, table_path

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
SPACES = bytes([0x20, *range(0x09, 0x0E)])

# A subtree holds SUBTREE fingerprints at most, or 1 / SUBTREES of all if that is more.
SUBTREE = 4096
SUBTREES = 1 << 14
STEP_BITS = 8


def simhash(text: bytes, shingle: int, table: bytes) -> int:
    """The bits set in more than half of the text's shingle hashes; 0 without words."""
    ones, total, words = np.zeros(64, np.int64), 0, []
    for _, words in word_blocks(text, table, shingle - 1):
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
        total += len(hashes)
    if not total:
        return xxhash.xxh64_intdigest(b" ".join(words), HASH_SEED) if words else 0
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``id`` and ``print`` (the fingerprint's 64 bits as a long) of every row."""

    def compute(batches):
        table = separating(SPACES)
        for batch in batches:
            prints = np.array([simhash(text, shingle, table) for text in texts(batch.column(1))], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["id", "print"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(doc_id, text).mapInArrow(compute, f"id {kind}, print long")


def cut_trie(prints: DataFrame, most: int) -> list[tuple[int, int]]:
    """(prefix, number of its bits) of disjoint subtrees that hold all distinct ``prints``, each at most ``most``.

    The driver sees counts by prefix only, of the subtrees that are still too large.
    """
    done, depth, large = [], 0, None
    while True:
        prefix = F.expr(f"shiftrightunsigned(print, {64 - depth - STEP_BITS})")
        rows = prints.select(prefix.alias("prefix"))
        if large is not None:
            above = prints.sparkSession.createDataFrame([(p,) for p in large], "above long")
            rows = rows.join(F.broadcast(above), F.expr(f"shiftrightunsigned(prefix, {STEP_BITS})") == F.col("above"))
        # A prefix of all 64 bits is a signed long again.
        counts = {p % 2**64: n for p, n in rows.groupBy("prefix").count().collect()}
        depth += STEP_BITS
        levels = [counts]
        for _ in range(STEP_BITS):
            upper: dict[int, int] = {}
            for p, n in levels[-1].items():
                upper[p >> 1] = upper.get(p >> 1, 0) + n
            levels.append(upper)
        large, open_nodes = [], [(p, STEP_BITS) for p in levels[-1]]
        while open_nodes:
            p, level = open_nodes.pop()
            if levels[level].get(p, 0) <= most:
                if p in levels[level]:
                    done.append((p << (64 - depth + level), depth - level))
            elif level:
                open_nodes += [(2 * p, level - 1), (2 * p + 1, level - 1)]
            else:
                large.append(p)
        if not large:
            return sorted(done)


def near_links(prints: DataFrame, budget: int = MAX_BITS, subtree: int = SUBTREE) -> DataFrame:
    """Edges ``a``, ``b`` that connect all distinct ``prints`` within ``budget`` bits of each other."""
    most = max(subtree, prints.count() // SUBTREES)
    cuts = cut_trie(prints, most)
    sent = prints.sparkSession.sparkContext.broadcast(cuts)

    def send(batches):
        """Each fingerprint to its own subtree and to every earlier one that may hold a near fingerprint."""
        prefixes, depths = (np.array(x, np.uint64) for x in zip(*sent.value))
        for batch in batches:
            own = np.sort(batch.column(0).to_numpy().view(np.uint64))
            home = np.searchsorted(prefixes, own, side="right") - 1
            for i, j in near_pairs(own, prefixes, budget, depths):
                earlier = j <= home[i]
                i, j = i[earlier], j[earlier]
                columns = [pa.array(j), pa.array(own[i].view(np.int64)), pa.array(j == home[i])]
                yield pa.RecordBatch.from_arrays(columns, ["subtree", "print", "resident"])

    def join(table):
        values, resident = table["print"].to_numpy().view(np.uint64), table["resident"].to_numpy()
        own, guests = np.sort(values[resident]), np.sort(values[~resident])
        every = np.concatenate([own, guests]).view(np.int64)
        first = linked(own, guests, budget)
        joined = first != np.arange(len(first))
        return pa.table({"a": every[joined], "b": every[first[joined]]})

    sent_prints = prints.mapInArrow(send, "subtree long, print long, resident boolean")
    return sent_prints.groupBy("subtree").applyInArrow(join, "a long, b long")


def near_duplicates(
    docs: DataFrame, text: str = "text", doc_id: str = "doc_id", shingle: int = SHINGLE_WORDS, budget: int = MAX_BITS
) -> DataFrame:
    """One row per input row: its id, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest id reachable over fingerprints that differ in
    at most ``budget`` bits, the row's own id included; null ids are passed over.
    Null, empty and blank texts share the fingerprint 0.
    """
    shared_dir(docs.sparkSession)
    rows = fingerprints(docs, text, doc_id, shingle).checkpoint()
    groups = rows.groupBy("print").agg(F.min("id").alias("first")).checkpoint()
    # Hashing 8 bytes is one to one, so the hash stands for the fingerprint and is in random order.
    edges = near_links(groups.select("print"), budget).select(F.xxhash64("a").alias("a"), F.xxhash64("b").alias("b"))
    members = groups.join(connected_components(edges), F.xxhash64("print") == F.col("node"), "left")
    members = members.select("print", F.coalesce("component", F.xxhash64("print")).alias("component"), "first").checkpoint()
    lowest = members.groupBy("component").agg(F.min("first").alias("component_id"))
    named = members.join(lowest, "component").select("print", "component_id")
    return rows.join(named, "print").select(
        F.col("id").alias(doc_id), F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id"
    )


def keep_one_of_each(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", **options) -> DataFrame:
    """The rows of ``docs``, all columns, whose id is the smallest of its near-duplicate group.

    Rows that share an id stay or go together; rows without an id stay.
    """
    found = near_duplicates(docs, text, doc_id, **options)
    dropped = found.filter(F.col(doc_id) != F.col("component_id")).select(doc_id).distinct()
    return docs.join(dropped, doc_id, "left_anti")


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(spark.read.parquet(table_path(tables_dir, "documents")))
