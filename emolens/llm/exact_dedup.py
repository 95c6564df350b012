"""Exact duplicate removal that keeps very frequent texts out of the shuffle.

A Misra-Gries summary of every partition finds the digests that may hold a
large share of the rows.  Their exact counts and winners form a table of
bounded size, which is broadcast and settles those rows where they are.  All
other digests are grouped by an ordinary shuffle.
"""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emolens.session import shared_dir, table_path

# Counters in one Misra-Gries summary, and so the most digests ever broadcast.
COUNTERS = 1024


def text_digest(text: Column) -> Column:
    """SHA-256 of a text's UTF-8 bytes; null counts as the empty text."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def frequent_digests(digests: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """Every digest held by more than ``2 / counters`` of the rows, and fewer than ``counters`` in all.

    A summary never overstates a digest's count, and all summaries together
    understate it by less than ``rows / counters``.
    """

    def summarize(batches):
        counts: dict[bytes, int] = {}
        for batch in batches:
            for digest, n in Counter(batch.column(0).to_pylist()).items():
                counts[digest] = counts.get(digest, 0) + n
            if len(counts) > counters:
                cut = sorted(counts.values(), reverse=True)[counters]
                counts = {digest: n - cut for digest, n in counts.items() if n > cut}
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], ["digest", "n"]
        )

    least = max(1, digests.count() // counters)
    summaries = digests.select("digest").mapInArrow(summarize, "digest binary, n long")
    return summaries.groupBy("digest").agg(F.sum("n").alias("n")).filter(F.col("n") > least).select("digest")


def mark_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", counters: int = COUNTERS) -> DataFrame:
    """One row per input row: its id, ``keep_id``, ``group_size``, ``kept`` and ``digest``.

    Of equal texts the row with the largest id stays; a null id is smaller than
    any other, and of rows repeated with the same id one stays.  Null and empty
    texts are equal.
    """
    shared_dir(docs.sparkSession)
    # The row numbers settle ties, so they are fixed in a checkpoint before use.
    rows = docs.select(
        F.col(doc_id).alias("id"), text_digest(F.col(text)).alias("digest"), F.monotonically_increasing_id().alias("row")
    ).checkpoint()
    groups = [F.max(F.struct("id", "row")).alias("winner"), F.count(F.lit(1)).alias("group_size")]
    frequent = F.broadcast(frequent_digests(rows, counters))
    winners = rows.join(frequent, "digest").groupBy("digest").agg(*groups).checkpoint()

    looked_up = rows.join(F.broadcast(winners), "digest", "left")
    rest = looked_up.filter(F.col("winner").isNull()).select("id", "digest", "row")
    settled = looked_up.filter(F.col("winner").isNotNull())
    grouped = rest.join(rest.groupBy("digest").agg(*groups), "digest")
    return settled.unionByName(grouped).select(
        F.col("id").alias(doc_id),
        F.col("winner.id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("winner.row")).alias("kept"),
        "digest",
    )


def drop_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """The input rows, all columns, without those that :func:`mark_duplicates` does not keep."""
    marks = mark_duplicates(docs, text, doc_id)
    marks = marks.filter(~F.col("kept")).select(F.col(doc_id).alias("id"), "keep_id", "digest").checkpoint()
    same_id = F.col("id").eqNullSafe(F.col("keep_id"))

    def row_of(other: DataFrame) -> Column:
        return docs[doc_id].eqNullSafe(other["id"]) & (text_digest(docs[text]) == other["digest"])

    dropped, repeated = marks.filter(~same_id), marks.filter(same_id).select("id", "digest").distinct()
    kept = docs.join(dropped, row_of(dropped), "left_anti")
    if repeated.isEmpty():
        return kept
    # Rows repeated with id and text can't be told apart by them: one of each is picked.
    picked = kept.join(repeated, row_of(repeated), "left_semi").dropDuplicates([doc_id, text])
    return kept.join(repeated, row_of(repeated), "left_anti").unionByName(picked)


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents repeat another's text exactly, and which row of each group stays."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    marks = mark_duplicates(docs)
    return marks.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
