"""Removing passages that stand earlier in the corpus: three and more lines, or over 50 words.

Every line is hashed once.  Every run of three lines is a window, and so is
every shorter one of over 50 words; of windows with equal hashes the first one
counts as the original.  The lines that later windows cover are removed, and
overlapping windows add up to longer passages.  A window that overlaps its own
original, as in a run of equal lines, is part of it and stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emolens.llm.tables import stored
from emolens.session import table_path

WINDOW_LINES = 3
# Fewer lines are a window as well if they hold more words than this.
WINDOW_WORDS = 50


def hashed_line(line: Column) -> Column:
    """Two independent 64-bit hashes of a line, ``a`` and ``b``, and its number of ``words``."""
    return F.struct(F.xxhash64(line).alias("a"), F.xxhash64(F.lit(1), line).alias("b"), F.regexp_count(line, F.lit(r"\S+")).alias("words"))


def line_windows(n: int, size: int) -> Column:
    """``at`` (from 0), ``n`` and the hashes ``a`` and ``b`` of the runs of ``n`` hashed ``lines`` that are windows."""

    def run(at: Column, field: str) -> list[Column]:
        return [F.get("lines", at + i)[field] for i in range(n)]

    def window(at: Column) -> Column:
        return F.struct(at.alias("at"), F.lit(n).alias("n"), F.xxhash64(*run(at, "a")).alias("a"), F.xxhash64(*run(at, "b")).alias("b"))

    starts = F.slice(F.sequence(F.lit(0), F.size("lines") - 1), 1, F.greatest(F.size("lines") - n + 1, F.lit(0)))
    if n < size:
        starts = F.filter(starts, lambda at: sum(run(at, "words"), F.lit(0)) > WINDOW_WORDS)
    return F.transform(starts, window)


def repeated_lines(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", size: int = WINDOW_LINES) -> DataFrame:
    """``id``, ``text_key`` and ``covered`` (line numbers from 0) of texts that repeat earlier windows.

    Windows are ordered by document id, nulls first, then by text and position.
    """
    lines = F.transform(F.split(text, "\n", -1), hashed_line)
    rows = docs.filter(F.col(text).isNotNull()).select(F.col(doc_id).alias("id"), F.xxhash64(text).alias("text_key"), lines.alias("lines"))
    found = F.concat(*(line_windows(n, size) for n in range(1, size + 1)))
    windows = stored(rows.select("id", "text_key", F.inline(found)), "line-windows")
    place = F.struct("id", "text_key", "at")
    originals = windows.groupBy("n", "a", "b").agg(F.min(place).alias("original"), F.count(F.lit(1)).alias("copies")).filter("copies > 1")
    same_text = F.col("id").eqNullSafe(F.col("original.id")) & (F.col("text_key") == F.col("original.text_key"))
    later = windows.join(stored(originals, "repeated-windows"), ["n", "a", "b"]).filter(~same_text | (F.col("at") >= F.col("original.at") + F.col("n")))
    starts = later.groupBy("id", "text_key").agg(F.collect_set(F.struct("at", "n")).alias("starts"))
    covered = F.flatten(F.transform("starts", lambda start: F.sequence(start["at"], start["at"] + start["n"] - 1)))
    return starts.select("id", "text_key", F.array_distinct(covered).alias("covered"))


def drop_repeated_lines(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", size: int = WINDOW_LINES) -> DataFrame:
    """One row per input row: its id, ``n_lines``, ``n_removed`` and the remaining ``text``.

    Each removed line still stands at an earlier place.  Texts without a
    window stay as they are, null included (no lines).
    Rows repeated with id and text are one document and stay alike.
    """
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    found = repeated_lines(docs, text, doc_id, size).toDF("_id", "_key", "covered")
    same = F.col("id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_key"))
    lines = F.split("text", "\n", -1)
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "covered")
    return rows.join(found, same, "left").select(
        F.col("id").alias(doc_id),
        F.when(F.col("text").isNull(), 0).otherwise(F.size(lines)).alias("n_lines"),
        F.coalesce(F.size("covered"), F.lit(0)).alias("n_removed"),
        F.when(F.col("covered").isNull(), F.col("text"))
        .otherwise(F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n"))
        .alias("text"),
    )


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that earlier documents already hold."""
    return drop_repeated_lines(spark.read.parquet(table_path(tables_dir, "documents")))
