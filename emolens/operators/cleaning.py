"""Post cleaning, in its batch and streaming presets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emolens.functions.text import clean_text

# The batch job keeps cleaned texts longer than this many characters.
BATCH_MIN_LENGTH = 4


def keep_post(raw_text: Column, label: Column, cleaned: Column, min_length: int) -> Column:
    """The keep rule: raw text and label present, cleaned text at least ``min_length`` long."""
    return raw_text.isNotNull() & label.isNotNull() & (F.length(cleaned) >= min_length)


def clean_posts(
    df: DataFrame,
    text_col: str = "text",
    label_col: str = "label",
    min_length: int = BATCH_MIN_LENGTH,
    length_col: str | None = "text_length",
) -> DataFrame:
    """Clean ``text_col`` and keep usable rows; other columns pass through unchanged.

    Batch preset: cleaned texts of 4 or more characters, with a ``text_length``
    column.  Streaming preset (``clean_stream_posts``): non-empty texts, no
    length column.  Labels are not range-checked and repeats are kept.  One
    length predicate stands for both the non-empty and the minimum-length rule.
    """
    cols = df.columns
    # The cleaned text is produced by a one-element generator so that it is
    # computed once per row: a filter on a generated column cannot be pushed
    # below the generator, whereas a filter on a projected column would be
    # inlined and repeat the three regular expressions.  The label check still
    # reaches the scan.
    labelled = df.filter(F.col(label_col).isNotNull())
    out = labelled.select(
        *[c for c in cols if c != text_col], F.explode(F.array(clean_text(F.col(text_col)))).alias(text_col)
    ).select(*cols)
    if length_col:
        out = out.withColumn(length_col, F.length(F.col(text_col)).cast("int"))
    # The cleaned text is null exactly when the raw text is null, so the
    # length predicate also drops missing texts.
    return out.filter(F.length(F.col(text_col)) >= max(min_length, 1))


def clean_stream_posts(df: DataFrame, text_col: str = "text", label_col: str = "label") -> DataFrame:
    """Streaming preset of ``clean_posts``: keep every non-empty cleaned text with a label."""
    return clean_posts(df, text_col, label_col, min_length=1, length_col=None)


def cleaning_row_counts(
    posts: DataFrame, text_col: str = "text", label_col: str = "label", min_length: int = BATCH_MIN_LENGTH
) -> DataFrame:
    """Rows before and after batch cleaning, in one pass over the table."""
    keep = keep_post(F.col(text_col), F.col(label_col), clean_text(F.col(text_col)), min_length)
    return posts.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(keep).cast("bigint").alias("processed_rows"),
    )
