"""Jobs over the raw post table: preprocessing, profiling, split folders and messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from emolens.functions.labels import with_label_name
from emolens.operators.cleaning import clean_posts
from emolens.operators.cleaning import cleaning_row_counts as count_cleaning
from emolens.operators.profile import label_distribution as distribution
from emolens.operators.profile import split_profile as profile
from emolens.session import fresh_path, table_path, work_path
from emolens.sources import messages as msg
from emolens.sources.posts import RAW_POST_SCHEMA, read_splits, scan_recursive
from emolens.sources.posts import scan_split as select_split
from emolens.sources.posts import write_splits as write_split_folders

PROCESSED_COLUMNS = ["post_id", "split", "text", "label", "text_length"]

# Reference SQL of the processed post table, for checking the job against an
# independent engine (DuckDB dialect, over a ``posts`` view).
PROCESSED_POSTS_SQL = r"""
WITH cleaned AS (
  SELECT post_id, split, label,
         trim(regexp_replace(regexp_replace(lower(text), 'http[^ \t\n\x0b\f\r]+', '', 'g'),
                             '[^a-z0-9 \t\n\x0b\f\r]', '', 'g'), ' ') AS text
  FROM posts
  WHERE text IS NOT NULL AND label IS NOT NULL
)
SELECT post_id, split, text, label, CAST(length(text) AS INTEGER) AS text_length
FROM cleaned WHERE length(text) > 3
"""

CLEANING_ROW_COUNTS_SQL = (
    "SELECT (SELECT count(*) FROM posts) AS raw_rows, "
    "(SELECT count(*) FROM (" + PROCESSED_POSTS_SQL + ")) AS processed_rows"
)

SPLIT_PROFILE_SQL = """
SELECT e.split, CAST(coalesce(c.n, 0) AS BIGINT) AS n_rows, coalesce(c.n, 0) > 0 AS present,
       CASE WHEN coalesce(c.n, 0) > 0 THEN ['post_id', 'text', 'label'] END AS columns
FROM (VALUES ('train'), ('test'), ('validation')) AS e(split)
LEFT JOIN (SELECT split, count(*) AS n FROM posts GROUP BY split) AS c USING (split)
"""

LABEL_DISTRIBUTION_SQL = """
SELECT p.split, p.label, coalesce(l.name, 'empty') AS name, CAST(count(*) AS BIGINT) AS n
FROM posts AS p LEFT JOIN label_names AS l ON l.label_id = p.label
WHERE p.split IN ('train', 'test', 'validation') AND p.label IS NOT NULL
GROUP BY p.split, p.label, l.name
ORDER BY p.split, p.label
"""

LABEL_NAME_SQL = """
SELECT p.post_id, p.label, l.name
FROM posts AS p LEFT JOIN label_names AS l ON l.label_id = p.label
"""


def read_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All raw post splits as one table."""
    return spark.read.parquet(table_path(tables_dir, "posts"))


def read_label_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class dictionary: ``label_id`` and ``name``."""
    return spark.read.parquet(table_path(tables_dir, "label_names")).select("label_id", "name")


def processed_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The processed post table computed in-plan from the raw posts (same rows the job writes)."""
    return clean_posts(read_posts(spark, tables_dir)).select(*PROCESSED_COLUMNS)


def processed_dir(spark: SparkSession, tables_dir: str) -> str:
    """Where the preprocessing job keeps the processed table of ``tables_dir``."""
    return work_path(spark, tables_dir, "processed")


def write_processed(spark: SparkSession, tables_dir: str, dest: str | None = None) -> tuple[str, int, int]:
    """Clean the raw posts and replace the processed table; returns (folder, raw rows, kept rows).

    Both counts are gathered by observations during the single write, so the
    raw table is read once, and shown to the user.
    """
    dest = dest or processed_dir(spark, tables_dir)
    raw_obs, kept_obs = Observation("raw_posts"), Observation("processed_posts")
    raw = read_posts(spark, tables_dir).observe(raw_obs, F.count(F.lit(1)).alias("rows"))
    kept = clean_posts(raw).select(*PROCESSED_COLUMNS).observe(kept_obs, F.count(F.lit(1)).alias("rows"))
    kept.write.mode("overwrite").parquet(dest)
    n_raw, n_kept = int(raw_obs.get["rows"]), int(kept_obs.get["rows"])
    print(f"raw posts: {n_raw}, processed posts: {n_kept}, written to {dest}")
    return dest, n_raw, n_kept


def read_processed(spark: SparkSession, folder: str) -> DataFrame:
    """The processed post table, read from its folder at any depth."""
    return scan_recursive(spark, folder).select(*PROCESSED_COLUMNS)


def preprocess_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean all raw posts, replace the processed table and return it as written."""
    dest, _, _ = write_processed(spark, tables_dir)
    return read_processed(spark, dest)


def cleaning_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows before and after batch cleaning."""
    return count_cleaning(read_posts(spark, tables_dir).select("text", "label"))


def split_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count, presence and column list of the train, test and validation splits."""
    return profile(read_posts(spark, tables_dir))


def label_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and name of each label per split of the raw posts."""
    names = read_label_names(spark, tables_dir)
    return distribution(read_posts(spark, tables_dir).select("split", "label"), names)


def label_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each post's label and its class name (null outside the dictionary)."""
    posts = read_posts(spark, tables_dir).select("post_id", "label")
    return with_label_name(posts, read_label_names(spark, tables_dir), "label", "name")


def scan_split(spark: SparkSession, tables_dir: str, split: str = "train") -> DataFrame:
    """Rows of one named split; a split with no rows is a not-found error."""
    return select_split(read_posts(spark, tables_dir), split).select(*RAW_POST_SCHEMA.fieldNames())


def write_splits(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write one Parquet folder per split and read every split back as one table."""
    out_dir = out_dir or fresh_path(spark, "splits")
    write_split_folders(read_posts(spark, tables_dir).select(*RAW_POST_SCHEMA.fieldNames()), out_dir)
    return read_splits(spark, out_dir)


def publish_posts(spark: SparkSession, tables_dir: str, folder: str | None = None, kafka_servers: str | None = None) -> DataFrame:
    """Publish every raw post as one keyless JSON message; returns the published messages."""
    folder = folder or fresh_path(spark, "topic", msg.POST_TOPIC)
    messages = msg.encode_messages(read_posts(spark, tables_dir))
    msg.publish_messages(messages, folder=None if kafka_servers else folder, kafka_servers=kafka_servers)
    if kafka_servers:
        return messages
    return spark.read.parquet(folder).select("post_id", "value")


def decode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode every post-topic message into text and label."""
    messages = spark.read.parquet(table_path(tables_dir, "post_messages"))
    return msg.decode_messages(messages, keep=["partition", "offset"])

SCAN_SPLIT_SQL = "SELECT post_id, split, text, label FROM posts WHERE split = 'train'"

WRITE_SPLITS_SQL = "SELECT post_id, split, text, label FROM posts"
