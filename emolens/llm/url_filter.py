"""Judging URLs by a list of host and path rules of any length.

Each URL is looked up under every suffix of its host and every path prefix
that the list's path lengths allow.  A blocked Bloom filter of the listed
``host/path`` keys lets only possible hits through; an exact join with the list
removes the false ones, and the longest listed key decides.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emolens.session import table_path

# 64-bit blocks of the filter (512 kB).  A longer list fills them and lets more
# false candidates through to the exact join; results stay the same.
FILTER_BLOCKS = 1 << 16

# Host, path prefix and verdict of the default list.
RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def url_host(url: str) -> F.Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def url_path(url: str) -> F.Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _block(key: str) -> F.Column:
    return F.xxhash64(key).bitwiseAND(F.lit(FILTER_BLOCKS - 1)).cast("int")


def _bits(key: str) -> F.Column:
    """Three bits of the key's 64-bit block, from hash bits that do not choose the block."""
    one = "shiftleft(1L, cast(shiftrightunsigned(xxhash64({0}), {1}) & 63 as int))"
    return F.expr(" | ".join(one.format(key, shift) for shift in (58, 46, 34)))


def bloom_filter(keys: DataFrame) -> DataFrame:
    """One row, one column: the blocks of a Bloom filter over the column ``key``."""
    blocks = keys.select(_block("key").alias("block"), _bits("key").alias("bits")).groupBy("block").agg(F.bit_or("bits").alias("bits"))
    filled = blocks.agg(F.map_from_entries(F.collect_list(F.struct("block", "bits"))).alias("filled"))
    return filled.select(F.expr(f"transform(sequence(0, {FILTER_BLOCKS - 1}), i -> coalesce(filled[i], 0L))"))


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", page_id: str = "page_id", default: str = "allow") -> DataFrame:
    """One row per page: its id, ``host``, ``path``, the deciding ``rule`` and the ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``.  A rule fits its host and
    all subdomains when the URL's path starts with the rule's; the longest
    ``host`` plus ``path`` wins, then the longest host; of a rule listed with
    both verdicts, ``block`` holds.  A URL that no rule fits, null and malformed
    ones included, gets ``default`` and a null ``rule``.
    """
    listed = rules.select(F.concat("host", "path").alias("key"), F.length("path").alias("length"), "verdict")
    listed = listed.filter(F.col("key").isNotNull()).groupBy("key", "length").agg(F.max("verdict").alias("verdict"))
    lengths = listed.agg(F.sort_array(F.collect_set("length")))

    judged = pages.select(F.col(page_id).alias("id"), url_host(url).alias("host"), url_path(url).alias("path"))
    places = judged.select("host", "path").distinct()
    labels = F.split("host", r"\.", -1)
    suffixes = places.select("host", "path", F.posexplode(labels).alias("skipped", "_"), labels.alias("labels")).select(
        "host", "path", F.array_join(F.expr("slice(labels, skipped + 1, size(labels))"), ".").alias("suffix")
    )
    keys = suffixes.select("host", "path", "suffix", F.explode(lengths.scalar()).alias("length")).filter(
        F.col("length") <= F.length("path")
    ).select("host", "path", F.concat("suffix", F.expr("left(path, length)")).alias("key"), F.length("suffix").alias("host_length"))
    possible = keys.filter(F.get(bloom_filter(listed).scalar(), _block("key")).bitwiseAND(_bits("key")) == _bits("key"))
    best = F.max(F.struct(F.length("key"), "host_length", "key", "verdict")).alias("best")
    decided = possible.join(listed.select("key", "verdict"), "key").groupBy("host", "path").agg(best)
    return judged.join(decided, ["host", "path"], "left").select(
        F.col("id").alias(page_id),
        "host",
        "path",
        F.col("best.key").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
    )


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every crawled page by the default list of hosts and paths."""
    pages = spark.read.parquet(table_path(tables_dir, "pages"))
    return judge_urls(pages, spark.createDataFrame(RULES, "host string, path string, verdict string"))


PAGE_URL_VERDICTS_SQL = r"""
WITH parts AS (
  SELECT page_id,
         coalesce(translate(regexp_extract(url, '^.*?://([^/?#]*)', 1, 's'),
                            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') AS host,
         coalesce(regexp_extract(url, '^.*?://[^/?#]*([^?#]*)', 1, 's'), '') AS path
  FROM pages),
rules(host, path, verdict) AS (
  VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
         ('com', '/fr/', 'allow'), ('com', '/de/', 'block')),
fits AS (
  SELECT p.*, r.host || r.path AS rule, r.verdict
  FROM parts p LEFT JOIN rules r
    ON (p.host = r.host OR ends_with(p.host, '.' || r.host)) AND starts_with(p.path, r.path))
SELECT page_id, host, path, rule, coalesce(verdict, 'allow') AS verdict FROM fits
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC NULLS LAST) = 1
"""
