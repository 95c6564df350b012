"""How far the sources of each language differ in wording, and by which terms.

Terms travel as 64-bit digests.  Their texts go along only as the smallest and
the largest text of each digest, which tells whether two terms share one; such
digests are split.  The texts come back at the end, for the terms reported.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emolens.llm.tables import stored
from emolens.llm.words import separating, texts, word_blocks
from emolens.session import shared_dir, table_path

MIN_DOCS = 10
TOP_TERMS = 10
# Shares of a language's or source's terms are counted in parts of this many.
SHARES = 1_000_000_000

NO_LETTERS = bytes(b for b in range(128) if chr(b) not in string.ascii_letters)

# Terms that a task counts before it hands them on, and cells of a table of terms by sources.
COUNTED_TERMS = 1 << 19
CELLS = 1 << 16
# The most digests of frequent terms that are sent to every task; more are joined by a shuffle.
SENT_DIGESTS = 1 << 19


def count_terms(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """Terms per ``lang`` and ``source``: occurrences ``n`` and documents ``docs``, in parts that are still to be summed."""

    def rows(counts, documents):
        for (lang, source), terms in counts.items():
            found = documents[lang, source]
            columns = [pa.array([lang] * len(terms), pa.string()), pa.array([source] * len(terms), pa.string())]
            columns += [pa.array([term.decode() for term in terms], pa.string()), pa.array(list(terms.values()), pa.int64())]
            columns.append(pa.array([found[term] for term in terms], pa.int64()))
            yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "n", "docs"])

    def count(batches):
        table = separating(NO_LETTERS)
        counts, documents = {}, {}
        for batch in batches:
            keys = zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
            for key, text in zip(keys, texts(batch.column(2))):
                terms = set()
                for _, words in word_blocks(text, table, 0):
                    counts.setdefault(key, Counter()).update(words)
                    terms.update(words)
                documents.setdefault(key, Counter()).update(terms)
            if sum(map(len, counts.values())) > COUNTED_TERMS:
                yield from rows(counts, documents)
                counts, documents = {}, {}
        yield from rows(counts, documents)

    named = docs.select(*(F.coalesce(F.col(name).cast("string"), F.lit("")).alias(new) for name, new in ((lang, "lang"), (source, "source"))), text)
    return named.mapInArrow(count, "lang string, source string, term string, n long, docs long")


def split_collisions(counts: DataFrame, min_docs: int, digest: Callable[[Column], Column]) -> tuple[DataFrame, DataFrame]:
    """The counts with a ``digest`` for each term, and the ``vocabulary``: digests and terms in ``min_docs`` documents.

    Terms of one language that share a digest get new ones until none do.
    """
    counts = stored(counts, "terms").withColumn("digest", digest(F.col("term")))
    while True:
        terms = counts.groupBy("lang", "digest").agg(F.sum("docs").alias("docs"), F.min("term").alias("term"), F.max("term").alias("last"))
        terms = stored(terms.filter(F.col("docs") >= min_docs), "vocabulary")
        shared = terms.filter("term <> last").select("lang", "digest", F.lit(True).alias("shared"))
        if shared.isEmpty():
            return counts, terms.select("lang", "digest", "term")
        new = F.when(F.col("shared"), F.xxhash64("digest", "term")).otherwise(F.col("digest"))
        counts = counts.join(shared, ["lang", "digest"], "left").withColumn("digest", new).drop("shared")


def share(n: Column | int, total: Column, terms: Column) -> Column:
    """A term's smoothed share of all occurrences, in whole parts of ``SHARES``; never 0."""
    n = F.lit(n) if isinstance(n, int) else n
    parts = F.lit(SHARES).cast("decimal(10,0)") * (n + 2).cast("decimal(20,0)")
    # ``div`` drops the fraction exactly.
    return F.call_function("div", parts, (total + 2 * terms).cast("decimal(20,0)")) + 1


def divergence(p: Column, q: Column) -> Column:
    """The triangular divergence of two shares, without its fraction."""
    return F.call_function("div", (p - q) * (p - q), p + q)


def source_distances(shares: DataFrame, sources: DataFrame) -> DataFrame:
    """The summed divergence ``value`` of every two sources ``source`` < ``item`` of a language, over all its terms.

    ``shares`` has the terms that occur in a source, ``sources`` the share of a
    term that does not.  Terms are spread over blocks, and each block sums them
    up for all pairs of sources.
    """
    width = F.count(F.lit(1)).over(Window.partitionBy("lang"))
    # A block has at least as many terms as sources, since it returns a row for every two sources.
    blocks = F.floor(F.col("terms") * width / F.greatest(F.lit(CELLS), width * width)) + 1
    sources = sources.withColumn("blocks", blocks.cast("long"))
    blocks = sources.groupBy("lang").agg(F.first("blocks").alias("blocks"))
    shares = shares.join(blocks, "lang").withColumn("block", F.pmod("digest", "blocks"))
    sources = sources.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))

    def sum_up(terms: pa.Table, sources: pa.Table) -> pa.Table:
        names = sorted(zip(sources["source"].to_pylist(), sources["missing"].to_pylist()))
        place = {name: i for i, (name, _) in enumerate(names)}
        missing = np.array([share for _, share in names], np.int64)
        column = np.array([place[name] for name in terms["source"].to_pylist()], np.int64)
        digests, row = np.unique(terms["digest"].to_numpy(), return_inverse=True)
        table = np.tile(missing, (len(digests), 1))
        table[row, column] = terms["share"].to_numpy()
        found = {"lang": [], "source": [], "item": [], "value": []}
        for i, (name, _) in enumerate(names[:-1]):
            p, q = table[:, i : i + 1], table[:, i + 1 :]
            found["value"] += ((p - q) ** 2 // (p + q)).sum(axis=0).tolist()
            found["item"] += [other for other, _ in names[i + 1 :]]
            found["source"] += [name] * (len(names) - i - 1)
        found["lang"] = [sources["lang"][0].as_py()] * len(found["value"])
        return pa.table({name: pa.array(values, pa.int64() if name == "value" else pa.string()) for name, values in found.items()})

    both = shares.groupBy("lang", "block").cogroup(sources.groupBy("lang", "block"))
    parts = both.applyInArrow(sum_up, "lang string, source string, item string, value long")
    return parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def audit_sources(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    source: str = "source",
    min_docs: int = MIN_DOCS,
    top: int = TOP_TERMS,
    digest: Callable[[Column], Column] = F.xxhash64,
) -> DataFrame:
    """For every source of a language, its distance to each other one and its ``top`` most typical terms.

    Rows have ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.  In part ``pair``
    the item is another source and the value the divergence of the two over all
    terms that ``min_docs`` documents of the language hold.  In part ``term`` it
    is a term more frequent in the source than in its language, with its own
    divergence.  Larger values rank first, and equal ones by item.

    Terms are runs of letters, with A-Z in lower case.  A missing text, language
    or source counts as empty, and repeated rows as documents of their own.  A
    source without terms still has distances, which are 0 if its language has no
    frequent term.
    """
    shared_dir(docs.sparkSession)
    counts, vocabulary = split_collisions(count_terms(docs, text, lang, source), min_docs, digest)
    digests = vocabulary.select("lang", "digest")
    digests = F.broadcast(digests) if digests.count() <= SENT_DIGESTS else digests
    kept = counts.drop("term", "docs").join(digests, ["lang", "digest"])
    kept = kept.groupBy("lang", "source", "digest").agg(F.sum("n").alias("n")).checkpoint()

    empty = F.lit("")
    groups = docs.select(F.coalesce(F.col(lang).cast("string"), empty).alias("lang"), F.coalesce(F.col(source).cast("string"), empty).alias("source")).distinct()
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    langs = vocabulary.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"))
    sources = groups.join(totals, ["lang", "source"], "left").join(langs, "lang", "left").fillna(0, ["total", "terms"])
    missing = F.when(F.col("terms") > 0, share(0, F.col("total"), F.col("terms")))
    sources = sources.withColumn("missing", F.coalesce(missing, F.lit(1).cast("long"))).checkpoint()

    shares = kept.join(sources.select("lang", "source", "total", "terms"), ["lang", "source"])
    shares = shares.select("lang", "source", "digest", share(F.col("n"), F.col("total"), F.col("terms")).alias("share"))

    ahead = source_distances(shares, sources).checkpoint()
    pairs = ahead.union(ahead.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value"))

    whole = kept.groupBy("lang", "digest").agg(F.sum("n").alias("n"))
    size = sources.groupBy("lang").agg(F.sum("total").alias("total"), F.max("terms").alias("terms"))
    whole = whole.join(size, "lang").select("lang", "digest", share(F.col("n"), F.col("total"), F.col("terms")).alias("usual"))
    typical = shares.join(whole, ["lang", "digest"]).filter("share > usual")
    typical = typical.select("lang", "source", "digest", divergence(F.col("share"), F.col("usual")).alias("value"))
    group = Window.partitionBy("lang", "source").orderBy(F.desc("value"))
    # Equal values are told apart by text, so all of them are kept until the text is there.
    typical = typical.withColumn("place", F.rank().over(group)).filter(F.col("place") <= top)
    named = typical.join(vocabulary, ["lang", "digest"]).select("lang", "source", F.col("term").alias("item"), "value")

    ranked = F.row_number().over(group.orderBy(F.desc("value"), "item"))
    columns = "lang", "source", "part", "item", "value", "rank"
    pairs = pairs.withColumns({"part": F.lit("pair"), "rank": ranked}).select(*columns)
    return pairs.union(named.withColumns({"part": F.lit("term"), "rank": ranked}).filter(F.col("rank") <= top).select(*columns))


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the sources of the documents differ within each language."""
    return audit_sources(spark.read.parquet(table_path(tables_dir, "documents")))


SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (
  SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
         translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
  FROM documents),
words AS (SELECT doc, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs),
kept AS (SELECT lang, term FROM words GROUP BY ALL HAVING count(DISTINCT doc) >= 10),
sources AS (SELECT DISTINCT lang, source FROM docs),
slots AS (SELECT lang, source, term FROM sources JOIN kept USING (lang)),
found AS (SELECT lang, source, term, count(*) AS n FROM words GROUP BY ALL),
counts AS (SELECT lang, source, term, CAST(coalesce(n, 0) AS HUGEINT) AS n FROM slots LEFT JOIN found USING (lang, source, term)),
shares AS (
  SELECT *, 1 + 1000000000 * (n + 2) // (sum(n) OVER of_source + 2 * count(*) OVER of_source) AS p,
         1 + 1000000000 * (sum(n) OVER (PARTITION BY lang, term) + 2)
             // (sum(n) OVER (PARTITION BY lang) + 2 * count(*) OVER of_source) AS q
  FROM counts WINDOW of_source AS (PARTITION BY lang, source)),
pairs AS (
  SELECT a.lang, a.source, 'pair' AS part, b.source AS item,
         coalesce((SELECT sum((x.p - y.p) * (x.p - y.p) // (x.p + y.p)) FROM shares x JOIN shares y ON x.lang = y.lang AND x.term = y.term
                   WHERE x.lang = a.lang AND x.source = a.source AND y.source = b.source), 0) AS value
  FROM sources a JOIN sources b ON a.lang = b.lang AND a.source <> b.source),
terms AS (
  SELECT lang, source, 'term' AS part, term AS item, (p - q) * (p - q) // (p + q) AS value FROM shares WHERE n > 0 AND p > q)
SELECT lang, source, part, item, CAST(value AS BIGINT) AS value,
       CAST(row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS INTEGER) AS rank
FROM (SELECT * FROM pairs UNION ALL SELECT * FROM terms) QUALIFY part = 'pair' OR rank <= 10
"""
