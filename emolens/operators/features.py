"""Word n-gram terms, vocabulary, IDF and TF-IDF, in long form and as MLlib stages.

Terms of a text: lower-case it, take every maximal run of two or more word
characters (Unicode letters, digits, underscore) as a token, then add each
pair of neighbouring tokens joined by one space.  One-letter runs are dropped
before pairs form, so ``am a cat`` yields ``am``, ``cat`` and ``am cat``.

Counting terms over all posts explodes each post's terms where the post is and
combines them before the shuffle, so no text moves.  Only weights per post need
the posts partitioned by id, once, before their terms are exploded.
"""

from __future__ import annotations

from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer, SQLTransformer
from pyspark.ml.linalg import DenseVector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emolens.session import shared_dir

# A token: a run of two or more Unicode letters, digits or underscores.
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"

# Most frequent training terms kept in the vocabulary.
MAX_FEATURES = 50_000

# Characters of text whose terms one task counts.  The terms take many times the
# room of the text, so the size of the text alone would make tasks too large.
CHARS_PER_TASK = 1_000_000


def _sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def tokens_sql(text_sql: str) -> str:
    """SQL expression of the token array of a text expression (empty for a null text).

    Model stages must be total: the optimizer may evaluate them on rows that a
    later filter would have removed.
    """
    return f"regexp_extract_all(coalesce(lower({text_sql}), ''), {_sql_string(TOKEN_PATTERN)}, 0)"


def terms_from_tokens_sql(tokens_sql_expr: str) -> str:
    """SQL expression of the terms (tokens, then neighbouring pairs) of a token array column."""
    pairs = (
        f"filter(zip_with({tokens_sql_expr}, slice({tokens_sql_expr}, 2, greatest(size({tokens_sql_expr}), 1)), "
        "(a, b) -> concat(a, ' ', b)), x -> x IS NOT NULL)"
    )
    return f"concat({tokens_sql_expr}, {pairs})"


def with_terms(df: DataFrame, text_col: str = "text") -> DataFrame:
    """``df`` with the array column ``terms`` (tokens, then pairs); each text is tokenized once."""
    return df.withColumn("_tokens", F.expr(tokens_sql(f"`{text_col}`"))).withColumn("terms", F.expr(terms_from_tokens_sql("_tokens"))).drop("_tokens")


def word_ngrams(df: DataFrame, id_col: str = "post_id", text_col: str = "text") -> DataFrame:
    """One row per (id, term) occurring in the text, with ``n`` occurrences; partitioned by id.

    The text is measured first: more text makes more tasks, not larger ones.
    """
    n_chars = df.agg(F.sum(F.length(text_col))).first()[0] or 0
    rows = with_terms(df.select(id_col, text_col).repartition(n_chars // CHARS_PER_TASK + 1, id_col), text_col)
    return rows.select(id_col, F.explode("terms").alias("term")).groupBy(id_col, "term").agg(F.count(F.lit(1)).cast("int").alias("n"))


def term_statistics(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Per term: ``total`` occurrences and ``df``, the number of rows containing it.

    Each row adds its terms as occurrences and its distinct terms as one row each.
    """
    counted = F.concat(
        F.transform("terms", lambda term: F.struct(term.alias("term"), F.lit(1).alias("n"), F.lit(0).alias("row"))),
        F.transform(F.array_distinct("terms"), lambda term: F.struct(term.alias("term"), F.lit(0).alias("n"), F.lit(1).alias("row"))),
    )
    found = with_terms(df.select(text_col), text_col).select(F.inline(counted))
    return found.groupBy("term").agg(F.sum("n").alias("total"), F.sum("row").alias("df"))


def fit_vocabulary(stats: DataFrame, max_features: int = MAX_FEATURES) -> DataFrame:
    """The ``max_features`` most frequent terms (ties by term), indexed in code-point order.

    Output: term, total, df, idx.  The number of terms of each total gives the
    lowest total that still gets in; only terms at that total are sorted to
    choose among them.
    """
    shared_dir(stats.sparkSession)
    stats = stats.checkpoint(eager=True)
    sizes = stats.groupBy("total").agg(F.count(F.lit(1)).alias("terms"))
    above = F.sum("terms").over(Window.orderBy(F.desc("total"))) - F.col("terms")
    lowest = sizes.withColumn("above", above).filter(F.col("above") < max_features).orderBy("total").first()
    if lowest is None:
        return stats.withColumn("idx", F.lit(0)).limit(0)
    tied = stats.filter(F.col("total") == lowest["total"]).orderBy("term").limit(max_features - lowest["above"])
    top = stats.filter(F.col("total") > lowest["total"]).unionByName(tied)
    return top.withColumn("idx", (F.row_number().over(Window.orderBy("term")) - 1).cast("int"))


def idf_weights(vocabulary: DataFrame, n_docs: int) -> DataFrame:
    """Smoothed IDF, ``ln((1 + n) / (1 + df)) + 1``, of each vocabulary term."""
    return vocabulary.select(
        "term",
        "idx",
        F.col("df").cast("bigint").alias("df"),
        (F.log((F.lit(1.0) + n_docs) / (F.lit(1.0) + F.col("df"))) + 1.0).alias("idf"),
    )


def tfidf_long(ngrams: DataFrame, idf: DataFrame, id_col: str = "post_id") -> DataFrame:
    """L2-normalized TF-IDF weight per (id, vocabulary term present); no rows for an empty vector.

    ``ngrams`` should come from ``word_ngrams`` so that it is already
    partitioned by id; ``idf`` is bounded by the vocabulary size and broadcast.
    """
    raw = ngrams.join(F.broadcast(idf.select("term", "idx", "idf")), "term").withColumn(
        "_raw", F.col("n") * F.col("idf")
    )
    norm = F.sqrt(F.sum(F.col("_raw") * F.col("_raw")).over(Window.partitionBy(id_col)))
    return raw.select(id_col, "term", "idx", (F.col("_raw") / norm).alias("weight"))


def terms_stage(text_col: str = "text") -> SQLTransformer:
    """A model stage that adds the terms of the raw text as ``_terms``."""
    return SQLTransformer(
        statement=(
            f"SELECT *, {terms_from_tokens_sql('_tokens')} AS _terms "
            f"FROM (SELECT *, {tokens_sql(f'`{text_col}`')} AS _tokens FROM __THIS__)"
        )
    )


def tfidf_stages(vocabulary: list[str], idf: list[float], text_col: str = "text", features_col: str = "features"):
    """Built-in MLlib stages turning raw text into L2-normalized TF-IDF vectors.

    ``vocabulary`` is in index order and ``idf`` aligned with it.  The stages
    save and load with the rest of a pipeline.
    """
    counter = CountVectorizerModel.from_vocabulary(vocabulary, inputCol="_terms", outputCol="_tf")
    weigh = ElementwiseProduct(scalingVec=DenseVector(idf), inputCol="_tf", outputCol="_tfidf")
    normalize = Normalizer(p=2.0, inputCol="_tfidf", outputCol=features_col)
    return [terms_stage(text_col), counter, weigh, normalize]
