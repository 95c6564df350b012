from pyspark.sql import functions as F

from emolens.operators.features import tfidf_long, word_ngrams


def test_more_text_makes_more_tasks(spark):
    # Made-up posts of 1,000 characters each, 4 million in all.
    posts = spark.range(4_000).select(F.col("id").alias("post_id"), F.repeat(F.lit("word "), 200).alias("text"))
    terms = word_ngrams(posts)
    sizes = [row["count"] for row in terms.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) == 5
    assert max(sizes) < 2_400
    assert terms.groupBy("term").agg(F.sum("n").alias("n")).orderBy("term").collect() == [("word", 800_000), ("word word", 796_000)]


def test_weights_stay_in_the_tasks_of_their_posts(spark):
    # Made-up posts of 1,000 characters each, 4 million in all.
    posts = spark.range(4_000).select(F.col("id").alias("post_id"), F.repeat(F.lit("word "), 200).alias("text"))
    idf = spark.createDataFrame([("word", 0, 1.0), ("word word", 1, 1.0)], "term string, idx int, idf double")
    weights = tfidf_long(word_ngrams(posts), idf)
    sizes = [row["count"] for row in weights.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) == 5
    assert max(sizes) < 2_400
    assert weights.groupBy("post_id").agg(F.sum(F.col("weight") * F.col("weight")).alias("n")).filter("abs(n - 1) > 1e-9").count() == 0
