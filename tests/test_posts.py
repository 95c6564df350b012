from pyspark.sql import functions as F

from emolens.functions.text import clean_text
from emolens.operators.cleaning import clean_posts, clean_stream_posts
from emolens.plans import posts as jobs
from tests.conftest import assert_same_rows, duck

# Texts made up for the test: URLs, symbols, accents and whitespace edge cases.
CLEANING_CASES = [
    ("  Hi   THERE  ", "hi   there", True, True),
    ("see https://x.co/a?b=1 now", "see  now", True, True),
    ("xhttpy z", "x z", False, True),
    ("http alone", "http alone", True, True),
    ("www.a.com", "wwwacom", True, True),
    ("h.ttpx ok", "httpx ok", True, True),
    ("don't @bob #Tag", "dont bob tag", True, True),
    ("café olé", "cafol", True, True),
    ("\tab\n", "\tab\n", True, True),
    ("\t\t\t\t", "\t\t\t\t", True, True),
    ("abc", "abc", False, True),
    ("abcd", "abcd", True, True),
    ("!!!", "", False, False),
    ("Good Evening", "good evening", True, True),
    ("oh... what a day ;)", "oh what a day", True, True),
    ("7 of 9 lamps", "7 of 9 lamps", True, True),
    ("", "", False, False),
]


def test_clean_text_cases(spark):
    df = spark.createDataFrame([(i, t) for i, (t, *_) in enumerate(CLEANING_CASES)], "id int, text string")
    got = {r.id: r.c for r in df.select("id", clean_text(F.col("text")).alias("c")).collect()}
    for i, (_, cleaned, _, _) in enumerate(CLEANING_CASES):
        assert got[i] == cleaned, CLEANING_CASES[i]


def test_batch_and_stream_keep_rules(spark):
    rows = [(i, t, 1) for i, (t, *_) in enumerate(CLEANING_CASES)] + [(100, None, 1), (101, "fine text", None)]
    df = spark.createDataFrame(rows, "id int, text string, label int")
    batch = {r.id for r in clean_posts(df).collect()}
    stream = {r.id for r in clean_stream_posts(df).collect()}
    for i, (_, _, keep_batch, keep_stream) in enumerate(CLEANING_CASES):
        assert (i in batch) == keep_batch, CLEANING_CASES[i]
        assert (i in stream) == keep_stream, CLEANING_CASES[i]
    assert not {100, 101} & (batch | stream)
    assert set(clean_posts(df).columns) == {"id", "text", "label", "text_length"}


def test_preprocess_matches_sql(spark, sf_medium):
    out = jobs.preprocess_posts(spark, sf_medium)
    assert out.columns == ["post_id", "split", "text", "label", "text_length"]
    assert_same_rows(out, duck(sf_medium), jobs.PROCESSED_POSTS_SQL)
    bad = out.filter(~F.col("text").rlike(r"^[a-z0-9 \t\n\x0B\f\r]*$") | F.col("text").startswith(" ") | F.col("text").endswith(" "))
    assert bad.count() == 0


def test_profile_jobs_match_sql(spark, sf_medium):
    con = duck(sf_medium)
    assert_same_rows(jobs.cleaning_row_counts(spark, sf_medium), con, jobs.CLEANING_ROW_COUNTS_SQL)
    assert_same_rows(jobs.split_profile(spark, sf_medium), con, jobs.SPLIT_PROFILE_SQL)
    assert_same_rows(jobs.label_distribution(spark, sf_medium), con, jobs.LABEL_DISTRIBUTION_SQL)
    assert_same_rows(jobs.label_name(spark, sf_medium), con, jobs.LABEL_NAME_SQL)


def test_split_profile_reports_missing_split(spark):
    df = spark.createDataFrame([(1, "train", "a", 1), (2, "Train", "b", 2)], "post_id long, split string, text string, label int")
    from emolens.operators.profile import split_profile

    got = {r.split: r for r in split_profile(df).collect()}
    assert got["train"].n_rows == 1 and got["train"].columns == ["post_id", "text", "label"]
    assert got["test"].n_rows == 0 and got["test"].present is False and got["test"].columns is None


def test_write_splits_round_trip(spark, sf_small):
    back = jobs.write_splits(spark, sf_small)
    raw = jobs.read_posts(spark, sf_small).select(*back.columns)
    assert back.exceptAll(raw).count() == 0 and raw.exceptAll(back).count() == 0
