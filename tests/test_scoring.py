from pyspark.sql import functions as F

from emolens.functions.text import is_blank_request, text_hash


def test_blank_detection(spark):
    # request texts made up for the test
    cases = [
        (None, True), ("", True), ("   ", True), ("\t\n\r\x0b\x0c", True), ("\x1c\x1d\x1e\x1f", True),
        ("  　     \u0085", True), ("​", False), ("!", False),
        ("a", False), ("  x  ", False),
    ]
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(cases)], "i int, text string")
    got = {r.i: r.b for r in df.select("i", is_blank_request(F.col("text")).alias("b")).collect()}
    for i, (text, blank) in enumerate(cases):
        assert got[i] == blank, repr(text)
        if text is not None:
            assert blank == (text.strip() == "" or all(c.isspace() for c in text))


def test_text_hash_example(spark):
    df = spark.createDataFrame([("I feel amazing today!",), (None,)], "text string")
    assert [r.h for r in df.select(text_hash(F.col("text")).alias("h")).collect()] == ["a8330657c953357a", None]


def test_scoring_on_cleaned_text(spark, sf_small):
    from emolens.operators.scoring import score_requests
    from emolens.plans.posts import read_label_names
    from emolens.plans.training import saved_logreg

    # requests made up for the test: the same words with and without noise
    req = spark.createDataFrame(
        [(1, "happy glad day"), (2, "HAPPY!!! glad... day http://x.co/a"), (3, "   ")], "request_id long, text string"
    ).withColumn("ts", F.current_timestamp())
    model, names = saved_logreg(spark, sf_small), read_label_names(spark, sf_small)
    raw = {r.id: r for r in score_requests(req, model, names).collect()}
    cleaned = {r.id: r for r in score_requests(req, model, names, clean=True).collect()}
    assert set(raw) == set(cleaned) == {1, 2}
    assert cleaned[1].label_id == cleaned[2].label_id
    assert raw[2].text_hash == cleaned[2].text_hash


def test_predicted_labels_have_their_names(spark, sf_small):
    from emolens.plans.posts import processed_posts
    from emolens.plans.training import predict_labels, saved_logreg

    found = {row.post_id: (row.label_id, row.label) for row in predict_labels(spark, sf_small).collect()}
    posts = processed_posts(spark, sf_small).select("post_id", "text")
    expected = {row.post_id: int(row.prediction) for row in saved_logreg(spark, sf_small).transform(posts).collect()}
    names = ["sadness", "joy", "love", "anger", "fear", "surprise"]
    assert found == {post: (label, names[label]) for post, label in expected.items()}


def test_returned_latency_is_rounded_exactly(spark):
    from emolens.operators.predictions import response_latency

    # 2.675 lies just below the tie in binary, 0.125 on it.
    values = {1: (2.675, 2.67), 2: (0.125, 0.12), 3: (0.375, 0.38), 4: (7.0, 7.0), 5: (None, None)}
    log = spark.createDataFrame([(i, given) for i, (given, _) in values.items()] * 2, "id long, latency_ms double")
    assert {row.id: (row.latency_ms, row.latency_ms_2) for row in response_latency(log).collect()} == values
