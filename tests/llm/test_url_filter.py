from emolens.llm import url_filter
from tests.conftest import assert_same_rows, duck


def test_verdicts_equal_the_sql(spark, sf_small):
    assert_same_rows(url_filter.page_url_verdicts(spark, sf_small), duck(sf_small), url_filter.PAGE_URL_VERDICTS_SQL)


def test_longest_rule_and_odd_urls(spark):
    urls = {
        "http://A.Example.ORG/es/x?q": ("a.example.org", "/es/x", "example.org/es/", "block"),
        "https://example.org/en/123": ("example.org", "/en/123", "example.org/en/1", "block"),
        "https://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "x://y.com/de/#a": ("y.com", "/de/", "com/de/", "block"),
        "http://y.com?/de/": ("y.com", "", None, "allow"),
        "no scheme": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [(number % 3, url, "clash") for number, url in enumerate(list(urls) * 2)]
    pages = spark.createDataFrame(rows, "page_id long, url string, host string")
    rules = spark.createDataFrame(url_filter.RULES, "host string, path string, verdict string")
    found = [tuple(row) for row in url_filter.judge_urls(pages, rules).collect()]
    assert sorted(found, key=repr) == sorted(((number, *urls[url]) for number, url, _ in rows), key=repr)
    assert url_filter.judge_urls(pages.limit(0), rules).count() == 0
    assert {row.verdict for row in url_filter.judge_urls(pages, rules.limit(0)).collect()} == {"allow"}


def test_filter_passes_every_listed_key_and_few_others(spark):
    keys = spark.range(3000).selectExpr("concat('host', id, '/') AS key", "id < 1500 AS listed")
    bits = url_filter._bits("key")
    passed = keys.filter(
        url_filter.F.get(url_filter.bloom_filter(keys.filter("listed")).scalar(), url_filter._block("key")).bitwiseAND(bits) == bits
    )
    assert passed.filter("listed").count() == 1500
    assert passed.filter("NOT listed").count() < 30
