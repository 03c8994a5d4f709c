import pytest
from pyspark.sql import functions as F

from skyledger.llm.queries import URL_RULES
from skyledger.llm.url_filter import (
    Rule,
    UrlModel,
    fit_url_model,
    classify_urls,
    seed_labels,
)
from tests.llm.plain import collect_by_id
from tests.support.plans import explain_plan

# All URLs are synthetic test data.
EXPECTED_BY_URL = {
    "https://Shop.COM/a?b/c": ("shop.com", "/a", "com/", "allow"),
    "https://m.example.com/en/1#top": (
        "m.example.com",
        "/en/1",
        "example.com/en/",
        "block",
    ),
    "http://a.www.example.com/en/": (
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    "https://myexample.com/en/casino": ("myexample.com", "/en/casino", "com/", "allow"),
    "https://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "x://net/fr/://com/": ("net", "/fr/://com/", "net/fr/", "block"),
    "https://example.net/es": ("example.net", "/es", None, "allow"),
    "https://example.com?next=/en/": ("example.com", "", None, "allow"),
    "https://example.com:80/en/": ("example.com:80", "/en/", None, "allow"),
    "https://ÄB.org/x\ny": ("Äb.org", "/x\ny", None, "allow"),
    "https://royal-casino.example.org/en/": (
        "royal-casino.example.org",
        "/en/",
        None,
        "block",
    ),
    "example.com/en/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


@pytest.fixture(scope="module")
def model(spark):
    return fit_url_model(seed_labels(spark))


def test_applies_longest_matching_rule_and_falls_back_to_model(spark, model):
    pages = spark.createDataFrame(
        [(url, "old", 1) for url in [*EXPECTED_BY_URL, None]],
        "url string, host string, rule int",
    )
    classified = classify_urls(pages, model, URL_RULES).collect()
    assert len(classified) == len(EXPECTED_BY_URL) + 1
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in classified
    } == EXPECTED_BY_URL


def test_rule_length_ties_prefer_longer_host_then_block(spark):
    rules = [
        Rule("block", "org", "/ab"),
        Rule("allow", "x.org"),
        Rule("allow", "net"),
        Rule("block", "net"),
    ]
    pages = spark.createDataFrame([("a://x.org/ab",), ("a://net/",)], "url string")
    assert [
        row.verdict for row in classify_urls(pages, UrlModel(0.0, {}), rules).collect()
    ] == ["allow", "block"]


def test_model_generalizes_to_unseen_hosts(spark):
    topic = F.get(
        F.lit(["luckyspin", "recipes", "hotsingles", "astronomy"]),
        (F.col("id") % 4).cast("int"),
    )
    topic_in_host = F.format_string(
        "https://%s%s.example.org/%d", topic, F.hex(F.hash("id")), "id"
    )
    topic_in_path = F.format_string(
        "https://%s.example.org/%s-%d", F.hex(F.hash("id")), topic, "id"
    )
    url = F.when(F.col("id") % 3 == 0, topic_in_host).otherwise(topic_in_path)
    labelled = spark.range(400).select(
        "id", url.alias("url"), (F.col("id") % 2 == 0).cast("int").alias("blocked")
    )
    classified = classify_urls(
        labelled.filter("id >= 200"),
        fit_url_model(labelled.filter("id < 200"), max_examples=150),
    )
    assert (
        classified.filter(
            (F.col("verdict") == "block") != (F.col("blocked") == 1)
        ).count()
        == 0
    )


@pytest.mark.parametrize(
    "labels, verdict",
    [([], "allow"), ([None], "allow"), ([False], "allow"), ([True], "block")],
)
def test_fit_handles_single_class_or_missing_labels(spark, labels, verdict):
    model = fit_url_model(
        spark.createDataFrame(
            [(None, label) for label in labels], "url string, blocked boolean"
        )
    )
    assert (
        classify_urls(spark.sql("SELECT 'a://b/c' url"), model).first().verdict
        == verdict
    )


def test_scores_long_urls_without_truncation(spark, model):
    urls = [
        (tail, f"https://example.org/{'é' * 300_000}/{tail}")
        for tail in ("casino", "library")
    ]
    classified = collect_by_id(
        classify_urls(spark.createDataFrame(urls, "tail string, url string"), model),
        "tail",
    )
    assert classified["casino"].block_score > 2 * classified["library"].block_score


def test_classification_avoids_python_udfs_and_shuffles_and_handles_empty_input(
    spark, model
):
    classified = classify_urls(
        spark.range(5).selectExpr("string(id) url").filter("url = 'none'"),
        model,
        URL_RULES,
    )
    assert not any(
        operator in explain_plan(classified) for operator in ("Python", "Exchange")
    )
    assert classified.count() == 0
