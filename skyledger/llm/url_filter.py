"""Allow or block URLs using explicit rules, falling back to logistic regression on hashed character n-grams.

Classification is a single projection of built-in expressions, with the fixed-size weight vector embedded as a literal.
It requires no shuffle and reads only the URL column.
"""

import string
from collections.abc import Iterable
from dataclasses import dataclass
from typing import Literal

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.support.urls import extract_host, extract_path
from skyledger.runtime.checkpoints import materialize_with_stats

_GRAM_LENGTHS = (3, 4, 5)
_BUCKETS = 2**16
# Magnitude of the log-odds used when the training data contains only one class.
_MAX_LOG_ODDS = 10.0

# Seed data: topics to exclude from a training corpus, topics to include, and the URL templates they are inserted into.
# Both classes use the same templates, so the template does not leak the label.
_BLOCKED_TOPICS = (
    "adult",
    "bets",
    "betting",
    "camgirls",
    "casino",
    "escort",
    "gambling",
    "jackpot",
    "keygen",
    "lottery",
    "nsfw",
    "payday-loans",
    "pills",
    "poker",
    "porn",
    "roulette",
    "slots",
    "torrent",
    "viagra",
    "warez",
    "xxx",
)
_ALLOWED_TOPICS = (
    "about",
    "archive",
    "art",
    "blog",
    "books",
    "city",
    "code",
    "college",
    "cooking",
    "courses",
    "daily",
    "data",
    "docs",
    "education",
    "energy",
    "forum",
    "garden",
    "guide",
    "health",
    "help",
    "history",
    "home",
    "journal",
    "law",
    "learn",
    "library",
    "magazine",
    "manual",
    "maps",
    "museum",
    "music",
    "nature",
    "news",
    "open",
    "papers",
    "photos",
    "press",
    "recipes",
    "research",
    "review",
    "school",
    "science",
    "sport",
    "stories",
    "tech",
    "travel",
    "weather",
    "wiki",
)
_URL_TEMPLATES = (
    "https://%s.test",
    "https://%s.example.com/",
    "https://www.%s.example.org/index.html",
    "http://best-%s.example.net/en/1",
    "https://m.%s-online.example.net/page/2",
    "https://example.org/%s/3",
)


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"a rule either allows or blocks, not {self.verdict!r}")

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    """A linear model of the log-odds of blocking: an intercept plus a weight for each n-gram bucket in the URL."""

    intercept: float
    weights: dict[int, float]

    def block_probability(self, host: Column, path: Column) -> Column:
        # Catalyst constant-folds the string into one array literal; `lit` on a list would make a JVM call per weight.
        weights_csv = ",".join(
            f"{self.weights.get(bucket, 0):.6g}" for bucket in range(_BUCKETS)
        )
        weights = F.split(F.lit(weights_csv), ",").cast("array<double>")
        log_odds = F.aggregate(
            _ngram_buckets(host, path),
            F.lit(self.intercept),
            lambda acc, i: acc + F.get(weights, i),
        )
        return 1 / (1 + F.exp(-log_odds))


def seed_labels(spark: SparkSession) -> DataFrame:
    """Return a small starter training set (`url`, `blocked`) that blocks gambling, adult and piracy sites."""
    # Numbers represent URLs with no topic, so the model learns to allow unfamiliar URLs by default.
    topics = [*_BLOCKED_TOPICS, *_ALLOWED_TOPICS, *map(str, range(100))]
    topics_df = spark.range(1, numPartitions=1).select(
        F.explode(F.split(F.lit(" ".join(topics)), " "))
    )
    urls = F.array(*[F.format_string(template, "col") for template in _URL_TEMPLATES])
    return topics_df.select(
        F.explode(urls).alias("url"),
        F.col("col").isin(*_BLOCKED_TOPICS).alias("blocked"),
    )


def fit_url_model(
    df: DataFrame,
    url_col: str = "url",
    label_col: str = "blocked",
    max_examples: int = 100_000,
    l2: float = 0.003,
) -> UrlModel:
    """Fit the model on at most `max_examples` distinct rows, sampled deterministically by hash.

    Unlabelled rows are ignored. With only one class, the model always predicts it; with no examples, it always allows.
    """
    label = F.col(label_col).cast("boolean").cast("double")
    deduped = (
        df.select(extract_host(url_col), extract_path(url_col), label)
        .toDF("host", "path", "label")
        .dropna()
        .distinct()
    )
    sample = deduped.orderBy(F.xxhash64("host", "path"), "host", "path", "label").limit(
        max_examples
    )
    buckets = _ngram_buckets(F.col("host"), F.col("path")).cast("array<string>")
    examples = materialize_with_stats(
        sample.select(buckets.alias("buckets"), "label"),
        blocked=F.count_if(F.col("label") == 1),
    )
    if examples.metrics["blocked"] in (0, examples.count):
        return UrlModel(
            _MAX_LOG_ODDS if examples.metrics["blocked"] else -_MAX_LOG_ODDS, {}
        )
    vectorizer = CountVectorizer(
        inputCol="buckets", outputCol="features", vocabSize=_BUCKETS
    ).fit(examples.rows)
    model = LogisticRegression(regParam=l2, standardization=False, maxIter=1000).fit(
        vectorizer.transform(examples.rows)
    )
    return UrlModel(
        model.intercept,
        dict(
            zip(map(int, vectorizer.vocabulary), model.coefficients.toArray().tolist())
        ),
    )


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Iterable[Rule] = (),
    url_col: str = "url",
    threshold: float = 0.5,
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict` (allow or block) and the model's `block_score` to every row.

    The longest matching rule takes precedence; ties go to the longer host, then to block. If no rule matches, `rule`
    is null and the URL is blocked when its score is at least `threshold`. A URL that is null or lacks `://` has an
    empty host and path, and gets the model's prediction for empty input. URLs are never truncated, duplicate rows get
    the same verdict, and an empty input produces an empty result.
    """
    host, path = F.col("host"), F.col("path")
    rules_by_priority = sorted(
        rules,
        key=lambda rule: (len(rule.name), len(rule.host), rule.verdict),
        reverse=True,
    )

    def get_matched_rule_field(field: str) -> Column:
        candidates = [
            F.when(_matches_rule(rule, host, path), getattr(rule, field))
            for rule in rules_by_priority
        ]
        return F.coalesce(*candidates, F.lit(None).cast("string"))

    prediction = F.when(F.col("block_score") >= threshold, "block").otherwise("allow")
    return (
        pages.withColumns(
            {"host": extract_host(url_col), "path": extract_path(url_col)}
        )
        .withColumn("block_score", model.block_probability(host, path))
        .withColumns(
            {
                "rule": get_matched_rule_field("name"),
                "verdict": F.coalesce(get_matched_rule_field("verdict"), prediction),
            }
        )
    )


def _matches_rule(rule: Rule, host: Column, path: Column) -> Column:
    return ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(
        rule.path
    )


def _ngram_buckets(host: Column, path: Column) -> Column:
    """Return the distinct hash buckets of all n-grams, hashing host and path n-grams in separate namespaces."""

    def hash_ngrams(part: str, text: Column, n: int) -> Column:
        # A lookahead finds overlapping n-grams in one pass; `substring` would rescan from the start for each one.
        ngrams = F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{n}}}))."), 1)
        return F.transform(
            ngrams, lambda ngram: F.pmod(F.hash(F.lit(part), ngram), F.lit(_BUCKETS))
        )

    # Normalize case and separators so that a word yields the same n-grams regardless of its position.
    from_chars = f"{string.ascii_uppercase}-_/"
    to_chars = f"{string.ascii_lowercase}..."
    parts = {"host": host, "path": path}
    padded = {
        part: F.concat(F.lit("."), F.translate(text, from_chars, to_chars), F.lit("."))
        for part, text in parts.items()
    }
    return F.array_distinct(
        F.concat(
            *[hash_ngrams(*item, n) for item in padded.items() for n in _GRAM_LENGTHS]
        )
    )
