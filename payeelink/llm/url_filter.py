"""Allow or block URLs using rules, falling back to gradient-boosted trees.

The model uses only features of the URL string. Parsing, feature extraction, rule matching and
scoring all run in the JVM without shuffling the URLs. A null URL, or one without ``://``, has an
empty host and path, matches no rule and is classified by the model.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    avg,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    exists,
    explode,
    greatest,
    length,
    lit,
    log1p,
    log2,
    regexp_count,
    regexp_extract,
    split,
    struct,
    substring_index,
    translate,
    try_divide,
    when,
    xxhash64,
)

from payeelink.cluster import checkpoint, checkpoint_with_metrics
from payeelink.llm.frames import sample_by_hash, unique_column_name

ALLOW, BLOCK = "allow", "block"
SAMPLE_ROWS = 50_000

# Hostname words that usually indicate gambling, adult content, rogue pharmacies, spam or ads.
UNWANTED_HOST_WORDS = (
    "casino",
    "poker",
    "bet",
    "bets",
    "betting",
    "adult",
    "porn",
    "xxx",
    "escort",
    "pills",
    "viagra",
    "spam",
    "phishing",
    "malware",
    "warez",
    "ads",
    "adserver",
    "tracker",
)

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_PRIOR_URLS = 20


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for a host and its subdomains, limited to the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        """The concatenated host and path, e.g. ``example.org/docs/``."""
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Return whether the rule matches a URL's host and path."""
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def extract_host(url: Column) -> Column:
    """Extract the host after the first ``://``, up to ``/``, ``?`` or ``#``, lowercasing A-Z."""
    host = _extract_url_part(url, _HOST_AND_PATH_PATTERN)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Extract the path after the host, up to ``?`` or ``#``."""
    return _extract_url_part(url, _HOST_AND_PATH_PATTERN, 2)


def _extract_url_part(url: Column, pattern: str, group: int = 1) -> Column:
    return regexp_extract(coalesce(url, lit("")), pattern, group)


def match_longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Return the ``name`` and ``verdict`` of the longest matching rule. Block rules win ties."""
    ranked = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    )
    matches = (
        when(
            rule.fits(host, path),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in ranked
    )
    return coalesce(*matches, lit(None).cast("struct<name string, verdict string>"))


def entropy(text: Column) -> Column:
    """Compute the Shannon entropy of a string's characters, in bits."""

    def add_term(acc: Column, char: Column) -> Column:
        probability = 1 - try_divide(length(F.replace(text, char)), length(text))
        return acc - coalesce(probability * log2(probability), lit(0.0))

    return aggregate(array_distinct(split(text, "")), lit(0.0), add_term)


def lexical_features(url: Column, host: Column, path: Column) -> dict[str, Column]:
    """Build the numeric lexical features of a URL, keyed by feature name."""
    url, query = coalesce(url, lit("")), _extract_url_part(url, r"^[^#?]*\?([^#]*)")

    def match_count(text: Column, pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    def match_ratio(text: Column, pattern: str) -> Column:
        return match_count(text, pattern) / greatest(length(text), lit(1))

    return {
        "length": length(url),
        "host_length": length(host),
        "path_length": length(path),
        "query_length": length(query),
        "host_depth": match_count(host, r"[^.]+"),
        "path_depth": match_count(path, r"[^/]+"),
        "digit_ratio": match_ratio(url, r"[0-9]"),
        "host_digit_ratio": match_ratio(host, r"[0-9]"),
        "symbol_ratio": match_ratio(url, r"[^\p{L}\p{N}]"),
        "host_hyphens": match_count(host, "-"),
        "entropy": entropy(url),
        "host_entropy": entropy(host),
        "parameters": match_count(query, r"[^&;]+"),
    }


def _hash_suffixes(host: Column, path: Column) -> list[Column]:
    """Hash the host's top-level domain and the path's file extension."""
    return [
        xxhash64(lit("host"), substring_index(host, ".", -1)),
        xxhash64(lit("path"), _extract_url_part(path, r"\.(\w{1,8})\z")),
    ]


def _parse_urls(urls: DataFrame) -> DataFrame:
    return urls.withColumns(
        {"host": extract_host(col("url")), "path": extract_path(col("url"))}
    )


@dataclass(frozen=True)
class UrlClassifier:
    """A gradient-boosted tree model with each suffix's training frequency and block rate.

    ``suffixes`` has at most two narrow rows per sampled URL, so it can be broadcast.
    """

    blocked_share: float
    suffixes: DataFrame
    trees: GBTClassificationModel | None = None

    @classmethod
    def fit(
        cls,
        labelled_urls: DataFrame,
        sample_rows: int = SAMPLE_ROWS,
        num_trees: int = 16,
        max_depth: int = 4,
    ) -> UrlClassifier:
        """Train on at most ``sample_rows`` distinct rows of ``url`` and boolean ``blocked``.

        Rows with nulls are dropped. Unless both classes are present, no trees are trained and every
        URL gets the only observed class, or is allowed if the sample is empty.
        """
        valid_rows = labelled_urls.select(
            "url", col("blocked").cast("int").alias("label")
        ).dropna()
        raw_sample = sample_by_hash(valid_rows, sample_rows)
        sample, metrics = checkpoint_with_metrics(
            _parse_urls(raw_sample), share=avg("label")
        )
        base_rate = metrics["share"] or 0.0
        smoothed_rate = (F.sum("label") + base_rate * _PRIOR_URLS) / (
            count("*") + _PRIOR_URLS
        )
        suffix = explode(array(*_hash_suffixes(col("host"), col("path")))).alias(
            "suffix"
        )
        by_suffix = sample.select(suffix, "label").groupBy("suffix")
        model = cls(
            base_rate,
            checkpoint(by_suffix.agg(array(smoothed_rate, log1p(count("*"))))),
        )
        if base_rate in (0, 1):
            return model
        train_df = checkpoint(
            model._with_features(sample, "features").select("features", "label")
        )
        estimator = GBTClassifier(
            maxIter=num_trees,
            maxDepth=max_depth,
            stepSize=0.3,
            minInstancesPerNode=2,
            seed=0,
        )
        return replace(model, trees=estimator.fit(train_df))

    def score(self, urls: DataFrame) -> DataFrame:
        """Add ``host``, ``path`` and ``block_score``, the probability that ``url`` is unwanted."""
        if self.trees is None:
            return _parse_urls(urls).withColumn("block_score", lit(self.blocked_share))
        features_col = unique_column_name(urls, "features")
        prob_col = unique_column_name(urls, "chances")
        model = (
            self.trees.copy().setFeaturesCol(features_col).setProbabilityCol(prob_col)
        )
        model = model.setPredictionCol("").setRawPredictionCol("")
        scored = model.transform(self._with_features(_parse_urls(urls), features_col))
        block_score = vector_to_array(col(prob_col))[1]
        return scored.withColumn("block_score", block_score).drop(
            features_col, prob_col
        )

    def _with_features(self, urls: DataFrame, output_col: str) -> DataFrame:
        url, host, path = map(col, ("url", "host", "path"))
        lexical = array(*lexical_features(url, host, path).values()).cast(
            "array<double>"
        )
        urls = urls.withColumn(output_col, lexical)
        join_key = unique_column_name(urls, "suffix")
        stats_col = unique_column_name(urls, "figures")
        features = concat(
            output_col, coalesce(stats_col, lit([self.blocked_share, 0.0]))
        )
        for suffix in _hash_suffixes(host, path):
            suffix_stats = broadcast(self.suffixes.toDF(join_key, stats_col))
            urls = urls.join(suffix_stats, suffix == col(join_key), "left")
            urls = urls.withColumn(output_col, features).drop(join_key, stats_col)
        return urls.withColumn(output_col, array_to_vector(col(output_col)))


def label_by_lists(
    urls: DataFrame,
    rules: Sequence[Rule],
    host_words: Sequence[str] = UNWANTED_HOST_WORDS,
) -> DataFrame:
    """Weakly label an unreviewed crawl: a URL is ``blocked`` by a rule or a listed host word.

    Every other ``url`` is labelled as allowed. The model then generalizes from the listed URLs.
    """
    host, path = col("host"), col("path")
    rule_blocked = match_longest_rule(host, path, rules)["verdict"].eqNullSafe(BLOCK)
    word_blocked = exists(split(host, "[^a-z]+"), lambda word: word.isin(*host_words))
    return _parse_urls(urls.select("url")).select(
        "url", (rule_blocked | word_blocked).alias("blocked")
    )


def classify_urls(
    urls: DataFrame, classifier: UrlClassifier, rules: Sequence[Rule] = ()
) -> DataFrame:
    """Add ``host``, ``path``, ``block_score``, the matching ``rule`` and the ``verdict``.

    A matching rule takes precedence. Otherwise, a URL is blocked if its score is at least 0.5.
    """
    rule = match_longest_rule(col("host"), col("path"), rules)
    model_verdict = when(col("block_score") >= 0.5, BLOCK).otherwise(ALLOW)
    verdict_cols = {
        "rule": rule["name"],
        "verdict": coalesce(rule["verdict"], model_verdict),
    }
    return classifier.score(urls).withColumns(verdict_cols)
