"""Allow or block URLs by rule, falling back to gradient-boosted trees on lexical features."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frostline import storage
from frostline.functions import exprs


class UrlRule(NamedTuple):
    """An allow or block rule for a host and all its subdomains, limited to paths that start with ``path``."""

    verdict: str
    host: str
    path: str


# The model is trained on at most this many distinct labelled URLs, sampled by hash.
MAX_EXAMPLES = 100_000

# Terms that indicate gambling, adult, pharmacy, advertising and piracy hosts.
BLOCKLIST_TERMS = (
    *("bet", "bets", "betting", "casino", "poker", "slots"),
    *("adult", "escort", "porn", "sex", "xxx"),
    *("cialis", "pills", "viagra"),
    *("ads", "adserver", "popunder", "spam"),
    *("keygen", "torrent", "warez"),
)

# Smoothing weight, and the minimum examples for a suffix to get its own statistic, so that none leaks a single URL's label.
_SUFFIX_PRIOR_WEIGHT = 20

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

_URL_PART_EXPRS = [
    "coalesce(url, '') AS url",
    f"translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), '{_UPPER}', '{_UPPER.lower()}') AS host",
    "regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path",
    "regexp_extract(coalesce(url, ''), '^[^?#]*[?]([^#]*)', 1) AS query",
]

# The host's top-level domain and the path's file extension.
_SUFFIX_EXPRS = {
    "host_suffix": "concat('host:', right(substring_index(host, '.', -1), 24))",
    "path_suffix": "concat('path:', lower(regexp_extract(right(path, 9), '[.]([A-Za-z0-9]+)$', 1)))",
}


@dataclass(frozen=True)
class UrlModel:
    """Suffix statistics and the trees that use them. Single-class training data yields no trees, only a ``prior``."""

    suffixes: DataFrame
    prior: float
    trees: GBTClassificationModel | None


def label_by_terms(
    pages: DataFrame, terms: Sequence[str] = BLOCKLIST_TERMS
) -> DataFrame:
    """Return ``url, blocked``, where ``blocked`` is true if the host contains one of ``terms`` as a whole word.

    Use these weak labels to bootstrap a model when no labels exist yet. The terms are not model features,
    so the trees generalize from the lexical patterns of these hosts to hosts that are not on any list.
    A null URL is treated as empty.
    """
    pattern = f"(?<![a-z])({'|'.join(map(re.escape, terms))})(?![a-z])"
    return pages.selectExpr(*_URL_PART_EXPRS).select(
        "url", F.col("host").rlike(pattern).alias("blocked")
    )


def train(
    labelled_df: DataFrame,
    n_trees: int = 15,
    depth: int = 4,
    max_examples: int = MAX_EXAMPLES,
    seed: int = 0,
) -> UrlModel:
    """Train a model on a DataFrame with ``url`` and boolean ``blocked`` columns.

    Null labels are ignored. URLs are deduplicated by majority vote, with ties counted as blocked.
    """
    majority_labels = (
        labelled_df.filter("blocked IS NOT NULL")
        .groupBy("url")
        .agg(F.expr("round(avg(int(blocked))) AS label"))
    )
    with storage.ScratchSpace(labelled_df.sparkSession, "urls") as scratch:
        sample = majority_labels.orderBy(F.xxhash64(F.lit(seed), "url"), "url").limit(
            max_examples
        )
        examples = scratch.store(_parse_urls(sample, "label"))
        prior = examples.selectExpr("coalesce(avg(label), 0D)").first()[0]
        suffix_stats = storage.materialize(
            _compute_suffix_statistics(examples, prior), "url-suffixes"
        )
        if prior in (0, 1):
            return UrlModel(suffix_stats, prior, None)
        classifier = GBTClassifier(
            maxIter=n_trees,
            maxDepth=depth,
            stepSize=0.3,
            minInstancesPerNode=3,
            seed=seed,
        )
        features = scratch.store(
            _with_features(examples, suffix_stats, prior).select("features", "label")
        )
        return UrlModel(suffix_stats, prior, classifier.fit(features))


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``host, path, rule, verdict, block_score`` to each row of ``pages``, based only on its ``url``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A to Z lower-cased, and the path
    continues to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. The longest matching rule
    takes precedence, with ties going to the one listed first. If no rule matches, ``rule`` is null and the URL
    is blocked when the model's ``block_score`` is at least ``threshold``.
    """
    if invalid_verdicts := {rule.verdict for rule in rules} - {"allow", "block"}:
        raise ValueError(
            f"A rule's verdict is 'allow' or 'block', not {invalid_verdicts}"
        )
    parsed = _parse_urls(pages, "struct(*) AS row")
    if model.trees is None:
        scored = parsed.withColumn("block_score", F.lit(model.prior))
    else:
        scored = model.trees.transform(
            _with_features(parsed, model.suffixes, model.prior)
        )
        scored = scored.withColumn("block_score", vector_to_array("probability")[1])
    matched_rule = _longest_matching_rule(rules)
    model_verdict = F.when(F.col("block_score") >= threshold, "block").otherwise(
        "allow"
    )
    new_columns = {
        "host": F.col("host"),
        "path": F.col("path"),
        "rule": matched_rule["name"],
        "verdict": F.coalesce(matched_rule["verdict"], model_verdict),
        "block_score": F.col("block_score"),
    }
    row = F.col("row")
    for name, value in new_columns.items():
        row = row.withField(name, value)
    return scored.select(row.alias("row")).select("row.*")


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    rule_matches = [
        F.when(
            F.concat(F.lit("."), "host").endswith(f".{rule.host}")
            & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("name"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return F.coalesce(
        *rule_matches, F.lit(None).cast("struct<name: string, verdict: string>")
    )


def _parse_urls(df: DataFrame, passthrough_expr: str) -> DataFrame:
    return df.selectExpr(passthrough_expr, *_URL_PART_EXPRS).withColumns(
        {name: F.expr(sql) for name, sql in _SUFFIX_EXPRS.items()}
    )


def _compute_suffix_statistics(examples: DataFrame, prior: float) -> DataFrame:
    """Return the example count and block rate of each suffix, with the rate smoothed towards ``prior``."""
    rate_expr = f"(sum(label) + {_SUFFIX_PRIOR_WEIGHT} * {prior}D) / (count(*) + {_SUFFIX_PRIOR_WEIGHT}) AS rate"
    suffixes = examples.select(
        "label", F.explode(F.array(*_SUFFIX_EXPRS)).alias("suffix")
    )
    return (
        suffixes.groupBy("suffix")
        .agg(*exprs("count(*) AS n", rate_expr))
        .filter(f"n >= {_SUFFIX_PRIOR_WEIGHT}")
    )


def _with_features(
    parsed: DataFrame, suffix_stats: DataFrame, prior: float
) -> DataFrame:
    def count_matches(part: str, pattern: str) -> str:
        return f"regexp_count({part}, '{pattern}')"

    def entropy(part: str) -> str:
        distinct_chars = f"array_remove(array_distinct(split({part}, '')), '')"
        frequencies = f"transform({distinct_chars}, letter -> 1 - length(replace({part}, letter, '')) / length({part}))"
        return f"aggregate({frequencies}, 0D, (bits, share) -> bits - coalesce(share * log2(share), 0))"

    features = [
        *(f"length({part})" for part in ("url", "host", "path", "query")),
        count_matches("path", "/[^/]"),
        count_matches("host", "[.]"),
        count_matches("host", "-"),
        count_matches("url", "[%@~_]"),
        *(
            f"{count_matches(part, '[0-9]')} / greatest(length({part}), 1)"
            for part in ("url", "host")
        ),
        *(entropy(part) for part in ("url", "host")),
        count_matches("query", "[^&;]+"),
        "int(startswith(lower(url), 'https:'))",
    ]
    # Safe to broadcast: the statistics have at most one row per ten examples of a bounded sample.
    for name in _SUFFIX_EXPRS:
        parsed = parsed.join(
            F.broadcast(suffix_stats.toDF(name, f"{name}_n", f"{name}_rate")),
            name,
            "left",
        )
        features += [f"coalesce({name}_n, 0)", f"coalesce({name}_rate, {prior}D)"]
    return parsed.withColumn("features", array_to_vector(F.array(*exprs(*features))))
