"""Tests for URL filtering rules and the tree-based classifier. All URLs are synthetic."""

import random
import string

from frostline.frames import create_small_df
from frostline.llm import url_filter
from frostline.llm.queries import URL_RULES
from tests.support import rows


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        (
            "http://A.Example.NET/en/x?q=/de/#f",
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/x", "example.net", "/EN/x", "net/", "block"),
        ("http://notexample.net/en/", "notexample.net", "/en/", "net/", "block"),
        ("http://net/", "net", "/", "net/", "block"),
        ("http://a.net", "a.net", "", None, "block"),
        ("http://a.net?x=/", "a.net", "", None, "block"),
        ("http://planet/", "planet", "/", None, "block"),
        ("x://u@example.com:80/de/", "u@example.com:80", "/de/", None, "block"),
        (
            "https://É.org/fr/a\nb/http://z.net/",
            "É.org",
            "/fr/a\nb/http://z.net/",
            "org/fr/",
            "allow",
        ),
        (
            "https://m.example.com/de/#x",
            "m.example.com",
            "/de/",
            "example.com/de/",
            "block",
        ),
        ("example.net/en/", "", "", None, "block"),
        (None, "", "", None, "block"),
        (None, "", "", None, "block"),
    ]
    pages_df = create_small_df(
        spark,
        [(n, case[0]) for n, case in enumerate(cases)],
        "page_id bigint, url string",
    )
    pages_df = pages_df.selectExpr(
        "*", "'mine' AS host", "'mine' AS features", "'mine' AS row"
    )
    always_block_model = url_filter.train(pages_df.selectExpr("url", "true AS blocked"))
    classified_df = url_filter.classify_urls(pages_df, always_block_model, URL_RULES)
    actual = rows(
        classified_df,
        "page_id",
        "features",
        "row",
        "url",
        "host",
        "path",
        "rule",
        "verdict",
    )
    assert actual == [(n, "mine", "mine", *case) for n, case in enumerate(cases)]


def test_model_classifies_held_out_urls_accurately(spark):
    rng = random.Random(8)
    names = ["news", "library", "garden", "open-atlas", "recipes", "museum"]

    def generate_example(blocked):
        name = rng.choice(names)
        tld = rng.choice(["example", "test"])
        query = rng.choice(["", "?page=2"])
        block_signal = rng.randrange(3) if blocked else None
        name = (
            "".join(rng.choices(string.ascii_lowercase + string.digits * 3, k=14))
            if block_signal == 0
            else name
        )
        tld = "invalid" if block_signal == 1 else tld
        query = (
            "?" + "&".join(f"{key}=1" for key in "abcde")
            if block_signal == 2
            else query
        )
        return (
            f"https://{name}.{tld}/{rng.choice(names)}/{rng.randrange(10**4)}{query}",
            blocked,
        )

    examples = [generate_example(rng.random() < 0.3) for _ in range(1500)]
    edge_cases = [(None, False), ("", None), ("http://a.test/" + "é1" * 100_000, True)]
    model = url_filter.train(
        create_small_df(
            spark, examples[:1000] + edge_cases, "url string, blocked boolean"
        ),
        n_trees=5,
    )
    classified_df = url_filter.classify_urls(
        create_small_df(
            spark, examples[1000:] + edge_cases, "url string, blocked boolean"
        ),
        model,
    )
    verdicts = rows(classified_df, "verdict", "blocked")
    assert len(verdicts) == 503
    assert sum(
        (verdict == "block") == blocked for verdict, blocked in verdicts
    ) > 0.97 * len(verdicts)


def test_label_by_terms_matches_whole_words_in_host(spark):
    urls = [
        "http://best-casino.test/",
        "http://alphabet.test/casino",
        "http://ADS2.test",
        None,
    ]
    labeled_df = url_filter.label_by_terms(
        create_small_df(spark, [(url,) for url in urls], "url string")
    )
    assert dict(rows(labeled_df)) == dict(
        zip([*urls[:3], ""], [True, False, True, False])
    )
