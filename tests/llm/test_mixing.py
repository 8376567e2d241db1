"""Tests for mixing sources according to target weights."""

import random
from collections import Counter

import pytest

from frostline.llm.mixing import MixConfig, mix_sources, plan_mix
from tests.llm import brute_force
from tests.llm.samples import assert_columns_preserved, documents, generate_text
from tests.support import rows


def count_words_by_key(pairs):
    totals = Counter()
    for key, n_words in pairs:
        totals[key] += n_words
    return dict(totals)


def test_plan_meets_source_targets_and_output_matches_plan(large):
    rng = random.Random(5)
    # Sources are listed in code point order. UTF-16 ordering would swap the last two non-null names.
    doc_counts = {
        "": 40,
        "B": 3,
        "a": 12,
        "hot": 600,
        "void": 0,
        "Ａ": 60,
        "\U0001f321": 25,
        None: 70,
    }
    records = [
        (generate_text(rng, rng.randrange(1, 30)), source)
        for source, n in doc_counts.items()
        for _ in range(n)
    ]
    records += [
        (None, "void"),
        (" \n", "void"),
        ("", "a"),
        ("\ttab\vand more\r\n", "a"),
        (generate_text(rng, 9000), "hot"),
    ]
    records = [(doc_id, *record) for doc_id, record in enumerate(records)] + [
        (None, "the same row again", "hot")
    ] * 400
    docs_df = documents(large, records)
    source_sizes = count_words_by_key(
        (source, len(brute_force.split_words(text))) for _, text, source in records
    )
    targets = brute_force.mix_targets(
        source_sizes, {source: i % 3 + 1 for i, source in enumerate(doc_counts)}
    )

    plan = plan_mix(docs_df).collect()
    assert Counter((row.doc_id, row.size) for row in plan) == Counter(
        (doc_id, len(brute_force.split_words(text))) for doc_id, text, _ in records
    )
    for row in plan:
        assert (row.source_size, row.target) == (
            source_sizes[row.source],
            pytest.approx(float(targets[row.source])),
        )
        epochs = int(targets[row.source] / max(row.source_size, 1))
        assert epochs * row.size <= row.taken <= min(epochs + 1, 3) * row.size
    sampled_words = count_words_by_key((row.source, row.taken) for row in plan)
    assert all(
        abs(sampled_words[source] - target) <= 0.5 for source, target in targets.items()
    )
    truncated_doc_sources = [
        row.source for row in plan if row.size and row.taken % row.size
    ]
    assert len(truncated_doc_sources) == len(set(truncated_doc_sources))

    mixed_df = mix_sources(docs_df.repartition(5))
    assert_columns_preserved(mixed_df, docs_df)
    mixed_rows = rows(mixed_df, "doc_id", "text", "n_chars")
    original_texts = {doc_id: text for doc_id, text, _ in records}
    assert all(
        original_texts[doc_id].startswith(text) and n_chars == len(text)
        for doc_id, text, n_chars in mixed_rows
    )
    planned_words = count_words_by_key(
        (row.doc_id, row.taken) for row in plan if row.taken
    )
    assert (
        count_words_by_key(
            (doc_id, len(brute_force.split_words(text)))
            for doc_id, text, _ in mixed_rows
        )
        == planned_words
    )


def test_named_weights_exclude_unlisted_sources_and_respect_max_epochs(spark):
    docs_df = documents(
        spark, [(1, "a b", "books"), (2, "c d e", None), (3, "f g h i j k l m", "web")]
    )
    plan_df = plan_mix(docs_df, MixConfig({"books": 5, None: 1}, max_epochs=2))
    assert rows(plan_df, "doc_id", "target", "taken") == [
        (1, 4, 4),
        (2, 6, 6),
        (3, 0, 0),
    ]


@pytest.mark.parametrize(
    "options", [{"weights": ()}, {"weights": {"a": -1}}, {"max_epochs": 0}]
)
def test_invalid_mix_config_raises(options):
    with pytest.raises(ValueError):
        MixConfig(**options)
