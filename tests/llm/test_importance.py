"""Tests for importance resampling. The low-quality texts are deliberately corrupted test data."""

import random

from frostline.frames import create_small_df
from frostline.llm.importance import (
    ResamplingTarget,
    filter_resampled,
    resample,
    target_from_labels,
)
from tests.llm.samples import assert_columns_preserved, documents, generate_text
from tests.support import rows

CORRUPTIONS = [
    lambda text: text.upper().replace(" ", "!!! "),
    lambda text: text.replace(" ", " > "),
    lambda text: f"{text.split()[0]} " * 80,
]


def test_drops_unlabelled_corrupted_text_and_keeps_clean_text(large):
    rng = random.Random(10)
    texts = {
        doc_id: generate_text(rng, rng.randrange(30, 300)) for doc_id in range(600)
    } | {601: generate_text(rng, 50_000)}
    corrupted_ids = set(range(0, 600, 5))
    texts |= {
        doc_id: rng.choice(CORRUPTIONS)(texts[doc_id]) for doc_id in corrupted_ids
    } | {-1: None, -2: " "}
    labels = [(doc_id, int(doc_id not in corrupted_ids)) for doc_id in range(300)]
    labels += [(1, 1), (1, 0), (2, None), (None, 0), (999, 0)]
    df = documents(large, texts)
    target = target_from_labels(
        df, create_small_df(large, labels, "doc_id bigint, quality int")
    )
    assert target.examples.join(target.amount, "doc_id").isEmpty()

    ranked_rows = rows(resample(df, target), "rank", "doc_id", "kept", "log_weight")
    assert ranked_rows == rows(
        resample(df.repartition(7), target), "rank", "doc_id", "kept", "log_weight"
    )
    assert [(rank, kept) for rank, _, kept, _ in ranked_rows] == [
        (rank, rank <= 481) for rank in range(1, 604)
    ]
    assert {doc_id for _, doc_id, _, _ in ranked_rows[-122:-2]} == corrupted_ids
    assert [(doc_id, weight) for _, doc_id, _, weight in ranked_rows[-2:]] == [
        (-2, None),
        (-1, None),
    ]


def test_samples_documents_in_proportion_to_weight(spark):
    df = documents(spark, {doc_id: "ab"[doc_id % 2] for doc_id in range(20_000)})
    # A one-word text has two features, so a 2:1 target ratio gives a 4:1 weight ratio.
    target = ResamplingTarget(
        documents(spark, {doc_id: "aab"[doc_id % 3] for doc_id in range(3000)}), 0.05
    )
    sample_counts = dict(rows(filter_resampled(df, target).groupBy("text").count()))
    assert sum(sample_counts.values()) == 1000 and 750 < sample_counts["a"] < 840


def test_keeps_all_rows_without_positive_labels(spark):
    df = documents(spark, [(1, "a"), (1, "a"), (1, "b"), (None, "c"), (2, None)])
    filtered_df = filter_resampled(
        df,
        target_from_labels(
            df, create_small_df(spark, [(1, 0)], "doc_id bigint, quality int")
        ),
    )
    assert_columns_preserved(filtered_df, df)
    assert rows(filtered_df) == rows(df)
