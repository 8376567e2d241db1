"""Tests for the exact Jaccard similarity join on shingles and near-duplicate grouping."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from frostline.llm.jaccard_join import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    overlap_upper_bound,
    similar_pairs,
)
from tests.llm import brute_force
from tests.llm.samples import (
    assert_columns_preserved,
    documents,
    apply_random_edits,
    generate_text,
)
from tests.support import rows


def make_numbered_words(start, stop):
    return " ".join(f"n{number}" for number in range(start, stop))


@given(st.sets(st.integers(0, 40)), st.sets(st.integers(0, 40)), st.integers(0, 4))
def test_suffix_filter_never_underestimates_overlap(x, y, depth):
    assert (
        len(x & y)
        <= overlap_upper_bound(np.array(sorted(x)), np.array(sorted(y)), depth)
        <= min(len(x), len(y))
    )


def test_groups_match_brute_force(large):
    rng = random.Random(3)
    originals = [generate_text(rng, rng.choice([8, 40, 80, 300])) for _ in range(25)]
    texts = [
        apply_random_edits(rng, rng.choice(originals), rng.randrange(7))
        for _ in range(300)
    ]
    # Add a large cluster near the threshold, many exact duplicates, a transitive chain and two very long texts.
    base_text = generate_text(rng, 70)
    texts += [
        apply_random_edits(rng, base_text, rng.randrange(1, 5)) for _ in range(600)
    ] + [originals[0]] * 300
    texts += [make_numbered_words(start, start + 40) for start in range(0, 200, 4)]
    texts += [make_numbered_words(1000, 30_000), make_numbered_words(3000, 30_000)]
    texts += [None, "", " \n", "one two", "ONE\ttwo ", "one two three", "É b", "é b"]
    texts += ["a a a a a a", "a a a a a", "a b", "a b"]
    texts = dict(zip(rng.sample(range(-100, 5000), len(texts)), texts))

    groups = find_near_duplicate_groups(
        documents(large, texts), block_bytes=100_000
    ).collect()
    assert {
        row.doc_id: (row.n_shingles, row.component_id) for row in groups
    } == brute_force.jaccard_groups(texts)
    assert all(row.kept == (row.doc_id == row.component_id) for row in groups)


def test_similar_pairs_lists_each_pair_once_with_inclusive_threshold(spark):
    texts = {start: make_numbered_words(start, start + 25) for start in range(8)}
    expected_pairs = brute_force.jaccard_links(texts)
    assert expected_pairs[0, 3] == 0.75 and (0, 4) not in expected_pairs
    pairs = rows(
        similar_pairs(documents(spark, texts | {9: texts[2].upper()})),
        "other_id",
        "doc_id",
        "similarity",
    )
    assert pairs == sorted(
        (*pair, pytest.approx(value))
        for pair, value in (expected_pairs | {(2, 9): 1}).items()
    )


def test_keeps_one_row_per_group(spark):
    text = make_numbered_words(0, 40)
    other_text = make_numbered_words(100, 140)
    records = [
        (2, text),
        (2, text),
        (3, f"{text} more"),
        (None, text),
        (None, other_text),
    ]
    records += [(3, "same id"), (4, None), (5, None)]
    df = documents(spark, records)
    deduped_df = drop_near_duplicates(df)
    assert_columns_preserved(deduped_df, df)
    assert rows(deduped_df, "doc_id", "text") == [
        (None, other_text),
        (2, text),
        (3, "same id"),
        (4, None),
        (5, None),
    ]
