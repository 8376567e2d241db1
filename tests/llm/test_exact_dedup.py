"""Tests for sort-based exact deduplication."""

import random
from collections import defaultdict

import pytest

from frostline.llm.exact_dedup import drop_duplicates, find_duplicate_groups
from tests.llm import brute_force
from tests.llm.samples import assert_columns_preserved, documents, generate_text
from tests.support import rows


@pytest.mark.parametrize("ranges", [1, 40])
def test_groups_match_brute_force_regardless_of_range_boundaries(large, ranges):
    rng = random.Random(4)
    prefix = generate_text(rng, 30)
    long_text = generate_text(rng, 50_000)
    texts = [f"{prefix} {rng.randrange(150)}" for _ in range(400)]
    texts += [
        "one text with" + rng.choice([" ", "\t\r\n", "\v\f", ""]) + "many copies"
        for _ in range(300)
    ]
    texts += [
        None,
        "",
        " \n",
        "a b",
        "ab",
        "AB",
        "é ",
        " é",
        "\0",
        long_text,
        f"{long_text}\n",
        f"{long_text}.",
    ]
    texts = dict(zip(rng.sample(range(-100, 5000), len(texts)), texts))
    groups = defaultdict(list)
    for doc_id in sorted(texts, key=lambda doc_id: (-len(texts[doc_id] or ""), doc_id)):
        groups["".join(brute_force.split_words(texts[doc_id]))].append(doc_id)

    assert rows(find_duplicate_groups(documents(large, texts), ranges)) == sorted(
        (
            doc_id,
            members[0],
            len(members),
            doc_id == members[0],
            brute_force.sha256(content.encode()),
        )
        for content, members in groups.items()
        for doc_id in members
    )


def test_keeps_one_row_per_group_with_identical_rows_and_null_ids(spark):
    edge_cases = [
        (None, "a b"),
        (0, "ab"),
        (1, "c"),
        (None, "d"),
        (None, "d"),
        (2, None),
    ]
    df = documents(spark, [(1, "a b")] * 300 + edge_cases)
    assert rows(find_duplicate_groups(df).filter("kept"), "doc_id", "group_size") == [
        (None, 2),
        (1, 1),
        (1, 302),
        (2, 1),
    ]
    deduped_df = drop_duplicates(df)
    assert_columns_preserved(deduped_df, df)
    assert rows(deduped_df, "doc_id", "text") == [
        (None, "d"),
        (1, "a b"),
        (1, "c"),
        (2, None),
    ]
