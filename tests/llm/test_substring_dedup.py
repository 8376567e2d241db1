"""Tests for longest previous factors and substring deduplication."""

import os
import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from frostline.llm.batches import pack_bytes, concat_ranges
from frostline.llm.substring_dedup import find_duplicate_spans, remove_duplicate_spans
from frostline.llm.suffix_arrays import longest_previous_factors, sort_suffixes
from tests.llm import brute_force
from tests.llm.samples import (
    assert_columns_preserved,
    documents,
    apply_random_edits,
    generate_text,
)
from tests.support import rows


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.text("\0ab", max_size=30), min_size=1, max_size=4), st.integers(1, 12)
)
def test_suffix_order_and_factors_match_brute_force(texts, min_length):
    data, offsets = pack_bytes(pa.array(texts + texts[:1]))
    starts = concat_ranges(offsets[:-1], np.diff(offsets))
    ends = np.repeat(offsets[1:], np.diff(offsets))
    suffixes = [bytes(data[start:end]) for start, end in zip(starts, ends)]
    assert [suffixes[i] for i in sort_suffixes(data, starts, ends)[0]] == sorted(
        suffixes
    )
    factor_lengths = [
        max(
            (len(os.path.commonprefix([suffix, other])) for other in suffixes[:i]),
            default=0,
        )
        for i, suffix in enumerate(suffixes)
    ]
    assert longest_previous_factors(data, starts, ends, min_length).tolist() == [
        n * (n >= min_length) for n in factor_lengths
    ]


def test_spans_match_brute_force_when_frequent_substrings_overflow_blocks(large):
    rng = random.Random(1)
    shared_passage = generate_text(rng, 60)
    shared_line = "a line that a third of all documents have"
    base_text = generate_text(rng, 400)
    min_length_text = "".join(rng.choices("ABCDEFGH", k=100))
    texts = [None, "", base_text, base_text, "é" * 3000, "ab " * 500]
    texts += [
        min_length_text,
        f"1{min_length_text}2",
        f"3{min_length_text[:99]}4",
        min_length_text[:50],
        min_length_text[50:],
    ]
    texts += [apply_random_edits(rng, base_text, n_edits) for n_edits in (1, 5, 40)]
    texts += [
        f"{generate_text(rng, 20)} {rng.choice([shared_passage, shared_line, ''])} {generate_text(rng, 20)}"
        for _ in range(150)
    ]
    texts += [
        generate_text(rng, 30_000) + shared_passage,
        f"{min_length_text[::-1]}-{min_length_text[::-1]}",
    ]
    texts = dict(zip(rng.sample(range(-50, 500), len(texts)), texts))

    span_rows = find_duplicate_spans(
        documents(large, texts), block_segments=16
    ).collect()
    actual = {
        row.doc_id: (row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
        for row in span_rows
    }
    assert actual == brute_force.repeats(texts, 100)


def test_handles_nulls_duplicate_ids_and_split_multibyte_characters(spark):
    shared_text = "0123456789" + "abcdefghij"
    # The two accented characters share their first UTF-8 byte, so the match ends mid-character.
    records = [(1, f"{shared_text}é")] * 2 + [
        (2, f"<{shared_text}è>"),
        (None, f"[{shared_text}]"),
        (2, "other"),
        (3, None),
    ]
    docs_df = documents(spark, records)
    deduplicated_df = remove_duplicate_spans(docs_df, min_bytes=20)
    assert_columns_preserved(deduplicated_df, docs_df)
    assert rows(deduplicated_df, "doc_id", "text", "n_chars") == [
        (None, "[]", 2),
        (1, f"{shared_text}é", 21),
        (1, f"{shared_text}é", 21),
        (2, "<>", 2),
        (2, "other", 5),
        (3, None, None),
    ]
