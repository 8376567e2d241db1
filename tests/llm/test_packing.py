"""Tests for tokenization and sequence packing."""

import os
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from frostline.llm import tokens
from frostline.llm.packing import assemble_sequences, first_fit, pack_documents
from frostline.llm.queries import get_tokenizer_path
from tests.llm.samples import documents, generate_text
from tests.support import rows

EDGE_CASE_TEXTS = [
    "",
    " \n",
    "It's ΣΟΦΟΣ İ é ́x",
    "a b\x1cc d",
    "<|endoftext|>a <|startoftext|>",
    "😀中文 12,5",
    "x" * 3000,
]


@given(st.lists(st.integers(1, 10), max_size=40))
def test_first_fit_matches_linear_scan(sizes):
    bins = []
    for index, size in enumerate(sizes):
        if not (
            candidate_bins := [
                parts for parts in bins if sum(part[2] for part in parts) + size <= 10
            ]
        ):
            bins.append([])
        (candidate_bins or bins[-1:])[0].append((index, 0, size))
    assert first_fit(sizes, 10) == bins


@pytest.mark.parametrize("file", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer_after_cache_eviction(monkeypatch, file):
    monkeypatch.setattr(tokens, "MEMO_BYTES", 20_000)
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], file).read_text(encoding="utf-8")
    rng = random.Random(6)
    encoder = tokens.Encoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    for _ in range(4):
        texts = [*EDGE_CASE_TEXTS, *(generate_text(rng, 200) for _ in range(5))]
        ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:])
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


def test_packs_each_token_exactly_once_into_contiguous_sequences(large):
    rng = random.Random(7)
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    texts = [
        None,
        *EDGE_CASE_TEXTS,
        generate_text(rng, 5000),
        *(generate_text(rng, rng.randrange(60)) for _ in range(600)),
    ]
    records = [*enumerate(texts), *[(None, "one row, many times")] * 400]
    packed_df = pack_documents(
        documents(large, records), get_tokenizer_path(), capacity=256, group_pieces=300
    )

    expected = {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for doc_id, text in records
    }
    position_counts = Counter()
    sequences = defaultdict(list)
    for chunk in packed_df.orderBy("sequence_id", "offset").collect():
        ids = np.frombuffer(chunk.ids, "<u4").tolist()
        assert ids == expected[chunk.doc_id][chunk.start : chunk.start + chunk.length]
        assert (chunk.doc_tokens, chunk.offset) == (
            len(expected[chunk.doc_id]),
            len(sequences[chunk.sequence_id]),
        )
        position_counts.update(
            (chunk.doc_id, chunk.start + pos) for pos in range(chunk.length)
        )
        sequences[chunk.sequence_id] += ids
    assert position_counts == Counter(
        (doc_id, pos) for doc_id, _ in records for pos in range(len(expected[doc_id]))
    )
    assert position_counts.total() > 0.98 * 256 * len(sequences)
    assembled = rows(assemble_sequences(packed_df, 256), "sequence_id", "ids")
    padded = {
        sequence_id: (ids + [0] * 256)[:256] for sequence_id, ids in sequences.items()
    }
    assert {
        sequence_id: np.frombuffer(ids, "<u4").tolist()
        for sequence_id, ids in assembled
    } == padded


@pytest.mark.parametrize(("max_padding", "n_sequences"), [(1.0, 20), (0.01, 12)])
def test_splits_short_documents_only_to_limit_padding(spark, max_padding, n_sequences):
    docs_df = documents(spark, dict.fromkeys(range(20), "a " * 5))
    packed_df = pack_documents(
        docs_df, get_tokenizer_path(), capacity=10, max_padding=max_padding
    )
    assert tuple(
        packed_df.selectExpr("count(DISTINCT sequence_id)", "sum(length)").first()
    ) == (n_sequences, 120)
