"""Tests for spherical-cap filters and near-duplicate vector grouping."""

import math

import numpy as np
import pytest

from frostline.frames import create_small_df
from frostline.llm.cap_filters import (
    FilterDesign,
    ProductCode,
    design_filters,
    normalize_rows,
)
from frostline.llm.embedding_dedup import near_duplicate_vectors
from tests.llm import brute_force
from tests.support import INF, NAN, rows

SCHEMA = "vec_id bigint, embedding array<float>, label int"


def make_vectors_at_cosine(rng, vectors, cosine):
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal = normalize_rows(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def test_list_decode_returns_exactly_the_matching_filters():
    code = ProductCode(
        FilterDesign(
            dimension=13, height=0.45, n_books=3, n_words=7, n_codes=1, seed=0
        ),
        0,
    )
    directions = np.array([code.direction(filter_id) for filter_id in range(7**3)])
    vectors = normalize_rows(np.random.default_rng(1).standard_normal((200, 13)))
    assert np.allclose(np.linalg.norm(directions, axis=1), 1)
    assert sorted(zip(*code.list_decode(vectors))) == sorted(
        zip(*np.nonzero(vectors @ directions.T >= 0.45))
    )


@pytest.mark.parametrize(
    ("dimension", "n_vectors"),
    [(2, 100), (8, 10**4), (64, 50), (64, 10**7), (100, 10**5)],
)
def test_filters_have_high_recall_at_threshold_across_sizes(dimension, n_vectors):
    rng = np.random.default_rng(2)
    design = design_filters(dimension, n_vectors, 0.93, 0.999, seed=0)
    # Sample from one orthant, since real embeddings tend to cluster in a small region of the sphere.
    vectors = normalize_rows(rng.random((500, dimension)))
    neighbors = make_vectors_at_cosine(rng, vectors, 0.93)
    matched_rows = set()
    for code in (ProductCode(design, index) for index in range(design.n_codes)):
        matched_rows |= {
            row
            for row, _ in set(zip(*code.list_decode(vectors)))
            & set(zip(*code.list_decode(neighbors)))
        }
    assert len(matched_rows) >= 0.98 * 500


def test_link_counts_and_components_match_brute_force(large):
    rng = np.random.default_rng(3)
    centres = normalize_rows(rng.standard_normal((400, 64)))
    neighbors = make_vectors_at_cosine(rng, centres, rng.uniform(0.9, 0.96, (400, 1)))
    dense_cluster = make_vectors_at_cosine(
        rng, np.repeat(centres[:1], 400, axis=0), rng.uniform(0.93, 0.99, (400, 1))
    )
    vectors = np.concatenate(
        [
            centres,
            neighbors,
            dense_cluster,
            3 * centres[:40],
            np.repeat(centres[1:2], 300, axis=0),
        ]
    )
    ids = rng.permutation(len(vectors)).tolist()
    labels = (rng.random(len(vectors)) < 0.1).astype(int).tolist()
    records = list(zip(ids, vectors.tolist(), labels))

    result = near_duplicate_vectors(
        create_small_df(large, records, SCHEMA), recall=1 - 1e-6, part_points=100
    ).collect()
    assert {
        row.vec_id: (row.n_links, row.component_id) for row in result
    } == brute_force.vector_groups(records)
    assert all(row.kept == (row.vec_id == row.component_id) for row in result)


def test_invalid_or_incomparable_vectors_have_no_links(spark):
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [1.0, NAN], [1.0, INF]]
    unlinked = [
        (10 + index, vector, 1) for index, vector in enumerate(invalid_vectors * 2)
    ]
    unlinked += [
        (30, [1.0, 0.0], None),
        (31, [1.0, 0.0], None),
        (32, [1.0, 0.0, 0.0], 1),
        (33, [1.0, 0.0], 2),
    ]
    linked = [
        (1, [1.0, 0.0], 1),
        (1, [1.0, -0.0], 1),
        (None, [math.cos(0.1), math.sin(0.1)], 1),
    ]
    linked += [(2, [2.0], 1), (3, [1e-30], 1)]
    df = create_small_df(spark, unlinked + linked, SCHEMA).selectExpr(
        "*", "0 AS serial", "0 AS load", "0 AS n_links"
    )
    assert rows(near_duplicate_vectors(df)) == [
        (None, 2, 1, False),
        (1, 2, 1, True),
        (1, 2, 1, True),
        (2, 1, 2, True),
        (3, 1, 2, False),
        *((vec_id, 0, vec_id, True) for vec_id, _, _ in unlinked),
    ]
