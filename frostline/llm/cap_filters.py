"""Locality-sensitive spherical-cap filters built from random product codes.

A filter is a direction, and a unit vector passes it if their inner product is at least ``height``.
Similar vectors share a filter far more often than unrelated ones. The directions are all
concatenations of one codeword from each of a few small random codebooks, so the filters that a vector
passes can be enumerated without testing the others. See Becker, Ducas, Gama and Laarhoven (2016), "New
directions in nearest neighbor searching with applications to lattice sieving".
"""

import math
from dataclasses import dataclass, replace

import numpy as np

from frostline.llm.batches import concat_ranges

# Per-vector targets: the number of filters passed per code, and of unrelated vectors sharing each filter.
_FILTERS_PER_CODE = 1
_FALSE_POSITIVES_PER_FILTER = 0.02

# Filters that share codewords are correlated, so use the fewest codebooks that keep each within this size.
_MAX_CODEWORDS = 100

_TRIAL_PAIRS = 5000


@dataclass(frozen=True)
class FilterDesign:
    """Parameters for a set of independent product codes, which are regenerated from ``seed`` wherever needed."""

    dimension: int
    height: float
    n_books: int
    n_words: int
    n_codes: int
    seed: int


class ProductCode:
    """A random rotation plus a codebook of unit vectors for each block of the rotated coordinates."""

    def __init__(self, design: FilterDesign, code_index: int):
        rng = np.random.default_rng([design.seed, design.dimension, code_index])
        rotation = np.linalg.qr(
            rng.standard_normal((design.dimension, design.dimension))
        )[0]
        codebooks = [
            normalize_rows(rng.standard_normal((design.n_words, len(block)))) @ block
            for block in np.array_split(rotation, design.n_books)
        ]
        self._design = design
        self._words = np.concatenate(codebooks).T / math.sqrt(design.n_books)

    def list_decode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of row indices and filter ids for every filter that the unit ``vectors`` pass.

        Directions are built one codebook at a time. A prefix is pruned unless it can still reach ``height``
        with the best codewords of the remaining codebooks, so every retained prefix yields a match.
        """
        design = self._design
        scores = (vectors @ self._words).reshape(
            len(vectors), design.n_books, design.n_words
        )
        max_scores = scores.max(axis=2)
        slack = max_scores.sum(axis=1) - design.height
        passing_rows = np.flatnonzero(slack >= 0)
        losses = max_scores[passing_rows, :, None] - scores[passing_rows]
        codeword_order = np.argsort(losses)
        losses = np.take_along_axis(losses, codeword_order, axis=2)
        rows = np.arange(len(passing_rows))
        slack = slack[passing_rows]
        filter_ids = np.zeros(len(passing_rows), np.int64)
        # Losses and slack are below 4, so offsetting each row lets all rows binary-search a single sorted array.
        row_offsets = 4.0 * rows
        for codebook_index in range(design.n_books):
            sorted_losses = (losses[:, codebook_index] + row_offsets[:, None]).ravel()
            counts = (
                np.searchsorted(sorted_losses, slack + row_offsets[rows], side="right")
                - rows * design.n_words
            )
            rows = np.repeat(rows, counts)
            ranks = concat_ranges(np.zeros_like(counts), counts)
            slack = np.maximum(
                np.repeat(slack, counts) - losses[rows, codebook_index, ranks], 0
            )
            filter_ids = (
                np.repeat(filter_ids, counts) * design.n_words
                + codeword_order[rows, codebook_index, ranks]
            )
        return passing_rows[rows], filter_ids

    def direction(self, filter_id: int) -> np.ndarray:
        """Return the direction vector of a filter."""
        codewords = np.unravel_index(
            filter_id, (self._design.n_words,) * self._design.n_books
        )
        return sum(
            self._words[:, codebook * self._design.n_words + codeword]
            for codebook, codeword in enumerate(codewords)
        )


def design_filters(
    dimension: int, n_vectors: int, cosine: float, recall: float, seed: int
) -> FilterDesign:
    """Choose filters for ``n_vectors`` so that a pair with similarity ``cosine`` collides with probability ``recall``.

    Caps shrink as the number of vectors grows, which keeps false positives rare. The collision rate of one
    code is then estimated on random pairs to determine how many codes are needed. Each code has an
    independent rotation, so the rate holds for any pair, regardless of the data distribution.
    """
    if dimension == 1:
        return FilterDesign(1, 0.5, 1, 32, 1, seed)
    # Fraction of the sphere's surface covered by a cap of each angular radius.
    angles = np.linspace(0, math.pi, 20_001)[1:-1]
    cap_fractions = np.cumsum(np.sin(angles) ** (dimension - 2))
    cap_fractions /= cap_fractions[-1]
    target_radius, wide_radius = np.interp(
        [_FALSE_POSITIVES_PER_FILTER / n_vectors, 0.05], cap_fractions, angles
    )
    # Caps must often contain both vectors of a pair: use up to twice the pair's angle, or just the angle if already wide.
    pair_angle = math.acos(cosine)
    radius = max(target_radius, min(2 * pair_angle, wide_radius), pair_angle, 0.01)
    n_filters = _FILTERS_PER_CODE / np.interp(radius, angles, cap_fractions)
    n_codebooks = max(
        min(math.ceil(math.log(n_filters, _MAX_CODEWORDS)), dimension // 4), 1
    )
    n_codewords = math.ceil(n_filters ** (1 / n_codebooks))
    design = FilterDesign(
        dimension, math.cos(radius), n_codebooks, n_codewords, 1, seed
    )

    rng = np.random.default_rng(seed)
    code = ProductCode(design, 0)
    left, orthogonal = (
        normalize_rows(rng.standard_normal((_TRIAL_PAIRS, dimension))) for _ in range(2)
    )
    orthogonal = normalize_rows(
        orthogonal - left * (orthogonal * left).sum(axis=1, keepdims=True)
    )
    right = cosine * left + math.sqrt(1 - cosine**2) * orthogonal
    collisions = set(zip(*code.list_decode(left))) & set(zip(*code.list_decode(right)))
    collision_rate = min(
        max(len({row for row, _ in collisions}), 1) / _TRIAL_PAIRS, 0.9
    )
    return replace(
        design, n_codes=math.ceil(math.log1p(-recall) / math.log1p(-collision_rate))
    )


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale rows to unit L2 norm in double precision, avoiding overflow and underflow. Rows must be non-zero."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True).astype(np.float64)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
