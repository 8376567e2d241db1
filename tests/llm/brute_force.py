"""Brute-force reference implementations of the operators. Documents are passed as ``{doc_id: text}``."""

import hashlib
import itertools
import re
from collections import defaultdict
from fractions import Fraction

import numpy as np


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


def components(nodes, edges) -> dict:
    groups = {node: {node} for node in nodes}
    for a, b in edges:
        if groups[a] is not groups[b]:
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return {node: min(group) for node, group in groups.items()}


def repeats(texts: dict, window: int) -> dict:
    """Return each document's byte length, removed spans and remaining bytes after substring deduplication."""
    seen, result = set(), {}
    for doc_id in sorted(texts):
        content = (texts[doc_id] or "").encode()
        removal_mask = bytearray(len(content))
        for start in range(len(content) - window + 1):
            if content[start : start + window] in seen:
                removal_mask[start : start + window] = b"x" * window
            seen.add(content[start : start + window])
        kept_bytes = bytes(
            byte for byte, is_removed in zip(content, removal_mask) if not is_removed
        )
        result[doc_id] = (
            len(content),
            [match.span() for match in re.finditer(b"x+", removal_mask)],
            kept_bytes,
        )
    return result


def without_similar_lines(texts: dict, similarity: str = "0.8") -> dict:
    threshold = Fraction(similarity)
    seen_by_size = defaultdict(set)
    result = {}
    for doc_id in sorted(texts):
        kept_lines = []
        for line in (texts[doc_id] or "").split("\n"):
            words = frozenset(split_words(line))
            sizes = (
                range(int(len(words) * threshold), int(len(words) / threshold) + 1)
                if words
                else ()
            )
            overlaps = (
                (len(words & other), len(words) + size)
                for size in sizes
                for other in seen_by_size[size]
            )
            if not any(
                n * threshold.denominator >= (total_size - n) * threshold.numerator
                for n, total_size in overlaps
            ):
                kept_lines.append(line)
            seen_by_size[len(words)].add(words)
        result[doc_id] = None if texts[doc_id] is None else "\n".join(kept_lines)
    return result


def shingles(text: str | None, width: int = 5) -> set:
    tokens = split_words(re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""))
    return {
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def jaccard_links(texts: dict, percent: int = 75, width: int = 5) -> dict:
    """Return the Jaccard similarity of each pair that meets the threshold, keyed by ``(smaller_id, larger_id)``."""
    sets = {
        doc_id: set(map(hash, shingles(text, width))) for doc_id, text in texts.items()
    }
    return {
        (a, b): n_common / n_union
        for a, b in itertools.combinations(
            sorted(doc_id for doc_id in sets if sets[doc_id]), 2
        )
        if 100 * min(len(sets[a]), len(sets[b]))
        >= percent * max(len(sets[a]), len(sets[b]))
        if 100 * (n_common := len(sets[a] & sets[b]))
        >= percent * (n_union := len(sets[a]) + len(sets[b]) - n_common)
    }


def jaccard_groups(texts: dict, percent: int = 75, width: int = 5) -> dict:
    """Return each document's distinct shingle count and connected component ID."""
    component_ids = components(texts, jaccard_links(texts, percent, width))
    return {
        doc_id: (len(shingles(text, width)), component_ids[doc_id])
        for doc_id, text in texts.items()
    }


def vector_groups(rows: list[tuple], cosine: float = 0.93) -> dict:
    """Return the neighbor count and component ID of each ``(vec_id, embedding, label)``. Assumes all rows are valid."""
    ids, vectors, labels = (np.array(column) for column in zip(*rows))
    vectors = vectors.astype(np.float32).astype(np.float64)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (vectors @ vectors.T >= cosine)
        & (labels[:, None] == labels)
        & (ids[:, None] != ids)
    )
    component_ids = components(ids.tolist(), ids[np.argwhere(adjacency)].tolist())
    return {
        vec_id: (n_links, component_ids[vec_id])
        for vec_id, n_links in zip(ids.tolist(), adjacency.sum(axis=1).tolist())
    }


def mix_targets(
    sizes: dict, weights: dict, budget_multiplier: int = 1, max_epochs: int = 3
) -> dict:
    """Return each source's target size, allocated by weight and capped at ``max_epochs`` times its size."""
    capped = {}
    while True:
        uncapped_weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining_budget = budget_multiplier * sum(sizes.values()) - sum(
            capped.values()
        )
        allocations = {
            source: Fraction(
                remaining_budget * weight, sum(uncapped_weights.values()) or 1
            )
            for source, weight in uncapped_weights.items()
        }
        newly_capped = {
            source: max_epochs * sizes[source]
            for source in uncapped_weights
            if allocations[source] > max_epochs * sizes[source]
        }
        if not newly_capped:
            return capped | allocations
        capped |= newly_capped
