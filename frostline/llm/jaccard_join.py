"""Find near-duplicate documents with an exact Jaccard similarity join on word shingles.

Identical shingle sets are deduplicated first. The distinct sets are joined on their prefix shingles (rarest
first), pruned by the length, positional and suffix filters, and each remaining pair is verified once.

Clustering needs only a fraction of the links, so it runs in two passes. The first compares each set with
the leader of each of its prefix shingles, which connects a large cluster of near-duplicates in linear time.
The second verifies all candidates still in different components, so the groups match those of the full join.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from frostline import storage
from frostline.functions import exprs
from frostline.llm import skew
from frostline.llm.components import connected_components
from frostline.llm.corpus import DOC_KEY, NULL_ID_SENTINEL, Corpus
from frostline.llm.set_filters import JaccardThreshold
from frostline.llm.shingle_sets import BLOCK_BYTES, DIGEST_COLUMNS, build_ranked_sets

SHINGLE_WORDS = 5
SIMILARITY_THRESHOLD = 0.75

# Recursion depth of the suffix filter. Pairs not pruned by this depth go on to full verification.
_SUFFIX_DEPTH = 2


def find_near_duplicate_groups(
    documents: DataFrame,
    similarity: float = SIMILARITY_THRESHOLD,
    shingle_size: int = SHINGLE_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, kept`` for every row of ``documents``.

    Texts are split on ASCII whitespace, with A to Z lower-cased. A document's set is its distinct shingles of
    ``shingle_size`` words, or a single shingle if it has fewer words. Two documents are linked if their Jaccard
    similarity is at least ``similarity``; shingles are compared by 56-bit hashes. ``component_id`` is the
    smallest id in the connected component, and that document is marked ``kept``.

    A text that is null or has no words has an empty set and no links. ``component_id`` is null only if the
    component has no non-null id. Duplicate ids and rows are handled as described in
    :class:`~frostline.llm.corpus.Corpus`. ``block_bytes`` does not affect the result.
    """
    corpus = Corpus(documents)
    return corpus.rows_with(
        _cluster_documents(
            corpus, JaccardThreshold(similarity), shingle_size, block_bytes
        ),
        "doc_id",
    ).selectExpr(
        "row.doc_id",
        "bigint(size) AS n_shingles",
        f"IF(component_id = {NULL_ID_SENTINEL}, row.doc_id, component_id) AS component_id",
        "kept",
    )


def drop_near_duplicates(
    documents: DataFrame,
    similarity: float = SIMILARITY_THRESHOLD,
    shingle_size: int = SHINGLE_WORDS,
) -> DataFrame:
    """Return the row with the smallest id from each group found by :func:`find_near_duplicate_groups`."""
    corpus = Corpus(documents)
    kept_keys = (
        _cluster_documents(
            corpus, JaccardThreshold(similarity), shingle_size, BLOCK_BYTES
        )
        .filter("kept")
        .select(*DOC_KEY)
    )
    return corpus.once_each(corpus.rows_with(kept_keys, how="left_semi")).select(
        "row.*"
    )


def similar_pairs(
    documents: DataFrame,
    similarity: float = SIMILARITY_THRESHOLD,
    shingle_size: int = SHINGLE_WORDS,
) -> DataFrame:
    """Return every linked pair as ``doc_id, other_id, similarity``, where ``other_id`` is the smaller id.

    Documents with identical sets are represented by the one with the smallest id; the rest link only to it.
    """
    threshold = JaccardThreshold(similarity)
    with storage.ScratchSpace(documents.sparkSession, "jaccard") as scratch:
        ranked_sets = scratch.store(
            build_ranked_sets(
                Corpus(documents), shingle_size, threshold, BLOCK_BYTES, scratch
            )
        )
        sets = _deduplicate_sets(ranked_sets, scratch)
        join_condition = f"a.serial > b.serial AND {threshold.may_match('a', 'b')}"
        candidates = _deduplicate_pairs(
            skew.tiled_self_join(
                _build_prefix_postings(sets, threshold), "token", "true", join_condition
            )
        )
        links = scratch.store(_verify_pairs(scratch.store(candidates), sets, threshold))
        cross_set_pairs = skew.join_pair_attributes(
            links, sets.select("serial", "first")
        ).selectExpr(
            "greatest(a_first.id, b_first.id) AS id",
            "least(a_first.id, b_first.id) AS other",
            "similarity",
        )
        members = skew.skew_join(
            ranked_sets.select(*DOC_KEY, *DIGEST_COLUMNS),
            sets.drop("tokens"),
            DIGEST_COLUMNS,
            "id, twin",
        )
        same_set_pairs = members.filter("struct(id, twin) != first").selectExpr(
            "id", "first.id AS other", "1D AS similarity"
        )
        result_df = cross_set_pairs.unionByName(same_set_pairs).selectExpr(
            f"nullif(id, {NULL_ID_SENTINEL}) AS doc_id",
            f"nullif(other, {NULL_ID_SENTINEL}) AS other_id",
            "similarity",
        )
        return storage.materialize(result_df, "similar-pairs")


def _cluster_documents(
    corpus: Corpus, threshold: JaccardThreshold, shingle_size: int, block_bytes: int
) -> DataFrame:
    with storage.ScratchSpace(corpus.texts.sparkSession, "jaccard") as scratch:
        ranked_sets = scratch.store(
            build_ranked_sets(corpus, shingle_size, threshold, block_bytes, scratch)
        )
        sets = _deduplicate_sets(ranked_sets, scratch)
        postings = _build_prefix_postings(sets, threshold)

        leader_pairs = scratch.store(
            _generate_leader_pairs(postings, threshold, scratch)
        )
        components = connected_components(
            _verify_pairs(leader_pairs, sets, threshold),
            sets.drop("size", "tokens"),
            scratch,
        )
        components = scratch.store(components)
        remaining_pairs = _generate_cross_group_pairs(
            sets, components, threshold, scratch
        ).join(leader_pairs, ["a", "b"], "left_anti")
        links = scratch.store(
            _verify_pairs(scratch.store(remaining_pairs), sets, threshold)
        )
        if links.count():
            links = links.select("a", "b").unionByName(
                components.selectExpr("serial AS a", "root AS b")
            )
            components = connected_components(
                links, sets.drop("size", "tokens"), scratch
            )

        # Only sets that can match were deduplicated, so exclude the many empty ones from the join on digest.
        singletons = ranked_sets.filter("tokens IS NULL").selectExpr(
            *DOC_KEY, "size", "struct(id, twin) AS component"
        )
        members = skew.skew_join(
            ranked_sets.filter("tokens IS NOT NULL"),
            components,
            DIGEST_COLUMNS,
            "id, twin",
            sets,
        )
        result_df = singletons.unionByName(
            members.select(*DOC_KEY, "size", "component")
        )
        result_df = result_df.selectExpr(
            *DOC_KEY,
            "size",
            "component.id AS component_id",
            "component = struct(id, twin) AS kept",
        )
        return storage.materialize(result_df, "near-duplicates")


def _deduplicate_sets(
    ranked_sets: DataFrame, scratch: storage.ScratchSpace
) -> DataFrame:
    """Return the distinct sets that can match, with a surrogate key, ``first`` document and document count (``load``)."""
    agg_exprs = exprs(
        "min(struct(id, twin)) AS first",
        "count(*) AS load",
        "any_value(tokens) AS tokens",
    )
    return skew.with_surrogate_key(
        ranked_sets.filter("tokens IS NOT NULL")
        .groupBy(*DIGEST_COLUMNS, "size")
        .agg(*agg_exprs),
        scratch.store,
    )


def _build_prefix_postings(
    sets: DataFrame, threshold: JaccardThreshold, *extra_columns: str
) -> DataFrame:
    """Return a posting for each shared shingle in a set's prefix. Unshared shingles occupy the first positions."""
    n_unshared = "(size - size(tokens))"
    prefix_expr = f"slice(tokens, 1, {threshold.prefix_length('size')} - {n_unshared})"
    prefixes = sets.selectExpr(
        "serial",
        "size",
        *extra_columns,
        f"{n_unshared} AS skipped",
        f"{prefix_expr} AS prefix",
    )
    prefixes = prefixes.selectExpr("*", "posexplode(prefix) AS (position, token)")
    return prefixes.selectExpr(
        "token", "position + skipped AS position", "size", "serial", *extra_columns
    )


def _deduplicate_pairs(candidates: DataFrame) -> DataFrame:
    return candidates.selectExpr(
        "greatest(a.serial, b.serial) AS a", "least(a.serial, b.serial) AS b"
    ).distinct()


def _generate_leader_pairs(
    postings: DataFrame, threshold: JaccardThreshold, scratch: storage.ScratchSpace
) -> DataFrame:
    """Pair each set with each prefix shingle's leader: the set with the fewest rarer shingles, likely the original."""
    members = postings.selectExpr("token", "struct(position, size, serial) AS a")
    leaders = (
        members.groupBy("token")
        .agg(*exprs("min(a) AS b", "count(*) AS load"))
        .filter("load > 1")
    )
    candidates = skew.skew_join(members, scratch.store(leaders), ["token"], "a.serial")
    return _deduplicate_pairs(
        candidates.filter(f"a.serial != b.serial AND {threshold.may_match('a', 'b')}")
    )


def _generate_cross_group_pairs(
    sets: DataFrame,
    components: DataFrame,
    threshold: JaccardThreshold,
    scratch: storage.ScratchSpace,
) -> DataFrame:
    """Return all candidate pairs that span two components. A shingle's largest component is never self-joined."""
    postings = _build_prefix_postings(
        sets.join(components.select("serial", "root"), "serial"), threshold, "root"
    )
    counts_by_token = postings.groupBy("token", "root").count().groupBy("token")
    token_stats = counts_by_token.agg(
        *exprs(
            "max_by(root, count) AS largest",
            "sum(count) AS load",
            "count(*) AS n_groups",
        )
    )
    members = skew.skew_join(
        postings, scratch.store(token_stats.filter("n_groups > 1")), ["token"], "serial"
    )
    unique_pair_condition = (
        "a.root != b.root AND (b.root = b.largest OR a.serial > b.serial)"
    )
    members = scratch.store(members.drop("load", "n_groups"))
    pairs = skew.tiled_self_join(
        members,
        "token",
        "root != largest",
        f"{unique_pair_condition} AND {threshold.may_match('a', 'b')}",
    )
    return _deduplicate_pairs(pairs)


def _verify_pairs(
    pairs: DataFrame, sets: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    """Return the materialised ``pairs`` that pass the suffix filter and meet the threshold, with their ``similarity``."""

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total_sizes = (
                batch["a_size"].to_numpy().astype(np.int64) + batch["b_size"].to_numpy()
            )
            min_overlaps = -(
                -total_sizes * threshold.above // (threshold.above + threshold.below)
            )
            candidates = zip(
                _iter_list_values(batch["a_tokens"]),
                _iter_list_values(batch["b_tokens"]),
                min_overlaps.tolist(),
            )
            overlaps = np.array(
                [
                    _count_overlap(left, right, min_overlap)
                    for left, right, min_overlap in candidates
                ],
                np.int64,
            )
            scored_pairs = batch.select(["a", "b"]).append_column(
                "similarity", pa.array(overlaps / (total_sizes - overlaps))
            )
            yield scored_pairs.filter(overlaps >= min_overlaps)

    pairs_with_tokens = skew.join_pair_attributes(
        pairs, sets.select("serial", "size", "tokens")
    )
    return pairs_with_tokens.mapInArrow(
        verify_batches, "a long, b long, similarity double"
    )


def _iter_list_values(column: pa.ListArray) -> Iterator[np.ndarray]:
    values = column.values.to_numpy()
    offsets = column.offsets.to_pylist()
    return (values[start:stop] for start, stop in zip(offsets, offsets[1:]))


def _count_overlap(left: np.ndarray, right: np.ndarray, min_overlap: int) -> int:
    """Return the intersection size of two sorted sets, or 0 if the suffix filter shows it is below ``min_overlap``."""
    if overlap_upper_bound(left, right, _SUFFIX_DEPTH) < min_overlap:
        return 0
    return np.count_nonzero(right.take(right.searchsorted(left), mode="clip") == left)


def overlap_upper_bound(left: np.ndarray, right: np.ndarray, depth: int) -> int:
    """Return the suffix filter's upper bound on the overlap of two sorted sets.

    Both sets are split recursively at the median token of ``left``; only tokens on the same side can match.
    """
    if depth == 0 or not len(left) or not len(right):
        return min(len(left), len(right))
    middle = len(left) // 2
    split = int(right.searchsorted(left[middle]))
    return overlap_upper_bound(
        left[:middle], right[:split], depth - 1
    ) + overlap_upper_bound(left[middle:], right[split:], depth - 1)
