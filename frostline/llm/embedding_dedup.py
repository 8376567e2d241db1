"""Find near-duplicate embeddings with spherical-cap filters.

Identical vectors are deduplicated into one point. Each point is list-decoded to the filters it passes,
and points are joined on those filters by id only, so vectors are shuffled only for points that share a
filter. Candidates within a filter are verified by matrix multiplication, in tiles if the filter is large.
Instead of pairs, a tile emits each point's link count and one neighbour. To avoid double counting, a
pair is counted only under the first filter that its two points share.
"""

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostline import storage
from frostline.functions import exprs
from frostline.llm import skew
from frostline.llm.batches import lengths_to_offsets, rebatch
from frostline.llm.cap_filters import (
    FilterDesign,
    ProductCode,
    design_filters,
    normalize_rows,
)
from frostline.llm.components import find_local_components, connected_components

COSINE_THRESHOLD = 0.93
TARGET_RECALL = 0.999

# A filter's points are hash-partitioned into chunks of about this size. Each tile compares one pair of chunks.
POINTS_PER_CHUNK = 512

_POINT_COLUMNS = ["label", "embedding"]

_IS_VALID_EMBEDDING = """coalesce(label IS NOT NULL AND exists(embedding, x -> x != 0)
    AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf')), false)"""


def near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = COSINE_THRESHOLD,
    recall: float = TARGET_RECALL,
    seed: int = 0,
    part_points: int = POINTS_PER_CHUNK,
) -> DataFrame:
    """Return ``vec_id, n_links, component_id, kept`` for every row of ``embeddings``.

    Two rows are linked if they have the same ``label`` and ``embedding`` dimension, share a filter, and have
    a double-precision cosine similarity of at least ``min_cosine``. A pair at the threshold shares a filter
    with probability ``recall``; the probability is higher for closer pairs and 1 for identical vectors.
    ``component_id`` is the smallest id in the connected component, and rows with that id are marked ``kept``.

    A row has no links if its label is null, or if its vector is null, empty, all zeros or contains a null or
    non-finite value. Duplicate rows are linked to each other. ``component_id`` is null only if the component
    has no non-null id. ``part_points`` sets the chunk size and does not affect the result.
    """
    if not (0 < min_cosine < 1 and 0 < recall < 1):
        raise ValueError("Cosine and recall lie between 0 and 1")
    input_df = embeddings.select("vec_id", *_POINT_COLUMNS)
    with storage.ScratchSpace(embeddings.sparkSession, "embeddings") as scratch:
        points = (
            input_df.filter(_IS_VALID_EMBEDDING)
            .groupBy(*_POINT_COLUMNS)
            .agg(*exprs("min(vec_id) AS first", "count(*) AS load"))
        )
        points = skew.with_surrogate_key(points, scratch.store)
        group_sizes = (
            points.groupBy("label", F.size("embedding").alias("dimension"))
            .count()
            .filter("count > 1")
        )
        max_group_sizes = group_sizes.groupBy("dimension").max("count").collect()
        designs = {
            dimension: design_filters(dimension, n, min_cosine, recall, seed)
            for dimension, n in max_group_sizes
        }

        shared_filters = _find_shared_filters(
            scratch.store(_build_postings(points, designs)), part_points, scratch
        )
        links = scratch.store(
            _verify_candidates(points.join(shared_filters, "serial"), min_cosine)
        )
        components = connected_components(
            links.selectExpr("serial AS a", "neighbour AS b"), points, scratch
        )
        link_counts = components.join(
            links.groupBy("serial").agg(F.sum("n_links").alias("n_links")),
            "serial",
            "left",
        )
        valid_df = skew.skew_join(
            input_df.filter(_IS_VALID_EMBEDDING),
            link_counts,
            _POINT_COLUMNS,
            "vec_id",
            points,
        ).selectExpr(
            "vec_id",
            "coalesce(n_links, 0) + load - 1 AS n_links",
            "component AS component_id",
        )
        invalid_df = input_df.filter(f"NOT {_IS_VALID_EMBEDDING}").selectExpr(
            "vec_id", "0L AS n_links", "vec_id AS component_id"
        )
        result_df = valid_df.unionByName(invalid_df).selectExpr(
            "*", "vec_id <=> component_id AS kept"
        )
        return storage.materialize(result_df, "near-duplicate-vectors")


def _build_postings(points: DataFrame, designs: dict[int, FilterDesign]) -> DataFrame:
    """Return a ``serial, filter`` row for each filter a point passes. Filters are scoped by label and dimension."""

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_code = cache(ProductCode)
        for table in rebatch(batches, 2048, together=None):
            dimensions = table["dimension"].to_numpy()
            for dimension in designs.keys() & set(dimensions.tolist()):
                batch = (
                    table.filter(dimensions == dimension)
                    .combine_chunks()
                    .to_batches()[0]
                )
                vectors = normalize_rows(
                    batch["embedding"].flatten().to_numpy().reshape(-1, dimension)
                )
                for code_index in range(designs[dimension].n_codes):
                    row_indices, codewords = get_code(
                        designs[dimension], code_index
                    ).list_decode(vectors)
                    columns = {
                        "code": np.full(len(row_indices), code_index),
                        "word": codewords,
                    }
                    yield pa.record_batch(
                        {
                            name: batch[name].take(row_indices)
                            for name in ("serial", "kind")
                        }
                        | columns
                    )

    group_key_expr = "xxhash64(label, size(embedding)) AS kind"
    keyed_points = points.selectExpr(
        "serial", "embedding", "size(embedding) AS dimension", group_key_expr
    )
    decoded_df = keyed_points.mapInArrow(
        decode_batches, "serial long, kind long, code long, word long"
    )
    return decoded_df.selectExpr("serial", "xxhash64(kind, code, word) AS filter")


def _find_shared_filters(
    postings: DataFrame, part_points: int, scratch: storage.ScratchSpace
) -> DataFrame:
    """Return each point's shared ``filters``, largest first. Filters with identical point sets are deduplicated."""
    filter_stats = postings.groupBy("filter").agg(
        *exprs("count(*) AS load", "bit_xor(xxhash64(serial)) AS members")
    )
    distinct_filters = (
        filter_stats.filter("load > 1")
        .groupBy("members", "load")
        .agg(F.min("filter").alias("filter"))
    )
    shared_postings = skew.skew_join(
        postings, scratch.store(distinct_filters.drop("members")), ["filter"], "serial"
    )
    filter_struct = f"struct(-load AS rank, filter, int((load - 1) div {part_points} + 1) AS n_parts)"
    return shared_postings.groupBy("serial").agg(
        F.expr(f"sort_array(collect_list({filter_struct})) AS filters")
    )


def _verify_candidates(candidates: DataFrame, min_cosine: float) -> DataFrame:
    """Return ``serial, n_links, neighbour`` for each point and each tile in which it has links."""

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in rebatch(batches, 4096, together="tile"):
            batch = table.combine_chunks().to_batches()[0]
            tile_offsets = lengths_to_offsets(
                np.unique(batch["tile"].to_numpy(), return_counts=True)[1]
            ).tolist()
            points = _PointBatch(batch)
            tile_links = [
                points.links(start, stop, min_cosine)
                for start, stop in zip(tile_offsets, tile_offsets[1:])
            ]
            yield pa.record_batch(
                list(np.concatenate(tile_links, axis=1)),
                ["serial", "n_links", "neighbour"],
            )

    exploded_df = candidates.selectExpr(
        "*", "posexplode(filters) AS (place, shared)"
    ).selectExpr(
        "serial",
        "load",
        *_POINT_COLUMNS,
        "shared.filter",
        "slice(filters.filter, 1, place) AS earlier",
        "int(pmod(xxhash64(serial), shared.n_parts)) AS part",
        "explode(sequence(0, shared.n_parts - 1)) AS other",
    )
    tiled_df = exploded_df.selectExpr(
        "xxhash64(label, size(embedding), filter, least(part, other), greatest(part, other)) AS tile",
        "int(sign(part - other)) AS side",
        "serial",
        "load",
        "embedding",
        "earlier",
    )
    partitioned_df = tiled_df.repartition("tile").sortWithinPartitions("tile")
    return partitioned_df.mapInArrow(
        verify_batches, "serial long, n_links long, neighbour long"
    )


class _PointBatch:
    """The points of consecutive tiles, as NumPy arrays."""

    def __init__(self, batch: pa.RecordBatch):
        self.sides, self.serials, self.loads = (
            batch[name].to_numpy() for name in ("side", "serial", "load")
        )
        self.values, self.earlier = (
            batch[name].values.to_numpy() for name in ("embedding", "earlier")
        )
        self.value_at, self.earlier_at = (
            batch[name].offsets.to_numpy() for name in ("embedding", "earlier")
        )

    def links(self, start: int, stop: int, min_cosine: float) -> np.ndarray:
        """Verify a tile's pairs that share no earlier filter. Return three rows: point ids, link counts, neighbours."""
        n_points = stop - start
        empty_result = np.zeros((3, 0), np.int64)
        earlier_filters = self.earlier[self.earlier_at[start] : self.earlier_at[stop]]
        _, filter_indices, filter_counts = np.unique(
            earlier_filters, return_inverse=True, return_counts=True
        )
        if n_points in filter_counts:
            return empty_result
        vectors = normalize_rows(
            self.values[self.value_at[start] : self.value_at[stop]].reshape(
                n_points, -1
            )
        )
        sides = self.sides[start:stop]
        point_ids = self.serials[start:stop]
        row_counts = self.loads[start:stop]
        left = np.flatnonzero(sides <= 0)
        right = np.flatnonzero(sides >= 0)
        is_similar = (vectors[left] @ vectors[right].T >= min_cosine) & (
            sides.any() | (left[:, None] < right)
        )
        if not is_similar.any():
            return empty_result

        point_indices = np.repeat(
            np.arange(n_points), np.diff(self.earlier_at[start : stop + 1])
        )
        is_shared = filter_counts > 1
        membership = np.zeros((n_points, np.count_nonzero(is_shared)), np.float32)
        membership[
            point_indices[is_shared[filter_indices]],
            (np.cumsum(is_shared) - 1)[filter_indices[is_shared[filter_indices]]],
        ] = 1
        src, dst = np.nonzero(
            is_similar & (membership[left] @ membership[right].T == 0)
        )
        src, dst = left[src], right[dst]
        n_links = (
            np.bincount(src, row_counts[dst], n_points)
            + np.bincount(dst, row_counts[src], n_points)
        ).astype(np.int64)
        return np.stack(
            [point_ids, n_links, point_ids[find_local_components(n_points, src, dst)]]
        )[:, n_links > 0]
