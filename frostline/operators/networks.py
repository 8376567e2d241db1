"""Find station networks: the connected components of the graph that links nearby stations."""

import pyarrow as pa
from pyspark.sql import DataFrame

from frostline import storage
from frostline.functions import exprs
from frostline.functions.sphere import AXES
from frostline.operators.joins import join_dimension
from frostline.operators.vicinity import SITES_PER_PATCH, count_links_by_cube

# A region is 2 ** REGION_BITS times as wide as the regions of the level below.
REGION_BITS = 5


def find_station_networks(
    stations: DataFrame, max_km: float = 25, sites_per_patch: int = SITES_PER_PATCH
) -> DataFrame:
    """Return each positioned station's ``network_id`` (lowest member id), ``network_size`` and direct ``links`` count.

    All stations in a grid cell (``cube``) are linked to each other, so connected components are computed
    on the graph of cells, whose size is bounded by the Earth's surface area.
    """
    differing_bits_expr = " | ".join(
        f"(cube.{axis} ^ other_cube.{axis})" for axis in AXES
    )
    level_expr = f"if(cube = other_cube, NULL, ceil(length(bin({differing_bits_expr})) / {REGION_BITS}))"
    observed_df, observation = storage.observe_metrics(
        count_links_by_cube(stations, max_km, sites_per_patch).selectExpr(
            "*", f"{level_expr} AS level"
        ),
        "sort_array(collect_set(level)) AS levels",
    )
    links_df = storage.materialize(observed_df, "links")
    label_mappings = _merge_cube_components(links_df, observation.get["levels"])
    sites_df = links_df.groupBy(*exprs(*AXES, "string(cube) AS component")).agg(
        *exprs("sum(stations) - 1 AS links")
    )
    members_df = storage.materialize(
        join_dimension(
            stations, _apply_label_merges(sites_df, "component", label_mappings), AXES
        ),
        "members",
    )
    networks_df = members_df.groupBy("component").agg(
        *exprs("min(station_id) AS network_id", "count(*) AS network_size")
    )
    return join_dimension(members_df, networks_df, ["component"]).select(
        "station_id", "network_id", "network_size", "links"
    )


def _merge_cube_components(links: DataFrame, levels: list[int]) -> list[DataFrame]:
    """Return one mapping per level from each component ``label`` to its ``root``. Each cell starts as its own label.

    A link's level is that of the smallest region containing both endpoints. At each level, every
    region merges the components of its subregions along the links that cross their boundaries. This
    takes a small, fixed number of passes regardless of the graph's diameter.
    """
    label_mappings = []
    for level in levels:
        region_coords = ", ".join(
            f"shiftright(cube.{axis}, {level * REGION_BITS})" for axis in AXES
        )
        edges_df = links.filter(f"level = {level} AND cube < other_cube").selectExpr(
            f"string(array({region_coords})) AS region",
            "string(cube) AS one",
            "string(other_cube) AS other",
        )
        edges_df = _apply_label_merges(
            _apply_label_merges(edges_df, "one", label_mappings),
            "other",
            label_mappings,
        ).distinct()
        roots_df = edges_df.groupBy("region").applyInArrow(
            _union_find, "label string, root string"
        )
        label_mappings.append(storage.materialize(roots_df, "merged-components"))
    return label_mappings


def _apply_label_merges(
    df: DataFrame, column: str, label_mappings: list[DataFrame]
) -> DataFrame:
    for roots_df in label_mappings:
        joined_df = join_dimension(
            df, roots_df.withColumnRenamed("label", column), [column], "left"
        )
        df = joined_df.selectExpr(
            f"* EXCEPT ({column}, root)", f"coalesce(root, {column}) AS {column}"
        )
    return df


def _union_find(edges: pa.Table) -> pa.Table:
    parent = {}

    def find_root(node: str) -> str:
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for src, dst in zip(edges["one"].to_pylist(), edges["other"].to_pylist()):
        min_root, max_root = sorted((find_root(src), find_root(dst)))
        parent[max_root] = min_root
    return pa.table(
        {"label": list(parent), "root": [find_root(node) for node in parent]}
    )
