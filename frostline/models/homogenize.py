"""Remove step changes caused by station relocations from monthly records."""

import itertools
import logging
import math
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from frostline import storage
from frostline.functions import exprs, sphere
from frostline.operators.climate import find_change_points
from frostline.operators.joins import estimate_num_partitions
from frostline.operators.nearest import find_nearest_neighbours

logger = logging.getLogger(__name__)

# Records differ in length, so it takes many neighbours to cover the early years of a long one.
NEIGHBOURS = 24
# With fewer neighbours than this, the median is not robust to a step change in one of them.
MIN_NEIGHBOURS = 3
MIN_SEGMENT_MONTHS = 18
# A step change must explain this many times the noise variance, and have at least this magnitude.
MIN_SCORE = 25.0
MIN_STEP_CELSIUS = 0.5
# A place has converged when an iteration changes its adjustments by less than this, averaged over its months.
SETTLED_CELSIUS = 0.01

# Nearby places are grouped into one block. They share most of their neighbours, so a record is
# replicated to only a block or two instead of to every place that it is a neighbour of.
PLACES_PER_BLOCK = 256

_STATE = pa.schema(
    {
        "serial": pa.int64(),
        "blocks": pa.list_(pa.int64()),
        "offsets": pa.list_(pa.float64()),
        "gain": pa.float64(),
        "pull": pa.float64(),
        "neighbours": pa.list_(pa.int32()),
        "change": pa.float64(),
    }
)


class _PartitionedBlocks(NamedTuple):
    """Anomaly series partitioned by block, and the number of partitions."""

    series: DataFrame
    tasks: int


def homogenize(
    anomalies: DataFrame, places: DataFrame, max_km: float = math.inf
) -> DataFrame:
    """Adjust each place's record to the level of its latest site, by comparison with its neighbours.

    Neighbours share weather and climate but not relocations, so a relocation appears as a step change
    in the difference from their median. A neighbour's own relocations bias that median, so the comparison
    is repeated against the adjusted records until every place converges. Steps are tested against
    the noise of the difference, so distant neighbours make the test stricter without invalidating it.
    This follows the relative approach of Alexandersson and Moberg (1997).

    ``places`` must have coordinates. Returns every place-month of ``anomalies`` with ``raw_celsius``,
    ``adjustment``, ``adjusted_celsius`` and the number of ``neighbours`` it was compared with; a
    place with too few neighbours is left unadjusted.
    """
    # Collect each place's record into one row; the array size is bounded by the number of months.
    sorted_months_expr = "sort_array(collect_list(struct(year * 12 + month AS step, date_month, value, anomaly))) AS months"
    records = anomalies.groupBy("climate_id").agg(*exprs(sorted_months_expr))
    with storage.ScratchSpace(anomalies.sparkSession, "homogenization") as scratch:
        records = _assign_blocks(scratch.store(records), places, max_km, scratch)
        initial_state_exprs = [
            "array_repeat(0D, size(months)) AS offsets",
            "1D AS gain",
            "double('inf') AS pull",
        ]
        states = scratch.store(
            records.selectExpr("serial", "blocks", *initial_state_exprs)
        )
        with _cache_blocks(records) as blocks:
            converged = records.join(_settle(states, blocks, scratch), "serial")
        records = storage.materialize(
            converged.select("climate_id", "months", "offsets", "neighbours"),
            "homogenized",
        )
    return (
        records.selectExpr(
            "climate_id",
            "element_at(offsets, -1) AS latest",
            "inline(arrays_zip(months, offsets, neighbours))",
        )
        .selectExpr(
            "*", "months.value AS raw_celsius", "latest - offsets AS adjustment"
        )
        .selectExpr(
            "climate_id",
            "months.date_month",
            "raw_celsius",
            "adjustment",
            "raw_celsius + adjustment AS adjusted_celsius",
            "neighbours",
        )
    )


def _assign_blocks(
    records: DataFrame, places: DataFrame, max_km: float, scratch: storage.ScratchSpace
) -> DataFrame:
    """Store each record with a ``serial``, its neighbours (``around``), its ``home`` block and all its ``blocks``."""
    places_with_records = scratch.store(places.join(records, "climate_id", "left_semi"))
    neighbour_pairs = find_nearest_neighbours(
        places_with_records, NEIGHBOURS, max_km, "climate_id"
    )
    neighbour_ids = neighbour_pairs.groupBy("climate_id").agg(
        *exprs("collect_list(neighbour_id) AS around")
    )
    positions = places_with_records.groupBy("climate_id").agg(
        *exprs(f"min(struct({', '.join(sphere.z_order_keys())})) AS position")
    )
    home_blocks = scratch.store(
        scratch.store(
            records.select("climate_id").join(
                positions.join(neighbour_ids, "climate_id"), "climate_id", "left"
            )
        )
        .orderBy("position", "climate_id")
        .selectExpr(
            "climate_id AS place", "around", "monotonically_increasing_id() AS serial"
        )
        .selectExpr("*", f"serial div {PLACES_PER_BLOCK} AS home")
    )
    memberships = home_blocks.selectExpr("explode(around) AS place", "home").union(
        home_blocks.select("place", "home")
    )
    blocks = memberships.groupBy("place").agg(*exprs("collect_set(home) AS blocks"))
    assignments = home_blocks.join(blocks, "place", "left").selectExpr(
        "* EXCEPT (blocks)", "nvl(blocks, array(home)) AS blocks"
    )
    return scratch.store(
        records.join(assignments, exprs("climate_id <=> place")).drop("place")
    )


@contextmanager
def _cache_blocks(records: DataFrame) -> Iterator[_PartitionedBlocks]:
    """Partition the anomalies by block and cache them, so that each iteration shuffles only the offsets."""
    num_partitions = estimate_num_partitions(
        records,
        records.selectExpr(
            "coalesce(sum(size(months) * bigint(size(blocks))), 0)"
        ).first()[0],
    )
    home_only_exprs = [
        f"if(block = home, {name}, NULL) AS {name}" for name in ("around", "blocks")
    ]
    series = _partition_by_block(
        records,
        num_partitions,
        "climate_id",
        "months.step",
        "months.anomaly",
        *home_only_exprs,
    ).persist()
    try:
        yield _PartitionedBlocks(series, num_partitions)
    finally:
        series.unpersist()


def _partition_by_block(df: DataFrame, num_partitions: int, *columns: str) -> DataFrame:
    exploded = df.selectExpr("*", "explode(blocks) AS block")
    return exploded.selectExpr("block", "serial", *columns).repartition(
        num_partitions, "block"
    )


def _settle(
    states: DataFrame, blocks: _PartitionedBlocks, scratch: storage.ScratchSpace
) -> DataFrame:
    """Realign the records until all of them converge, and return the input states of the final iteration."""
    states = scratch.store(_realign(states, blocks))
    for iteration in itertools.count(2):
        realigned = scratch.store(_realign(states, blocks))
        num_unconverged = realigned.where(f"change >= {SETTLED_CELSIUS}").count()
        logger.info("Pass %d moved %d places", iteration, num_unconverged)
        if not num_unconverged:
            return states
        states = realigned


def _realign(states: DataFrame, blocks: _PartitionedBlocks) -> DataFrame:
    """Re-estimate each record's ``offsets``: how far each segment lies above the aligned neighbours."""
    grouped_states = _partition_by_block(
        states, blocks.tasks, "offsets", "gain", "pull"
    ).groupBy("block")
    return (
        blocks.series.groupBy("block")
        .cogroup(grouped_states)
        .applyInArrow(_realign_block, from_arrow_schema(_STATE))
    )


def _realign_block(series: pa.Table, states: pa.Table) -> pa.Table:
    """Update the states of a block's own records. Neighbours from other blocks appear as rows with null ``blocks``."""

    def split_by_row(
        list_column: pa.ChunkedArray, values: np.ndarray
    ) -> list[np.ndarray]:
        return np.split(
            values,
            np.cumsum(pc.list_value_length(list_column).fill_null(0).to_numpy())[:-1],
        )

    series, states = series.sort_by("serial"), states.sort_by("serial")
    months, columns = np.unique(
        pc.list_flatten(series["step"]).to_numpy(), return_inverse=True
    )
    columns = split_by_row(series["step"], columns)
    anomalies, offsets = (
        split_by_row(list_column, pc.list_flatten(list_column).to_numpy())
        for list_column in (series["anomaly"], states["offsets"])
    )
    neighbour_rows = split_by_row(
        series["around"],
        pc.index_in(pc.list_flatten(series["around"]), series["climate_id"]).to_numpy(),
    )
    aligned = np.full((len(series), len(months)), np.nan)
    for row, month_indices in enumerate(columns):
        aligned[row, month_indices] = anomalies[row] - offsets[row]
    gains = states["gain"].to_pylist()
    residuals = states["pull"].to_pylist()
    updated_states = [
        record
        | _update_offsets(
            anomalies[row],
            offsets[row],
            aligned[neighbour_rows[row]][:, columns[row]],
            gains[row],
            residuals[row],
        )
        for row, record in enumerate(series.select(["serial", "blocks"]).to_pylist())
        if record["blocks"]
    ]
    return pa.Table.from_pylist(updated_states, _STATE)


def _update_offsets(
    anomalies: np.ndarray,
    old_offsets: np.ndarray,
    aligned: np.ndarray,
    gain: float,
    last_residual: float,
) -> dict:
    """Move a record's offsets a fraction ``gain`` of the way to those estimated from its ``aligned`` neighbours.

    A borderline step change can oscillate between neighbours indefinitely, so the gain is halved whenever
    the residual (``pull``) fails to shrink enough. One of the two keeps decreasing, and so does the update.
    """
    neighbour_counts = np.isfinite(aligned).sum(axis=0)
    differences = np.full(len(anomalies), np.nan)
    has_min_neighbours = neighbour_counts >= MIN_NEIGHBOURS
    if has_min_neighbours.any():
        differences[has_min_neighbours] = anomalies[
            has_min_neighbours
        ] - _column_nanmedians(aligned[:, has_min_neighbours])
    delta = np.nan_to_num(
        _fit_piecewise_means(differences) - old_offsets, posinf=0, neginf=0
    )
    residual = np.abs(delta - delta[-1]).mean()
    if residual >= SETTLED_CELSIUS:
        gain = gain / 2 if residual > (1 - gain / 2) * last_residual else gain
        last_residual = residual
    return {
        "offsets": old_offsets + gain * delta,
        "gain": gain,
        "pull": last_residual,
        "neighbours": neighbour_counts.astype(np.int32),
        "change": gain * residual,
    }


def _column_nanmedians(values: np.ndarray) -> np.ndarray:
    """Return the median of each column, ignoring NaNs. ``np.nanmedian`` is slow on matrices this small."""
    sorted_values = np.sort(values, axis=0)
    counts = (~np.isnan(values)).sum(axis=0)
    columns = np.arange(values.shape[1])
    return (
        sorted_values[(counts - 1) // 2, columns] + sorted_values[counts // 2, columns]
    ) / 2


def _fit_piecewise_means(differences: np.ndarray) -> np.ndarray:
    """Segment the series at its change points and return the segment mean for every month, including NaN months."""
    valid_indices = np.flatnonzero(~np.isnan(differences))
    if len(valid_indices) < MIN_SEGMENT_MONTHS:
        return np.zeros(len(differences))
    values = differences[valid_indices]
    # First differences estimate the noise variance without being inflated by the step changes themselves.
    noise_variance = np.mean(np.diff(values) ** 2) / 2
    starts = sorted(
        change_point.start
        for change_point in find_change_points(
            values, MIN_SEGMENT_MONTHS, MIN_SCORE * noise_variance
        )
    )
    while True:
        segment_means = np.array(
            [segment.mean() for segment in np.split(values, starts)]
        )
        step_sizes = np.abs(np.diff(segment_means))
        if not starts or step_sizes.min() >= MIN_STEP_CELSIUS:
            return segment_means[
                np.searchsorted(
                    valid_indices[starts], np.arange(len(differences)), side="right"
                )
            ]
        del starts[step_sizes.argmin()]
