"""Incrementally maintained tables that apply revisions without a full rebuild.

Batch IDs are assigned by the caller, starting at 1. Retrying a batch ID after an interruption
completes that batch, or is a no-op if it was already committed.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from frostline import storage
from frostline.concurrency import run_concurrently
from frostline.operators.history import (
    upsert_months,
    aggregate_place_months,
    split_history,
)
from frostline.operators.revisions import filter_newer_versions
from frostline.operators.rollup import (
    compute_monthly_partials,
    merge_monthly_partials,
    with_yoy_change,
)
from frostline.schemas import EXTRACT, MONTHLY_METRIC_COLUMNS
from frostline.sinks.upserts import UpsertTable, start_table

_NULL_VERSION_EXPR = "CAST(NULL AS timestamp_ntz) AS fetched_at"


def replace_extracts(
    table: UpsertTable,
    batch_id: int,
    revisions: DataFrame,
    version_col: str = "fetched_at",
) -> None:
    """Overwrite each stored extract with its latest version in ``revisions``, if that version is strictly newer."""
    if not table.has(batch_id):
        with storage.ScratchSpace(table.spark, "revisions") as scratch:
            existing = table.read(scratch.store(revisions.select(*EXTRACT).distinct()))
            updates = filter_newer_versions(
                revisions, existing, version_col, scratch.store
            )
            table.apply(
                batch_id,
                existing.limit(0).unionByName(updates, allowMissingColumns=True),
            )


def open_readings_table(readings: DataFrame, path: str) -> UpsertTable:
    """Open a readings table for :func:`replace_extracts`, initializing it from ``readings``."""
    return start_table(readings.selectExpr("*", _NULL_VERSION_EXPR), path, EXTRACT)


def upsert_station_partials(
    partials_table: UpsertTable,
    batch_id: int,
    updates: DataFrame,
    version_col: str = "fetched_at",
) -> tuple[DataFrame, DataFrame]:
    """Upsert monthly partial aggregates by extract; return the affected stations and all their monthly metrics.

    A month may span several extracts, and a revision also affects the next year's year-over-year change,
    so all years of a station are recomputed. The partial aggregates avoid rescanning its readings.
    ``updates`` is read several times, so materialize it first.
    """
    replace_extracts(partials_table, batch_id, updates, version_col)
    stations = updates.select("station_id")
    return stations, with_yoy_change(
        merge_monthly_partials(partials_table.read(stations))
    )


@dataclass(frozen=True)
class MonthlyFacts:
    """Monthly metrics with year-over-year changes, maintained from partial aggregates per extract and month."""

    tallies: UpsertTable
    months: UpsertTable

    @classmethod
    def open(cls, readings: DataFrame, folder: str) -> "MonthlyFacts":
        """Open the fact tables in ``folder``, building them from ``readings`` if they do not exist."""
        initial_partials = compute_monthly_partials(readings, EXTRACT).selectExpr(
            "*", _NULL_VERSION_EXPR
        )
        partials_table = start_table(initial_partials, f"{folder}/tallies", EXTRACT)
        monthly = with_yoy_change(merge_monthly_partials(partials_table.read()))
        return cls(
            partials_table,
            start_table(
                _select_fact_columns(monthly, refreshed=False),
                f"{folder}/months",
                ("station_id",),
            ),
        )

    def revise(self, batch_id: int, revisions: DataFrame) -> None:
        """Apply re-fetched extracts, rewriting monthly metrics only for the affected stations."""
        version_key = [*EXTRACT, "fetched_at"]
        # A version with no valid readings still supersedes the previous version.
        updates = compute_monthly_partials(revisions, version_key).unionByName(
            revisions.select(*version_key).distinct(), allowMissingColumns=True
        )
        with storage.ScratchSpace(revisions.sparkSession, "revisions") as scratch:
            stations, monthly = upsert_station_partials(
                self.tallies, batch_id, scratch.store(updates)
            )
            self.months.apply(
                batch_id,
                _select_fact_columns(monthly, refreshed=True),
                cleared=stations,
            )


def open_history_table(history: DataFrame, folder: str) -> UpsertTable:
    """Open a persisted copy of the mart history, one row per place and month, for :func:`merge_readings`.

    Invalid rows are quarantined in ``<folder>/set_aside`` with their rejection reason.
    """
    valid_rows, invalid_rows = split_history(history)
    return run_concurrently(
        history.sparkSession,
        lambda: start_table(
            upsert_months(valid_rows, valid_rows.limit(0)),
            f"{folder}/months",
            ("climate_id",),
        ),
        lambda: storage.store(invalid_rows, f"{folder}/set_aside"),
    )[0]


def merge_readings(
    table: UpsertTable, batch_id: int, readings: DataFrame, station_map: DataFrame
) -> None:
    """Upsert monthly aggregates of ``readings`` into the history table, rewriting only the affected places."""
    if not table.has(batch_id):
        with storage.ScratchSpace(table.spark, "fresh-months") as scratch:
            updates = scratch.store(aggregate_place_months(readings, station_map))
            table.apply(
                batch_id,
                upsert_months(table.read(updates.select("climate_id")), updates),
            )


def _select_fact_columns(monthly: DataFrame, refreshed: bool) -> DataFrame:
    return monthly.selectExpr(
        "station_id",
        "date_month",
        *MONTHLY_METRIC_COLUMNS,
        "temperature_celsius_yoy_avg",
        f"{refreshed} AS refreshed",
    )
