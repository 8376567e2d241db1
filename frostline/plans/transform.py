"""Transformation job that builds the monthly mart from landed files or stored readings."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from frostline import storage
from frostline.concurrency import run_concurrently
from frostline.frames import require_columns
from frostline.operators.enrich import keyed_mart, build_cross_join_mart
from frostline.operators.extracts import EXTRACT_PATTERN
from frostline.operators.files import (
    parse_file_readings,
    file_tallies,
    skipped_files,
    filter_valid_extracts,
)
from frostline.operators.ordering import number_rows
from frostline.operators.rollup import (
    monthly_rollup,
    merge_monthly_partials,
    with_yoy_change,
)
from frostline.schemas import MART_COLUMNS, PLACE_COLUMNS
from frostline.sinks.exports import replace_table, write_mart, write_records
from frostline.sources.folders import small_file_packing, read_folder
from frostline.sources.places import (
    get_accepted_places,
    read_place_lists,
    get_rejected_lists,
)

logger = logging.getLogger(__name__)


class MartBuildResult(NamedTuple):
    """A mart, with ``station_id`` if it is keyed, and the row counts of places, readings, months and mart."""

    mart: DataFrame
    counts: dict[str, int]


def get_mart_path(folder: str) -> str:
    """Return the path of the mart's CSV export within a job folder."""
    return f"{folder}/mart"


def aggregate_landing_folder(
    spark: SparkSession, landing_dir: str, folder: str
) -> tuple[DataFrame, int]:
    """Aggregate the extract files in ``landing_dir`` by month.

    Returns the monthly metrics with year-over-year changes, and the number of readings.
    Invalid files are skipped entirely and listed in ``<folder>/skipped_files``. Raises ``FileNotFoundError``
    if there are no extract files, and ``ValueError`` if none is valid.
    """
    metric_exprs = [
        "sum(readings) AS readings",
        "bool_or(flaw IS NULL AND has_lines) AS any_usable",
    ]
    partials, observation = storage.observe_metrics(
        file_tallies(read_folder(spark, landing_dir, EXTRACT_PATTERN)), *metric_exprs
    )
    with small_file_packing(spark):
        partials = storage.materialize(partials, "file-tallies")
    if observation.get["any_usable"] is None:
        raise FileNotFoundError(f"There is no extract file in {landing_dir}")
    monthly, _ = run_concurrently(
        spark,
        lambda: storage.materialize(
            with_yoy_change(merge_monthly_partials(partials)), "months"
        ),
        lambda: write_records(skipped_files(partials), f"{folder}/skipped_files"),
    )
    if not observation.get["any_usable"]:
        raise ValueError(
            f"No extract file in {landing_dir} is usable; see {folder}/skipped_files"
        )
    return monthly, observation.get["readings"]


def build_mart(
    landing_dir: str,
    places: DataFrame,
    folder: str,
    station_map: DataFrame | None = None,
    output: str | None = None,
) -> MartBuildResult:
    """Run :func:`aggregate_landing_folder`, join places, and overwrite the CSV mart at ``output``.

    ``output`` defaults to a path in ``folder``. With a ``station_map``, each station is joined to its own
    place; otherwise stations are cross joined with all places. On failure, the existing mart is preserved.
    """
    spark, output = places.sparkSession, output or get_mart_path(folder)
    require_columns(places, PLACE_COLUMNS, "The place register")
    monthly, n_readings = aggregate_landing_folder(spark, landing_dir, folder)
    mart = (
        build_cross_join_mart(monthly, places)
        if station_map is None
        else keyed_mart(monthly, station_map, places)
    )
    observed_mart, observation = storage.observe_metrics(mart, "count(*) AS rows")
    n_places, n_months, _ = run_concurrently(
        spark, places.count, monthly.count, lambda: write_mart(observed_mart, output)
    )
    counts = {
        "places": n_places,
        "readings": n_readings,
        "months": n_months,
        "mart": observation.get["rows"],
    }
    logger.info("Built %s from %s: %s", output, landing_dir, counts)
    return MartBuildResult(mart, counts)


def build_mart_from_place_lists(
    spark: SparkSession,
    landing_dir: str,
    place_lists_path: str,
    folder: str,
    output: str | None = None,
) -> MartBuildResult:
    """Run :func:`build_mart` without a station map, using manually maintained place lists.

    ``place_lists_path`` is a single list or a folder of lists. A list missing a required column is
    skipped, and recorded with that column's name in ``<folder>/rejected_place_lists``.
    """
    place_rows = storage.materialize(
        read_place_lists(spark, place_lists_path), "place-lists"
    )
    return run_concurrently(
        spark,
        lambda: build_mart(
            landing_dir, get_accepted_places(place_rows), folder, output=output
        ),
        lambda: write_records(
            get_rejected_lists(place_rows), f"{folder}/rejected_place_lists"
        ),
    )[0]


def load_readings(
    spark: SparkSession, landing_dir: str, output: str, pass_through: bool = False
) -> DataFrame:
    """Load the rows of all valid extract files in ``landing_dir`` into a typed table at ``output``.

    With ``pass_through``, all remaining columns are kept in ``other_columns``, keyed by header name.
    Raises ``FileNotFoundError`` if there are no extract files, and ``ValueError`` if none is valid.
    """
    blocks = read_folder(spark, landing_dir, EXTRACT_PATTERN)
    if filter_valid_extracts(blocks).isEmpty():
        error_cls = FileNotFoundError if blocks.isEmpty() else ValueError
        raise error_cls(f"There is no usable extract file in {landing_dir}")
    return storage.store(parse_file_readings(blocks, pass_through), output)


def build_mart_from_readings(
    readings: DataFrame, station_map: DataFrame, places: DataFrame
) -> DataFrame:
    """Build the keyed mart from a readings table as a single lazy plan."""
    return keyed_mart(with_yoy_change(monthly_rollup(readings)), station_map, places)


def publish_mart(mart: DataFrame, folder: str, table_name: str) -> DataFrame:
    """Publish a keyed mart as a CSV export and as the table ``table_name``, and return that table.

    The export is sorted by station ID as a string, then calendar month, then year, so that each
    year-over-year change follows its comparison row. The table stores the sort position as ``row_no``.
    """
    require_columns(mart, ("station_id", *MART_COLUMNS), "The mart")
    sort_keys = ["string(station_id)", "right(date_month, 2)", "date_month"]
    numbered = number_rows(mart, sort_keys).selectExpr(
        "station_id", "row_no", *MART_COLUMNS
    )
    return run_concurrently(
        mart.sparkSession,
        lambda: replace_table(numbered, table_name, f"{folder}/mart_table"),
        lambda: write_mart(numbered, get_mart_path(folder)),
    )[0]
