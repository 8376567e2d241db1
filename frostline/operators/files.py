"""Validate, profile and parse the files of a landing folder, given as CSV blocks."""

from pyspark.sql import DataFrame

from frostline.functions import select_with_pushdown_barrier, csv_text, exprs, names
from frostline.functions.calendar import YEAR_MONTH_FROM_READING
from frostline.operators.csv_blocks import (
    BLOCK_COLUMNS,
    extract_raw_values,
    extract_typed_values,
)
from frostline.operators.extracts import (
    READING_COLUMNS,
    TEMPERATURE_SPEC,
    TIME_SPEC,
    decode_readings,
)
from frostline.operators.rollup import PARTIAL_AGGS
from frostline.schemas import EXTRACT

_TIME_COLUMN = csv_text.resolve_alias("header", TIME_SPEC.aliases)
_TEMPERATURE_COLUMN = csv_text.resolve_alias("header", TEMPERATURE_SPEC.aliases)

# File statuses for which the data lines are not parsed.
_SKIPPED_STATUSES = "('ignored', 'bad_name', 'empty', 'broken')"

# Aggregates a file's rows from ``with_file_metadata`` into the first reason to skip it, or ``ok``.
_FILE_STATUS_EXPR = f"""
    CASE WHEN max(flaw) IN {_SKIPPED_STATUSES} THEN max(flaw)
         WHEN NOT bool_or(has_lines) THEN 'no_rows'
         ELSE coalesce(max(flaw), 'ok') END AS verdict"""


def with_file_metadata(blocks: DataFrame) -> DataFrame:
    """Add metadata derived from each file's name and header, and drop the lines of non-extract files.

    The new columns are ``station_id`` (string), ``data_year``, ``has_lines`` and ``flaw`` (the validation error).
    """
    error_expr = f"""
        CASE WHEN NOT {names.has_extract_affixes("file_name")} THEN 'ignored'
             WHEN NOT {names.is_extract_name("file_name")} THEN 'bad_name'
             WHEN state != 'sound' THEN state
             WHEN header IS NULL THEN NULL
             WHEN {_TIME_COLUMN} IS NULL THEN 'no_time_column'
             WHEN {_TEMPERATURE_COLUMN} IS NULL THEN 'no_temperature_column' END"""
    return blocks.selectExpr(
        "* EXCEPT (lines)",
        f"if({names.is_extract_name('file_name')}, lines, array()) AS lines",
        f"{names.parse_station_token('file_name')} AS station_id",
        f"{names.parse_year('file_name')} AS data_year",
        "size(lines) > 0 AS has_lines",
        f"{error_expr} AS flaw",
    )


def filter_valid_extracts(blocks: DataFrame) -> DataFrame:
    """Keep the blocks of well-formed extract files and add their file metadata."""
    return with_file_metadata(
        blocks.filter(f"{names.is_extract_name('file_name')} AND state = 'sound'")
    )


def parse_file_readings(
    blocks: DataFrame, include_extra_columns: bool = False
) -> DataFrame:
    """Return the typed readings of all well-formed extract files, with station and year from the file name.

    With ``include_extra_columns``, also return ``line_no`` and an ``other_columns`` map of the remaining columns.
    """
    keys = ["file_name", *EXTRACT]
    if include_extra_columns:
        return extract_typed_values(
            filter_valid_extracts(blocks), keys, READING_COLUMNS, others="other_columns"
        )
    return decode_readings(filter_valid_extracts(blocks), keys).drop("line_no")


def validate_files(blocks: DataFrame) -> DataFrame:
    """Return each file's status as ``verdict``, with ``data_lines`` and ``short_lines`` counts for parsed files."""
    short_lines_expr = f"size(filter(lines, line -> size({csv_text.split_fields('line')}) < size(header)))"
    return (
        with_file_metadata(blocks)
        .selectExpr(
            "file_name",
            "flaw",
            "has_lines",
            "size(lines) AS data_lines",
            f"{short_lines_expr} AS short_lines",
        )
        .groupBy("file_name")
        .agg(
            *exprs(
                _FILE_STATUS_EXPR,
                "sum(data_lines) AS data_lines",
                "sum(short_lines) AS short_lines",
            )
        )
        .selectExpr(
            "file_name",
            "verdict",
            f"if(verdict IN {_SKIPPED_STATUSES}, NULL, data_lines) AS data_lines",
            f"if(verdict IN {_SKIPPED_STATUSES}, NULL, short_lines) AS short_lines",
        )
    )


def find_unparseable_lines(blocks: DataFrame) -> DataFrame:
    """Return the lines whose time or temperature is present but cannot be parsed.

    Each row has ``file_name``, ``line_no``, the raw ``line`` and ``bad_values``, an array of
    ``field`` and ``raw_value`` structs.
    """
    columns = {"time": TIME_SPEC, "temperature": TEMPERATURE_SPEC}
    unparseable_exprs = [
        f"if({csv_text.is_missing(name)} OR {spec.read(name)} IS NOT NULL, NULL, {name}) AS {name}"
        for name, spec in columns.items()
    ]
    error_structs = ", ".join(
        f"struct('{name}' AS field, {name} AS raw_value)" for name in columns
    )
    return (
        extract_raw_values(filter_valid_extracts(blocks), ["file_name"], columns)
        .selectExpr(
            "file_name",
            "line_no",
            "line",
            select_with_pushdown_barrier(*unparseable_exprs),
        )
        .filter(f"coalesce({', '.join(columns)}) IS NOT NULL")
        .selectExpr(
            "file_name",
            "line_no",
            "line",
            f"filter(array({error_structs}), bad -> bad.raw_value IS NOT NULL) AS bad_values",
        )
    )


def summarize_header_layouts(blocks: DataFrame) -> DataFrame:
    """Summarize each distinct header among the well-formed extract files. Requires a ``modified_at`` column."""
    return (
        filter_valid_extracts(blocks)
        .selectExpr(
            "array_join(header, '|') AS layout",
            "file_name",
            "station_id",
            "size(lines) AS data_lines",
            "modified_at",
            f"{_TIME_COLUMN} AS time_column",
            f"{_TEMPERATURE_COLUMN} AS temperature_column",
        )
        .groupBy("layout")
        .agg(
            *exprs(
                "count(DISTINCT file_name) AS files",
                "count(DISTINCT station_id) AS stations",
                "sum(data_lines) AS data_lines",
                "max(modified_at) AS last_modified",
                "max(time_column) AS time_column",
                "max(temperature_column) AS temperature_column",
            )
        )
    )


def file_tallies(blocks: DataFrame) -> DataFrame:
    """Compute partial aggregates per file and month, in a single pass that also feeds :func:`skipped_files`.

    A file with no parseable lines still gets a row, with no ``readings``. File metadata columns are preserved.
    """
    metadata_cols = [
        *(name for name in blocks.columns if name not in BLOCK_COLUMNS),
        "station_id",
        "flaw",
        "has_lines",
    ]
    return (
        decode_readings(
            with_file_metadata(blocks),
            metadata_cols,
            ["temperature_celsius"],
            keep_empty=True,
        )
        .selectExpr(
            *metadata_cols,
            *YEAR_MONTH_FROM_READING,
            "if(observed_at IS NULL, NULL, temperature_celsius) AS temperature_celsius",
        )
        .groupBy(*metadata_cols, "year", "month")
        .agg(*exprs(*PARTIAL_AGGS))
    )


def skipped_files(partials: DataFrame) -> DataFrame:
    """Return the ``file_name`` and ``verdict`` of the unusable files in the output of :func:`file_tallies`."""
    return (
        partials.groupBy("file_name")
        .agg(*exprs(_FILE_STATUS_EXPR))
        .filter("verdict != 'ok'")
    )
