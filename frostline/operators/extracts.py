"""Column definitions for extract files and payloads, and functions that parse them into readings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from frostline.functions import csv_text, exprs, literal
from frostline.operators.csv_blocks import CsvColumn, extract_typed_values
from frostline.schemas import MEASURE_COLUMNS

EXTRACT_PATTERN = "station_*.csv"

# Source header aliases for each column, in order of preference.
READING_COLUMNS = {
    "observed_at": CsvColumn(("Date/Time (LST)", "Date/Time"), csv_text.as_time),
    "temperature_celsius": CsvColumn(
        ("Temp (°C)", "Mean Temp (°C)"), csv_text.as_number
    ),
    "dew_point_celsius": CsvColumn(("Dew Point Temp (°C)",), csv_text.as_number),
    "humidity_pct": CsvColumn(("Rel Hum (%)",), csv_text.as_number),
    "wind_dir_10deg": CsvColumn(("Wind Dir (10s deg)",), csv_text.as_number),
    "wind_kmh": CsvColumn(("Wind Spd (km/h)",), csv_text.as_number),
    "visibility_km": CsvColumn(("Visibility (km)",), csv_text.as_number),
    "pressure_kpa": CsvColumn(("Stn Press (kPa)",), csv_text.as_number),
    "weather": CsvColumn(("Weather",)),
}
TIME_SPEC = READING_COLUMNS["observed_at"]
TEMPERATURE_SPEC = READING_COLUMNS["temperature_celsius"]


def decode_readings(
    blocks: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str] = MEASURE_COLUMNS,
    keep_empty: bool = False,
) -> DataFrame:
    """Return ``keys``, ``line_no``, ``observed_at`` and ``measures`` per data line, using each block's header."""
    columns = {name: READING_COLUMNS[name] for name in ("observed_at", *measures)}
    return extract_typed_values(blocks, keys, columns, keep_empty)


def standardize_columns(df: DataFrame, time_format: str | None = None) -> DataFrame:
    """Rename and cast the columns of a DataFrame that still has the source headers.

    Timestamps are parsed as ISO unless ``time_format`` gives a Spark datetime pattern. Other columns pass through.
    Raises ``ValueError`` if the time or temperature column is missing.
    """
    df = df.toDF(*(name.strip() for name in df.columns))
    renames, cast_exprs = {}, {}
    for name, spec in READING_COLUMNS.items():
        matched_aliases = [alias for alias in spec.aliases if alias in df.columns]
        if matched_aliases:
            renames[matched_aliases[0]], cast_exprs[name] = name, spec.read(
                f"trim(string({name}))"
            )
        elif spec in (TIME_SPEC, TEMPERATURE_SPEC):
            raise ValueError(f"The readings have none of the columns {spec.aliases}")
    if time_format:
        cast_exprs["observed_at"] = (
            f"to_timestamp_ntz({csv_text.as_text('trim(observed_at)')}, {literal(time_format)})"
        )
    return df.withColumnsRenamed(renames).withColumns(
        dict(zip(cast_exprs, exprs(*cast_exprs.values())))
    )
