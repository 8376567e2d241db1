"""Detect months of readings that are duplicated across stations."""

from pyspark.sql import DataFrame

from frostline import storage
from frostline.functions import exprs
from frostline.functions.calendar import MONTH_LABEL, YEAR_MONTH_FROM_READING
from frostline.operators.joins import join_dimension
from frostline.operators.readings import usable

_STATION_MONTH_KEY = ["station_id", "year", "month"]


def find_duplicate_months(readings: DataFrame, min_pairs: int = 20) -> DataFrame:
    """List the station-months whose set of times and temperatures equals that of another station.

    No two months are ever compared; equal ones meet under equal fingerprints. The least and the
    greatest hash of a month ignore repeats and need no shuffle of readings, and they rule out
    nearly every month. Only the rest are deduplicated and get a fingerprint of their size and 256 bits.
    """
    # Adding zero normalizes -0.0 to 0.0, so that both hash the same.
    pairs = usable(readings).selectExpr(
        "station_id",
        *YEAR_MONTH_FROM_READING,
        "observed_at",
        "temperature_celsius + 0D AS value",
    )
    sketches = pairs.groupBy(*_STATION_MONTH_KEY).agg(
        *exprs(
            "min(xxhash64(observed_at, value)) AS low",
            "max(xxhash64(observed_at, value)) AS high",
        )
    )
    candidates = storage.materialize(
        _filter_shared_fingerprints(sketches, ["low", "high"]).select(
            *_STATION_MONTH_KEY
        ),
        "suspect-months",
    )
    hash_exprs = {
        f"word_{i}": f"bit_xor(xxhash64({i}, observed_at, value))" for i in range(4)
    }
    fingerprints = (
        join_dimension(pairs, candidates, _STATION_MONTH_KEY, "left_semi")
        .distinct()
        .groupBy(*_STATION_MONTH_KEY)
        .agg(
            *exprs(
                "count(*) AS pairs",
                *(f"{hash_expr} AS {name}" for name, hash_expr in hash_exprs.items()),
            )
        )
        .filter(f"pairs >= {min_pairs}")
    )
    duplicates = _filter_shared_fingerprints(fingerprints, ["pairs", *hash_exprs])
    return duplicates.selectExpr(
        "station_id", MONTH_LABEL, "pairs", "stations", "first_station_id"
    )


def _filter_shared_fingerprints(
    months: DataFrame, fingerprint_columns: list[str]
) -> DataFrame:
    """Keep the months whose fingerprint is shared by several ``stations``, and add the lowest of their IDs."""
    groups = months.groupBy(*fingerprint_columns).agg(
        *exprs("count(*) AS stations", "min(station_id) AS first_station_id")
    )
    return join_dimension(months, groups.filter("stations > 1"), fingerprint_columns)
