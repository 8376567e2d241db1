"""Select and compare versions of re-fetched extracts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from frostline import storage
from frostline.functions import exprs, numbers
from frostline.operators.joins import join_dimension
from frostline.operators.readings import filter_timestamped
from frostline.schemas import EXTRACT


def filter_newer_versions(
    incoming: DataFrame,
    stored: DataFrame,
    version_col: str,
    materialize: storage.Materializer,
    keys: Sequence[str] = EXTRACT,
) -> DataFrame:
    """Keep the rows of each extract's latest version in ``incoming``, if it is newer than any in ``stored``.

    Stored rows with a null ``version_col`` are treated as older than any version.
    """
    incoming_versions = incoming.selectExpr(*keys, f"{version_col} AS offered")
    stored_versions = stored.filter(f"{version_col} IS NOT NULL").selectExpr(
        *keys, f"{version_col} AS held"
    )
    newer_versions = (
        incoming_versions.unionByName(stored_versions, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(*exprs("max(offered) AS offered", "max(held) AS held"))
        .filter("held IS NULL OR offered > held")
        .selectExpr(*keys, f"offered AS {version_col}")
    )
    return join_dimension(
        incoming, materialize(newer_versions), [*keys, version_col], "left_semi"
    )


def revision_diff(readings: DataFrame, revisions: DataFrame) -> DataFrame:
    """Count the added, removed, changed and unchanged timestamps in each version relative to the previous one.

    The first version of an extract is compared with ``readings``. The value at a timestamp is its maximum
    finite temperature. Each reading is emitted once per comparison it belongs to (at most two), so a single
    aggregation by timestamp aligns both sides and avoids joining readings to readings.
    """
    version_keys = [*EXTRACT, "fetched_at"]
    version_window = "OVER (PARTITION BY station_id, data_year ORDER BY fetched_at)"
    version_chain = storage.materialize(
        revisions.select(*version_keys)
        .distinct()
        .selectExpr(
            "*",
            f"lead(fetched_at) {version_window} AS successor",
            f"row_number() {version_window} = 1 AS is_first",
        ),
        "version-chain",
    )
    reading_exprs = [
        "observed_at",
        f"{numbers.finite_or_null('temperature_celsius')} AS value",
    ]
    baseline = join_dimension(
        filter_timestamped(readings).selectExpr(*EXTRACT, *reading_exprs),
        version_chain.filter("is_first").select(*version_keys),
        EXTRACT,
    )
    diff_sides_expr = "inline(array(struct(fetched_at, true AS is_new), struct(successor AS fetched_at, false AS is_new)))"
    revised = (
        join_dimension(
            revisions.selectExpr(*version_keys, *reading_exprs),
            version_chain,
            version_keys,
        )
        .selectExpr(*EXTRACT, "observed_at", "value", diff_sides_expr)
        .filter("fetched_at IS NOT NULL")
    )
    return (
        revised.unionByName(baseline.selectExpr("*", "false AS is_new"))
        .groupBy(*version_keys, "observed_at")
        .agg(
            *exprs(
                "bool_or(is_new) AND observed_at IS NOT NULL AS in_new",
                "bool_or(NOT is_new) AND observed_at IS NOT NULL AS in_old",
                "max(if(is_new, value, NULL)) AS new_value",
                "max(if(is_new, NULL, value)) AS old_value",
            )
        )
        .groupBy(*version_keys)
        .agg(
            *exprs(
                "count_if(in_new AND NOT in_old) AS added",
                "count_if(in_old AND NOT in_new) AS removed",
                "count_if(in_new AND in_old AND new_value IS DISTINCT FROM old_value) AS changed",
                "count_if(in_new AND in_old AND new_value IS NOT DISTINCT FROM old_value) AS unchanged",
                "max(if(in_new AND in_old, abs(new_value - old_value), NULL)) AS largest_change",
            )
        )
    )


def describe_extracts(readings: DataFrame) -> DataFrame:
    """Return each stored extract's version, record count, time range and mean temperature."""
    finite_temperature = numbers.finite_or_null("temperature_celsius")
    return readings.groupBy(*EXTRACT).agg(
        *exprs(
            "max(fetched_at) AS fetched_at",
            "count(*) AS record_count",
            "min(observed_at) AS first_at",
            "max(observed_at) AS last_at",
            f"count({finite_temperature}) AS temperature_count",
            f"{numbers.mean(finite_temperature)} AS temperature_avg",
        )
    )
