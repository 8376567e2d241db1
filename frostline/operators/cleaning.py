"""Validation rules, deduplication and cleaned monthly statistics for readings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostline.frames import require_columns
from frostline.functions import exprs, numbers
from frostline.functions.calendar import MONTH_LABEL, YEAR_MONTH_FROM_READING
from frostline.operators.clipping import compute_weighted_stats
from frostline.operators.joins import join_dimension, push_down_key_filter
from frostline.operators.readings import HAS_TEMPERATURE, filter_timestamped, usable
from frostline.operators.slices import merge_repeats
from frostline.schemas import EXTRACT
from frostline.storage import materialize, observe_metrics

# Each predicate is true for a reading that violates the rule. A null or NaN measurement violates none.
RULES = {
    "no_time": "observed_at IS NULL",
    "wrong_year": "year(observed_at) != data_year",
    "bad_temperature": f"NOT isnan(temperature_celsius) AND NOT {numbers.is_plausible_temperature('temperature_celsius')}",
    "dew_above_temperature": (
        f"{HAS_TEMPERATURE} AND {numbers.is_finite('dew_point_celsius')} AND dew_point_celsius > temperature_celsius"
    ),
    "bad_humidity": "NOT isnan(humidity_pct) AND humidity_pct NOT BETWEEN 0 AND 100",
    "bad_wind": "wind_kmh < 0 OR (NOT isnan(wind_dir_10deg) AND wind_dir_10deg NOT BETWEEN 0 AND 36)",
}
_CHECKED = (
    "observed_at",
    "temperature_celsius",
    "dew_point_celsius",
    "humidity_pct",
    "wind_dir_10deg",
    "wind_kmh",
)
_BREAKS_ANY = "(" + " OR ".join(f"({rule})" for rule in RULES.values()) + ") IS TRUE"
_VALUE = numbers.finite_or_null("temperature_celsius")
# The timestamp comes first because Spark sorts these groups, and sorts fastest on a high-cardinality leading key.
_READING = ["observed_at", "station_id"]
# A join key with up to this many rows causes too little skew to be worth salting.
_VALUES_PER_SALT = 10_000


def split_by_rules(readings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the accepted readings, and the rejected ones with a ``broken_rules`` array."""
    require_columns(readings, (*EXTRACT, *_CHECKED), "The readings table")
    violation_exprs = ", ".join(
        f"if({rule}, '{name}', NULL)" for name, rule in RULES.items()
    )
    rejected = readings.filter(_BREAKS_ANY).selectExpr(
        "*", f"array_compact(array({violation_exprs})) AS broken_rules"
    )
    return readings.filter(f"NOT ({_BREAKS_ANY})"), rejected


def count_validation_results(accepted: DataFrame, rejected: DataFrame) -> DataFrame:
    """Count the accepted and rejected rows of :func:`split_by_rules`, and each rule's violations, per extract."""
    combined = rejected.select(*EXTRACT, "broken_rules").unionByName(
        accepted.select(*EXTRACT), allowMissingColumns=True
    )
    return combined.groupBy(*EXTRACT).agg(
        *exprs(
            "count_if(broken_rules IS NULL) AS accepted",
            "count(broken_rules) AS rejected",
            *(
                f"count_if(array_contains(broken_rules, '{name}')) AS {name}"
                for name in RULES
            ),
        )
    )


def get_latest_readings(readings: DataFrame) -> DataFrame:
    """Deduplicate to one complete row per station and timestamp, and add its number of ``deliveries``.

    Keeps the row with the latest ``received_at``, then the highest finite temperature. The other columns
    break any remaining ties, so the result does not depend on row order. ``disputed`` indicates whether
    the finite temperatures delivered differ, and is null if there were none.
    """
    tiebreak_columns = [
        name for name in readings.columns if name not in (*_READING, "received_at")
    ]
    output_columns = [
        name if name in _READING else f"winner.{name}" for name in readings.columns
    ]
    return (
        filter_timestamped(readings)
        .selectExpr("*", f"{_VALUE} AS _value")
        # Shuffle a finite temperature only once, as ``_value``, and restore the original column afterwards.
        .withColumn(
            "temperature_celsius",
            F.expr("if(_value IS NULL, temperature_celsius, NULL)"),
        )
        .groupBy(*_READING)
        .agg(
            *exprs(
                f"max(struct(received_at, _value, {', '.join(tiebreak_columns)})) AS winner",
                "count(*) AS deliveries",
                "min(_value) != max(_value) AS disputed",
            )
        )
        .selectExpr(*output_columns, "deliveries", "disputed", "winner._value")
        .withColumn("temperature_celsius", F.coalesce("_value", "temperature_celsius"))
        .drop("_value")
    )


def with_distinct_temperature_count(
    latest_readings: DataFrame, readings: DataFrame
) -> DataFrame:
    """Add ``distinct_temperatures`` to the materialized result of :func:`get_latest_readings` on ``readings``.

    Deliveries that agree have one distinct temperature, and two that conflict have two, so only conflicts
    among more deliveries need counting. These are materialized so that the planner knows their size, and only
    their stations are rescanned. A conflict with a null station matches no delivery and is dropped.
    """
    is_ambiguous = "disputed AND (deliveries > 2 OR station_id IS NULL)"
    ambiguous = materialize(latest_readings.filter(is_ambiguous), "unclear-disputes")
    temperatures = push_down_key_filter(
        usable(readings).select(*_READING, "temperature_celsius"),
        ambiguous,
        "station_id",
    )
    matched = join_dimension(temperatures, ambiguous.select(*_READING), _READING)
    counts = matched.groupBy(*_READING).agg(
        *exprs("count(DISTINCT temperature_celsius) AS distinct_temperatures")
    )
    inferred_count_expr = "CASE WHEN disputed THEN 2L WHEN NOT disputed THEN 1L ELSE 0L END AS distinct_temperatures"
    unambiguous = latest_readings.filter(f"({is_ambiguous}) IS NOT TRUE").selectExpr(
        "*", inferred_count_expr
    )
    return unambiguous.unionByName(ambiguous.join(counts, _READING))


def cleaned_monthly_rollup(
    readings: DataFrame, sigmas: float = numbers.DEFAULT_SIGMAS
) -> DataFrame:
    """Return each station-month's raw count and mean alongside its statistics after cleaning.

    Cleaning keeps the latest delivery per timestamp, drops implausible temperatures and then removes the
    month's outliers in a single pass. After deduplication the readings are reduced to a count per value.
    """
    month_keys = ["station_id", "year", "month"]
    deliveries = filter_timestamped(readings).selectExpr(
        "station_id", "observed_at", "received_at", f"{_VALUE} AS value"
    )
    terms = {
        "winner": "struct(received_at, value)",
        "raw_count": "nvl2(value, 1L, 0L)",
        "raw_sum": "value",
    }
    counts, metrics = observe_metrics(
        merge_repeats(
            deliveries,
            {"winner": "max", "raw_count": "sum", "raw_sum": "sum"},
            terms=terms,
        )
        .selectExpr("*", "winner.value AS kept")
        .groupBy(
            *exprs(
                "station_id",
                *YEAR_MONTH_FROM_READING,
                f"if({numbers.is_plausible_temperature('kept')}, kept, NULL) AS value",
            )
        )
        .agg(
            *exprs(
                "count(*) AS weight",
                "sum(raw_count) AS raw_count",
                "sum(raw_sum) AS raw_sum",
            )
        ),
        "approx_count_distinct(value) AS n_values",
    )
    histogram = materialize(counts, "month-histogram")
    # Each salt replicates the monthly stats, and no month has more distinct values than the whole table.
    num_salts = min(1 + metrics.get["n_values"] // _VALUES_PER_SALT, 16)
    monthly_stats = compute_weighted_stats(
        histogram.filter("value IS NOT NULL"), month_keys
    ).select(*month_keys, "centre", "deviation")
    clean_value_expr = f"if({numbers.is_outlier('value', 'centre', 'deviation', sigmas)}, NULL, value) AS clean"
    clean_mean_expr = (
        "try_divide(sum(clean * weight), sum(if(clean IS NULL, 0, weight)))"
    )
    return (
        join_dimension(histogram, monthly_stats, month_keys, "left", salts=num_salts)
        .selectExpr("*", clean_value_expr)
        .groupBy(*month_keys)
        .agg(
            *exprs(
                "sum(raw_count) AS raw_count",
                "try_divide(sum(raw_sum), sum(raw_count)) AS raw_avg",
                "sum(if(clean IS NULL, 0, weight)) AS clean_count",
                f"{numbers.clamp(clean_mean_expr, 'min(clean)', 'max(clean)')} AS clean_avg",
                "min(clean) AS clean_min",
                "max(clean) AS clean_max",
            )
        )
        .filter("raw_count > 0")
        .selectExpr("station_id", MONTH_LABEL, "* EXCEPT (station_id, year, month)")
    )
