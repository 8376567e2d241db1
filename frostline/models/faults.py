"""Distinguish sensor faults from real weather with a classifier trained on reviewed readings."""

import logging
from datetime import date

from pyspark.sql import DataFrame

from frostline import storage
from frostline.functions import exprs, numbers
from frostline.functions.calendar import DATE_FROM_READING, epoch_hour
from frostline.models.linear import fit_logistic_regression
from frostline.operators.joins import join_dimension
from frostline.operators.nearest import with_neighbour_median
from frostline.operators.readings import HAS_TEMPERATURE, aggregate_daily, plausible

logger = logging.getLogger(__name__)

# Differences are capped at this many degrees, so that a single outlier cannot distort the fit.
_FEATURE_CAP = 20
# Readings more than this many hours away carry little information about the reviewed one.
_ADJACENT_HOURS = 72

# One or two features per sensor failure mode: implausible values, spikes, stuck values and drift.
FEATURES = {
    "impossible": f"double(NOT {numbers.is_plausible_temperature('temperature_celsius')})",
    "spike": "if(rise * fall <= 0, 0, least(abs(rise), abs(fall)))",
    "large_spike": "greatest(if(rise * fall <= 0, 0, least(abs(rise), abs(fall))) - 8, 0)",
    "repeats_one": "double(rise = 0 OR fall = 0)",
    "repeats_both": "double(rise = 0 AND fall = 0)",
    "offset_today": "abs(offset_today)",
    "offset_this_week": "abs(offset_this_week)",
    "unchecked": "double(offset_today IS NULL)",
}


def classify_faulty_readings(
    reviews: DataFrame,
    readings: DataFrame,
    neighbours: DataFrame,
    test_from: date,
    output_dir: str,
) -> DataFrame:
    """Train on the labelled reviews before ``test_from``, and predict a ``fault_probability`` for the reviews from then on.

    The logistic regression uses how the reviewed value compares with the hours before and after it, and
    how far the station deviates from its usual offset to its ``neighbours``. The model weights and the
    evaluation metrics on the labelled test reviews are saved in ``output_dir``.
    """
    spark = reviews.sparkSession
    is_training = f"date(observed_at) < DATE '{test_from.isoformat()}'"
    examples = storage.materialize(
        with_fault_features(reviews.filter(HAS_TEMPERATURE), readings, neighbours),
        "evidence",
    )
    model = fit_logistic_regression(
        examples.filter(f"{is_training} AND faulty IS NOT NULL"),
        list(FEATURES),
        "faulty",
    )
    model.save(spark, f"{output_dir}/model.json")

    scored = examples.filter(f"NOT {is_training}").selectExpr(
        "review_id",
        "station_id",
        "faulty",
        f"round(1 / (1 + exp(-{model.score})), 9) AS fault_probability",
    )
    metrics = _evaluate_classifier(scored.filter("faulty IS NOT NULL"))
    storage.write_json(spark, f"{output_dir}/quality.json", metrics)
    logger.info("Fault model quality from %s on: %s", test_from, metrics)
    return scored


def with_fault_features(
    reviews: DataFrame, readings: DataFrame, neighbours: DataFrame
) -> DataFrame:
    """Add the ``FEATURES`` columns to rows with a station, time and temperature, which need not appear in ``readings``."""
    hour_expr = f"{epoch_hour('observed_at')} AS hour"
    keyed_reviews = reviews.selectExpr("*", hour_expr, DATE_FROM_READING)
    hour_window = "OVER (PARTITION BY station_id ORDER BY hour)"
    adjacent_readings = (
        plausible(readings)
        .selectExpr("station_id", hour_expr, "temperature_celsius")
        .unionByName(
            keyed_reviews.selectExpr("station_id", "hour", "true AS judged"),
            allowMissingColumns=True,
        )
        .groupBy("station_id", "hour")
        .agg(
            *exprs(
                f"{numbers.mean('temperature_celsius')} AS value",
                "bool_or(judged) AS judged",
            )
        )
        .selectExpr(
            "*",
            f"if(hour - lag(hour) {hour_window} <= {_ADJACENT_HOURS}, lag(value) {hour_window}, NULL) AS before",
            f"if(lead(hour) {hour_window} - hour <= {_ADJACENT_HOURS}, lead(value) {hour_window}, NULL) AS after",
        )
        .filter("judged")
    )
    features = [
        f"least(coalesce({feature}, 0), {_FEATURE_CAP}) AS {name}"
        for name, feature in FEATURES.items()
    ]
    # Filter both lookup tables to the reviewed keys, since salting replicates them. A reading may have any number of reviews.
    day_keys = ["station_id", "observed_date"]
    offsets = _compute_neighbour_offsets(readings, neighbours).join(
        keyed_reviews.select(*day_keys).distinct(), day_keys, "left_semi"
    )
    return (
        join_dimension(
            join_dimension(
                keyed_reviews, adjacent_readings, ["station_id", "hour"], salts=16
            ),
            offsets,
            day_keys,
            "left",
            salts=16,
        )
        .selectExpr(
            "*",
            "temperature_celsius - before AS rise",
            "temperature_celsius - after AS fall",
        )
        .selectExpr(*reviews.columns, *features)
    )


def _compute_neighbour_offsets(readings: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Return, per station and date, how far its offset from the neighbour median deviates from its mean offset."""
    daily_means = aggregate_daily(readings).select(
        "station_id", "observed_date", "daily_avg"
    )
    baseline_expr = "avg(difference) OVER (PARTITION BY station_id)"
    week_window = "OVER (PARTITION BY station_id ORDER BY unix_date(observed_date) RANGE BETWEEN 3 PRECEDING AND 3 FOLLOWING)"
    return (
        with_neighbour_median(daily_means, neighbours, "daily_avg")
        .selectExpr(
            "station_id", "observed_date", "daily_avg - neighbour_median AS difference"
        )
        .selectExpr(
            "station_id",
            "observed_date",
            f"difference - {baseline_expr} AS offset_today",
            f"avg(difference) {week_window} - {baseline_expr} AS offset_this_week",
        )
    )


def _evaluate_classifier(predictions: DataFrame) -> dict:
    """Compute accuracy and ROC AUC from the label counts in probability bins of width 0.001."""
    bin_counts = predictions.groupBy(
        *exprs("floor(fault_probability * 1000) AS band")
    ).agg(*exprs("count_if(faulty) AS faulty", "count_if(NOT faulty) AS sound"))
    n_positive = n_negative = n_correct = concordant_pairs = 0
    for row in sorted(bin_counts.collect()):
        concordant_pairs += row.faulty * (n_negative + row.sound / 2)
        n_correct += row.faulty if row.band >= 500 else row.sound
        n_positive = n_positive + row.faulty
        n_negative = n_negative + row.sound
    return {
        "faulty": n_positive,
        "sound": n_negative,
        "accuracy": (
            n_correct / (n_positive + n_negative) if n_positive + n_negative else None
        ),
        "area_under_roc": (
            concordant_pairs / (n_positive * n_negative)
            if n_positive and n_negative
            else None
        ),
    }
