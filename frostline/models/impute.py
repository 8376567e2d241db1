"""Impute missing days within each station-year."""

import logging

from pyspark.sql import DataFrame

from frostline import storage
from frostline.models.linear import fit_least_squares
from frostline.models.seasonal import fit_damped_curves, expected
from frostline.operators.joins import estimate_num_partitions
from frostline.operators.nearest import with_neighbour_median

logger = logging.getLogger(__name__)

# Linear interpolation between the anomalies of the observed days ``before`` and ``after`` a day.
_INTERPOLATED_ANOMALY = "(before.anomaly + (after.anomaly - before.anomaly) * (day - before.day) / (after.day - before.day))"

# The interpolated anomaly decays exponentially with the distance to the nearest observed day.
_DECAYED_INTERPOLATION = (
    f"{_INTERPOLATED_ANOMALY} * pow(0.7, least(day - before.day, after.day - day) - 1)"
)

# Features for predicting a day's anomaly.
FEATURES = {
    "fading_bridge": "fading_bridge",
    "neighbour_surprise": "coalesce(neighbour_median, 0)",
}


def impute_missing_days(
    daily: DataFrame, neighbours: DataFrame, output_dir: str, holdout_day: int = 15
) -> DataFrame:
    """Estimate every missing date between a station's first and last observed date of a year.

    An estimate is the station's seasonal curve plus two weighted terms: the anomaly interpolated across
    the gap, and the median interpolation residual of its ``neighbours`` on that date. The weights are
    fitted on leave-one-out features of the observed days. Day ``holdout_day`` of every month is
    treated as missing throughout and returned as ``actual``, which gives an out-of-sample error.

    Writes the weights, that error, and the filled series with its estimates flagged to ``output_dir``.
    """
    spark = daily.sparkSession
    is_holdout = f"day(observed_date) = {holdout_day}"
    daily = storage.materialize(
        daily.select("station_id", "observed_date", "daily_avg"), "daily-means"
    )
    observed = daily.filter(f"NOT {is_holdout}")
    curves = storage.store(fit_damped_curves(observed), f"{output_dir}/curves")
    # A station has at most one row per day, so one shuffle by station serves the curve join and the
    # per-year and per-month operations.
    by_station = observed.repartition(
        estimate_num_partitions(daily, daily.count()), "station_id"
    )
    days = _expand_date_gaps(by_station.join(curves, "station_id"))
    days = storage.materialize(
        with_neighbour_median(days, neighbours, "surprise").selectExpr(
            "station_id",
            "observed_date",
            "daily_avg",
            "seasonal",
            *(f"{feature} AS {name}" for name, feature in FEATURES.items()),
        ),
        "imputation-features",
    )
    training_df = days.filter("daily_avg IS NOT NULL AND fading_bridge IS NOT NULL")
    model = fit_least_squares(training_df, list(FEATURES), "daily_avg - seasonal")
    model.save(spark, f"{output_dir}/model.json")

    actuals = daily.filter(is_holdout).withColumnRenamed("daily_avg", "actual")
    holdout_df = days.filter(is_holdout).join(
        actuals, ["station_id", "observed_date"], "left"
    )
    filled, error_metrics = storage.observe_metrics(
        holdout_df.unionByName(
            days.filter(f"NOT {is_holdout}"), allowMissingColumns=True
        ).selectExpr(
            "station_id",
            "observed_date",
            f"coalesce(daily_avg, seasonal + {model.score}) AS daily_avg",
            "daily_avg IS NULL AS estimated",
            "actual",
        ),
        "count(actual) AS held_back_days",
        "avg(abs(daily_avg - actual)) AS mean_absolute_error",
    )
    filled = storage.store(filled, f"{output_dir}/filled_days")
    storage.write_json(spark, f"{output_dir}/errors.json", error_metrics.get)
    logger.info("Imputation error: %s", error_metrics.get)
    return filled.filter("estimated").selectExpr(
        "station_id", "observed_date", "actual", "daily_avg AS estimate"
    )


def _expand_date_gaps(observed: DataFrame) -> DataFrame:
    """Return a row per observed or missing day, with features interpolated from the observed days on either side."""
    year_window = (
        "OVER (PARTITION BY station_id, year(observed_date) ORDER BY observed_date)"
    )
    point_expr = f"struct(unix_date(observed_date) AS day, daily_avg - {expected('observed_date')} AS anomaly)"
    return (
        observed.selectExpr("*", f"{point_expr} AS point")
        .selectExpr(
            "*",
            f"lag(point) {year_window} AS earlier",
            f"lead(point) {year_window} AS after",
        )
        .selectExpr(
            "*",
            "explode(sequence(point.day, coalesce(after.day - 1, point.day))) AS day",
        )
        .selectExpr(
            "station_id",
            "day",
            "date_from_unix_date(day) AS observed_date",
            "if(day = point.day, daily_avg, NULL) AS daily_avg",
            f"{expected('date_from_unix_date(day)')} AS seasonal",
            "if(day = point.day, earlier, point) AS before",
            "after",
        )
        .selectExpr(
            "* EXCEPT (day, before, after)",
            f"{_DECAYED_INTERPOLATION} AS fading_bridge",
            f"daily_avg - seasonal - {_INTERPOLATED_ANOMALY} AS surprise",
        )
    )
