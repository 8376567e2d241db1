"""Forecast each station's next daily mean."""

import logging
from datetime import date

from pyspark.sql import DataFrame

from frostline import storage
from frostline.models.linear import fit_least_squares
from frostline.models.seasonal import fit_damped_curves, expected, is_covered
from frostline.operators.joins import join_dimension

logger = logging.getLogger(__name__)

_DAY_WINDOW = "PARTITION BY station_id ORDER BY day"
_IS_COVERED_BY_CURVE = is_covered("observed_date")

# Features use only data available the day before. Missing values default to zero, so they do not affect the forecast.
FEATURES = {
    "seasonal_step": f"if({_IS_COVERED_BY_CURVE}, {expected('observed_date')} - {expected('date_sub(observed_date, 1)')}, 0)",
    "seasonal_pull": f"if({_IS_COVERED_BY_CURVE}, {expected('observed_date')} - previous_day, 0)",
    "momentum": "previous_day - day_before",
    # The part of the previous day's change that is too large to be weather, and is likely a spike.
    "wild_jump": "sign(previous_day - day_before) * greatest(abs(previous_day - day_before) - 8, 0)",
}


def forecast_next_day(daily: DataFrame, test_from: date, output_dir: str) -> DataFrame:
    """Train on the days before ``test_from``, and forecast each day from then on whose previous day was observed.

    A single linear model for all stations predicts the day-over-day change, modelling mean reversion
    towards the station's seasonal curve. A station or season unseen in training is forecast from its
    last two days alone. The model weights, curves and test errors are saved in ``output_dir``.
    """
    spark = daily.sparkSession
    is_training = f"observed_date < DATE '{test_from.isoformat()}'"
    lagged_df = storage.materialize(
        daily.selectExpr("*", "unix_date(observed_date) AS day").selectExpr(
            "station_id",
            "observed_date",
            "daily_avg",
            f"{_lag_daily_avg(1)} AS previous_day",
            f"{_lag_daily_avg(2)} AS day_before",
        ),
        "lagged-days",
    )
    curves = storage.store(
        fit_damped_curves(lagged_df.filter(is_training)), f"{output_dir}/curves"
    )
    examples = join_dimension(
        lagged_df.filter("previous_day IS NOT NULL"), curves, ["station_id"], "left"
    ).selectExpr(
        "*",
        *(f"coalesce({feature}, 0) AS {name}" for name, feature in FEATURES.items()),
    )
    model = fit_least_squares(
        examples.filter(is_training), list(FEATURES), "daily_avg - previous_day"
    )
    model.save(spark, f"{output_dir}/model.json")

    forecasts, error_metrics = storage.observe_metrics(
        examples.filter(f"NOT {is_training}").selectExpr(
            "station_id",
            "observed_date AS forecast_date",
            "daily_avg AS actual",
            "previous_day",
            f"previous_day + {model.score} AS forecast",
        ),
        "count(*) AS forecasts",
        "sqrt(avg(pow(forecast - actual, 2))) AS forecast_rmse",
        "sqrt(avg(pow(previous_day - actual, 2))) AS previous_day_rmse",
    )
    forecasts = storage.store(forecasts, f"{output_dir}/forecasts")
    storage.write_json(spark, f"{output_dir}/errors.json", error_metrics.get)
    logger.info("Forecast errors from %s on: %s", test_from, error_metrics.get)
    return forecasts


def _lag_daily_avg(days: int) -> str:
    return f"if(lag(day, {days}) OVER ({_DAY_WINDOW}) = day - {days}, lag(daily_avg, {days}) OVER ({_DAY_WINDOW}), NULL)"
