"""Parse and count the free-text weather conditions in readings."""

from pyspark.sql import DataFrame

from frostline.functions import exprs
from frostline.operators.joins import join_dimension
from frostline.operators.readings import filter_timestamped


def compute_weather_frequencies(readings: DataFrame) -> DataFrame:
    """Count each condition per station and calendar month, and its share of the readings that report any condition.

    Identical strings are aggregated before splitting, so each is parsed only once per station and month.
    """
    month_keys = ["station_id", "month"]
    conditions_expr = "array_remove(array_distinct(transform(split(weather, ','), piece -> lower(trim(piece)))), '')"
    text_counts = (
        filter_timestamped(readings)
        .filter("btrim(weather, ' ,') != ''")
        .groupBy(*exprs("station_id", "month(observed_at) AS month", "weather"))
        .agg(*exprs("count(*) AS n"))
    )
    condition_counts = (
        text_counts.selectExpr(
            *month_keys, "n", f"explode({conditions_expr}) AS condition"
        )
        .groupBy(*month_keys, "condition")
        .agg(*exprs("sum(n) AS reports"))
    )
    totals = text_counts.groupBy(*month_keys).agg(*exprs("sum(n) AS total"))
    counts_with_totals = join_dimension(condition_counts, totals, month_keys, salts=16)
    return counts_with_totals.selectExpr(
        *month_keys, "condition", "reports", "reports / total AS share"
    )
