"""Each station's seasonal temperature curve: a constant level plus one annual harmonic."""

from pyspark.sql import DataFrame

from frostline.functions import exprs, numbers

_ANGLE = "2 * pi() * dayofyear({date}) / 365.25"


def fit_curves(daily: DataFrame, damping: float = 0.0) -> DataFrame:
    """Fit ``level + cos_term * cos w + sin_term * sin w`` to each station's daily means by least squares.

    Also returns ``days``, a bit mask of the calendar ``months`` covered, ``amplitude`` and ``rmse``.
    The solution is closed-form in the covariances. ``damping`` is a ridge penalty that shrinks the
    amplitude, which keeps the fit stable for a station that covers only a few weeks of the year.
    """
    angle = _ANGLE.format(date="observed_date")
    determinant = "(cc * ss - cs * cs)"
    # Sum the squared residuals directly: deriving them from the covariances loses precision on a close fit.
    residual_sum_squares = numbers.array_sum(
        "points",
        "pow(item.daily_avg - level - cos_term * item.c - sin_term * item.s, 2)",
    )
    return (
        daily.selectExpr("*", f"cos({angle}) AS c", f"sin({angle}) AS s")
        .groupBy("station_id")
        .agg(
            *exprs(
                "count(*) AS days",
                "bit_or(shiftleft(1L, month(observed_date))) AS months",
                "struct(avg(daily_avg) AS y, avg(c) AS c, avg(s) AS s) AS means",
                f"var_pop(c) + {damping} AS cc",
                f"var_pop(s) + {damping} AS ss",
                "covar_pop(c, s) AS cs",
                "covar_pop(c, daily_avg) AS cy",
                "covar_pop(s, daily_avg) AS sy",
                "collect_list(struct(daily_avg, c, s)) AS points",
            )
        )
        .selectExpr(
            "*",
            f"try_divide(cy * ss - sy * cs, {determinant}) AS cos_term",
            f"try_divide(sy * cc - cy * cs, {determinant}) AS sin_term",
        )
        .selectExpr("*", "means.y - cos_term * means.c - sin_term * means.s AS level")
        .selectExpr(
            "station_id",
            "days",
            "months",
            "level",
            "cos_term",
            "sin_term",
            "hypot(cos_term, sin_term) AS amplitude",
            f"sqrt({residual_sum_squares} / days) AS rmse",
        )
    )


def fit_damped_curves(daily: DataFrame) -> DataFrame:
    """Return a ``curve`` for every station, even one with sparse data, for use in :func:`expected`."""
    curves = fit_curves(daily, damping=0.01)
    return curves.selectExpr(
        "station_id", "struct(level, cos_term, sin_term, months) AS curve"
    )


def expected(date: str) -> str:
    """Return a SQL expression for the value of the row's ``curve`` on ``date``."""
    angle = _ANGLE.format(date=date)
    return (
        f"(curve.level + curve.cos_term * cos({angle}) + curve.sin_term * sin({angle}))"
    )


def is_covered(date: str) -> str:
    """Return a SQL predicate: the row's ``curve`` was fitted on the calendar month of ``date``, not extrapolated."""
    return f"(bit_get(curve.months, month({date})) <=> 1)"
