"""SQL expressions for temperature validation, summary statistics, outlier detection and rounding."""

# Plausible range of air temperatures on Earth, in degrees Celsius.
COLDEST, HOTTEST = -90, 60

# Outlier threshold, in sample standard deviations from the centre.
DEFAULT_SIGMAS = 3.0

# Floating-point sums vary slightly with row order. This relative tolerance ensures that a value
# exactly on the threshold is not flagged as an outlier, regardless of partitioning.
BOUND_TOLERANCE = 1e-12


def is_finite(value: str) -> str:
    """Check that ``value`` is not null, NaN or infinite. The comparisons are pushed down to the Parquet scan."""
    return f"({value} > double('-inf') AND {value} < double('inf'))"


def finite_or_null(value: str) -> str:
    """Return ``value`` if it is finite, otherwise null."""
    return f"if({is_finite(value)}, {value}, NULL)"


def is_plausible_temperature(temperature: str) -> str:
    """Check whether ``temperature`` is within the plausible range for a working sensor."""
    return f"({temperature} >= {COLDEST} AND {temperature} <= {HOTTEST})"


def clamp(value: str, low: str, high: str) -> str:
    """Clamp ``value`` to the range from ``low`` to ``high``."""
    return f"least(greatest({value}, {low}), {high})"


def mean(value: str) -> str:
    """Aggregate to the mean, clamped to the minimum and maximum to guard against rounding error."""
    return clamp(f"avg({value})", f"min({value})", f"max({value})")


def outlier_bounds(
    centre: str, stddev: str, sigmas: float = DEFAULT_SIGMAS
) -> tuple[str, str]:
    """Return the outlier thresholds as ``lower_bound`` and ``upper_bound`` columns."""
    return (
        f"{centre} - {sigmas}D * {stddev} AS lower_bound",
        f"{centre} + {sigmas}D * {stddev} AS upper_bound",
    )


def is_outlier(
    value: str, centre: str, stddev: str, sigmas: float = DEFAULT_SIGMAS
) -> str:
    """Check whether ``value`` is strictly outside the outlier bounds; return null if ``stddev`` is null."""
    return f"(abs({value} - {centre}) > {sigmas * (1 + BOUND_TOLERANCE)}D * {stddev})"


def sorted_median(values: str) -> str:
    """Return the median of a sorted array (the mean of the middle two if its size is even), or null if empty."""
    return f"((get({values}, int((size({values}) - 1) div 2)) + get({values}, int(size({values}) div 2))) / 2)"


def array_sum(values: str, term: str = "item") -> str:
    """Sum the expression ``term`` over an array. ``term`` refers to the current element as ``item``."""
    return f"aggregate({values}, 0D, (total, item) -> total + {term})"


def round_for_comparison(value: str) -> str:
    """Round to six decimals so that floating-point error does not affect threshold checks or ties."""
    return f"(rint(({value}) * 1e6) / 1e6)"


def round_for_report(value: str) -> str:
    """Round half away from zero to two decimals, first rounding to nine to remove floating-point error."""
    return f"round(round({value}, 9), 2)"
