"""Date and time arithmetic on timestamps without a time zone.

Stations report in local standard time. Values are never converted to instants, so results do not
depend on the session time zone or daylight saving time.
"""

EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"

# Grouping columns for readings, and for mart rows with a valid month label.
YEAR_MONTH_FROM_READING = ("year(observed_at) AS year", "month(observed_at) AS month")
DATE_FROM_READING = "date(observed_at) AS observed_date"
YEAR_MONTH_FROM_LABEL = (
    "try_cast(substring(date_month, 1, 4) AS int) AS year",
    "try_cast(substring(date_month, 6, 2) AS int) AS month",
)

# Formats ``year`` and ``month`` as YYYY-MM. Add it after aggregating: grouping by integers is faster than by strings.
MONTH_LABEL = "format_string('%04d-%02d', year, month) AS date_month"


def is_month_label(text: str) -> str:
    """Check whether ``text`` is a valid ``YYYY-MM`` label."""
    return rf"({text} RLIKE r'\A[0-9]{{4}}-(0[1-9]|1[0-2])\z')"


def epoch_day(timestamp: str) -> str:
    """Return the number of days since 1970-01-01."""
    return f"unix_date(date({timestamp}))"


def epoch_hour(timestamp: str) -> str:
    """Return the number of wall-clock hours since 1970-01-01."""
    return f"({epoch_day(timestamp)} * 24L + hour({timestamp}))"


def hour_start(epoch_hours: str) -> str:
    """Convert an :func:`epoch_hour` value to the timestamp at the start of that hour."""
    return f"({EPOCH} + ({epoch_hours}) * INTERVAL 1 HOUR)"


def interval_to_hours(interval: str) -> str:
    """Convert a day-time interval to fractional hours."""
    return f"(double(CAST({interval} AS decimal(24, 6))) / 3600)"


def day_bitmask(date: str) -> str:
    """Return a bitmask with only the bit for this day of the month set. Combine masks with ``bit_or``."""
    return f"shiftleft(1L, day({date}) - 1)"


def find_missing_dates(dates: str) -> str:
    """Return the sorted dates missing from an array between its earliest and latest date."""
    return f"coalesce(array_except(sequence(array_min({dates}), array_max({dates})), {dates}), array())"
