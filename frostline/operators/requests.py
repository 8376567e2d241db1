"""Build download requests, define the retry policy, and resolve request status from the attempt log."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from frostline.functions import exprs, literal
from frostline.functions.names import EXTRACT_KEY
from frostline.schemas import EXTRACT, REQUEST_KEY

DEFAULT_YEARS = (2023, 2024)
DEFAULT_BASE_URL = "https://stations.example/bulk"

# Query string that requests hourly CSV data for a station, year, month and day.
_QUERY_TEMPLATE = "?format=csv&stationID=%s&Year=%s&Month=%s&Day=%s&time=LST&timeframe=1&submit=Download%%2BData"

SUCCESS_STATUSES = range(200, 400)
IS_SUCCESS = f"coalesce(http_status BETWEEN {SUCCESS_STATUSES[0]} AND {SUCCESS_STATUSES[-1]}, false)"


@dataclass(frozen=True)
class RetryPolicy:
    """Retry policy with exponential backoff. The delay doubles after each failure."""

    max_attempts: int = 3
    first_wait_seconds: int = 2

    @property
    def waits(self) -> list[int]:
        """Backoff delay in seconds before each attempt."""
        return [
            0,
            *(
                self.first_wait_seconds * 2**retry
                for retry in range(self.max_attempts - 1)
            ),
        ]

    @property
    def counted(self) -> str:
        """SQL predicate matching logged attempts within this policy's attempt limit."""
        return f"(attempt BETWEEN 1 AND {self.max_attempts})"


DEFAULT_RETRY_POLICY = RetryPolicy()


def request_url_expr(base_url: str) -> str:
    """Return a SQL expression that builds the URL from ``station_id``, ``data_year``, ``month`` and ``day``."""
    format_args = "url_encode(string(station_id)), data_year, month, day"
    return f"concat({literal(base_url)}, format_string({literal(_QUERY_TEMPLATE)}, {format_args}))"


def build_request_manifest(
    stations: DataFrame,
    years: Sequence[int] = DEFAULT_YEARS,
    months: Sequence[int] = (1,),
    day: int = 1,
    base_url: str = DEFAULT_BASE_URL,
) -> DataFrame:
    """Expand a list of distinct stations into one request per station, year and month."""
    if not (set(months) <= set(range(1, 13)) and 1 <= day <= 31):
        raise ValueError(
            f"Months run from 1 to 12 and days from 1 to 31, unlike {list(months)} and {day}"
        )

    def explode_expr(values: Sequence[int]) -> str:
        return f"explode(CAST(array({', '.join(str(int(value)) for value in dict.fromkeys(values))}) AS array<int>))"

    return stations.selectExpr(
        "station_id",
        f"{explode_expr(years)} AS data_year",
        f"{explode_expr(months)} AS month",
        f"{int(day)} AS day",
    ).selectExpr(
        "*", f"{EXTRACT_KEY} AS extract_key", f"{request_url_expr(base_url)} AS url"
    )


def get_request_key_columns(log: DataFrame) -> list[str]:
    """Return the key columns of a request. A log without ``month`` has one request per extract and run."""
    return [*REQUEST_KEY, "month"] if "month" in log.columns else list(REQUEST_KEY)


def expand_by_run_date(manifest: DataFrame, run_dates: Sequence[date]) -> DataFrame:
    """Repeat the requests in ``manifest`` for each run date."""
    date_literals = ", ".join(f"'{run_date.isoformat()}'" for run_date in run_dates)
    return manifest.selectExpr(
        f"explode(CAST(array({date_literals}) AS array<date>)) AS run_date", "*"
    )


def get_run_dates(log: DataFrame) -> list[date]:
    """Return the log's distinct run dates in ascending order. There is at most one per calendar day."""
    return sorted(row.run_date for row in log.select("run_date").distinct().collect())


def resolve_requests(
    requests: DataFrame, attempts: DataFrame, policy: RetryPolicy = DEFAULT_RETRY_POLICY
) -> DataFrame:
    """Reduce the ``attempts`` made for ``requests`` to one result per request.

    The result comes from the first successful attempt, regardless of its body, or else the last allowed attempt.
    An attempt with no log row counts as failed. Returns ``status`` (``ok`` or ``failed``), ``attempts``,
    ``waited_seconds``, the selected attempt's ``http_status`` and ``error_text``, and ``body`` on success.
    """
    max_attempts = policy.max_attempts
    key_cols = get_request_key_columns(attempts)
    terminal_attempts = attempts.filter(
        f"{policy.counted} AND ({IS_SUCCESS} OR attempt = {max_attempts})"
    ).selectExpr(
        *key_cols,
        "attempt",
        "http_status",
        "error_text",
        f"if({IS_SUCCESS}, body, NULL) AS body",
    )
    # Add a sentinel row per request, numbered past the last attempt, so requests with no response are retained.
    sentinel_rows = requests.selectExpr(*key_cols, f"{max_attempts + 1} AS attempt")
    cumulative_waits = ", ".join(
        str(sum(policy.waits[:attempt])) for attempt in range(1, max_attempts + 1)
    )
    return (
        terminal_attempts.unionByName(sentinel_rows, allowMissingColumns=True)
        .groupBy(*key_cols)
        .agg(
            *exprs(
                "min_by(struct(attempt, http_status, error_text, body), attempt) AS answer",
                f"bool_or(attempt > {max_attempts}) AS requested",
            )
        )
        .filter("requested")
        .selectExpr(
            *key_cols, "answer.*", f"least(answer.attempt, {max_attempts}) AS attempts"
        )
        .selectExpr(
            *key_cols,
            f"if({IS_SUCCESS}, 'ok', 'failed') AS status",
            "attempts",
            f"element_at(array({cumulative_waits}), attempts) AS waited_seconds",
            "http_status",
            "error_text",
            "body",
        )
    )


def get_retryable_requests(
    requests: DataFrame, log: DataFrame, policy: RetryPolicy = DEFAULT_RETRY_POLICY
) -> DataFrame:
    """Return the ``requests`` with no success in ``log`` and attempts left, listing those attempts in ``unused``."""
    progress = log.filter(policy.counted).groupBy(*get_request_key_columns(log))
    progress = progress.agg(
        *exprs("collect_set(attempt) AS used", f"bool_or({IS_SUCCESS}) AS succeeded")
    )
    return _filter_pending(
        requests.join(progress, get_request_key_columns(log), "left"), policy
    ).select(*requests.columns, "unused")


def get_pending_requests(
    manifest: DataFrame, log: DataFrame, policy: RetryPolicy = DEFAULT_RETRY_POLICY
) -> DataFrame:
    """Return the requests in ``manifest`` that neither succeeded nor exhausted their retries in the latest run.

    Adds ``attempts_used``, ``next_attempt`` and ``last_success_run``, the most recent earlier run that succeeded.
    """
    progress = (
        log.withColumn("stopped_run", log.selectExpr("max(run_date)").scalar())
        .filter(policy.counted)
        .groupBy(*EXTRACT)
        .agg(
            *exprs(
                "collect_set(if(run_date = stopped_run, attempt, NULL)) AS used",
                f"bool_or(run_date = stopped_run AND {IS_SUCCESS}) AS succeeded",
                f"max(if(run_date < stopped_run AND {IS_SUCCESS}, run_date, NULL)) AS last_success_run",
            )
        )
    )
    return _filter_pending(
        manifest.join(progress, list(EXTRACT), "left"), policy
    ).selectExpr(
        *manifest.columns,
        f"{policy.max_attempts} - size(unused) AS attempts_used",
        "array_min(unused) AS next_attempt",
        "last_success_run",
    )


def _filter_pending(progress: DataFrame, policy: RetryPolicy) -> DataFrame:
    unused_expr = f"array_except(sequence(1, {policy.max_attempts}), coalesce(used, array())) AS unused"
    return progress.selectExpr("*", unused_expr).filter(
        "succeeded IS NOT TRUE AND size(unused) > 0"
    )
