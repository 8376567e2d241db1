"""Queries over download requests, payloads and the download service's response log."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from frostline.operators import payloads, requests
from frostline.operators.csv_blocks import parse_csv_texts
from frostline.operators.extracts import decode_readings
from frostline.plans import ingest
from frostline.plans.versions import MartVersions
from frostline.schemas import EXTRACT, REQUEST_KEY
from frostline.sources.services import RecordedService
from frostline.sources.tables import read_table, read_tables
from frostline.storage import new_temp_path, store


def request_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one download request per listed station and year."""
    return _build_manifest(spark, data_dir).drop("day")


def fetch_with_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged request's final status, attempt count and total backoff under the retry policy."""
    fetch_log = read_table(spark, data_dir, "fetch_responses")
    fetched = ingest.fetch(
        fetch_log.select(*REQUEST_KEY),
        RecordedService(fetch_log),
        new_temp_path(spark, "fetched"),
    ).results
    return fetched.selectExpr(
        "* EXCEPT (body, outcome, record_count)",
        "bigint(octet_length(body)) AS body_bytes",
    )


def decode_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the payloads of all runs into typed readings, using each payload's own header."""
    blocks = parse_csv_texts(
        payloads.first_payloads(read_table(spark, data_dir, "fetch_responses")), "body"
    )
    measure_cols = [
        "temperature_celsius",
        "dew_point_celsius",
        "humidity_pct",
        "weather",
    ]
    readings = decode_readings(blocks, REQUEST_KEY, measure_cols)
    return readings.selectExpr(
        *REQUEST_KEY, "int(line_no) AS line_no", "observed_at", *measure_cols
    )


def ingest_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingestion job over all logged runs and return quality metrics for each extract's final landed version."""
    stations, fetch_log = read_tables(spark, data_dir, "station_map", "fetch_responses")
    profile = ingest.ingest(
        stations,
        requests.DEFAULT_YEARS,
        new_temp_path(spark, "ingest"),
        RecordedService(fetch_log),
        requests.get_run_dates(fetch_log),
    )
    return profile.select(
        *EXTRACT,
        "run_date",
        "record_count",
        "null_cells",
        "missing_days",
        "temperature_outliers",
    )


def track_run_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's data quality warnings for its landed extracts, marked as new, open or resolved."""
    fetch_log = read_table(spark, data_dir, "fetch_responses")
    folder = new_temp_path(spark, "ingest")
    ingest.ingest_requests(
        _build_manifest(spark, data_dir),
        folder,
        RecordedService(fetch_log),
        requests.get_run_dates(fetch_log),
    )
    return ingest.read_findings(spark, folder)


def mart_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of each station-month's metrics over the logged runs, with validity dates."""
    fetch_log = read_table(spark, data_dir, "fetch_responses")
    folder = new_temp_path(spark, "versions")
    run_dates = requests.get_run_dates(fetch_log)
    versions = MartVersions(spark, folder)
    run_requests = requests.expand_by_run_date(
        _build_manifest(spark, data_dir), run_dates
    )
    fetched = ingest.fetch(
        run_requests, RecordedService(fetch_log), f"{folder}/fetched"
    )
    versions.extend(
        payloads.whole_extracts(fetched.results), max(run_dates, default=date.today())
    )
    return versions.read()


def resume_stopped_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest run's pending requests, storing them as a manifest for ``ingest_requests``."""
    fetch_log = read_table(spark, data_dir, "fetch_responses")
    pending = requests.get_pending_requests(_build_manifest(spark, data_dir), fetch_log)
    stored = store(pending, new_temp_path(spark, "remaining-requests"))
    return stored.select(*EXTRACT, "attempts_used", "next_attempt", "last_success_run")


def extract_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per run, which expected extracts landed, why the others did not, and each landed extract's freshness."""
    fetch_log = read_table(spark, data_dir, "fetch_responses")
    return payloads.extract_coverage(
        payloads.run_outcomes(_build_manifest(spark, data_dir), fetch_log)
    )


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per run, whether enough data landed to rebuild the mart."""
    fetch_log = read_table(spark, data_dir, "fetch_responses")
    return payloads.quality_gate(
        fetch_log, payloads.run_outcomes(_build_manifest(spark, data_dir), fetch_log)
    )


def _build_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.build_request_manifest(read_table(spark, data_dir, "station_map"))
