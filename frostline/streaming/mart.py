"""Streaming jobs that update monthly aggregates as files and downloads arrive."""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from frostline import storage
from frostline.concurrency import run_concurrently
from frostline.functions import exprs
from frostline.functions.calendar import MONTH_LABEL
from frostline.operators.csv_blocks import parse_csv_texts
from frostline.operators.enrich import keyed_mart
from frostline.operators.extracts import decode_readings
from frostline.operators.files import file_tallies, validate_files, skipped_files
from frostline.operators.requests import DEFAULT_RETRY_POLICY, IS_SUCCESS, RetryPolicy
from frostline.operators.rollup import (
    MERGE_AGGS,
    MEAN_FROM_PARTIALS,
    compute_monthly_partials,
)
from frostline.plans.incremental import upsert_station_partials
from frostline.schemas import EXTRACT, MART_TYPES, MONTHLY_METRIC_COLUMNS
from frostline.session import DEFAULT_SPARK_CONF, defaults
from frostline.sinks.upserts import UpsertTable
from frostline.sources.folders import (
    MAX_WHOLE_FILE_BYTES,
    read_empty_files,
    summarize_file_batch,
    stream_folder,
)
from frostline.streaming.jobs import StreamJob, start_foreach_batch

# By default, Spark launches one listing task per file in a batch and reads only a few files per task.
_FILE_LISTING_CONF = {
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    "spark.sql.files.openCostInBytes": DEFAULT_SPARK_CONF[
        "spark.sql.files.openCostInBytes"
    ],
}

_FILE_ROLLUP_SCHEMA = """
    station_id string, year int, month int, date_month string, files bigint, readings bigint,
    temperature_celsius_sum double, temperature_celsius_avg double,
    temperature_celsius_min double, temperature_celsius_max double"""
_SKIPPED_FILES_SCHEMA = "file_name string, verdict string"
_EXTRACTS_SCHEMA = """
    station_id bigint, data_year int, version bigint, body string, year int, month int, readings bigint,
    temperature_celsius_sum double, temperature_celsius_min double, temperature_celsius_max double"""
_KEYED_MART_SCHEMA = ", ".join(
    [
        "station_id bigint",
        *(f"{name} {data_type}" for name, data_type in MART_TYPES.items()),
    ]
)


def start_file_rollup_stream(
    spark: SparkSession,
    landing_dir: str,
    folder: str,
    every: str | None = None,
    whole_file_bytes: int = MAX_WHOLE_FILE_BYTES,
) -> StreamJob:
    """Stream ``landing_dir`` and merge each new file exactly once into the monthly aggregates per station.

    Invalid files never fail the stream; :func:`read_skipped_files` lists them with their validation results.
    Spark does not stream zero-byte files, so those are recorded once, when the job starts.
    """
    rollup_table = UpsertTable(
        spark,
        f"{folder}/table",
        ("station_id", "year", "month"),
        StructType.fromDDL(_FILE_ROLLUP_SCHEMA),
    )
    skipped_table = _open_skipped_files_table(spark, folder)

    def process_batch(
        batch_df: DataFrame, batch_id: int, materialize: storage.Materializer
    ) -> None:
        partials_df = summarize_file_batch(
            batch_df, landing_dir, file_tallies, materialize
        )
        updates_df = partials_df.filter("readings > 0").selectExpr("*", "1L AS files")
        merged_df = (
            rollup_table.read(updates_df.select(*rollup_table.keys))
            .unionByName(updates_df, allowMissingColumns=True)
            .groupBy(*rollup_table.keys)
            .agg(*exprs("sum(files) AS files", *MERGE_AGGS))
            .selectExpr("*", MONTH_LABEL, MEAN_FROM_PARTIALS)
        )
        run_concurrently(
            spark,
            lambda: rollup_table.apply(batch_id, merged_df),
            lambda: skipped_table.apply(batch_id, skipped_files(partials_df)),
        )

    empty_files_df = validate_files(read_empty_files(spark, landing_dir))
    storage.store(
        empty_files_df.select("file_name", "verdict"), f"{folder}/empty_files"
    )
    stream_df = stream_folder(spark, landing_dir, whole_file_bytes=whole_file_bytes)
    output_columns = [
        "station_id",
        "date_month",
        "files",
        "readings",
        *MONTHLY_METRIC_COLUMNS,
    ]
    with ExitStack() as stack:
        stack.enter_context(defaults(spark, _FILE_LISTING_CONF))
        query = start_foreach_batch(stream_df, process_batch, folder, every)
        return StreamJob(
            [query],
            lambda: rollup_table.read().select(*output_columns),
            stack.pop_all(),
        )


def read_skipped_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``file_name`` and ``verdict`` of the files skipped by :func:`start_file_rollup_stream`."""
    empty_files_df = storage.read_parquet_or_empty(
        spark, f"{folder}/empty_files", _SKIPPED_FILES_SCHEMA
    )
    return _open_skipped_files_table(spark, folder).read().unionByName(empty_files_df)


def _open_skipped_files_table(spark: SparkSession, folder: str) -> UpsertTable:
    return UpsertTable(
        spark,
        f"{folder}/skipped_files",
        ("file_name",),
        StructType.fromDDL(_SKIPPED_FILES_SCHEMA),
    )


def keep_mart(
    responses_df: DataFrame,
    station_map: DataFrame,
    places: DataFrame,
    folder: str,
    policy: RetryPolicy = DEFAULT_RETRY_POLICY,
    every: str | None = None,
) -> StreamJob:
    """Incrementally update the keyed mart from logged downloads, matching a full rebuild for any arrival order.

    A download replaces its extract rather than appending to it, so a running aggregate cannot be used.
    ``<folder>/extracts`` stores the latest version of each extract, as one row with its ``body`` and one
    partial aggregate per month. Stations affected by a batch are rebuilt from those partials: months
    missing from the new version are deleted, and year-over-year changes for later years are recomputed.
    """
    spark = responses_df.sparkSession
    # Later runs take precedence; within a run, the first successful attempt wins.
    downloads_df = responses_df.filter(f"{policy.counted} AND {IS_SUCCESS}").selectExpr(
        *EXTRACT,
        f"unix_date(run_date) * {policy.max_attempts + 1}L - attempt AS version",
        "body",
    )
    extracts_table = UpsertTable(
        spark, f"{folder}/extracts", EXTRACT, StructType.fromDDL(_EXTRACTS_SCHEMA)
    )
    mart_table = UpsertTable(
        spark,
        f"{folder}/table",
        ("station_id",),
        StructType.fromDDL(_KEYED_MART_SCHEMA),
    )

    def process_batch(
        batch_df: DataFrame, batch_id: int, materialize: storage.Materializer
    ) -> None:
        latest_df = materialize(
            parse_csv_texts(batch_df, "body")
            .filter("size(lines) > 0")
            .groupBy(*EXTRACT)
            .agg(*exprs("max(version) AS version", "max_by(body, version) AS body"))
        )
        keys = [*EXTRACT, "version"]
        partials_df = compute_monthly_partials(
            decode_readings(
                parse_csv_texts(latest_df, "body"), keys, ["temperature_celsius"]
            ),
            keys,
        )
        updates_df = materialize(
            latest_df.unionByName(partials_df, allowMissingColumns=True)
        )
        affected_stations_df, monthly_df = upsert_station_partials(
            extracts_table, batch_id, updates_df, "version"
        )
        mart_table.apply(
            batch_id,
            keyed_mart(monthly_df, station_map, places),
            cleared=affected_stations_df,
        )

    return StreamJob(
        [start_foreach_batch(downloads_df, process_batch, folder, every)],
        mart_table.read,
    )
