"""Command-line interface: ``python -m frostline <command>``."""

import argparse
import json
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from frostline import queries
from frostline.frames import create_small_df
from frostline.operators.reports import REPORTS
from frostline.operators.requests import DEFAULT_YEARS
from frostline.plans.analyze import analyze
from frostline.plans.checks import folder_layouts, profile_folder
from frostline.plans.ingest import ingest_whole_years, landing_folder
from frostline.plans.runs import Workspace
from frostline.plans.transform import load_readings, get_mart_path
from frostline.plans.versions import MartVersions
from frostline.session import build_session
from frostline.sinks.exports import write_mart
from frostline.sources.places import read_places
from frostline.sources.services import HttpService, RecordedService
from frostline.sources.tables import read_table, read_tables, stream_table
from frostline.streaming.mart import keep_mart


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (the process arguments by default) and run the selected job."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("frostline").setLevel(logging.INFO)
    try:
        options.job(build_session(), options)
    except (ValueError, FileNotFoundError, FileExistsError) as exc:
        raise SystemExit(f"frostline: {exc}") from exc


def _run_command(spark: SparkSession, options: argparse.Namespace) -> None:
    result = _build_workspace(spark, options).extract_and_transform(
        options.station,
        options.year,
        options.extract_only,
        options.transform_only,
        options.run_dates,
    )
    if result:
        print(json.dumps(result.counts))


def _daily_command(spark: SparkSession, options: argparse.Namespace) -> None:
    _build_workspace(spark, options).run_days(options.run_dates).show(
        len(options.run_dates), truncate=False
    )


def _backfill_command(spark: SparkSession, options: argparse.Namespace) -> None:
    service = HttpService(
        options.url, f"{options.folder}/backfill_log", options.connections
    )
    stations_df = _create_stations_df(spark, options.stations)
    job_dir = options.folder
    ingest_whole_years(
        stations_df,
        options.years,
        job_dir,
        service,
        options.months,
        options.day,
        options.landing,
    ).show()


def _inspect_command(spark: SparkSession, options: argparse.Namespace) -> None:
    landing_dir = options.landing or landing_folder(options.folder)
    profile_folder(spark, landing_dir, options.folder)
    folder_layouts(spark, landing_dir).orderBy("files", ascending=False).show(
        truncate=80
    )


def _load_command(spark: SparkSession, options: argparse.Namespace) -> None:
    load_readings(spark, options.landing, options.output, pass_through=True)


def _as_of_command(spark: SparkSession, options: argparse.Namespace) -> None:
    _write_or_show(
        MartVersions(spark, f"{options.folder}/versions").as_of(options.date),
        options.output,
    )


def _analyze_command(spark: SparkSession, options: argparse.Namespace) -> None:
    reports_df = analyze(
        spark, options.mart or get_mart_path(options.folder), options.folder
    ).report_rows
    for name, report in REPORTS.items():
        print(name)
        report_df = (
            reports_df.filter(reports_df.report == name)
            .orderBy("row_no")
            .select("station_name", "period", "value")
        )
        report_df.toDF("station_name", report.period, report.figure).show(options.show)


def _refresh_command(spark: SparkSession, options: argparse.Namespace) -> None:
    station_map_df, places_df = read_tables(
        spark, options.data, "station_map", "places"
    )
    responses_df = stream_table(
        spark, options.log_in or options.data, "fetch_responses"
    )
    mart_df = keep_mart(
        responses_df, station_map_df, places_df, options.folder
    ).result()
    write_mart(mart_df, get_mart_path(options.folder))


def _query_command(spark: SparkSession, options: argparse.Namespace) -> None:
    _write_or_show(options.query(spark, options.data), options.output)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show()


def _create_stations_df(spark: SparkSession, station_ids: Sequence[int]) -> DataFrame:
    return create_small_df(
        spark, [(station_id,) for station_id in set(station_ids)], "station_id bigint"
    )


def _build_workspace(spark: SparkSession, options: argparse.Namespace) -> Workspace:
    """Build a workspace from the station, place and service options, falling back to the tables in ``--data``."""

    def read_fallback_table(name: str, alternative_flag: str) -> DataFrame:
        if options.data is None:
            raise ValueError(
                f"Give {alternative_flag}, or --data with the table {name}"
            )
        return read_table(spark, options.data, name)

    if options.place_list:
        places_df = read_places(spark, options.place_list)
        station_map_df = None
    else:
        places_df = read_fallback_table("places", "--place-list")
        station_map_df = read_fallback_table("station_map", "--place-list")
    workspace_kwargs = {
        "landing": options.landing,
        "mart": options.mart,
        "keep_versions": options.keep_versions,
    }
    if options.transform_only:
        return Workspace(options.folder, places_df, station_map_df, **workspace_kwargs)

    if options.url:
        log_path = (
            f"{options.folder}/fetch_responses.parquet"
            if options.job is _daily_command
            else None
        )
        service = HttpService(options.url, log_path, options.connections)
    else:
        service = RecordedService(read_fallback_table("fetch_responses", "--url"))
    if options.stations:
        stations_df = _create_stations_df(spark, options.stations)
    else:
        stations_df = (
            None
            if options.station
            else read_fallback_table("station_map", "--stations")
        )
    return Workspace(
        options.folder,
        places_df,
        station_map_df,
        service,
        stations_df,
        options.years,
        **workspace_kwargs,
    )


def _build_parser() -> argparse.ArgumentParser:
    folder_args = argparse.ArgumentParser(add_help=False)
    folder_args.add_argument(
        "folder",
        help="job folder that holds the landed files, the mart and the reports",
    )

    landing_args = argparse.ArgumentParser(add_help=False, parents=[folder_args])
    landing_args.add_argument(
        "--landing", help="folder of the extract files, if not in the job folder"
    )

    download_args = argparse.ArgumentParser(add_help=False, parents=[landing_args])
    download_args.add_argument(
        "--connections", type=int, default=8, help="most downloads at a time"
    )
    download_args.add_argument("--years", type=int, nargs="+", default=DEFAULT_YEARS)

    output_args = argparse.ArgumentParser(add_help=False)
    output_args.add_argument(
        "--output",
        help="write the result to this new Parquet table instead of printing its start",
    )

    input_args = argparse.ArgumentParser(add_help=False, parents=[download_args])
    input_args.add_argument(
        "--mart", help="where the CSV mart goes, if not in the job folder"
    )
    input_args.add_argument(
        "--data", help="folder with the tables station_map, places and fetch_responses"
    )
    input_args.add_argument(
        "--url", help="download from this service instead of replaying fetch_responses"
    )
    input_args.add_argument(
        "--stations",
        type=int,
        nargs="+",
        help="download these instead of all in station_map",
    )
    input_args.add_argument(
        "--place-list",
        help="CSV of places to pair with every station, instead of the station map",
    )
    input_args.add_argument(
        "--run-dates",
        type=date.fromisoformat,
        nargs="+",
        default=[date.today()],
        metavar="DATE",
    )

    parser = argparse.ArgumentParser(
        prog="frostline", description="Weather-station data jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    run_parser = subparsers.add_parser(
        "run", parents=[input_args], help="land extracts, then rebuild the mart"
    )
    run_parser.add_argument("--station", help="download only this station")
    run_parser.add_argument("--year", help="download only this year")
    stage_group = run_parser.add_mutually_exclusive_group()
    stage_group.add_argument("--extract-only", action="store_true")
    stage_group.add_argument("--transform-only", action="store_true")
    run_parser.set_defaults(job=_run_command, keep_versions=False)

    daily_parser = subparsers.add_parser(
        "daily",
        parents=[input_args],
        help="extract, rebuild the mart if anything landed, report",
    )
    daily_parser.add_argument(
        "--keep-versions",
        action="store_true",
        help="keep every version of the monthly figures",
    )
    daily_parser.set_defaults(job=_daily_command, station=None, transform_only=False)

    backfill_parser = subparsers.add_parser(
        "backfill",
        parents=[download_args],
        help="land whole years, one request per month",
    )
    backfill_parser.add_argument("--url", required=True, help="the download service")
    backfill_parser.add_argument("--stations", type=int, nargs="+", required=True)
    backfill_parser.add_argument("--months", type=int, nargs="+", default=range(1, 13))
    backfill_parser.add_argument("--day", type=int, default=1)
    backfill_parser.set_defaults(job=_backfill_command)

    inspect_parser = subparsers.add_parser(
        "inspect",
        parents=[landing_args],
        help="profile the landed files and list their layouts",
    )
    inspect_parser.set_defaults(job=_inspect_command)

    load_parser = subparsers.add_parser(
        "load", help="store the landed files as one table with all their columns"
    )
    load_parser.add_argument("landing", help="folder of the extract files")
    load_parser.add_argument("output", help="Parquet table to write")
    load_parser.set_defaults(job=_load_command)

    as_of_parser = subparsers.add_parser(
        "as-of",
        parents=[folder_args, output_args],
        help="give the monthly figures after a past run",
    )
    as_of_parser.add_argument("date", type=date.fromisoformat)
    as_of_parser.set_defaults(job=_as_of_command)

    analyze_parser = subparsers.add_parser(
        "analyze",
        parents=[folder_args],
        help="load the mart as a table and save the reports",
    )
    analyze_parser.add_argument(
        "--mart", help="CSV export to read instead of the job folder's"
    )
    analyze_parser.add_argument(
        "--show", type=int, default=10, help="rows of each report to print"
    )
    analyze_parser.set_defaults(job=_analyze_command)

    refresh_parser = subparsers.add_parser(
        "refresh",
        parents=[folder_args],
        help="update a mart from newly logged downloads alone",
    )
    refresh_parser.add_argument(
        "--data", required=True, help="folder with the tables station_map and places"
    )
    refresh_parser.add_argument(
        "--log-in", help="folder with the table fetch_responses, if not the same"
    )
    refresh_parser.set_defaults(job=_refresh_command)

    query_subparsers = subparsers.add_parser(
        "query", help="run a ready-made query"
    ).add_subparsers(required=True, metavar="NAME")
    for name, query_fn in queries.get_queries_by_name().items():
        query_parser = query_subparsers.add_parser(
            name,
            parents=[output_args],
            help=query_fn.__doc__,
            description=query_fn.__doc__,
        )
        query_parser.add_argument("data", help="data folder")
        query_parser.set_defaults(job=_query_command, query=query_fn)
    return parser
