"""Queries over landed files and place lists, which a data folder stores as tables of file names and contents."""

from pyspark.sql import DataFrame, SparkSession

from frostline.operators import files
from frostline.operators.csv_blocks import count_missing_values, parse_csv_texts
from frostline.plans import checks, transform
from frostline.queries.inputs import unpack_files
from frostline.sources.places import read_place_lists
from frostline.sources.tables import read_table
from frostline.storage import new_temp_path


def load_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all valid extract files into one typed table, regardless of header layout."""
    return transform.load_readings(
        spark,
        unpack_files(spark, data_dir, "raw_files"),
        new_temp_path(spark, "readings"),
    )


def pass_through_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the columns outside the readings schema, such as flags, keeping each value with its row's reading."""
    landing_dir = unpack_files(spark, data_dir, "raw_files")
    return transform.load_readings(
        spark, landing_dir, new_temp_path(spark, "readings"), pass_through=True
    ).selectExpr(
        "file_name",
        "int(line_no) AS line_no",
        "explode(other_columns) AS (column_name, value)",
        "observed_at",
        "temperature_celsius",
    )


def load_place_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of the manually maintained place lists, and the reason for each rejected list."""
    return read_place_lists(spark, unpack_files(spark, data_dir, "place_files"))


def screen_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a validation status for every file so that none is silently dropped, and quarantine rejected files."""
    return checks.quarantine_files(
        _load_raw_blocks(spark, data_dir), new_temp_path(spark, "screening")
    )


def quarantine_bad_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unparseable timestamps and temperatures with their file and line number, and quarantine those rows."""
    return checks.quarantine_lines(
        _load_raw_blocks(spark, data_dir), new_temp_path(spark, "screening")
    )


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the CSV header layouts in the landing folder, with the time and temperature column of each."""
    return files.summarize_header_layouts(_load_raw_blocks(spark, data_dir))


def file_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per file and column, using each file's own header."""
    return count_missing_values(
        files.filter_valid_extracts(_load_raw_blocks(spark, data_dir)), ["file_name"]
    )


def profile_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute data quality metrics for every valid extract file, including manually added files."""
    profile = checks.profile_folder(
        spark,
        unpack_files(spark, data_dir, "raw_files"),
        new_temp_path(spark, "profile"),
    )
    return profile.select(
        "file_name",
        "record_count",
        "null_cells",
        "missing_days",
        "temperature_outliers",
    )


def _load_raw_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_csv_texts(read_table(spark, data_dir, "raw_files"))
