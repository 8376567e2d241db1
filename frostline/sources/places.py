"""Read and validate manually maintained place lists."""

from pyspark.sql import DataFrame, SparkSession

from frostline.functions import csv_text, literal
from frostline.operators.csv_blocks import CsvColumn, extract_typed_values
from frostline.schemas import PLACE_COLUMNS
from frostline.sources.folders import read_folder

# Maps each output column to its required CSV header.
PLACE_LIST_COLUMNS = {
    "climate_id": CsvColumn(("id",)),
    "station_name": CsvColumn(("name",)),
    "feature_id": CsvColumn(("feature.id",)),
    "latitude": CsvColumn(("latitude",), csv_text.as_number),
    "longitude": CsvColumn(("longitude",), csv_text.as_number),
    "map": CsvColumn(("map",)),
}


def read_place_lists(spark: SparkSession, path: str) -> DataFrame:
    """Read one place list, or a folder of them, preserving leading zeros and dropping extra columns.

    An accepted list produces one row per line, with a null ``problem``. A rejected list produces one row
    with ``line_no`` 0, whose ``problem`` is ``empty``, ``broken`` or the first missing header.
    """
    required_headers = [
        literal(column.aliases[0]) for column in PLACE_LIST_COLUMNS.values()
    ]
    problem_expr = f"if(state = 'sound', get(array_except(array({', '.join(required_headers)}), header), 0), state)"
    blocks_df = read_folder(spark, path).selectExpr("*", f"{problem_expr} AS problem")
    accepted_df = extract_typed_values(
        blocks_df.filter("problem IS NULL"), ["file_name"], PLACE_LIST_COLUMNS
    )
    rejected_df = (
        blocks_df.filter("problem IS NOT NULL")
        .selectExpr("file_name", "0 AS line_no", "problem")
        .distinct()
    )
    return accepted_df.unionByName(rejected_df, allowMissingColumns=True).selectExpr(
        "file_name", "int(line_no) AS line_no", *PLACE_COLUMNS, "problem"
    )


def get_accepted_places(place_lists_df: DataFrame) -> DataFrame:
    """Return the places in the lists accepted by :func:`read_place_lists`."""
    return place_lists_df.filter("problem IS NULL").select(*PLACE_COLUMNS)


def get_rejected_lists(place_lists_df: DataFrame) -> DataFrame:
    """Return the ``file_name`` and ``problem`` of the lists rejected by :func:`read_place_lists`."""
    return place_lists_df.filter("problem IS NOT NULL").select("file_name", "problem")


def read_places(spark: SparkSession, path: str) -> DataFrame:
    """Read places, raising ``ValueError`` with the file name and reason if any list is rejected."""
    place_lists_df = read_place_lists(spark, path)
    first_rejected = get_rejected_lists(place_lists_df).orderBy("file_name").first()
    if first_rejected:
        raise ValueError(
            f"The place list {first_rejected.file_name} is empty, broken or lacks a header: {first_rejected.problem}"
        )
    return get_accepted_places(place_lists_df)
