"""Helpers for creating and validating DataFrames."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a few Python rows, with size statistics available to the query planner."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def require_columns(
    df: DataFrame, required_columns: Iterable[str], description: str
) -> DataFrame:
    """Return ``df``, or raise ``ValueError`` naming the first missing column. Does not trigger a Spark job."""
    actual_columns = df.columns
    for column in required_columns:
        if column not in actual_columns:
            raise ValueError(
                f"{description} lacks the column '{column}'; it has {actual_columns}"
            )
    return df
