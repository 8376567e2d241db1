"""Helpers for building small test tables and comparing results."""

import json
import math
from collections.abc import Iterable, Mapping
from datetime import date, datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from frostline.schemas import TABLE_SCHEMAS

NAN, INF = math.nan, math.inf
ts = datetime.fromisoformat


def make_arrow_table(table_name: str, records: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table from ``records`` using the named table's schema. Missing fields are null."""
    return pa.Table.from_pylist(
        list(records), to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table_name]))
    )


def table(
    spark: SparkSession, table_name: str, records: Iterable[Mapping]
) -> DataFrame:
    df = spark.createDataFrame(
        make_arrow_table(table_name, records),
        StructType.fromDDL(TABLE_SCHEMAS[table_name]),
    )
    return df.withColumnRenamed("map_sheet", "map")


def add_parquet_file(
    data_dir: Path, table_name: str, records: Iterable[Mapping]
) -> None:
    """Append one Parquet part file to the named table in ``data_dir``."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, records),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def make_reading(
    station: int, time: str | datetime | None, temperature: float | None, **others
) -> dict:
    """Build an ``observations`` row. ``data_year`` and ``received_at`` derive from ``time`` unless set in ``others``."""
    observed_at = ts(time) if isinstance(time, str) else time
    received_at = observed_at or ts("2023-01-01")
    return {
        "station_id": station,
        "data_year": received_at.year,
        "observed_at": observed_at,
        "temperature_celsius": temperature,
        "received_at": received_at,
    } | others


def answer(station: int, run_date: date, body: str | None, **others) -> dict:
    """Build a ``fetch_responses`` row for a successful first attempt for 2023. ``others`` overrides the defaults."""
    request = {
        "station_id": station,
        "data_year": 2023,
        "run_date": run_date,
        "attempt": 1,
    }
    return request | {"http_status": 200, "body": body} | others


def stations(spark: SparkSession, *station_ids: int) -> DataFrame:
    return table(
        spark, "station_map", [{"station_id": station} for station in station_ids]
    )


def read_file_texts(directory: Path) -> dict[str, str]:
    """Return the contents of each file in ``directory`` by file name, skipping Hadoop checksum files."""
    return {
        path.name: path.read_bytes().decode()
        for path in directory.iterdir()
        if path.suffix != ".crc"
    }


def read_json_records(directory: Path) -> list[dict]:
    """Read the JSON Lines records in ``directory``, in part file order."""
    return [
        json.loads(line)
        for part in sorted(directory.glob("part-*"))
        for line in part.read_bytes().splitlines()
    ]


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows of ``df`` as a sorted list of tuples, nulls first."""
    collected = [
        tuple(row) for row in (df.selectExpr(*columns) if columns else df).collect()
    ]
    return sorted(
        collected, key=lambda row: [(value is not None, value) for value in row]
    )


def run_duckdb_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table_name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{table_name}.parquet")
            if path.exists():
                file_pattern = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {table_name} AS SELECT * FROM read_parquet('{file_pattern}')"
                )
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert that column names, types and rows match, ignoring row order. Floats may differ by up to ``tolerance``."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns
    ):
        if pa.types.is_floating(actual_col.type):
            is_equal = np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=0,
                atol=tolerance,
                equal_nan=True,
            )
        else:
            is_equal = pc.equal(actual_col, expected_col).fill_null(True).to_numpy()
        mismatches = np.flatnonzero(
            ~is_equal
            | (actual_col.is_null().to_numpy() != expected_col.is_null().to_numpy())
        )
        assert not len(mismatches), (
            f"{name} differs in {len(mismatches)} rows, first in\n"
            f"{actual.take(mismatches[:1]).to_pylist()}\n{expected.take(mismatches[:1]).to_pylist()}"
        )


def _sort_rows(arrow_table: pa.Table) -> pa.Table:
    non_float_cols = [
        column
        for column in arrow_table.columns
        if not pa.types.is_floating(column.type)
    ]
    # Scale by pi so short decimals avoid rounding boundaries, where float error could change the sort order.
    rounded_cols = [
        pc.round(pc.multiply(c, math.pi), 5)
        for c in arrow_table.columns
        if pa.types.is_floating(c.type)
    ]
    sort_keys = pa.table(
        {
            str(index): column
            for index, column in enumerate(non_float_cols + rounded_cols)
        }
    )
    return arrow_table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )
