"""Tests for CSV parsing and the folder reader. All malformed inputs are synthetic."""

import csv
import io
import random

import pytest

from frostline.functions.csv_text import MISSING_TOKENS
from frostline.operators.csv_blocks import (
    CsvColumn,
    parse_csv_texts,
    extract_typed_values,
)
from frostline.operators.extracts import decode_readings, standardize_columns
from frostline.sinks.files import write_files
from frostline.sources.folders import read_folder
from frostline.sources.places import read_places
from tests.support import ts, rows, table


def parse_to_blocks(spark, *texts):
    return parse_csv_texts(
        table(
            spark,
            "place_files",
            [{"file_name": str(i), "csv_text": t} for i, t in enumerate(texts)],
        )
    )


def test_validates_each_csv_text_as_a_whole(spark):
    expected_states = {
        None: "empty",
        "\ufeff \r\n": "empty",
        "a,b": "sound",
        "a,b\n1": "sound",
        'a,b\n"1,2","3"""': "sound",
        "a,b\n1,2\n1,2,": "broken",
        'a,b\n"1\n2"': "broken",
        '"a,b\n1': "broken",
    }
    assert (
        dict(rows(parse_to_blocks(spark, *expected_states), "csv_text", "state"))
        == expected_states
    )


def test_parses_indented_payload_using_its_header(spark):
    text = '\n    Weather,Mean Temp (°C),Date/Time\n    "Rain,Fog",5.2,2023-01-01 00:00\n\n    NA,x,2023-01-02\n    '
    assert rows(
        decode_readings(
            parse_to_blocks(spark, text),
            [],
            ["temperature_celsius", "humidity_pct", "weather"],
        )
    ) == [
        (1, ts("2023-01-01"), 5.2, None, "Rain,Fog"),
        (2, ts("2023-01-02"), None, None, None),
    ]


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_round_trips_stdlib_csv_writer_output(spark, quoting):
    rng = random.Random(quoting)
    records = [
        ["".join(rng.choices("aé ,\"\\'NA", k=rng.randrange(6))) for _ in "abc"]
        for _ in range(500)
    ]
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows([list("abc"), *records])
    expected = [
        (
            row_number,
            *(
                None if value.strip() in MISSING_TOKENS else value.strip()
                for value in record
            ),
        )
        for row_number, record in enumerate(records, start=1)
    ]
    columns = {name: CsvColumn((name,)) for name in "abc"}
    assert (
        rows(
            extract_typed_values(parse_to_blocks(spark, buffer.getvalue()), [], columns)
        )
        == expected
    )


def test_rejects_long_line_with_unclosed_quote_without_hanging(spark):
    assert rows(parse_to_blocks(spark, "x" * 2_000_000 + '"'), "state") == [("broken",)]


def test_file_names_round_trip_unless_too_long(spark, tmp_path):
    plain_names = ["station_%37_2023.csv", "100% a+b.txt", "気" * 80 + ".txt"]
    names_to_escape = ["_a:b", ".", "~%~YQ==~%~", "%~%~%"]
    files = [
        {"file_name": name, "csv_text": "a" * (len(name) % 2)}
        for name in [*plain_names, *names_to_escape, "x" * 301]
    ]
    write_files(table(spark, "place_files", files), str(tmp_path))
    assert {path.name for path in tmp_path.iterdir()} > set(plain_names)
    states = dict(rows(read_folder(spark, str(tmp_path)), "file_name", "state"))
    (truncated_name,) = set(states) - {*plain_names, *names_to_escape}
    assert (
        len(states) == 8
        and truncated_name.startswith("xxx")
        and states[truncated_name] == "empty"
    )


def test_write_files_prevents_path_traversal(spark, tmp_path):
    write_files(
        table(spark, "place_files", [{"file_name": "../out.csv", "csv_text": "a"}]),
        str(tmp_path / "in here"),
    )
    assert [path.name for path in tmp_path.iterdir()] == ["in here"]
    assert rows(read_folder(spark, str(tmp_path / "in here")), "file_name") == [
        ("../out.csv",)
    ]


def test_read_places_trims_renames_and_casts_columns(spark, tmp_path):
    path = tmp_path / "places.csv"
    path.write_text(
        "id, name ,feature.id,latitude,longitude,map,spare\n007,Alpha,f1,45.5,-75.5,031G05,x\n"
    )
    assert rows(read_places(spark, str(path))) == [
        ("007", "Alpha", "f1", 45.5, -75.5, "031G05")
    ]


def test_read_places_error_names_file_and_missing_column(spark, tmp_path):
    (tmp_path / "places.csv").write_text("id,name,feature.id,latitude,longitude\n")
    with pytest.raises(ValueError, match="places.csv .*: map"):
        read_places(spark, str(tmp_path))


def test_standardizes_station_dataframe_columns(spark):
    df = spark.createDataFrame(
        [("2023-01-01", float("nan"), 1.5)],
        [" Date/Time", "Temp (°C)", "Mean Temp (°C)"],
    )
    assert standardize_columns(df).columns == [
        "observed_at",
        "temperature_celsius",
        "Mean Temp (°C)",
    ]
    assert rows(standardize_columns(df)) == [(ts("2023-01-01"), None, 1.5)]
    day_first_df = spark.createDataFrame(
        [("12/03/2023 02:30", "1")], ["Date/Time", "Temp (°C)"]
    )
    assert rows(standardize_columns(day_first_df, "dd/MM/yyyy HH:mm")) == [
        (ts("2023-03-12 02:30"), 1.0)
    ]
    with pytest.raises(ValueError, match="Date/Time"):
        standardize_columns(df.drop(" Date/Time"))
