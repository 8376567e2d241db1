"""A small dataset of edge cases. All of it, including the corrupted text, is synthetic test data."""

import math
import random
from datetime import date, timedelta

from tests.support import INF, NAN, ts, make_reading

# Covers polar coordinates, both sides of the antimeridian, and duplicate, missing and out-of-range values.
PLACES = [
    ("007", "Alpha", 45.0, 179.95, "031G05"),
    ("7", "alpha ", 45.0, -179.95, "031G06"),
    ("008", 'Gué "Old", Mast', 45.1, 180.0, "03"),
    ("009", "", 45.1, -180.0, ""),
    ("010", None, 45.0, 179.95, None),
    ("011", "Two\nLines\\", 90.0, 10.0, "999Z99"),
    ("012", "Alpha", 90.0, -170.0, "999Z99"),
    ("013", "NA", 0.0, 0.0, "000A00"),
    ("014", "\U0001f321 Ridge", -0.0, -0.1, "000A00"),
    ("015", "Ａlpha", -45.0, -0.05, "500B01"),
    ("016", "#Nowhere", NAN, 5.0, None),
    ("017", " Far ", 578.6, INF, None),
    ("018", "Unmanned", 45.2, 179.7, "031G05"),
]
STATIONS = {
    1: "007",
    2: "7",
    10: "008",
    -3: "009",
    5: "010",
    6: "011",
    7: "012",
    8: "013",
    9: "014",
    11: "015",
}
STATIONS |= {12: "016", 13: "017", 14: "007", 15: None, 16: "007 ", 2**40: "008"}

HEADER = "Date/Time (LST),Temp (°C)"
CSV_TEXTS = [
    f"{HEADER}\n2023-01-01 00:00,1.5\n2023-01-03,-2\n2024-01-02 03:04:05,+.5\n2023-03-12 02:30,7.",
    f'\ufeff\r\n  \r\n"Temp (°C)" , "Date/Time",Weather\r\n" 3.5 ", 2022-01-01 ,"Rain,""Fog"""\r\n4\r\n,,\r\n',
    "Date/Time,Mean Temp (°C),Date/Time (LST),Temp (°C),Temp (°C)\n2001-01-01,1,2023-02-01,2,3\n2001-01-01,1,NA,,3\n",
    f'{HEADER}\n2023-02-30,"5,2"\n01/02/2023,12.3C\n2023-01-01 24:00,inf\n2023-1-1,1e999\n2023-01-01T00:00,5d\n',
    f"{HEADER},Rel Hum (%)\n"
    + "2023-06-01,5.0,n/a\n" * 10
    + "None,100.0,80\n2023-06-09,nan\n",
    f"{HEADER}\n" + "2024-07-01,0.1\n" * 30,
    f"{HEADER}\n2023-01-01,1\n2023-01-02,2,3\n",
    f'{HEADER}\n2023-01-01,"1\n2023-01-02,2"\n',
    '"Date/Time,Temp (°C)\n2023-01-01,1\n',
    f"{HEADER}\n",
    "Logged,Temp (°C)\n2023-01-01,1\n",
    "Date/Time,temp (°c),\n2023-01-01,1\n\t\n",
    f'{HEADER},Weather\n2023-05-01,9,"{"long, " * 20_000}"\n',
    " \n\n",
    "\ufeff",
    "",
    None,
]
EDGE_CASE_FILE_NAMES = [
    "station_1.csv",
    "station_001_2023.csv",
    "station_1_2023_copy.csv",
    "station_2_latest.csv",
    "station__.csv",
    "station_é:1 +%41[x]_2023.csv",
    "station_../up_2023.csv",
    "Station_1_2023.CSV",
    "station_1_2023.csv.gz",
    "_notes.txt",
    "気象" * 15 + ".txt",
    "station_%37_2023.csv",
]


def make_edge_case_tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    observations = _make_observations(rng)
    return {
        "observations": observations,
        "extract_revisions": _make_revisions(rng, observations),
        "fetch_responses": _make_responses(rng),
        "raw_files": _make_raw_files(),
        "place_files": _make_place_files(),
        "places": [
            dict(
                zip(
                    (
                        "climate_id",
                        "station_name",
                        "latitude",
                        "longitude",
                        "map_sheet",
                    ),
                    place,
                )
            )
            for place in PLACES
        ],
        "station_map": [
            {"station_id": station_id, "climate_id": climate_id}
            for station_id, climate_id in STATIONS.items()
        ],
        "mart_history": _make_history(rng),
        "reading_reviews": _make_reviews(rng, observations),
    }


def _seasonal_temperature(day_of_year: float) -> float:
    return 5 - 28 * math.cos(2 * math.pi * day_of_year / 365)


def _make_observations(rng: random.Random) -> list[dict]:
    rows = []
    for station_id in (1, 2, 10, -3, 14, 8):
        for day in range(0, 800, 1 if station_id != 8 else 2):
            time = ts("2022-06-01") + timedelta(days=day)
            if rng.random() < 0.9:
                rows.append(
                    make_reading(
                        station_id,
                        time,
                        round(
                            _seasonal_temperature(time.timetuple().tm_yday)
                            + rng.gauss(0, 4),
                            1,
                        ),
                    )
                )
    # Irregularly spaced readings spanning both DST transitions, a leap day and the Unix epoch.
    intervals = [
        timedelta(microseconds=1),
        timedelta(minutes=20),
        *(timedelta(hours=h) for h in (1, 1, 1, 3, 5, 24, 36)),
    ]
    for station_id, start in (
        (1, "2023-03-11"),
        (5, "2023-11-04"),
        (6, "2024-02-27"),
        (99, "1969-12-25"),
    ):
        time, value = ts(start), 0.0
        for index in range(300):
            time += timedelta(minutes=30) if index < 100 else rng.choice(intervals)
            value = value if rng.random() < 0.8 else round(rng.gauss(0, 12), 1)
            rows.append(make_reading(station_id, time, value))
    for row in rng.sample(rows, 400):
        edge_value = rng.choice(
            [
                None,
                NAN,
                INF,
                -INF,
                -0.0,
                -99.9,
                999.9,
                60.0,
                -90.0,
                row["temperature_celsius"],
            ]
        )
        delay = rng.choice(
            [timedelta(0), timedelta(hours=48), timedelta(hours=48, microseconds=1)]
        )
        year = row["data_year"] + rng.choice([0, 0, 0, 1])
        rows.append(
            row
            | {
                "temperature_celsius": edge_value,
                "received_at": row["received_at"] + delay,
                "data_year": year,
            }
        )
    for row in rng.sample(rows, 600):
        row["weather"] = rng.choice(
            ["", " , ", "Fog,fog", " Rain ,Fog", "GRÉSIL,", "grésil"]
        )
        row["dew_point_celsius"] = rng.choice([NAN, INF, -50.0, 20.0])
        row["humidity_pct"], row["wind_dir_10deg"], row["wind_kmh"] = rng.choices(
            [-1, 0, 36, 37, 100, 101], k=3
        )
    august_rows = [
        row
        for row in rows
        if row["station_id"] == 2 and f"{row['observed_at']:%Y-%m}" == "2023-08"
    ]
    rows += [
        row | {"station_id": station_id}
        for station_id in (7, 9, 11, 11)
        for row in august_rows
    ]
    rows.append(make_reading(9, "2023-08-31 23:59", 1.0))
    rows += [
        make_reading(rng.choice([1, 12]), None, rng.choice([None, 3.0, 500.0]))
        for _ in range(20)
    ]
    rows += [make_reading(13, "2023-01-01", 0.1)] * 30 + [
        make_reading(15, "2023-01-01", 4.0, data_year=1800)
    ]
    # The minimum and maximum are exactly three standard deviations from the mean.
    rows += [
        make_reading(16, f"2023-01-{day:02}", {1: 3.0, 2: -3.0}.get(day, 0.0))
        for day in range(1, 20)
    ]
    rows += [
        make_reading(2**63 - 1, time, 1.0, data_year=2**31 - 1)
        for time in ("1582-10-10", "1583-03-01")
    ]
    rng.shuffle(rows)
    return rows


def _make_revisions(rng: random.Random, observations: list[dict]) -> list[dict]:
    extract = [
        row
        for row in observations
        if (row["station_id"], row["data_year"]) == (1, 2023)
    ]
    rows = [
        row
        | {
            "fetched_at": ts(fetched_at),
            "temperature_celsius": rng.choice([row["temperature_celsius"], NAN, 2.5]),
        }
        for fetched_at, size in (
            ("2025-01-09", 200),
            ("2025-01-07", 400),
            ("2025-02-01", 12),
        )
        for row in rng.choices(extract, k=size)
    ]
    extra_rows = [
        make_reading(13, None, 1.0),
        make_reading(2, "2022-07-01", None),
        make_reading(77, "2024-01-01", 5.0),
    ]
    return rows + [row | {"fetched_at": ts("2025-01-08")} for row in extra_rows]


def _make_reviews(rng: random.Random, observations: list[dict]) -> list[dict]:
    reviewed_rows = rng.choices(
        [row for row in observations if row["observed_at"]], k=150
    )
    reviewed_rows += [
        make_reading(1, "2024-05-05 05:05", 7.0),
        make_reading(404, "2024-01-01", 1e300),
    ]
    return [
        row | {"review_id": n, "faulty": rng.choice([True, False, None])}
        for n, row in enumerate(reviewed_rows * 2)
    ]


def _make_responses(rng: random.Random) -> list[dict]:
    rows = []
    for day, statuses in (
        (5, [500, None]),
        (6, [200, 200, 302, 404, 199, None]),
        (8, [200, 399, 400]),
    ):
        for station_id, year in (
            (station_id, year)
            for station_id in [*STATIONS, 99]
            for year in (2022, 2023, 2024)
        ):
            for attempt in rng.sample(range(5), rng.randrange(5)):
                status = rng.choice(statuses)
                row = {
                    "station_id": station_id,
                    "data_year": year,
                    "run_date": date(2025, 1, day),
                    "attempt": attempt,
                }
                row |= {
                    "responded_at": ts("2025-01-05"),
                    "http_status": status,
                    "body": rng.choice(CSV_TEXTS),
                }
                rows += [
                    row | {"error_text": None if status else "timed out"}
                ] * rng.choice([1, 1, 2])
    return rows


def _make_raw_files() -> list[dict]:
    station_ids = [*STATIONS, 99]
    files = {
        f"station_{station_ids[index]}_2023.csv": text
        for index, text in enumerate(CSV_TEXTS)
    }
    files |= {
        name: CSV_TEXTS[index % 3] for index, name in enumerate(EDGE_CASE_FILE_NAMES)
    }
    return [
        {
            "file_name": name,
            "modified_at": ts("2025-01-01") + timedelta(hours=index),
            "csv_text": text,
        }
        for index, (name, text) in enumerate(files.items())
    ]


def _make_place_files() -> list[dict]:
    header = "id,name,feature.id,latitude,longitude,map"
    files = {
        "_main.csv": f' map ,spare,{header}\nm1,x,007,"A, ""B""",f1,48 N,-75.5,m2\nm1,x,008\nm1,x,008\n',
        "planned.csv": header,
        "draft.csv": "name,id,Latitude\nA,1,2\n",
        "torn.csv": f'{header}\n1,"A\n',
        "blank.csv": None,
    }
    return [{"file_name": name, "csv_text": text} for name, text in files.items()]


def _make_history(rng: random.Random) -> list[dict]:
    rows = []
    for index, (climate_id, name, *_) in enumerate([*PLACES, (None, None)]):
        for month_offset in range(12 * (16 - index)):
            year = 2003 + month_offset // 12
            month = month_offset % 12 + 1
            mean = (
                _seasonal_temperature(30 * month - 15)
                + index
                + rng.gauss(0, 1)
                + 2 * (month_offset > 50)
                - 3 * (month_offset > 120)
            )
            row = {
                "climate_id": climate_id,
                "station_name": name,
                "date_month": f"{year}-{month:02}",
            }
            metrics = {
                "avg": mean,
                "min": mean - 6,
                "max": mean + 6,
                "yoy_avg": rng.choice([None, NAN, 0.5]),
            }
            if rng.random() < 0.95:
                rows.append(
                    row
                    | {
                        f"temperature_celsius_{key}": value
                        for key, value in metrics.items()
                    }
                )
    for row in rng.sample(rows, 90):
        column = rng.choice(
            [
                "temperature_celsius_avg",
                "temperature_celsius_min",
                "temperature_celsius_max",
            ]
        )
        date_month = rng.choice(
            [row["date_month"]] * 5 + ["2010-13", "2010-1", "", "2023-01", "2010-01\n"]
        )
        rows.append(
            row
            | {
                column: rng.choice([NAN, INF, -INF, 45.0, -45.0]),
                "date_month": date_month,
            }
        )
    return rows
