"""Small test datasets. All names, readings and malformed lines are synthetic."""

from datetime import datetime, timedelta
from math import inf, nan

import numpy as np

from tests.support import station_names

# (mean temperature, seasonal amplitude, mean humidity) of the cluster centers used to generate stations.
CLIMATES = ((26, 2, 82), (20, 8, 42), (1, 15, 68), (12, 9, 76))

EDGE_CASE_NAMES = [
    "M",
    "null",
    ' "Quoted" ',
    "Zoë",
    "Zoe\N{COMBINING DIAERESIS}",
    "観測所",
    "ｗide",
    "𝒜stral",
    "x" * 300,
]

MALFORMED_LINES = {
    "station,time,temperature,humidity": "time",
    "": "short",
    "Alpha,2020-01-05 00:00,1": "short",
    "Alpha;2020-01-05 00:00;1;50": "short",
    ",2020-01-05 00:00,1,50": "station",
    "Al\tpha,2020-01-05 00:00,1,50": "station",
    "Alpha,2020-01-05 00:00:30,1,50": "time",
    "Alpha,2020-01-05T00:00,1,50": "time",
    "Alpha,2020-1-5 00:00,1,50": "time",
    "Alpha, 2020-01-05 00:00,1,50": "time",
    "Alpha,2021-02-30 00:00,1,50": "time",
    "Alpha,2021-02-03 24:00,1,50": "time",
    "Alpha,0000-02-03 10:00,1,50": "time",
    "Alpha,3/4/2020 7:05,1,50": "time",
    "Alpha,31/4/2020 7:05,1,50": "time",
    "Alpha,2020-01-05 00:00,,50": "temperature",
    "Alpha,2020-01-05 00:00,warm,50": "temperature",
    "Alpha,2020-01-05 00:00,m,50": "temperature",
    "Alpha,2020-01-05 00:00, M,50": "temperature",
    "Alpha,2020-01-05 00:00,NaN,50": "temperature",
    "Alpha,2020-01-05 00:00,1e999,50": "temperature",
    "Alpha,2020-01-05 00:00,1d,50": "temperature",
    'Alpha,2020-01-05 00:00,"1.5",50': "temperature",
    "Alpha,2020-01-05 00:00,1,70%": "humidity",
    "Alpha,2020-01-05 00:00,1,Infinity": "humidity",
    "Alpha,2020-01-05 00:00,1,50\N{LINE SEPARATOR}": "humidity",
    "Alpha,2020-01-05 00:00,1,": "humidity",
}


def climate_vectors(count: int, seed: int = 0, noise: float = 1.0) -> np.ndarray:
    """Generate monthly temperature and humidity vectors, cycling through `CLIMATES`."""
    rng = np.random.default_rng(seed)
    mean_temp, amplitude, humidity = (
        np.resize(CLIMATES, (count, 3)) + rng.normal(0, 3 * noise, (count, 3))
    ).T[:, :, None]
    seasonality = -np.cos(np.arange(12) * np.pi / 6)
    return np.hstack(
        [mean_temp + amplitude * seasonality, humidity - amplitude * seasonality / 2]
    ) + rng.normal(0, noise, (count, 24))


def profile_rows(vectors, names=None) -> list[tuple]:
    names = station_names(len(vectors)) if names is None else names
    return [
        (name, vector[:12], vector[12:])
        for name, vector in zip(names, np.asarray(vectors).tolist())
    ]


def profile_line(key, vector) -> str:
    fields = ["null" if value is None else repr(float(value)) for value in vector]
    return f"{key}\t{';'.join(fields[: len(fields) // 2])},{';'.join(fields[len(fields) // 2 :])}"


def readings(names, years=(2019, 2020, 2021), seed: int = 0) -> list[tuple]:
    """Generate one to three readings for each station, year and month."""
    rng = np.random.default_rng(seed)
    return [
        (
            name,
            datetime(year, month + 1, day + 1, 12),
            *(vector[month::12] + rng.normal(0, 2, 2)).round(2).tolist(),
        )
        for name, vector in zip(names, climate_vectors(len(names), seed, noise=2))
        for year in years
        for month in range(12)
        for day in range(rng.integers(1, 4))
    ]


def raw_line(reading: tuple) -> str:
    station, ts, temperature, humidity = reading
    return f"{station},{ts.isoformat(' ', 'minutes')},{temperature},{humidity}"


def edge_case_tables() -> dict[str, list[tuple]]:
    """Build a complete set of small tables covering nulls, ties, duplicates and boundary values."""
    names = EDGE_CASE_NAMES + station_names(21)
    dst_gap_ts = datetime(2021, 3, 14, 2, 30)
    min_ts = datetime(1, 1, 1)
    max_ts = datetime(9999, 12, 31, 23, 59)
    valid_rows = (
        readings(names) + readings(["One Year"], [2020]) + readings(["Winter Only"])[:4]
    )
    valid_rows += [
        ("Edges", ts, -0.0, 1e-7) for ts in (dst_gap_ts, min_ts, max_ts)
    ] + valid_rows[:5] * 40
    station, ts = valid_rows[0][:2]
    invalid_rows = [
        (None, ts, 1.0, 2.0),
        (station, None, 1.0, 2.0),
        (None, None, None, None),
        ("Dead", ts, nan, 2.0),
    ]
    invalid_rows += [
        (station, ts, inf, 2.0),
        (station, ts, 99.0, -inf),
        (station, ts, -99.0, None),
    ]

    missing_value_lines = [
        "Alpha,not a time,M,70",
        ",,M",
        "Alpha,2020-01-05 00:00,err,M",
        "Alpha,2020-01-05 00:00,7,M,remark",
    ]
    nonstandard_lines = [
        "Spaced,2020-01-05 00:00, +1.5e1 ,.5,M,more",
        "Spaced,2020-02-29 23:59,5.,-0",
    ]
    raw_lines = [("marked.csv", "\N{BYTE ORDER MARK}Marked,2020-01-05 00:00,1,2")]
    raw_lines += [
        (f"clean {i % 3}.csv", line)
        for i, line in enumerate([*map(raw_line, valid_rows), *nonstandard_lines])
    ]
    raw_lines += [("gaps.csv", line) for line in missing_value_lines]
    raw_lines += [
        ("broken.csv", line) for line in [*MALFORMED_LINES, *nonstandard_lines] * 2
    ]

    vectors = climate_vectors(150, seed=1)
    vectors[100:] = vectors[7]
    vectors[60:65] = vectors[8]
    station_profiles = profile_rows(vectors, EDGE_CASE_NAMES + station_names(141))
    _, temperatures, humidities = station_profiles[0]
    station_profiles += [
        ("No Arrays", None, None),
        ("No Humidity", temperatures, None),
        ("Eleven", temperatures[:11], humidities),
        ("Uneven", temperatures[:11], [*humidities, 1.0]),
        ("No March", [*temperatures[:2], None, *temperatures[3:]], humidities),
        ("Bad Ends", [nan, *temperatures[1:]], [*humidities[:11], inf]),
        ("Only May", [None] * 4 + [3.0] + [None] * 7, humidities),
        ("Blank", [None] * 12, [None] * 12),
    ]

    new_vectors = climate_vectors(120, seed=2)
    new_vectors[80:] = new_vectors[3]
    keys = EDGE_CASE_NAMES + [f"S{i:05d}" for i in range(90, 195)] + ["S00090"] * 6
    profile_lines = [
        ("monthly", profile_line(key, vector)) for key, vector in zip(keys, new_vectors)
    ]
    profile_lines += [
        ("annual", profile_line(key, vector[::12]))
        for key, vector in zip(keys, new_vectors)
    ]
    profile_lines += [
        ("monthly", profile_line("S00001", [None, *new_vectors[0][1:]])),
        ("monthly", profile_line("S00002", [nan, *new_vectors[0][1:]])),
        ("monthly", profile_line("S00003", new_vectors[0][:22])),
        ("monthly", "S00004\t1,2"),
        *(
            ("annual", line)
            for line in (
                "",
                "A\tnull,2",
                "A\t1e999,2",
                "A\t null,2",
                "A,B\t1,2",
                "\t1,2",
                "A\t1,2,3",
            )
        ),
    ]

    period_lines = [
        ("monthly", f"{name},{month + 1}\t{vector[month]},{vector[month + 12]}")
        for name, vector in zip(names, climate_vectors(len(names), seed=3))
        for month in range(12)
    ]
    period_lines += [
        ("monthly", line)
        for line in (
            "M,0001\t5,6",
            "Lone,7\t1,2",
            "M,0\t1,2",
            "M,13\t1,2",
            "M,1 1,2",
            "",
        )
    ]
    period_lines += [
        ("annual", line)
        for line in (
            "M,2020\t1,2",
            "M,2020\t4,2",
            "M,1\t 7 ,5",
            "M,10000\t1,2",
            "M,3\tNaN,2",
        )
    ]

    preset_centroids = climate_vectors(4, noise=0)
    centroid_lines = [
        ("a/b c%", "monthly", profile_line(key, row))
        for key, row in zip(("007", 2, 10, 7), preset_centroids)
    ]
    centroids_with_duplicate = [
        preset_centroids[0],
        preset_centroids[0],
        preset_centroids[1] + 500,
    ]
    centroid_lines += [
        ("twins", "monthly", profile_line(key, row))
        for key, row in enumerate(centroids_with_duplicate)
    ]
    centroid_lines += [
        ("plane", "annual", line)
        for line in ("3\t0,50", "1\t25,80", "-1\t9,9", "1234567890\t9,9")
    ]
    centroid_lines += [
        ("broken", "monthly", "x\t1,2"),
        ("観測所" * 20, "annual", "0\t1,2"),
    ]

    received_ts = datetime(2022, 7, 7, 23, 59, 59)
    june_ts = datetime(2022, 6, 30, 23)
    next_day_ts = received_ts + timedelta(seconds=1)
    feed_rows = [
        (1, received_ts, station, june_ts, 70.0, 1.0, False),
        (1, received_ts, station, june_ts, 70.0, 1.0, False),
        (2, next_day_ts, station, june_ts, -70.0, 150.0, False),
        (4, received_ts, station, ts, None, None, True),
        (3, received_ts, station, ts, 5.0, 5.0, False),
        (5, next_day_ts, "Newcomer", june_ts, nan, None, False),
        (6, received_ts, "Newcomer", june_ts, None, None, True),
        (7, received_ts, None, june_ts, 1.0, 1.0, False),
        (8, received_ts, station, None, 1.0, 1.0, False),
        (9, next_day_ts, "Edges", dst_gap_ts, 0.0, 1e-7, False),
    ]
    deleted_rows = [
        row for row in valid_rows if row[0] == "One Year" and row[1].month == 5
    ]
    feed_rows += [
        (100 + i, received_ts, *row[:2], None, None, True)
        for i, row in enumerate(deleted_rows)
    ]
    feed_rows += [
        (200 + i, next_day_ts, *row, False)
        for i, row in enumerate(readings(["Backlog"], [2021]))
    ]

    embeddings = np.random.default_rng(4).normal(size=(40, 70)).tolist()
    embeddings += [None, [], [1.0, 2.0], [nan] * 70, [None] * 70, embeddings[0]]

    def add_row_ids(rows):
        return [(2**62 + i, *row) for i, row in enumerate(rows)]

    return {
        "observations": valid_rows + invalid_rows,
        "observation_lines": add_row_ids(raw_lines),
        "observation_feed": feed_rows,
        "period_lines": add_row_ids(period_lines),
        "profile_lines": add_row_ids(profile_lines),
        "centroid_lines": add_row_ids(centroid_lines),
        "station_profiles": station_profiles,
        "excluded_stations": [
            (name,)
            for name in (None, "Zoë", "Zoë", "m", "S00100", "S00101 ", "Unknown")
        ],
        "preset_centroids": profile_rows(preset_centroids, [3, -7, 2**62, 11]),
        "embeddings": add_row_ids(zip(embeddings)),
    }
