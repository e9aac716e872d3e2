"""Two small sets of input tables: one with edge cases and one with no rows.

All values are synthetic, including the malformed strings and invalid timestamps.
"""

import random
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq

from fleetflow.sources.schemas import INPUT_SCHEMAS
from tests.support import (
    create_arrow_table,
    parse_ts,
    make_raw_trip,
    key,
    make_route,
    make_trip,
)

NAN, INF = float("nan"), float("inf")
ZONES = [1, 2, 3, 7, 42, 160, 161, 162, 999]
EDGE_CASE_ZONE_STRINGS = [
    *(" 161", "0161", "007 ", "0", "0" * 40 + "7"),
    *(
        "",
        " ",
        "N/A",
        "161.0",
        "-1",
        "+7",
        "1000",
        "1e2",
        "７",
        "7\n",
        "\t7",
        "9" * 30,
        None,
    ),
]
# Covers window boundaries, a year end, both DST transitions, the holdouts and the planning date.
BUSY_TIMESTAMPS = [
    *("2016-12-31 23:00", "2018-11-04 00:30", "2018-12-31 22:00", "2019-03-10 01:00"),
    *("2019-05-31 22:00", "2019-06-08 22:00", "2019-06-15 22:00", "2019-06-22 22:00"),
    *("2019-06-29 22:00", "2019-07-01 07:00"),
]
VALID_LINE = [
    "2019070108",
    "161",
    "1161007",
    "2019-07-01T08:00",
    "2019",
    "7",
    "1",
    "8",
    "0",
    "1",
]
EDGE_CASE_FIELD_VALUES = [
    *(
        None,
        "",
        " 7",
        "7\n",
        "+7",
        "-7",
        "7.0",
        "007",
        "７",
        "9" * 18,
        "9" * 19,
        "seven",
    ),
    *("2019-02-29T08:00", "2020-02-29T23:59", "2019-03-10T02:30", "2019-07-01T24:00"),
    *("2019-07-01 08:00", "2019-7-1T08:00", "2019-07-01T08:00:00"),
]


def write_edge_case_tables(folder: Path) -> str:
    rng = random.Random(20190701)
    return write_tables(
        folder,
        raw_trips=_generate_raw_trips(rng),
        route_forecast=_generate_forecast(rng),
        zone_routes=_generate_routes(rng),
        route_uploads=_generate_uploads(rng),
        stored_orders=_generate_orders(rng),
        score_inputs=_generate_score_inputs(rng),
        opening_stock=_generate_stock(rng),
        saved_model=[
            *(
                ("base", 0, 0.25),
                ("base", 1, 64.0),
                ("zone", 161, 1.5),
                ("zone", -7, 8.0),
            ),
            *(("route", key(161, 7), 2.25), ("month", 7, -0.5), ("weekday", 1, 0.75)),
            *(
                ("weekday", 7, 16.0),
                ("hour", 8, 1.0),
                ("hour", 7, -4.0),
                ("season", 7, 32.0),
            ),
        ],
        raw_zones=[
            *(
                (1, "Élan", "a"),
                (2, "ELAN  ", "b"),
                (3, "élan", "c"),
                (7, " Elan", "d"),
            ),
            *(
                (42, None, "e"),
                (160, "", "f"),
                (161, "North End", "g"),
                (161, "elan", "g"),
            ),
            *(
                (162, "North  End", "h"),
                (999, "north end", "i"),
                (999, "north end", "i"),
            ),
            *((None, "Élan", "j"), (5000, "Élan", "k")),
        ],
        boroughs=[
            (4, "Élan"),
            (2, "North End"),
            (9, "NORTH END "),
            (5, None),
            (6, "Empty"),
        ],
    )


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    """Write every input table to Parquet; tables not provided are written empty."""
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def write_trips(folder: Path, trips: list[tuple]) -> str:
    """Write input tables containing only ``trips``, converting zone IDs to strings."""
    raw_trips = [make_raw_trip((*row[:3], *map(str, row[3:]))) for row in trips]
    return write_tables(folder, raw_trips=raw_trips)


def _generate_raw_trips(rng: random.Random) -> list[tuple]:
    def sample_zone() -> str | None:
        return (
            rng.choice(EDGE_CASE_ZONE_STRINGS)
            if rng.random() < 0.15
            else str(rng.choice(ZONES))
        )

    trips = []
    for _ in range(1500):
        offset = rng.choice(
            [0, 900, 3600, 7200, rng.randrange(14_400), rng.uniform(0, 14_400)]
        )
        pickup = parse_ts(rng.choice(BUSY_TIMESTAMPS)) + timedelta(seconds=offset)
        edge_case_minutes = [0, 15, 60, 180, 180.001, -0.01, -95, 1440]
        minutes = rng.choice(edge_case_minutes + [rng.uniform(1, 90)] * 9)
        distance = rng.choice(
            [0.0, -1.0, NAN, INF, 5000.0, *(rng.randrange(1, 40) / 4,) * 25]
        )
        trips.append(
            make_trip(
                pickup.isoformat(), sample_zone(), sample_zone(), minutes, distance
            )
        )
    trips += [make_trip("2019-06-15 23:10", "161", "7")] * 700
    trips += [
        make_trip("2019-06-30 00:00:00.000001", "1", "2"),
        make_trip("1969-12-31 23:59:59", "1", "2"),
    ]
    trips += [
        make_trip("2203-01-01 00:00", "1", "2"),
        make_trip("2019-06-01 00:00", "2", "3", 97_000_000),
    ]
    trips += [
        make_trip("2019-06-01 12:00", str(n), str(n + 1)) for n in range(500, 520)
    ]
    months = [(2018, 12), (2019, 5), (2019, 6), (2019, 7)]
    rows = [
        make_raw_trip(row, *rng.choice(months)) for row in _inject_nulls(rng, trips)
    ]
    return rows + rng.sample(rows, 40)


def _generate_routes(rng: random.Random) -> list[tuple]:
    distances = [None, NAN, INF, -1.0, 0.0, *(1.0, 1.5, 2.0, 2.75, 4.0) * 3]
    minutes = [None, -5, 0, 59, 60, 125, *(10, 20, 30) * 3]
    return [
        make_route(origin, dest, rng.choice(distances), rng.choice(minutes))
        for origin in ZONES
        for dest in ZONES
        if rng.random() < 0.75
    ]


def _generate_forecast(rng: random.Random) -> list[tuple]:
    valid_hours = [(2019, 7, 1, hour) for hour in (0, 1, 7, 8, 9, 23)] + [
        (2019, 6, 30, 23)
    ]
    valid_hours += [(2019, 7, day, 0) for day in (2, 3, 7, 8)] + [
        (2019, 12, 31, 23),
        (2019, 3, 10, 2),
    ]
    invalid_hours = [
        (2019, 7, 1, 24),
        (2019, 13, 1, 0),
        (2019, 9, 31, 0),
        (0, 1, 1, 0),
        (10000, 1, 1, 0),
    ]
    route_keys = [key(a, b) for a in ZONES for b in ZONES] + [
        -1,
        999_999,
        2_000_000,
        key(5, 5),
    ]
    rows = [
        (
            rng.choice(route_keys),
            *rng.choice(valid_hours * 4 + invalid_hours),
            rng.choice([-3, 0, 1, 1, 2, 5, 9, 30]),
        )
        for _ in range(700)
    ]
    return _inject_nulls(rng, rows + rng.sample(rows, 30))


def _generate_uploads(rng: random.Random) -> list[tuple]:
    zones = [*ZONES, 0, 5, 1000, -1]
    distances = [0.0, -2.0, NAN, INF, *(1.25, 3.5, 8.0) * 3]
    rows = [
        make_route(*rng.choices(zones, k=2), rng.choice(distances))[:4]
        for _ in range(150)
    ]
    return _inject_nulls(
        rng, [*rows, *rows[:10], (key(1, 2), 2, 1, 6.0), (0, 2**62, 2**62, 1.0)]
    )


def _generate_orders(rng: random.Random) -> list[tuple]:
    periods = [
        2019062923,
        2019070100,
        2019070108,
        2019070124,
        2019070125,
        2019070305,
        2019070800,
    ]
    periods += [-5, 7, 2**62]
    rows = [
        (rng.choice(periods), *rng.choices(ZONES, k=2), rng.randrange(-1, 6))
        for _ in range(200)
    ]
    return _inject_nulls(rng, rows + rows[:20])


def _generate_stock(rng: random.Random) -> list[tuple]:
    days = [20190630, 20190701, 20190701, 20190702, 20190931, 20191231]
    rows = [
        (
            2**40 + rng.randrange(20),
            rng.choice(days),
            rng.choice([*ZONES, 5]),
            rng.randrange(-2, 9),
        )
        for _ in range(80)
    ]
    return _inject_nulls(rng, rows + rows[:20])


def _generate_score_inputs(rng: random.Random) -> list[tuple]:
    lines = [None, [], VALID_LINE[:9], [*VALID_LINE, "1"]] + [VALID_LINE] * 300
    for position in range(10):
        lines += [
            [*VALID_LINE[:position], value, *VALID_LINE[position + 1 :]]
            for value in EDGE_CASE_FIELD_VALUES
        ]
    rng.shuffle(lines)
    rows = [(i // 3, 3 - i % 3, line) for i, line in enumerate(lines)]
    return rows + rng.sample(rows, 80)


def _inject_nulls(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    return [
        tuple(None if rng.random() < 0.02 else value for value in row) for row in rows
    ]
