"""A small edge-case dataset covering all nine tables.

All data is synthetic, including the deliberately malformed files and responses.
The detections are skewed: a third of them fall on a single county and day.
"""

import json
import random

from cindergrid.operators.runs import FIRE_SOURCES
from cindergrid.schemas import FIRE_SCHEMA, MEASURES
from tests.support import (
    Tables,
    make_box_ring,
    make_date,
    make_detection,
    make_county_forecast,
    make_bucket_event,
    make_fire_fetch,
    make_fire_csv,
    make_forecast,
    make_gazetteer_lines,
    make_landed_detection,
    make_timestamp,
    make_forecast_response,
    run,
    shape,
    make_weather_csv,
)

N_DAYS = 40

# Twelve one-degree square counties, as a mapping from GEOID to south-west corner.
COUNTY_SQUARES = {
    1001 + 4 * row + column: (-104 + column, 38 + row)
    for row in range(3)
    for column in range(4)
}

# GEOID, latitude and longitude of enough counties for two batches, starting with the twelve above.
LISTED_COUNTIES = [
    (f"{1001 + n:05}", 38.5 + n // 4 % 10, -103.5 + n % 4 + n // 40 * 4)
    for n in range(103)
]


def _inject_edge_cases(
    rng: random.Random, row: dict, edge_cases: dict[str, list]
) -> dict:
    return row | {
        name: rng.choice(values)
        for name, values in edge_cases.items()
        if rng.random() < 0.06
    }


def _generate_gazetteer_lines() -> list[dict]:
    lines = [
        f"AA\t{geoid}\tCounty {geoid}\t{lat}\t{lon}   "
        for geoid, lat, lon in LISTED_COUNTIES
    ]
    lines[1] = lines[1].replace("AA", "").replace("County", 'Doña "Ana", County')
    lines[2] = lines[2].replace("County", " #Back\\slash\rCounty")
    edge_cases = [
        "AK\t02001\tOutlying\t60\t-150",
        "  ",
        "ak\t02003\tKept\t60.00004\t-150",
        "BB\t\tNo id\tn/a\t1",
        "BB\t03001",
    ]
    return make_gazetteer_lines(*lines, *edge_cases, lines[0])


def _generate_county_shapes() -> list[dict]:
    rings = {
        geoid: [make_box_ring(x, y, x + 1, y + 1)]
        for geoid, (x, y) in COUNTY_SQUARES.items()
    }
    city = make_box_ring(-103.75, 38.25, -103.5, 38.5)
    lake = make_box_ring(-102.75, 38.25, -102.25, 38.75)
    rings[1001].append(city[::-1])
    rings[1002] += [lake[::-1], make_box_ring(-102.625, 38.375, -102.375, 38.625)]
    rings[1003][0] += [rings[1003][0][-1], rings[1003][0][0]]
    return [
        *(
            shape(geoid, f"{geoid:05}", *county_rings)
            for geoid, county_rings in rings.items()
        ),
        shape(1, "", city, geoid_lower="01013"),
        shape(2, "01004", [(-99, 38), (-98.5, 39), (-98, 38)]),
        shape(3, "00900", make_box_ring(-101.25, 40.25, -100.75, 40.75)),
        shape(
            4,
            "02016",
            make_box_ring(179, 51, 180, 52),
            make_box_ring(-180, 51, -179, 52),
        ),
        shape(5, None, make_box_ring(-106, 38, -105, 39)),
        shape(6, "01014"),
        shape(7, "01015", rings=None),
    ]


def _generate_ingest_runs() -> list[dict]:
    date_args = [
        None,
        "",
        None,
        str(make_date(1)),
        "2025-06-31",
        "2025-6-2",
        None,
        None,
    ]
    run_specs = list(zip([2, 3, 3, 5, 5, 6, 8, 33], date_args))
    return [
        *(
            run(run_id, "fire", make_timestamp(start_day), date_arg=date_arg)
            for run_id, (start_day, date_arg) in enumerate(run_specs, 1)
        ),
        *(
            run(run_id, "weather", make_timestamp(start_day), date_arg=date_arg)
            for run_id, (start_day, date_arg) in enumerate(run_specs, 11)
        ),
        run(9, "fire", make_timestamp(9)),
        run(19, "weather", make_timestamp(8, 9), store_ok=None),
        run(20, "Fire", make_timestamp(4)),
        run(21, "weather", make_timestamp(4), date_arg="../06/01: {later}* 50%"),
    ]


def _generate_fire_fetches(rng: random.Random) -> list[dict]:
    def make_rows(*row_overrides: dict) -> list[dict]:
        base_rows = [make_detection(frp=float(rng.randrange(6))) for _ in range(4)]
        return base_rows + [make_detection(**overrides) for overrides in row_overrides]

    malformed_values = [
        {"frp": "NaN"},
        {"acq_date": "2025-02-30"},
        {"acq_time": "12.5"},
        {"scan": None},
        {"version": " 2 "},
    ]
    responses = [
        {"body": make_fire_csv(make_rows())},
        {"body": make_fire_csv(make_rows(*malformed_values)).replace("\n", "\r\n")},
        {"http_status": 503, "body": "try again"},
        {
            "body": "\n\n"
            + make_fire_csv(make_rows(), ["county_geoid", *reversed(FIRE_SCHEMA)])
        },
        {"body": make_fire_csv(make_rows())[:-20]},
        {"http_status": None, "store_ok": None},
        {"body": "no data for this day"},
        {"body": make_fire_csv([])},
        {"body": None},
        {"body": make_fire_csv(make_rows()) + "\n" + make_fire_csv(make_rows())},
        {"body": make_fire_csv(make_rows()), "store_ok": False},
        {"body": make_fire_csv(make_rows(), [*FIRE_SCHEMA, "frp"])},
        {"body": make_fire_csv(make_rows()).replace("\n", "\r\n")[:-1]},
        {"body": "notice\n" + make_fire_csv(make_rows())},
    ]
    fetch_keys = [
        (run_id, source)
        for run_id in (*range(1, 9), 20, 99)
        for source in (*FIRE_SOURCES, "a b/c=%41+", "")
    ]
    return [
        make_fire_fetch(fetch_id, *key, **responses[fetch_id % len(responses)])
        for fetch_id, key in enumerate(fetch_keys)
    ]


def _generate_forecast_responses(rng: random.Random) -> list[dict]:
    def make_batch(start: int, stop: int, day_number: int) -> list[dict]:
        return [
            make_county_forecast(
                lat + 0.02, lon, make_date(day_number), rng.uniform(50, 100)
            )
            for _, lat, lon in LISTED_COUNTIES[start:stop]
        ]

    incomplete_forecasts = [
        {},
        {"daily": None},
        {"daily": {"time": [], "rain_sum": [0, 2], "sunshine_duration": None}},
    ]
    payloads = {
        (11, 1): make_batch(0, 100, 1),
        (11, 2): make_batch(100, 101, 1)[0],
        (12, 1): make_batch(0, 3, 2)
        + make_batch(4, 20, 2)
        + [make_county_forecast(0, 0, make_date(2), 70)],
        (13, 1): incomplete_forecasts + make_batch(3, 12, 3),
        (13, 2): make_batch(90, 103, 3),
        (13, 3): make_batch(0, 2, 3),
        (14, 1): [],
        (15, 1): make_batch(0, 12, 3),
        (17, 1): make_batch(0, 103, 7),
        (18, 1): make_batch(0, 12, 32),
        (19, 1): make_batch(0, 12, 7),
        (21, 1): make_batch(0, 12, 7),
        (99, 1): make_batch(1, 4, 1),
    }
    bodies = {batch_key: json.dumps(payload) for batch_key, payload in payloads.items()}
    bodies |= {
        (12, 2): bodies[11, 1][:300],
        (14, 2): "<html>busy</html>",
        (16, 1): None,
        (17, 2): "[{}] trailing",
    }
    responses = [
        make_forecast_response(response_id, *batch_key, body)
        for response_id, (batch_key, body) in enumerate(bodies.items())
    ]
    return [
        *responses,
        make_forecast_response(100, 18, 2, bodies[11, 2], http_status=429),
    ]


def _generate_weather_rows(rng: random.Random) -> list[dict]:
    def make_row(geoid: int, day_number: int) -> dict:
        x, y = COUNTY_SQUARES.get(geoid, (-90, 30))
        values = [
            rng.uniform(*bounds)
            for bounds in (
                (60, 100),
                (30, 62),
                (-0.9, 0.4),
                (2, 16),
                (15, 45),
                (0, 50000),
            )
        ]
        measures = dict(zip(MEASURES, (max(value, 0.0) for value in values)))
        base_row = make_forecast(
            geoid=geoid,
            lat=y + rng.random(),
            lon=x + 0.5,
            date=make_date(day_number),
            **measures,
        )
        edge_cases = {
            "state": [None, "aa"],
            "date": [None],
            "temp_max_f": [None],
            "rain_sum_in": [None, -0.1],
        }
        return _inject_edge_cases(rng, base_row, edge_cases)

    days = [day_number for day_number in range(1, N_DAYS + 1) if day_number != 20]
    rows = [
        make_row(geoid, day_number)
        for geoid in [*list(COUNTY_SQUARES)[:-1], 99999]
        for day_number in days
        if rng.random() < 0.8
    ]
    name_variants = [row | {"county": "ALDER"} for row in rng.sample(rows, 10)]
    return [
        *rows,
        *rng.sample(rows, 30),
        *name_variants,
        *(make_row(1006, 3) for _ in range(20)),
    ]


def _generate_bucket_events(rng: random.Random) -> list[dict]:
    rows = _generate_weather_rows(rng)
    valid_csv = make_weather_csv(
        [
            *rows[:20],
            make_forecast(
                geoid="01001", county='Doña "Ana", County', date="2024-02-29"
            ),
        ]
    )
    objects = [
        ("a/day.csv", valid_csv),
        ("a/day.csv", make_weather_csv(rows[10:30]).replace("\n", "\r\n\r\n")),
        (
            "a/.hidden.csv",
            make_weather_csv(
                [make_forecast(rain_sum_in="1e-2", temp_min_f=".5", geoid="+1002")]
            ),
        ),
        (".hidden.csv", valid_csv),
        ("b/day.CSV", valid_csv),
        ("b/_DONE", None),
        ("c/none.csv", None),
        ("c/header.csv", make_weather_csv([])),
        ("c/cut.csv", valid_csv[:-25]),
        ("d/number.csv", make_weather_csv([rows[0], make_forecast(lat="inf")])),
        ("d/date.csv", make_weather_csv([rows[0], make_forecast(date="2025-02-29")])),
    ]
    events = [
        make_bucket_event(event_id, name, body)
        for event_id, (name, body) in enumerate(objects)
    ]
    return [*events, events[0], events[-1]]


def _generate_detection(
    rng: random.Random, geoid: int, day_number: int, jitter: float
) -> dict:
    x, y = (
        corner + 0.9 + rng.uniform(-jitter, jitter) for corner in COUNTY_SQUARES[geoid]
    )
    base_row = make_detection(
        run_date=make_date(day_number + rng.choice([0, 0, 0, 1, 3])),
        acq_date=make_date(day_number),
        acq_time=rng.choice([5, 609, 700, 1830, 2350]),
        longitude=x,
        latitude=y,
        satellite=rng.choice(["N", "N20", "N21"]),
        confidence=rng.choice("nnnhl"),
        bright_ti4=rng.uniform(300, 367),
        frp=rng.uniform(0.1, 60),
        county_geoid=rng.choice([f"{geoid:05}", str(geoid)]),
    )
    edge_cases = {
        name: [None]
        for name in (
            "latitude",
            "acq_date",
            "satellite",
            "frp",
            "bright_ti4",
            "county_geoid",
        )
    }
    edge_cases |= {
        "confidence": ["H", "M", "N", "m", "L", " n", None],
        "acq_time": [None, 2400, 1260, -5],
    }
    edge_cases |= {"scan": [None, 0.0]}
    return _inject_edge_cases(rng, base_row, edge_cases)


def _generate_detections(rng: random.Random) -> list[dict]:
    rows = [
        _generate_detection(
            rng, rng.choice(list(COUNTY_SQUARES)), rng.randint(1, N_DAYS), 0.3
        )
        for _ in range(300)
    ]
    rows += [
        _generate_detection(rng, 1003, day_number, 0.002)
        for day_number in range(1, N_DAYS + 1)
    ]
    rows += [_generate_detection(rng, 1006, 3, 0.02) for _ in range(200)]
    near_duplicates = [
        row | {"satellite": "N21", "run_date": make_date(N_DAYS + 3)}
        for row in rng.sample(rows, 20)
    ]
    late_arrivals = [
        _generate_detection(rng, geoid, 3, 0.02) | {"run_date": make_date(N_DAYS + 3)}
        for geoid in COUNTY_SQUARES
    ]
    return [*rows, *rng.sample(rows, 20), *near_duplicates, *late_arrivals]


def _generate_landed_detections(rng: random.Random) -> list[dict]:
    grid_points = [
        (-104.25 + x / 4, 37.75 + y / 4) for x in range(19) for y in range(15)
    ]
    edge_cases = [
        (" -103.1 ", "38.9"),
        ("NaN", 39),
        (-103, "39°"),
        (None, 39),
        ("", ""),
        (0, 0),
        ("-1.031e2", "+38.90"),
    ]
    outliers = [
        (179.5, 51.5),
        (-179.5, 51.5),
        (-124.8, 49.4),
        (-98.5, 38.5),
        (-105.5, 38.5),
        (9000, -7000),
    ]
    return [
        make_landed_detection(
            x,
            y,
            rng.choice([3, 7, 45]),
            acq_date=make_date(rng.choice([1, 3, 7])),
            frp=rng.random(),
            bright_ti4=300 + n,
        )
        for n, (x, y) in enumerate(
            [*grid_points, *edge_cases, *outliers, *[(-103, 39)] * 150]
        )
    ]


def generate_edge_case_rows() -> dict[str, list[dict]]:
    rng = random.Random(1)
    return {
        "gazetteer_lines": _generate_gazetteer_lines(),
        "county_shapes": _generate_county_shapes(),
        "ingest_runs": _generate_ingest_runs(),
        "fire_fetches": _generate_fire_fetches(rng),
        "forecast_responses": _generate_forecast_responses(rng),
        "bucket_events": _generate_bucket_events(random.Random(2)),
        "fire_landed": _generate_landed_detections(rng),
        "fire_detections": _generate_detections(rng),
        "county_weather": _generate_weather_rows(random.Random(2)),
    }


def populate_edge_case_tables(tables: Tables) -> Tables:
    for name, rows in generate_edge_case_rows().items():
        tables.add(name, rows)
    return tables
