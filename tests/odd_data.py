"""Generate a small test data directory of synthetic edge-case rows."""

from datetime import date, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

NAN = float("nan")
TIME = pa.timestamp("us")
START = datetime(2024, 1, 1)
LARGE_ZONE_ID = 2**40
MEASURE_FIELDS = [
    (name, pa.float64()) for name in ("trip_distance", "fare_amount", "total_amount")
]
TRIP_FIELDS = [
    ("tpep_pickup_datetime", TIME),
    ("pulocationid", pa.int64()),
    *MEASURE_FIELDS,
]
FEED_FIELDS = [("message_id", pa.int64()), ("sent_at", TIME), *TRIP_FIELDS]
LOG_FIELDS = [
    ("forecast_id", pa.int64()),
    ("model", pa.string()),
    ("pickup_zone", pa.int64()),
    ("pickup_hour", TIME),
    ("issued_at", TIME),
    ("expected_trips", pa.float64()),
]

# Trips per hour by zone. The data is skewed: zone 132 has about half of all trips.
RATES = {132: 7.0, 138: 2.5, 7: 1.5, -3: 1.0, LARGE_ZONE_ID: 0.8, 50: 0.3, 51: 0.02}

EDGE_TRIPS = [
    (datetime(2024, 1, 3, 0, 59, 59, 999_999), 7, 0.0, 0.0, 0.0),
    (datetime(2024, 1, 3, 1), 7, -0.0, 5.0, 5.0),
    (datetime(2024, 1, 15), 132, 2.0, 9.0, 11.0),
    (datetime(2024, 1, 25), 132, 900.0, 4000.0, 4100.0),
    (datetime(2023, 3, 12, 2, 30), 138, 1.0, 5.0, 6.0),
    (datetime(2023, 11, 5, 1, 30), 138, 1.0, 5.0, 6.0),
    (datetime(2023, 12, 31, 23, 10), 7, 1.0, 5.0, 6.0),
    (datetime(1969, 12, 31, 23, 59, 59, 500_000), 60, 1.0, 5.0, 6.0),
    (datetime(2024, 1, 30, 12), 62, 1.0, 5.0, 6.0),
    (None, 7, 1.0, 5.0, 6.0),
    (None, None, None, None, None),
    (START, None, 1.0, 5.0, 6.0),
    (START, 7, NAN, 5.0, 6.0),
    (START, 7, None, -5.0, 6.0),
    (START, 7, 1.0, NAN, 6.0),
    (START, 7, 1.0, -5.0, -6.0),
    (START, 7, 1.0, 5.0, NAN),
    (START, 61, 1.0, 5.0, None),
]

LOOSE_TIMES = [
    "2024-01-09 17:05:44",
    "  2024-01-09T17:05:44.5 ",
    "2024-02-29 23:59:59.999999",
    "2023-03-12 02:30:00",
    "2023-02-29 10:00:00",
    "2024-01-09 24:00:00",
    "2024-01-09 17:05:60",
    "2024-01-09 17:05:44.1234567",
    "2024-01-09 17:05:44Z",
    "2024-01-09 17:05:44\n",
    "\t2024-01-09 17:05:44",
    "2024-1-9 17:05:44",
    "2024-01-09",
    "0000-01-01 00:00:00",
    "２０２４-01-09 17:05:44",
    "now",
    "",
    "9" * 5000,
    None,
]
LOOSE_ZONES = [132.0, 132.7, -0.5, -7.9, NAN, None, float("inf"), 2.0**63, -(2.0**62)]

# Study ID -> (intervention date, treated zones, control zones). Zones 998 and 999 have no trips,
# and the only trip in zone 62 occurs after the intervention.
STUDIES = {
    1: (date(2024, 1, 15), [138, 138, 7], [132, -3, LARGE_ZONE_ID, 50, 50]),
    2: (date(2024, 1, 10), [50], [7, 51, 62, 998, 999]),
    3: (date(2024, 1, 20), [7, -3], [7, 138, LARGE_ZONE_ID]),
    4: (None, [132], [138, 7]),
    5: (date(1960, 1, 1), [132], [138, 7]),
    6: (date(2030, 1, 1), [-3], [138, 7]),
    7: (date(2024, 1, 15), [132], []),
    8: (date(2024, 1, 15), [], [132, 138]),
    9: (date(2024, 1, 15), [999], [51]),
    10: (date(2024, 1, 1), [132], [138, 7, -3, 50]),
    11: (date(2024, 1, 15), [], []),
    12: (date(2024, 1, 15), [51], [998, 999]),
}


def make_table(rows, fields) -> pa.Table:
    schema = pa.schema(fields)
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def generate_trips(rng: np.random.Generator, rate_scale: float) -> list[tuple]:
    trips = []
    for zone, rate in RATES.items():
        seasonality = 1 + 0.7 * np.sin(np.arange(744) * 2 * np.pi / 24 + zone % 5)
        for hour in np.repeat(
            np.arange(744), rng.poisson(rate_scale * rate * seasonality)
        ):
            distance = round(rng.gamma(2, 1.5), 2)
            fare = round(3 + 2.5 * distance + rng.uniform(0, 4), 2)
            pickup_time = START + timedelta(hours=hour + rng.random())
            trips.append((pickup_time, zone, distance, fare, fare + 2))
    trips += trips[::40] + EDGE_TRIPS
    return [trips[index] for index in rng.permutation(len(trips))]


def make_trips_table(rng: np.random.Generator) -> pa.Table:
    table = make_table(generate_trips(rng, 1), TRIP_FIELDS)
    n_rows = len(table)
    extra_columns = {
        "tpep_dropoff_datetime": table["tpep_pickup_datetime"].take(
            rng.permutation(n_rows)
        ),
        "passenger_count": pa.array(rng.choice([None, 0, 1, 2, 5], n_rows), pa.int32()),
        "store_and_fwd_flag": pa.array(rng.choice([None, "Y", "N", "", "NaN"], n_rows)),
        "payment_type": pa.nulls(n_rows, pa.int32()),
        "tip_amount": pa.array([1.5] + [NAN] * (n_rows - 1)),
    }
    for name, column in extra_columns.items():
        table = table.append_column(name, column)
    return table


def make_feed_table(rng: np.random.Generator) -> pa.Table:
    delays = [
        timedelta(minutes=minutes) for minutes in (-30, 1, 20, 150, 185, 4000, 12_000)
    ]
    messages = [
        (message_id, (trip[0] or START) + delays[rng.integers(len(delays))], *trip)
        for message_id, trip in enumerate(generate_trips(rng, 0.1))
    ]
    messages.append(
        (-1, datetime(2024, 1, 5, 13), datetime(2024, 1, 5, 10, 59), 77, 1.0, 2.0, 3.0)
    )
    messages += messages[::7] + [messages[3]] * 500
    return make_table(
        [messages[index] for index in rng.permutation(len(messages))], FEED_FIELDS
    )


def make_forecast_log_table(rng: np.random.Generator) -> pa.Table:
    models = ["naive", "Naive", "naive ", "naïve", "lag_1", "", "\U0001f4c8", "Ａ"]
    predictions = [None, NAN, -2.0, 0.0, 1.0, 2.5, 4.0, 7.25, 300.0]
    rows = [
        (
            int(forecast_id),
            models[rng.integers(len(models))],
            [132, 132, 138, 7, 51, 999][rng.integers(6)],
            datetime(2024, 1, 24) + timedelta(hours=int(rng.integers(60))),
            datetime(2024, 1, 23) + timedelta(hours=int(rng.integers(3))),
            predictions[rng.integers(len(predictions))],
        )
        for forecast_id in rng.permutation(2500)
    ]
    return make_table(rows, LOG_FIELDS)


def make_tables() -> dict[str, pa.Table]:
    rng = np.random.default_rng(7)
    loose_trips = [
        (timestamp, zone, 1.0, 5.0, 6.0)
        for timestamp in LOOSE_TIMES
        for zone in LOOSE_ZONES
    ]
    loose_trips += loose_trips[:3] + [
        (LOOSE_TIMES[0], 7.0, *trip[2:]) for trip in EDGE_TRIPS
    ]
    study_zones = [
        (study_id, zone, is_treated)
        for study_id, (_, treated, controls) in STUDIES.items()
        for is_treated, zones in ((True, treated), (False, controls))
        for zone in zones
    ]
    study_id_field = ("study_id", pa.int64())
    return {
        "trips": make_trips_table(rng),
        "trip_feed": make_feed_table(rng),
        "loose_trips": make_table(
            loose_trips,
            [
                ("tpep_pickup_datetime", pa.string()),
                ("pulocationid", pa.float64()),
                *MEASURE_FIELDS,
            ],
        ),
        "forecast_log": make_forecast_log_table(rng),
        "studies": make_table(
            [(study_id, study[0]) for study_id, study in STUDIES.items()],
            [study_id_field, ("intervention_date", pa.date32())],
        ),
        "study_zones": make_table(
            study_zones,
            [study_id_field, ("zone_id", pa.int64()), ("is_treated", pa.bool_())],
        ),
    }


def write_data_dir(data_dir: Path, keep_rows: bool = True) -> str:
    for name, table in make_tables().items():
        pq.write_table(
            table if keep_rows else table.slice(0, 0), data_dir / f"{name}.parquet"
        )
    return str(data_dir)
