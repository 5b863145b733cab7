"""Generate a synthetic dataset covering the edge cases that the table schemas allow.

Values are drawn from small pools, so ties, duplicates and exact boundary values are common. To
simulate skew, a third of the events belong to one booking.
"""

from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from hashlib import sha256
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
from pyspark.sql.types import DateType, DoubleType, LongType, StructField, StructType

from eventmart.bookings.schema import (
    EVENT_FIELDS,
    EVENT_TYPES,
    FLIGHT_COLUMNS,
    TEXT_FIELDS,
)
from eventmart.sources.dataset import DECLARED_SCHEMAS
from tests.builders import Record, make_arrow_table, json_line

MICROSECOND = timedelta(microseconds=1)
DAY = timedelta(days=1)
TIME_BOUNDARIES = [datetime(2025, month, 1, tzinfo=UTC) for month in (2, 5, 6, 10)]
OFFSETS = [
    -MICROSECOND,
    0 * DAY,
    120_000 * MICROSECOND,
    DAY,
    DAY + MICROSECOND,
    7 * DAY,
    30 * DAY,
]
EVENT_TIMES = [boundary + offset for boundary in TIME_BOUNDARIES for offset in OFFSETS]
EVENT_TIMES.append(datetime(1969, 12, 31, 23, 59, 59, 500_000, tzinfo=UTC))
INGESTION_TIMES = [
    datetime(2025, 10, 2, tzinfo=UTC) + days * DAY
    for days in (-140, -2, -0.5, 0, 0.5, 5)
]
LANDING_TIMES = [
    datetime(2026, 1, 16, tzinfo=UTC) + offset for offset in (-DAY, *OFFSETS[:2], DAY)
]
DEPARTURES = [
    boundary.date() + days * DAY
    for boundary in TIME_BOUNDARIES
    for days in (0, 7, 30, 90, 100)
]
AIRPORT_POOL = ["AAA", "BBB", "CCC", "DDD", "AAA\n"]
AMOUNTS = [
    Decimal(text)
    for text in ("0", "0.01", "2", "10", "10", "33.33", "50", "99999999.99")
]

# Deliberately invalid values and malformed lines, all synthetic.
INVALID_VALUES = {
    "event_id": [None, "", "  ", "\t"],
    "event_type": [None, "BOOKING_CANCELED", "booking_created\t", "OTHER"],
    "event_timestamp": [None],
    "booking_id": [None, " "],
    "departure_airport": [None, "AAAA", "\tAAA", "ÅAA"],
    "arrival_airport": [None, "B1B", "BBB\N{NO-BREAK SPACE}"],
    "departure_date": [None],
    "passenger_count": [None, 0, -1],
    "amount": [None, Decimal("-0.01")],
    "currency": [None, "euro", "\N{EURO SIGN}", "USD"],
}

MALFORMED_LINES = [
    "",
    " \t ",
    "{}",
    "null",
    "17",
    '"text"',
    "<html>",
    '{"event_id": "E1", "event_type": "BOOK',
    '{"event_id": "E1", "amount": 5',
    "{'event_id': 'E1'}",
    '{"event_id": 42, "Event_Id": "E2", "": null}',
    '{"event_id": "E3", "passenger_count": 2.5, "amount": 1.005}',
    '{"event_id": "E4", "passenger_count": 2147483648, "amount": 99999999.995}',
    '{"event_id": "E5", "departure_date": "2025-02-30", "event_timestamp": "soon"}',
    '{"event_id": "E6", "amount": {"value": 1}, "passenger_count": [1], "currency": "EUR"}',
    '{"event_timestamp": "2025-05-01T01:00:00.25+02:00", "amount": 1e2, "passenger_count": true}',
    '{"note": "a \\"quoted\\" word, a backslash \\\\", "tags": [], "payload": {"event_id": "E7"}}',
]

ORDER_COLUMNS = {
    "customer": {"c_custkey": LongType(), "c_acctbal": DoubleType()},
    "orders": {
        "o_orderkey": LongType(),
        "o_custkey": LongType(),
        "o_orderdate": DateType(),
        "o_totalprice": DoubleType(),
    },
    "lineitem": {
        "l_orderkey": LongType(),
        "l_linenumber": LongType(),
        "l_quantity": DoubleType(),
        "l_extendedprice": DoubleType(),
    },
}
ORDER_POOLS = {
    LongType(): [None, *range(12)],
    DateType(): [None, *DEPARTURES],
    DoubleType(): [None, float("nan"), -0.0, -1.0, 1.0],
}


def write_dataset(folder: Path, size: int, seed: int = 0) -> str:
    """Write all tables, the larger ones with about ``size`` rows, and return the folder."""
    rng = Random(seed)
    silver = [_clean_event(rng, f"E{index}", size) for index in range(size)]
    bronze = _with_duplicates(rng, [_raw_event(rng, size) for _ in range(size)])
    tables = {
        "landing_lines": _landing_lines(rng, bronze),
        "bronze_events": bronze,
        "silver_events": silver,
        "dim_date": _corrupt_rows(
            rng, [_date_row(event) for event in silver[: size // 15]]
        ),
        "dim_flight": _corrupt_rows(
            rng, [_flight_row(event) for event in silver[: size // 5]]
        ),
        "fact_booking": _corrupt_rows(
            rng, [_fact_row(event) for event in silver[: size // 2]]
        ),
    }
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(rows, DECLARED_SCHEMAS[name]), folder / f"{name}.parquet"
        )
    for name, columns in ORDER_COLUMNS.items():
        rows = [
            {
                column: rng.choice(ORDER_POOLS[data_type])
                for column, data_type in columns.items()
            }
            for _ in range(size // 30)
        ]
        schema = StructType([StructField(*column) for column in columns.items()])
        pq.write_table(make_arrow_table(rows, schema), folder / f"{name}.parquet")
    return str(folder)


def _clean_event(rng: Random, event_id: str, size: int) -> Record:
    origin, destination = rng.sample(AIRPORT_POOL, 2)
    ingested_at = rng.choice(INGESTION_TIMES)
    booking_id = f"{rng.choice('BBBbÉ')}{rng.randrange(size // 12)}"
    event = {
        "event_id": event_id,
        "event_type": rng.choice(EVENT_TYPES),
        "event_timestamp": rng.choice(EVENT_TIMES),
        "booking_id": rng.choice(["HOT", booking_id, booking_id]),
        "flight_number": rng.choice(["ZZ1", "ZZ1", "ZZ2", "", None]),
        "departure_airport": origin,
        "arrival_airport": destination,
        "departure_date": rng.choice(DEPARTURES),
        "passenger_count": rng.choice([1, 1, 2, 3, 2**31 - 1]),
        "amount": rng.choice(AMOUNTS),
        "currency": "EUR",
        "booking_channel": rng.choice(["kiosk", "phone", "", None]),
        "_source_file": rng.choice(["a.json", "B.json", "c.json"]),
        "_ingested_at": ingested_at,
        "_ingestion_date": ingested_at.date(),
    }
    if rng.random() < 0.4:
        event.update(
            flight_number="ZZ1", departure_airport="AAA", arrival_airport="BBB"
        )
        event.update(
            departure_date=DEPARTURES[0], passenger_count=1, amount=Decimal(10)
        )
    return event


def _raw_event(rng: Random, size: int) -> Record:
    event = _clean_event(rng, f"E{size + rng.randrange(-size // 6, size // 3)}", size)
    if rng.random() < 0.1:
        event.update(event_id="LOOP", event_timestamp=EVENT_TIMES[0])
    for name in TEXT_FIELDS:
        if event[name] is not None and rng.random() < 0.1:
            event[name] = f" {event[name].swapcase()}  "
    for name, invalid_values in INVALID_VALUES.items():
        if rng.random() < 0.04:
            event[name] = rng.choice(invalid_values)
    return {**event, **dict.fromkeys(EVENT_FIELDS)} if rng.random() < 0.01 else event


def _landing_lines(rng: Random, events: list[Record]) -> list[Record]:
    all_lines = [*map(json_line, events), *(MALFORMED_LINES if events else [])]
    rng.shuffle(all_lines)
    files = {f"part [{index}]+é%20.json": all_lines[index::6] for index in range(6)}
    sample = all_lines[:5]
    files |= {
        "x.json": sample,
        "reordered.json": sample[::-1],
        "longer.json": sample + sample[:1],
    }
    if events:
        files |= {"blank.json": [" "], "blank_too.json": [" "]}
    return [
        {
            "source_file": name,
            "line_number": line_number,
            "landed_at": landed_at,
            "line_text": text,
        }
        for name, lines in files.items()
        for landed_at in [rng.choice(LANDING_TIMES)]
        for line_number, text in enumerate(lines, start=1)
    ]


def _date_row(event: Record) -> Record:
    day = event["departure_date"]
    return {
        "date_key": int(f"{day:%Y%m%d}"),
        "departure_date": day,
        "year": day.year,
        "quarter": (day.month + 2) // 3,
        "month": day.month,
        "month_name": f"{day:%B}",
        "day_of_month": day.day,
        "day_of_week": day.isoweekday() % 7 + 1,
    }


def _flight_row(event: Record) -> Record:
    key_parts = [event[name] for name in FLIGHT_COLUMNS if event[name] is not None]
    return {
        "flight_key": sha256("||".join(key_parts).encode()).hexdigest(),
        **{name: event[name] for name in FLIGHT_COLUMNS},
        "route": "-".join(key_parts[-2:]),
    }


def _fact_row(event: Record) -> Record:
    row = {
        **event,
        **_date_row(event),
        **_flight_row(event),
        "current_event_id": event["event_id"],
    }
    row["booking_status"] = (
        "CANCELLED" if event["event_type"] == "BOOKING_CANCELLED" else "ACTIVE"
    )
    return {name: row[name] for name in DECLARED_SCHEMAS["fact_booking"].names}


def _corrupt_rows(rng: Random, rows: list[Record]) -> list[Record]:
    for row in rows:
        for name, value in row.items():
            if rng.random() < 0.03:
                row[name] = None
            elif rng.random() < 0.03 and not isinstance(value, date):
                row[name] = (
                    value.swapcase() if isinstance(value, str) else value and -value
                )
    return _with_duplicates(rng, rows)


def _with_duplicates(rng: Random, rows: list[Record]) -> list[Record]:
    return rows + rng.sample(rows, len(rows) // 8)
