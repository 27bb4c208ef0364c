"""Builders for small test datasets. All data, including the corrupted text, is synthetic."""

from __future__ import annotations

import csv
import io
import random
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortflow import schemas
from cohortflow.lifecycle import LIFECYCLE_EVENTS
from cohortflow.operators.cleaning import stage_events

START = datetime(2024, 1, 1)
HEADER = ",".join(schemas.RAW_COLUMNS)
TICK = timedelta(microseconds=1)

_SCHEMAS = {
    "raw_events": schemas.RAW_EVENTS,
    "event_feed": schemas.EVENT_FEED,
    "event_csv_lines": schemas.CSV_LINES,
    "funnel_steps": schemas.FUNNEL_STEPS,
    "events": schemas.SHOP_EVENTS,
}


def at(**offset: float) -> datetime:
    """Return the timestamp at the given offset from ``START``."""
    return START + timedelta(**offset)


def event(
    event_id, user_id, name, timestamp, device="web", country="US", plan=None
) -> tuple:
    return (event_id, user_id, name, timestamp, device, country, plan)


def to_arrow(rows: Iterable[Sequence], schema: StructType) -> pa.Table:
    records = [dict(zip(schema.fieldNames(), row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def raw_frame(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(to_arrow(rows, schemas.RAW_EVENTS), schemas.RAW_EVENTS)


def feed_frame(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(to_arrow(rows, schemas.EVENT_FEED), schemas.EVENT_FEED)


def events_frame(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build cleaned events from ``(user_id, name, timestamp, ...)``, with IDs in input order."""
    return stage_events(
        raw_frame(spark, (event(i, *row) for i, row in enumerate(rows)))
    )


def write_dataset(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write all input tables as Parquet and return the directory. Omitted tables are empty."""
    for name, schema in _SCHEMAS.items():
        pq.write_table(
            to_arrow(tables.get(name, ()), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


# Gaps between events at, just below and just above every time threshold used by the reports.
_LIMITS = [
    timedelta(minutes=30),
    timedelta(days=1),
    timedelta(days=7),
    timedelta(days=30),
]
_GAPS = [
    timedelta(0),
    TICK,
    timedelta(seconds=18),
    timedelta(hours=1),
    timedelta(days=31),
]
_GAPS += [limit + TICK * offset for limit in _LIMITS for offset in (-1, 0, 0, 1)]
_ORIGINS = [
    datetime(2023, 12, 31, 23, 30),
    datetime(2024, 2, 29),
    datetime(2024, 3, 10, 1, 30),
    datetime(2024, 8, 31, 23, 59, 59, 999999),
    datetime(2024, 10, 1),
    datetime(2024, 11, 3, 0, 30),
]
_NAMES = [
    *LIFECYCLE_EVENTS * 4,
    " SignUp ",
    "LOGIN",
    "signup\t",
    "",
    "NA",
    "ВХОД",
    'a "b",\nc\\',
]
_DEVICES = ["web", "web", " WEB", "ios", "android", "", "Télé", "*"]
_COUNTRIES = ["US", "us ", "IN", "NA", "", " ", "perú", "DE", "*"]
_PLANS = [None, "", " ", "free", "Free", " pro ", "pro", "pro", 'legacy, "gold"']
_MALFORMED_LINES = [
    HEADER,
    "   ",
    "export interrupted",
    '1,2,"login,2024-01-01 00:00:00,web,US,',
    '1,2,login,2024-01-01 00:00:00,web,US,"pro',
    "1,2,login,2024-01-01 00:00:00,web,US",
    "1,2,login,2024-01-01 00:00:00,web,US,pro,extra",
    " 1,2,login,2024-01-01 00:00:00,web,US,",
    "1.0,2,login,2024-01-01 00:00:00,web,US,",
    "9223372036854775808,2,login,2024-01-01 00:00:00,web,US,",
    "1,2,login,2023-02-29 00:00:00,web,US,",
    "1,2,login,2024-01-01 24:00:00,web,US,",
    "1,2,login,2024-01-01 23:59:60,web,US,",
    "1,2,login,2024-01-01T00:00:00,web,US,",
    "1,2,login,2024-01-01 00:00:00.1234567,web,US,",
    '1,2,"",2024-01-01 00:00:00,web,US,',
    ",,,,,,",
]
_FUNNELS = {
    "standard": [
        "landing_page",
        " Signup ",
        "verify_email",
        "start_trial",
        "subscribe",
    ],
    "habit": ["login", "login", "feature_use", "login"],
    "odd": ["na", "", "cancel"],
    "single": ["subscribe"],
    "stalls": ["signup", "never_sent", "login"],
    "unused": ["never_sent", "login"],
}


def write_edge_case_dataset(data_dir: Path, seed: int) -> str:
    """Write a skewed dataset with ties, boundary values and malformed records.

    About a third of the events belong to one user.
    """
    rng = random.Random(seed)
    raw_events = _edge_case_events(rng)
    shop_event_names = ["view", " Click", "signup", "purchase", "error", None]
    return write_dataset(
        data_dir,
        raw_events=raw_events,
        event_feed=_edge_case_feed(rng, raw_events),
        event_csv_lines=_edge_case_csv_lines(rng, raw_events),
        funnel_steps=[
            (funnel, 10 * i - 5, name)
            for funnel, names in _FUNNELS.items()
            for i, name in enumerate(names)
        ],
        events=[
            (i % 90, rng.choice([*_ORIGINS, None]), rng.choice([*range(9), None]), name)
            for i, name in enumerate(rng.choices(shop_event_names, k=150))
        ],
    )


def _edge_case_events(rng: random.Random) -> list[tuple]:
    user_timestamps = []
    for user_id in [*range(-3, 90), 2**63 - 1, *[7] * 45]:
        timestamp = rng.choice(_ORIGINS)
        for _ in range(rng.choice([1, 2, 4, 8, 16])):
            user_timestamps.append((user_id, timestamp))
            timestamp += rng.choice(_GAPS)
    event_ids = [
        -(2**63),
        2**63 - 1,
        *rng.sample(range(-999, 9999), len(user_timestamps) - 2),
    ]
    rng.shuffle(event_ids)
    return [
        _random_event(rng, i, *pair)
        for i, pair in zip(event_ids, user_timestamps, strict=True)
    ]


def _random_event(
    rng: random.Random, event_id: int, user_id: int, timestamp: datetime
) -> tuple:
    attributes = map(rng.choice, (_DEVICES, _COUNTRIES, _PLANS))
    return (event_id, user_id, rng.choice(_NAMES), timestamp, *attributes)


def _edge_case_feed(rng: random.Random, raw_events: list[tuple]) -> list[tuple]:
    day = timedelta(days=1)
    delays = [
        -TICK,
        *[timedelta(0)] * 3,
        timedelta(minutes=30),
        day,
        day,
        day + TICK,
        40 * day,
    ]
    arrival_gaps = [*[timedelta(0)] * 12, *[timedelta(minutes=30)] * 5, TICK, day, day]
    received_at, feed = datetime(2024, 10, 25), []
    for delivery_id in rng.sample(range(9999), 900):
        received_at += rng.choice(arrival_gaps)
        user_id = rng.choice([7, rng.randrange(5), rng.randrange(80, 110)])
        row = list(
            _random_event(
                rng, 10_000 + delivery_id, user_id, received_at - rng.choice(delays)
            )
        )
        scenario = rng.randrange(20)
        column = rng.randrange(7)
        if scenario < 5:
            # Redeliver a historical or recent event, possibly with one field corrected.
            original = list(
                rng.choice(feed[-5:])[2:]
                if feed and scenario < 3
                else rng.choice(raw_events)
            )
            row = (
                [*original[:column], row[column], *original[column + 1 :]]
                if column
                else original
            )
        elif scenario == 5:
            row[column] = None
        elif scenario == 6:
            row[3] = rng.choice([datetime(1970, 1, 1), datetime(2038, 1, 19)])
        elif scenario == 7:
            signup = rng.choice([r for r in raw_events if r[2] == "signup"])
            row[1], row[3] = signup[1], signup[3] + rng.choice(_LIMITS)
        feed += [(delivery_id, received_at, *row)] * rng.choice([1, 1, 1, 1, 2])
    return feed


def _edge_case_csv_lines(rng: random.Random, raw_events: list[tuple]) -> list[tuple]:
    valid_lines = [
        _csv_line(rng, row)
        for row in raw_events
        if all(row[2:6]) and "\n" not in row[2]
    ]
    files = {
        "sound.csv": [HEADER, *valid_lines[40:], ""],
        "año 1+1=2%~ 每日导出的用户事件记录文件第一部分.csv": [
            HEADER,
            "",
            *valid_lines[:10],
        ],
        "record_as_header.csv": [valid_lines[0], *valid_lines[10:15]],
        "empty_header.csv": ["", *valid_lines[15:20]],
        "007": [HEADER],
        "repeats.csv": [HEADER, *valid_lines[20:25], valid_lines[20]],
        "shares_a.csv": [HEADER, *valid_lines[25:31]],
        "shares_b.csv": [HEADER, *valid_lines[30:35]],
        "broken.csv": [
            HEADER,
            *valid_lines[35:38],
            *_MALFORMED_LINES,
            *valid_lines[38:40],
        ],
    }
    return [
        (name, i, text)
        for name, lines in files.items()
        for i, text in enumerate(lines, 1)
    ]


def _csv_line(rng: random.Random, row: Sequence) -> str:
    buffer = io.StringIO()
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(row)
    return buffer.getvalue()
