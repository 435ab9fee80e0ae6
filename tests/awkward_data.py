"""Small datasets in which nearly every row is an edge case. The data is synthetic and deliberately corrupted."""

from __future__ import annotations

import csv
import io
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from spokewise.plans.hiring.datasets import COMPANY_SCHEMA, POSTING_SCHEMA
from spokewise.sources.tables import as_struct
from tests.builders import LogBuilder, arrow_table, at

BROKEN_PAYLOADS = [
    None,
    b"",
    b"ping",
    b"{}",
    b"[{}]",
    b'{"NAME": ["cut',
    b'{"name": "\xe2\x82',
    b'{"age": 1} {"age": 2}',
]
STATIONS = [
    "hot",
    "hot",
    "hot",
    "a",
    "b",
    "c",
    "d",
    "A",
    "a ",
    "",
    "\U0001f6b2",
    "￮",
    7,
    None,
]
COUNTS = [
    0,
    0,
    0,
    0,
    -1,
    1,
    2,
    5,
    9,
    20,
    "007",
    " 3",
    "+4",
    12.7,
    "n/a",
    None,
    2**31 - 1,
    -(2**31),
    2**31,
]
COORDINATES = [
    ("10.0001", "179.9999"),
    ("10.0002", "-179.9990"),
    ("10.0001", "179.9999"),
    ("10.004", "180"),
    ("-0.29", "0.57"),
    ("-0.291", "0.571"),
    ("0", "0.0"),
    ("91", "1"),
    ("1e1", "1"),
    (None, ""),
]
NAMES = [
    "Ann",
    "Ann",
    "Ann",
    "ann",
    "Ann ",
    "",
    "Zoë",
    "Zoë",
    '["x"]',
    'q"\\',
    42,
    True,
    None,
    ["in"],
]
TEXTS = ["plain", "Plain", " pad ", "", None, 'say "hi"', "a,b"]
TEXTS += ["two\nlines", "cr\r\nlf", "end\\", "#tag", "\U0001f6b2\x01"]


def write_edge_case_datasets(data_dir: Path, seed: int = 0) -> None:
    """Write all edge-case datasets to ``data_dir``."""
    rng = Random(seed)
    _write_snapshots(LogBuilder(data_dir / "station_snapshots.parquet"), rng)
    _write_messages(data_dir, rng)
    _write_hiring(data_dir, rng)
    document_rows = [
        (doc_id, text) for doc_id, text in enumerate([*TEXTS, "\n", "cr\r", "a\rb\n\n"])
    ]
    pq.write_table(
        arrow_table(document_rows, "doc_id bigint, text string"),
        data_dir / "documents.parquet",
    )


def _write_snapshots(log: LogBuilder, rng: Random) -> None:
    ticks = [at(minutes=13 * 60)]
    for _ in range(40):
        ticks.append(
            ticks[-1]
            + timedelta(seconds=rng.choice([60, 300, 300, 300, 300, 600, 600, 601]))
        )
    ticks[30:] = [tick + timedelta(days=1) for tick in ticks[30:]]
    for i, tick in enumerate(ticks):
        for _ in range(rng.choice([0, 1, 14, 14, 14, 14])):
            event_time = rng.choices(
                [tick, rng.choice(ticks[: i + 2]), "2025-02-30 10:00:00"], [30, 4, 1]
            )[0]
            key = {"STT_ID": rng.choice(STATIONS), "CRT_DTTM": str(event_time)}
            value = {
                "STT_NM": rng.choice(["Dock", "Dock", "", None]),
                "TOT_PRK_CNT": rng.choice(COUNTS),
            }
            value["TOT_RACK_CNT"] = rng.choice([9, 9, 0, None])
            value["STT_LTTD"], value["STT_LGTD"] = rng.choice(COORDINATES)
            arrival_time = tick + timedelta(seconds=rng.choice([-0.5, 1, 1, 2.25]))
            log.add(
                _maybe_corrupt(value, rng),
                _maybe_corrupt(key, rng),
                arrival_time,
                rng.randrange(3),
            )
    log.deliver()


def _maybe_corrupt(payload: dict, rng: Random) -> object:
    return rng.choice(BROKEN_PAYLOADS) if rng.random() < 0.1 else payload


def _write_messages(data_dir: Path, rng: Random) -> None:
    choice = rng.choice

    def generate_event_time(now: datetime) -> object:
        ts = now - timedelta(minutes=choice([0, 0, 5, 10, 60, 65, 130, 3000, -5]))
        ts_with_offset = (ts + timedelta(hours=9)).isoformat() + "+09:00"
        return choice(
            [
                str(ts),
                str(ts),
                ts.isoformat(),
                f"{ts.isoformat()}.000001Z",
                ts_with_offset,
                "soon",
                None,
            ]
        )

    def generate_names() -> object:
        return choice(
            [rng.choices(NAMES, k=rng.randrange(5))] * 8
            + [None, "Ann", '["Ann"]', {"a": 1}]
        )

    def generate_person(now: datetime) -> object:
        return choice(
            [{"NAME": choice(NAMES), "EVN_TS": generate_event_time(now)}] * 8
            + [None, 5, f'{{"EVN_TS": "{now}"}}', []]
        )

    addresses = [
        {"country": "KR", "city": "X"},
        {"country": "KR"},
        {"city": 5},
        '{"city": "X"}',
        [],
        None,
    ]
    payload_factories = {
        "station_deltas": lambda now: {
            "STT_ID": choice(STATIONS),
            "BASE_DT": choice([str(now.date()), str(now.date()), "20250301", None]),
            "RENT_CNT": choice(COUNTS),
            "RETURN_CNT": choice(COUNTS),
        },
        "person_messages": lambda now: {
            "name": choice(NAMES),
            "address": choice(addresses),
            "age": choice(COUNTS),
        },
        "name_messages": lambda now: {"NAME": generate_names(), "": False},
        "timed_name_messages": lambda now: {
            "NAME": generate_names(),
            "EVN_TS": generate_event_time(now),
        },
        "timed_person_messages": lambda now: {
            "PERSON": [generate_person(now) for _ in range(rng.randrange(4))]
        },
    }
    for topic, make_payload in payload_factories.items():
        log = LogBuilder(data_dir / f"{topic}.parquet")
        for minutes in sorted(rng.choices(range(13 * 60, 17 * 60, 5), k=150)):
            now = at(minutes, seconds=choice([0, 0, 1]))
            value = _maybe_corrupt(make_payload(now), rng)
            key = choice([None, b"k", b"\xff"])
            log.add(
                value,
                key,
                arrives=now,
                partition=choice([0, 1]),
                skip=choice([0] * 9 + [70_000]),
            )
        log.deliver()


def _write_hiring(data_dir: Path, rng: Random) -> None:
    job_ids = [1, 1, 1, 1, -5, None, *range(2, 14)]
    values_by_column = {
        "job_id": job_ids,
        "company_id": [1, 1, 2, 3, 10, None],
        "work_type": ["FULL_TIME", "full-time", "FULL_TIME ", "CONTRACT", None],
        "formatted_work_type": ["Full-time", "full-time", None],
        "pay_period": ["YEARLY", "hourly", "MONTHLY", "BIWEEKLY", None],
        "currency": ["USD", "USD", "usd", None],
        "country": ["US", "US", "us", "NA", None],
        "state": ["NY", "NY", "NY ", None],
        "name": ["Acme", "Acme", None],
        "city": ["X", None],
    }
    values_by_type = {
        "string": TEXTS,
        "int": [1, 7, None],
        "bigint": [0, -3, 25, 90_001, 2**63 - 1, None, None],
        "timestamp": [
            at(),
            at(minutes=38 * 60, seconds=-0.000001),
            at(minutes=38 * 60),
            at(minutes=30_000),
            None,
        ],
    }

    def generate_row(schema: str) -> dict:
        default_values = {
            field.name: values_by_type[field.dataType.simpleString()]
            for field in as_struct(schema)
        }
        row = {
            name: rng.choice(values_by_column.get(name, defaults))
            for name, defaults in default_values.items()
        }
        if schema == COMPANY_SCHEMA:
            row["company_id"] = rng.choice(["1", "1", "2", "3.0", "010", None])
        return row

    datasets = ("postings", "posting_csv", POSTING_SCHEMA), (
        "companies",
        "company_csv",
        COMPANY_SCHEMA,
    )
    for table_name, csv_table_name, schema in datasets:
        rows = [generate_row(schema) for _ in range(40)]
        pq.write_table(
            arrow_table(rows + rows[:5], schema), data_dir / f"{table_name}.parquet"
        )
        records = [
            (file_name, 0, ",".join(as_struct(schema).names))
            for file_name in ("a.csv", "b.csv", "empty.csv")
        ]
        for file_name in "a.csv", "b.csv":
            records += [
                (file_name, record_no, _csv_record(generate_row(schema), rng))
                for record_no in range(1, 20)
            ]
        csv_table = arrow_table(
            records, "file_name string, record_no bigint, csv_text string"
        )
        pq.write_table(csv_table, data_dir / f"{csv_table_name}.parquet")

    job_skills = [
        (
            rng.choice([*job_ids, 99]),
            rng.choice(["A", "A", "B", "B", "C", "a", "", None]),
        )
        for _ in range(150)
    ]
    pq.write_table(
        arrow_table(job_skills, "job_id bigint, skill_abr string"),
        data_dir / "job_skills.parquet",
    )


def _csv_record(row: dict, rng: Random) -> str:
    fields = [
        rng.choice([value] * 20 + ["17.0", " 7", "+7", "1740823200000"])
        for value in row.values()
    ]
    buffer = io.StringIO()
    writer = csv.writer(buffer, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]))
    writer.writerow(
        rng.choice([fields, fields, fields, fields[:3], [*fields, "surplus"]])
    )
    return buffer.getvalue().removesuffix("\r\n")
