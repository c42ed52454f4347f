"""Generate a small dataset of edge cases that still conform to the schemas.

All data is synthetic, and the malformed payloads are intentional. Low-cardinality IDs and timestamps produce frequent
ties and duplicates; offsets jump by trillions; runs have inverted or unbounded time ranges; snapshots form cycles.
"""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from landfall.queries.dataset import STANDARD_SPECS

WEEK_START = datetime(2024, 5, 13, tzinfo=timezone.utc)
MAINTENANCE_TIME = datetime(2024, 5, 20, 3, tzinfo=timezone.utc)
TARGET_FILE_BYTES = 128 * 2**20
ABSENT = object()

_INSTANT = pa.timestamp("us", "UTC")
_LONG = pa.int64()
_INT = pa.int32()
_TEXT = pa.string()
SCHEMAS = {
    "topic_log": dict(
        msg_offset=_LONG,
        msg_partition=_INT,
        topic=_TEXT,
        msg_timestamp=_INSTANT,
        timestamp_type=_INT,
        msg_key=pa.binary(),
        msg_value=pa.binary(),
    ),
    "job_specs": dict(spec_id=_LONG, job_config=_TEXT),
    "batch_runs": dict(
        run_id=_LONG,
        topic=_TEXT,
        start_ts_ms=_LONG,
        end_ts_ms=_LONG,
        attempt=_INT,
        run_state=_TEXT,
        started_at=_INSTANT,
        ended_at=_INSTANT,
    ),
    "landed_orders": dict(
        order_id=_TEXT,
        user_id=_LONG,
        event_type=_TEXT,
        amount=pa.decimal128(12, 2),
        status=_TEXT,
        ordered_at=_INSTANT,
        kafka_timestamp=_INSTANT,
        kafka_partition=_INT,
        kafka_offset=_LONG,
        event_date=pa.date32(),
        processed_at=_INSTANT,
    ),
    "lake_tables": dict(
        table_id=_LONG, table_name=_TEXT, data_location=_TEXT, current_snapshot_id=_LONG
    ),
    "table_snapshots": dict(
        snapshot_id=_LONG,
        table_id=_LONG,
        parent_id=_LONG,
        committed_at=_INSTANT,
        commit_kind=_TEXT,
    ),
    "snapshot_files": dict(snapshot_id=_LONG, file_path=_TEXT),
    "data_files": dict(
        file_path=_TEXT,
        table_id=_LONG,
        event_date=pa.date32(),
        size_bytes=_LONG,
        record_count=_LONG,
    ),
    "storage_listing": dict(object_path=_TEXT, size_bytes=_LONG, modified_at=_INSTANT),
}
SCHEMAS["landed_week"] = SCHEMAS["landed_orders"]

ORDER_IDS = [
    "",
    " ",
    "a",
    "A",
    "a ",
    "\u00e9",
    "e\u0301",
    *(f"o{number}" for number in range(60)),
]
EVENT_TYPES = ["paid", "PAID", "", None]
FIELD_VALUES_BY_TOPIC = {
    "order-events": {
        "order_id": [*ORDER_IDS, *["hot"] * 30, 7, *[None, ABSENT] * 8],
        "orderId": [ABSENT, None, "hot", "new", "newer", 8],
        "ORDER_ID": [ABSENT, ABSENT, "new", "o1"],
        "user_id": [1, 1, 2, 2**63 - 1, 2**63, "3", 4.0, None, ABSENT],
        "event_type": [*EVENT_TYPES, ABSENT],
        "amount": [
            10,
            10,
            -1.5,
            "2.50",
            0.125,
            -0.125,
            9999999999.99,
            99999999999,
            "free",
            None,
            ABSENT,
        ],
        "status": ["DONE", "DONE", "", {"code": [1, 2]}, True, None],
        "ordered_at": [
            "2024-05-14T08:00:00",
            "2024-03-10T02:30:00",
            "2024-05-14T08:00:00.250",
            "2024-05-14T08:00:00Z",
            "2024-05-14 08:00:00",
            "2024-02-30T00:00:00",
            "soon",
            None,
        ],
        "currency": ["EUR", None, ABSENT],
        "discount": [0, "1.25", "none", ABSENT],
    },
    "app-activity": {
        "event_id": [*range(80), "5", None, ABSENT],
        "user_id": [1, None],
        "userId": [ABSENT, 2],
        "action": ["tap", 7],
        "occurred_at": [
            "2024/05/14 00:30:00.000+09:00",
            "2024/05/14 20:30:00.500-07:00",
            "2024/05/16 12:00:00.000Z",
            "1969/12/31 23:59:59.999Z",
            "2024-05-14T08:00:00",
            "",
            ABSENT,
        ],
        "props": [{"b": 1, "a": ["x"]}, [], "plain", None],
    },
    "device-readings": {
        "device_id": ["d1", "D1", "", "d2", "d3", None],
        "seq": [*range(20), "1", None],
        "uptime_s": [5, 2**31, 1.5, ""],
        "rssi": [-32768, 32768, None],
        "battery": [-128, -129, 127, 128, 255, 256],
        "temperature": [1.25, 3, "NaN", "1.5"],
        "humidity": [0.1, "wet"],
        "online": [True, False, "true", 1],
        "measured_at": [
            "2024-05-15T23:30:00-02:00",
            "2024-05-15T23:30:00",
            "1500-01-01T00:00:00Z",
            1715800000,
            -1,
            "x",
            "",
        ],
        "calibrated_on": ["2023-07-15", "2023-07-15T23:59:00", "2023-02-30", 20230715],
        "frame": ["AAEC", "", "!lost!", 5],
        "energy_kwh": [1.0625, "2.5", 10**7, ABSENT],
    },
    "user-profiles": {
        "id": ["1", 2, ABSENT],
        "name": ["Ann", " Ann\t", '\ubcf4"\\', "x" * 70_000, "", None],
    },
    "Order-Events": {
        "order_id": ["o1"],
        "scan.source": [1, 2.5],
        "never": [None],
        "flag": [True, ABSENT],
    },
    "a/b=c %+": {"n": [1, 2**63], "mixed": [True, 1]},
}
TRUNCATED_PAYLOAD = b'{"order_id":"a","user_id":"x","ev'
BAD_PAYLOADS = [
    None,
    None,
    b"",
    b" \n",
    b"null",
    b"42",
    b"[{}]",
    b"{}",
    TRUNCATED_PAYLOAD,
    b"\x00\xff\xfe",
    b"oops",
]
# Maps each timestamp skew, relative to the partition's clock, to its sampling weight.
TIMESTAMP_SKEW_WEIGHTS = {
    timedelta(0): 70,
    timedelta(microseconds=-1): 10,
    timedelta(minutes=-25): 10,
    timedelta(days=-3): 7,
    timedelta(hours=2): 3,
}
MESSAGE_KEYS = [
    None,
    b"",
    b"\xff",
    b"k",
    b"K",
    *[b"hot"] * 10,
    *(b"key%d" % number for number in range(20)),
]


def _generate_payload(rng: Random, topic: str) -> bytes | None:
    if rng.random() < 0.25:
        return rng.choice(BAD_PAYLOADS)
    values = {
        name: rng.choice(choices)
        for name, choices in FIELD_VALUES_BY_TOPIC[topic].items()
    }
    payload = {name: value for name, value in values.items() if value is not ABSENT}
    return json.dumps(
        payload, indent=rng.choice([None, 1]), ensure_ascii=rng.random() < 0.5
    ).encode()


def _generate_topic_log(rng: Random) -> list[tuple]:
    rows = []
    for topic in FIELD_VALUES_BY_TOPIC:
        for partition in range(4 if topic == "order-events" else 2):
            offset = rng.choice([0, 2**20 - 40, 2**32 - 9])
            clock = WEEK_START - timedelta(minutes=20)
            while clock < WEEK_START + timedelta(days=7, hours=2):
                timestamp = (
                    clock
                    + rng.choices(
                        list(TIMESTAMP_SKEW_WEIGHTS), TIMESTAMP_SKEW_WEIGHTS.values()
                    )[0]
                )
                if partition == 1 and rng.random() < 0.01:
                    timestamp = timestamp.replace(
                        year=2031 if clock.day >= 19 else 1969
                    )
                rows.append(
                    (
                        offset,
                        partition,
                        topic,
                        timestamp,
                        0,
                        rng.choice(MESSAGE_KEYS),
                        _generate_payload(rng, topic),
                    )
                )
                offset += rng.choices([1, 2, 33, 2**16, 2**41], [80, 8, 6, 4, 2])[0]
                clock += timedelta(minutes=rng.choice([0, 0, 1, 5, 10, 10, 30, 300]))
    spike_start = datetime(2024, 5, 18, 2, 25, tzinfo=timezone.utc)
    for offset in range(120):
        timestamp = spike_start + timedelta(
            seconds=20 * offset - rng.choice([0, 0, 0, 700])
        )
        rows.append(
            (
                offset,
                7,
                "order-events",
                timestamp,
                1,
                b"hot",
                _generate_payload(rng, "order-events"),
            )
        )
    return rows


def _generate_batch_runs(rng: Random) -> list[tuple]:
    rows = []
    for run_id in range(500):
        start = WEEK_START + timedelta(minutes=10 * rng.randrange(1008))
        start += timedelta(milliseconds=rng.choice([0, 0, 60_000, 299_999]))
        end = start + timedelta(minutes=rng.choice([10, 10, 3, 0, -30, 100, 400]))
        ended_at = rng.choice(
            [
                None,
                end + timedelta(seconds=rng.uniform(1, 9000)),
                end.replace(minute=0, second=0),
            ]
        )
        state = rng.choice(["success", "success", "failed", "running"])
        bounds = int(start.timestamp() * 1000), int(end.timestamp() * 1000)
        rows.append(
            (
                run_id,
                rng.choice(["order-events", "app-activity", "gone"]),
                *bounds,
                1,
                state,
                end,
                ended_at,
            )
        )
    rows += [(1000 + row[0], *row[1:]) for row in rows[:40]]
    rows.append(
        (
            2000,
            "user-profiles",
            -(2**63),
            2**63 - 1,
            1,
            "success",
            WEEK_START,
            WEEK_START + timedelta(days=3),
        )
    )
    rows.append(
        (
            2001,
            "order-events",
            0,
            int(WEEK_START.timestamp() * 1000) + 7_000_001,
            1,
            "success",
            WEEK_START,
            MAINTENANCE_TIME,
        )
    )
    return rows


def _generate_landed_orders(rng: Random) -> list[tuple]:
    rows = {}
    for _ in range(400):
        timestamp = WEEK_START + timedelta(
            hours=rng.randrange(-90, 60), microseconds=rng.choice([0, 999])
        )
        partition_offset = rng.choice([0, 1, 9]), rng.randrange(150)
        latency = timedelta(
            minutes=rng.choice([-5, 10, 20, 21, 5000]), microseconds=rng.choice([0, 1])
        )
        processed_at = timestamp + latency
        fields = (
            rng.choice([*ORDER_IDS[:30], "old", "hot"]),
            rng.choice([1, None]),
            rng.choice(EVENT_TYPES),
            rng.choice([Decimal("-1.50"), None]),
            rng.choice(["", None]),
            rng.choice([None, timestamp, timestamp.replace(year=1969)]),
        )
        rows[partition_offset, processed_at] = (
            *fields,
            timestamp,
            *partition_offset,
            timestamp.date(),
            processed_at,
        )
    return [*rows.values(), *list(rows.values())[:50]]


def _generate_landed_week(rng: Random, topic_log: list[tuple]) -> list[tuple]:
    """Generate rows with arbitrary values, most of which share a partition and offset with an order message."""
    partition_offsets = [
        (partition, offset)
        for offset, partition, topic, *_ in topic_log
        if topic == "order-events"
    ]
    rows = _generate_landed_orders(rng)
    offset_mapping = dict(
        zip(
            sorted({row[7:9] for row in rows if row[7] != 9}),
            rng.sample(partition_offsets, len(partition_offsets)),
        )
    )
    return [
        (*row[:7], *offset_mapping.get(row[7:9], row[7:9]), *row[9:]) for row in rows
    ]


def _generate_lake_inventories(rng: Random) -> dict[str, list[tuple]]:
    folders = [
        "b/t1/data",
        "b/t1/data/",
        "b/t1/data/inner//",
        "b/t1/data2",
        "b/T1/data",
        "c",
        "b/t6",
        "b/t7",
    ]
    schemes = ["s3a://", "s3://", "s3n:/", ""]
    names = [f"{name}{n}" for n in range(150) for name in ("f", "_t/.h")]
    schemeless_paths = [
        f"{rng.choice([*folders, 'b/dropped']).rstrip('/')}/{name}" for name in names
    ]
    object_paths = [*schemeless_paths, "b/t6", "b/t7/"]
    paths = [rng.choice(schemes) + path for path in schemeless_paths[:240]] + [
        f"s3a://{path}" for path in schemeless_paths[:10]
    ]
    ages = [
        timedelta(days=days, microseconds=micros)
        for days in (0, 1, 3, 7, 8, 14, 20)
        for micros in (0, 1)
    ]
    sizes = [
        0,
        1,
        5000,
        TARGET_FILE_BYTES // 3,
        TARGET_FILE_BYTES // 2,
        TARGET_FILE_BYTES // 2 + 1,
        TARGET_FILE_BYTES - 1,
        TARGET_FILE_BYTES,
        2 * TARGET_FILE_BYTES,
    ]
    snapshots = [
        (
            n,
            n // 10,
            rng.choice([n - 1] * 6 + [None, n, n + 2, n - 3, 999]),
            MAINTENANCE_TIME - rng.choice(ages),
            "append",
        )
        for n in range(90)
    ]
    snapshot_files = [(rng.randrange(95), rng.choice(paths)) for _ in range(400)]
    snapshot_files += [
        (rng.choice([7, 19, 25]), rng.choice(paths[:120])) for _ in range(150)
    ]
    current_snapshot_ids = [7, 19, 25, 25, None, 999, 92, 70]
    dates = [None, date(2024, 5, 1), date(2024, 5, 2)]
    files = {
        path: (
            path,
            rng.randrange(12),
            rng.choice(dates),
            rng.choice(sizes),
            rng.randrange(1000),
        )
        for path in paths[5:]
    }
    return {
        "lake_tables": [
            (n, f"t{n}", rng.choice(schemes) + folders[n], current_snapshot_ids[n])
            for n in range(8)
        ],
        "table_snapshots": snapshots,
        "snapshot_files": snapshot_files + snapshot_files[:30],
        "data_files": [
            *files.values(),
            ("only", 50, None, 1, 1),
            ("flat1", 51, None, 9, 1),
            ("flat2", 51, None, 9, 2),
        ],
        "storage_listing": [
            (
                rng.choice(schemes) + rng.choice(object_paths),
                rng.choice(sizes),
                MAINTENANCE_TIME - rng.choice(ages),
            )
            for _ in range(700)
        ],
    }


def _generate_job_specs() -> list[tuple]:
    base_spec = {
        "app_name": "by-date",
        "topic": "order-events",
        "table": "raw.by_date",
        "fields": [
            {"name": "ordered_at", "type": "string"},
            {"name": "Event_Type", "type": "string"},
        ],
        "primary_key": "ordered_at",
        "dedup_keys": ["event_date", "kafka_partition"],
        "timestamp_field": "ordered_at",
    }
    overrides = [{}, {"topic": "silent"}, {"primary_key": "Event_Type"}, {"fields": 1}]
    extra_specs = [*(base_spec | override for override in overrides), []]
    return list(
        enumerate(
            [
                *(spec.to_json() for spec in STANDARD_SPECS),
                *map(json.dumps, extra_specs),
            ]
        )
    )


def write(folder: Path, seed: int = 0, empty: bool = False) -> str:
    rng = Random(seed)
    tables = {
        "topic_log": _generate_topic_log(rng),
        "job_specs": _generate_job_specs(),
        "batch_runs": _generate_batch_runs(rng),
        "landed_orders": _generate_landed_orders(rng),
        **_generate_lake_inventories(rng),
    }
    tables["landed_week"] = _generate_landed_week(Random(seed + 1), tables["topic_log"])
    for name, rows in tables.items():
        rng.shuffle(rows)
        records = (
            []
            if empty
            else [dict(zip(SCHEMAS[name], row, strict=True)) for row in rows]
        )
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(SCHEMAS[name])),
            folder / f"{name}.parquet",
        )
    return str(folder)
