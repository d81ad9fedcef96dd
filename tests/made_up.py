"""Synthetic RSVP replies and tables for tests, including deliberately malformed records."""

import json
import math
import random
import uuid
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

START = datetime(2024, 3, 4, 12, 0, tzinfo=UTC)
START_MS = int(START.timestamp() * 1000)
DAY_MS = 86_400_000
LARGEST, SMALLEST = 2**63 - 1, -(2**63)

_LONG = pa.int64()
_TEXT = pa.string()
_DOUBLE = pa.float64()
_TIME = pa.timestamp("us", "UTC")
_GROUP_FIELDS = {
    "group_city": _TEXT,
    "group_country": _TEXT,
    "group_id": _LONG,
    "group_lat": _DOUBLE,
    "group_lon": _DOUBLE,
    "group_name": _TEXT,
    "group_state": _TEXT,
}
TABLE_SCHEMAS = {
    "feed_frames": {
        "frame_id": _LONG,
        "session_id": _LONG,
        "received_at": _TIME,
        "payload": _TEXT,
    },
    "rsvp_log": {
        "log_partition": _LONG,
        "log_offset": _LONG,
        "logged_at": _TIME,
        "msg_key": _TEXT,
        "msg_value": pa.binary(),
    },
    "rsvp_documents": {"doc_id": _LONG, "body": _TEXT},
    "rsvp_archive": {
        "archive_id": _LONG,
        "group_info": pa.struct(_GROUP_FIELDS),
        "guests": _LONG,
        "member_info": pa.struct({"member_id": _LONG, "member_name": _TEXT}),
        "m_time": _LONG,
        "response": _TEXT,
        "rsvp_id": _LONG,
    },
    "offset_commits": {
        "commit_id": _LONG,
        "consumer": _TEXT,
        "log_partition": _LONG,
        "next_offset": _LONG,
        "committed_at": _TIME,
        "failure": _TEXT,
    },
    "saved_models": {
        "model_id": _LONG,
        "saved_at": _TIME,
        "coef_lat": _DOUBLE,
        "coef_lon": _DOUBLE,
        "intercept": _DOUBLE,
        "threshold": _DOUBLE,
    },
}


def timestamp_at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def make_reply(
    lat=10.0, lon=20.0, response="yes", city="Aton", without=(), **fields
) -> str:
    """Build a JSON reply, overriding top-level `fields` and omitting the keys in `without`."""
    message = {
        "event": {
            "eventID": "e1",
            "eventName": "Picnic",
            "eventURL": "https://example.com/e1",
        },
        "group": {
            "group_city": city,
            "group_country": "xa",
            "group_id": 7,
            "group_lat": lat,
            "group_lon": lon,
        },
        "guests": 0,
        "member": {"member_id": 5, "member_name": "Test Member"},
        "m_time": START_MS,
        "response": response,
        "rsvp_id": 1,
        "venue": {"lat": 1.5, "lon": 2.5, "venue_id": 3, "venue_name": "Hall"},
        "visibility": "public",
    } | fields
    payload = {key: value for key, value in message.items() if key not in without}
    return json.dumps(payload, ensure_ascii=False)


def make_typical_replies(count: int, seed: int = 0) -> list[str]:
    """Generate replies on a coarse location grid, with "yes" more likely further north."""
    rng = random.Random(seed)
    replies = []
    for _ in range(count):
        lat = rng.randrange(-60, 61, 10) + 0.25
        lon = rng.randrange(-150, 151, 75) + 0.5
        response = "yes" if rng.random() < 1 / (1 + math.exp(-lat / 25)) else "no"
        replies.append(make_reply(lat, lon, response, rsvp_id=rng.getrandbits(40)))
    return replies


INFINITE_LATITUDE_REPLY = make_reply(lat=0.125).replace("0.125", "1e999")

INVALID_PAYLOADS = [
    None,
    b"\xff\xfe{}",
    b'{"response": "\xed\xa0\x80"}',
    "",
    " \n",
    "ping",
    "<html>down</html>",
    "null",
    "42",
    '"ok"',
    "[]",
    f"[{make_reply()}]",
    make_reply()[:-1],
    make_reply()[:60],
    make_reply() + " x",
    make_reply() + make_reply(),
    make_reply() + "," + make_reply(),
    make_reply() + "]}",
    "{'response': 'yes'}",
]

EDGE_CASE_REPLIES = [
    "{}",
    f"\r\n {json.dumps(json.loads(make_reply(rsvp_id=2)), indent=2)}\t\n",
    *(
        make_reply(response=response, rsvp_id=3)
        for response in ("no", "No", "no ", "YES", "", "1", 1, None)
    ),
    make_reply(response=True),
    make_reply(response={"a": [1, "x"]}),
    make_reply(response=2**70),
    *(make_reply(without=[name], rsvp_id=4) for name in json.loads(make_reply())),
    *(
        make_reply(city=city)
        for city in (None, "", "aton", "Aton ", "Café", "Café", 12)
    ),
    make_reply(city='Quote " and \\ and\nline \U0001f600 \0'),
    *(
        make_reply(lat=lat)
        for lat in (None, "10.0", "NaN", [1], 40, 0, -0.0, 95.5, 1e-7, 1234.5)
    ),
    make_reply(lon=None),
    make_reply(-33.25, -181.0, "no"),
    *(make_reply(venue=venue) for venue in ({}, None, "online", [], '{"lat": 1}')),
    *(make_reply(guests=guests) for guests in ("2", 1.5, 2.0, True)),
    *(make_reply(rsvp_id=value) for value in (LARGEST, SMALLEST, LARGEST + 1, "9")),
    *(
        make_reply(m_time=value)
        for value in (-1, 0, START_MS // 1000, LARGEST, 253402300799999)
    ),
    make_reply(group="text"),
    make_reply(group={}),
    make_reply(without=["group"], GROUP={"group_lat": 1.0, "group_lon": 2.0}),
    make_reply(event={"eventName": "long " * 5000}),
    make_reply(member=[5, "Test Member"]),
    make_reply(
        tags=[{"id": 1}, {"id": 2.5, "name": None}, [3, None], "x"],
        nothing=None,
        fee=[],
    ),
    make_reply(**{"group.group_lat": "shadow", "": {"": 1}, "error": "none"}),
]


def make_log_rows(
    payloads: list, seconds=None, partition: int = 0, first_offset: int = 0
) -> list[tuple]:
    """Build log rows for one partition, timestamped `seconds` after START (default: 0.1s apart)."""
    seconds = [i / 10 for i in range(len(payloads))] if seconds is None else seconds
    return [
        (
            partition,
            offset,
            timestamp_at(second),
            None,
            payload.encode() if isinstance(payload, str) else payload,
        )
        for offset, (payload, second) in enumerate(
            zip(payloads, seconds, strict=True), first_offset
        )
    ]


def make_archive_row(
    archive_id, lat, lon, response, rsvp_id=1, m_time=START_MS, country="xa", city="A"
):
    group = {
        "group_city": city,
        "group_country": country,
        "group_lat": lat,
        "group_lon": lon,
    }
    return (
        archive_id,
        group,
        0,
        {"member_id": archive_id % 17},
        m_time,
        response,
        rsvp_id,
    )


def write_table(path: Path, table: str, rows: list[tuple]) -> str:
    records = [dict(zip(TABLE_SCHEMAS[table], row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, pa.schema(TABLE_SCHEMAS[table])), path)
    return str(path)


def write_stream_file(
    directory: str, rows: list[tuple], table: str = "rsvp_log"
) -> str:
    """Add a Parquet file atomically, since a streaming query may be reading the directory."""
    Path(directory).mkdir(parents=True, exist_ok=True)
    filename = f"{uuid.uuid4().hex}.parquet"
    Path(write_table(Path(directory, f"_{filename}"), table, rows)).rename(
        Path(directory, filename)
    )
    return directory


def write_dataset(directory: Path, tables: dict[str, list[tuple]]) -> str:
    for table in TABLE_SCHEMAS:
        write_table(directory / f"{table}.parquet", table, tables.get(table, []))
    return str(directory)


def _make_edge_case_dataset() -> dict[str, list[tuple]]:
    """Build a dataset with malformed rows, ties, duplicates, extreme values and one hot key."""
    rng = random.Random(1)
    hot_key_replies = [make_reply(-12.5, 130.75, "no", rsvp_id=99)] * 80
    payloads = (
        INVALID_PAYLOADS
        + EDGE_CASE_REPLIES
        + make_typical_replies(90)
        + hot_key_replies
    )
    rng.shuffle(payloads)
    log_rows = []
    for index, (partition, first_offset) in enumerate([(0, 0), (1, 2**33), (5, 17)]):
        partition_payloads = payloads[index::3]
        seconds = sorted(
            rng.choice([0, 2.9995, 5, 14.999, 30, 31, 44, 59.5])
            for _ in partition_payloads
        )
        log_rows += make_log_rows(partition_payloads, seconds, partition, first_offset)
    log_rows += make_log_rows(
        ["ping", make_reply(m_time=LARGEST - 12345)], [22, 58], partition=6
    )
    rng.shuffle(log_rows)

    texts = [payload for payload in payloads if isinstance(payload, str)]
    archive_rows = [
        make_archive_row(
            archive_id=i,
            lat=(lat := rng.randrange(-40, 41, 10) + 0.5),
            lon=rng.randrange(-100, 101, 50) + 0.25,
            response="no" if rng.random() > 1 / (1 + math.exp(-lat / 20)) else "yes",
            rsvp_id=rng.randrange(-50, 150),
            m_time=START_MS - rng.randrange(30 * DAY_MS),
            country=rng.choice(["xa", "xa", "xb", "XB", None]),
        )
        for i in range(300)
    ]
    archive_edge_cases = [
        *(
            (lat, 1.0, "yes")
            for lat in (math.nan, math.inf, None, 0.0, -0.0, 95.0, -90.0, 90.0)
        ),
        *((5.0, 5.0, response) for response in (None, "", "No", "no ", "waitlist")),
        *((5.0, 5.0, "no", rsvp_id) for rsvp_id in (None, LARGEST, SMALLEST, 3, 3)),
        *((7.0, 9.0, "yes", 8, ms) for ms in (None, -1, 0, 253402300799999, LARGEST)),
        (1.0, 200.0, "no", 9, START_MS // 1000),
        (1.0, 1.0, "no", 9, START_MS - 10 * DAY_MS),
        (1.0, 1.0, "yes", 9, START_MS, "xa", None),
        *(
            (3.3, 4.4, response, 10, START_MS, "one place")
            for response in ("yes", "yes", "no")
        ),
        *((lat, 8.0, "yes", 11, START_MS, "one label") for lat in (1.0, 2.0)),
        (1.0, 2.0, "no", 12, START_MS, "separable"),
        (3.0, 6.0, "yes", 13, START_MS, "separable"),
    ]
    archive_rows += [
        make_archive_row(1000 + i, *row) for i, row in enumerate(archive_edge_cases)
    ]
    archive_rows.append((2000, None, None, None, START_MS, "yes", 14))

    ten_days_ago = -10 * 86_400
    return {
        "feed_frames": [
            (3 * i, i % 2, timestamp_at(i / 10), text)
            for i, text in enumerate(
                [*texts, "lost", "lost", "PING", make_reply(rsvp_id=-5)]
            )
        ],
        "rsvp_log": log_rows,
        "rsvp_documents": list(
            enumerate([*EDGE_CASE_REPLIES[::2], *texts[:120], "\U0001f600" * 21], -5)
        ),
        "rsvp_archive": archive_rows,
        "offset_commits": [
            (1, "archiver", 0, 70, timestamp_at(20), None),
            (2, "archiver", 0, 50, timestamp_at(25), None),
            (3, "archiver", 0, 60, timestamp_at(25), None),
            (4, "archiver", 0, 80, timestamp_at(30), "timed out"),
            (5, "archiver", 1, 2**33 + 5, timestamp_at(10), ""),
            (6, "archiver", 5, 85, timestamp_at(12), None),
            (7, "Archiver", 1, 2**33 + 9, timestamp_at(50), None),
            (8, "learner", 9, 4, timestamp_at(1), None),
            (9, "learner", 0, 10**6, timestamp_at(2), None),
        ],
        "saved_models": [
            (7, timestamp_at(ten_days_ago + 0.0005), 0.05, -0.01, -0.3, 0.4),
            (-1, timestamp_at(-20 * 86_400), 0.0, 0.0, 0.0, 0.5),
            (2, timestamp_at(ten_days_ago), 900.0, -700.0, 3.0, 1.5),
            (3, timestamp_at(ten_days_ago), 1e-9, 0.0, 2.0, 0.1),
        ],
    }


def _make_single_class_dataset() -> dict[str, list[tuple]]:
    """Build a dataset with only positive replies, one model and no offset commits."""
    texts = [make_reply(lat=float(i), rsvp_id=i) for i in range(4)]
    return {
        "feed_frames": [(i, 1, timestamp_at(i), text) for i, text in enumerate(texts)],
        "rsvp_log": make_log_rows(texts),
        "rsvp_documents": list(enumerate(texts)),
        "rsvp_archive": [make_archive_row(1, 1.0, 2.0, "yes")],
        "saved_models": [(1, timestamp_at(-60), 0.0, 0.0, 0.0, 0.5)],
    }


def _make_empty_dataset() -> dict[str, list[tuple]]:
    return {"saved_models": [(1, timestamp_at(0), 0.1, 0.2, 0.3, 0.1)]}


DATASETS = {
    "awkward": _make_edge_case_dataset,
    "one_sided": _make_single_class_dataset,
    "empty": _make_empty_dataset,
}
