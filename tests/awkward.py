"""Synthetic edge-case tables, some rows deliberately malformed, that exercise the boundaries of every rule.

One hot caller places a third of the calls, start times differ by exactly the rule thresholds and straddle
the end of daylight saving time, few distinct durations force nearest-neighbour ties, and deliveries are duplicated.
"""

import json
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.rows import call, message, to_utc_datetime

DAY = 86_400
FIRST_DAY = 1_728_864_000
END_OF_SUMMER_TIME = 1_729_990_800
NEW_YORK_SKIPPED_HOUR = 1_710_037_800

CALLERS = [None, "", "anonymous", "12-34", "０００-５５５", "999.555.0100"]
CALLERS += ["(415)555-0100", "+1-415-555-0100", "001-415-555-0100x9"]
TOWNS = [
    None,
    "",
    "Northtown",
    " northtown ",
    "NORTHTOWN\t",
    'Quay "Side"\n北区 🌉',
    "{brace}",
]
DURATIONS = [
    None,
    -1,
    0,
    1,
    30,
    40,
    41,
    50,
    51,
    53,
    54,
    63,
    64,
    74,
    300,
    301,
    600,
    601,
    1200,
    1201,
    7200,
    90_000,
]
GAPS = [0, 0, 1, 29, 30, 40, 60, 300, 301, 1800, 7199, 7200, 7201]
INGEST_DELAYS = [-1, 0, 5, 5, 5, DAY, 1_000_000, 1_000_001]
BAD_PAYLOADS = [None, b"", b" \t", "\u3000".encode(), b"\xff{}", b"{} x"]
BAD_PAYLOADS += [b"[]", b"null", b'"{}"', b"{}", b'{"call_duration": 1.0}']
BAD_ELEMENTS = [
    None,
    7,
    "{}",
    [],
    {},
    {"source_no": 1},
    {"call_duration": "1"},
    {"start_time": True},
]


def _generate_calls(rng: random.Random, prefix: str, count: int) -> list[dict]:
    base_times = [
        END_OF_SUMMER_TIME - 7200,
        FIRST_DAY + 7 * DAY - 300,
        FIRST_DAY + 20 * DAY,
        FIRST_DAY + 27 * DAY - 60,
    ]
    calls = []
    while len(calls) < count:
        caller = "463-555-0142" if rng.random() < 1 / 3 else rng.choice(CALLERS)
        start = rng.choice(base_times) + rng.choice([0, 0, 3600, DAY])
        for _ in range(rng.randint(1, 6)):
            start += rng.choice(GAPS)
            calls.append(
                call(
                    f"{prefix}{rng.choice('aZé😀')}{rng.randrange(10**6)}-{len(calls)}",
                    (
                        None
                        if rng.random() < 0.04
                        else start + rng.choice([0, 0.25, 0.999999])
                    ),
                    caller,
                    rng.choice(DURATIONS),
                    rng.choice(
                        [None, "", "800-555-0101", "800-555-0101", "800-555-0102"]
                    ),
                    rng.choice(TOWNS),
                )
            )
    return calls


def _generate_deliveries(
    rng: random.Random, calls: list[dict], not_before: int
) -> list[dict]:
    rows = []
    for record in calls:
        ingest_ts = max(
            int(record["start_time"] or FIRST_DAY) + rng.choice(INGEST_DELAYS),
            not_before,
        ) + rng.choice([0, 0.5])
        rows += [{**record, "ingested_at": to_utc_datetime(ingest_ts)}] * rng.choice(
            [1, 1, 1, 1, 2, 4]
        )
        if rng.random() < 0.1:
            rows.append(
                {
                    **rng.choice(calls),
                    "call_id": record["call_id"],
                    "ingested_at": to_utc_datetime(ingest_ts + 9 * DAY),
                }
            )
    return rows


def _generate_labels(rng: random.Random, deliveries: list[dict]) -> list[dict]:
    first_ingested_at = {
        row["call_id"]: row["ingested_at"] for row in reversed(deliveries)
    }
    delays = [
        to_utc_datetime(delay) - to_utc_datetime(0)
        for delay in (-1, 0, 60.5, 7 * DAY, 7 * DAY + 0.000001)
    ]
    return [
        {
            "call_id": call_id,
            "scam_flag": rng.randint(0, 1),
            "labelled_at": ingested_at + rng.choice(delays),
        }
        for call_id, ingested_at in first_ingested_at.items()
        if rng.random() < 0.7
    ]


def _generate_messages(rng: random.Random) -> list[dict]:
    calls = _generate_calls(rng, "m", 150)
    redeliveries = [
        {**rng.choice(calls), "call_id": record["call_id"]}
        for record in rng.sample(calls, 40)
    ]
    payloads = [*calls, *redeliveries, call(None), *BAD_PAYLOADS]
    rng.shuffle(payloads)
    timestamps = [
        NEW_YORK_SKIPPED_HOUR,
        *(FIRST_DAY + hours * 3600 - 0.000001 for hours in range(0, 60, 6)),
    ]
    return [
        message(10**6 + i * 10**5, payload, rng.choice(timestamps))
        for i, payload in enumerate(payloads)
    ]


def _files(rng: random.Random) -> list[dict]:
    calls = _generate_calls(rng, "f", 120)
    elements = [
        *calls,
        *calls[:20],
        *({**record, "call_id": None} for record in calls[:10]),
        *BAD_ELEMENTS,
    ]
    rng.shuffle(elements)
    texts = [
        json.dumps(elements[part::8], indent=part % 2 or None) for part in range(8)
    ]
    bodies = {
        f"calls_2024-10-2{part % 3}_part {part}": text
        for part, text in enumerate(texts)
    }
    edge_case_names = [
        "calls_2024-02-30_x",
        "Calls_2024-10-20_x",
        "calls_2024-10-20",
        "calls_2024-10-20_",
    ]
    bodies |= dict.fromkeys(edge_case_names, "[{}]")
    bodies |= {
        f"calls_2024-12-0{day}_x": body
        for day, body in enumerate(["", "[]", "[{}", "[{}] x", "{}", "null"], 1)
    }
    return [{"file_name": name, "body": body} for name, body in bodies.items()]


def write_tables(output_dir: Path, base: Path, seed: int = 1) -> str:
    """Write each table as a multi-file Parquet directory with the rows from ``base`` plus the synthetic rows."""
    rng = random.Random(seed)
    past_calls = _generate_calls(rng, "p", 400)
    new_calls = _generate_calls(rng, "n", 150)
    raw_deliveries = _generate_deliveries(rng, past_calls, FIRST_DAY)
    new_deliveries = _generate_deliveries(
        rng, new_calls + past_calls[:15], FIRST_DAY + 28 * DAY
    )
    tables = {
        "raw_calls": raw_deliveries,
        "new_calls": new_deliveries,
        "call_labels": _generate_labels(rng, raw_deliveries + new_deliveries),
        "call_messages": _generate_messages(rng),
        "landing_files": _files(rng),
    }
    for name, rows in tables.items():
        base_table = pq.read_table(base / f"{name}.parquet")
        parts = [
            base_table,
            *(
                pa.Table.from_pylist(rows[part::2], base_table.schema)
                for part in range(2)
            ),
        ]
        (output_dir / f"{name}.parquet").mkdir()
        for i, part in enumerate(parts):
            pq.write_table(part, output_dir / f"{name}.parquet" / f"part-{i}.parquet")
    return str(output_dir)
