"""Generate edge-case input tables that still satisfy the input constraints.

All data is synthetic, including the malformed JSON. Values come from small sets and timestamps
from a coarse grid, so that ties, duplicates and exact threshold values are common.
"""

import json
from datetime import datetime, timedelta, timezone
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from railboard import feeds
from railboard.sources.inputs import INPUT_COLUMNS
from tests.builders import make_arrow_table, timestamp_at

Poll = tuple[str, datetime, list[dict]]

_LINES = ["AM", "AM", "AM", "CO", "CO", "CO ", "XP", "", None]
_STATIONS = ["S0", "S1", "S2", "S3", "S4", "S5", "S6", "S7", "s1", ""]
_NAMES = ["Quay", "Mill", " Mill ", "Café \U0001f686", 'The "Yard"\n', ""]
_TRAINS = [
    "000",
    "000",
    "000",
    "0",
    "7",
    " 7",
    "8",
    "9",
    "10",
    "～",
    '🚆"\x1f',
    "",
    None,
]
_POLL_GAPS = [0, 0.000001, 5, 10, 10, 10, 10, 15, 15, 15, 15, 30, 45, 45.000001]
_PAUSES = [60, 300, 300.000001, 1800]
_MALFORMED_BODIES = [
    None,
    "",
    "[]",
    "null",
    "<html>busy</html>",
    '{"cut":[1,',
    "{} trailing",
    "{'a':1}",
]


def write(folder: Path, tables: dict[str, list[dict]]) -> str:
    """Write all input tables to a folder as Parquet; omitted tables are written empty."""
    for name, columns in INPUT_COLUMNS.items():
        pq.write_table(
            make_arrow_table(columns, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def generate_tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    snapshots = _generate_snapshots(rng, "r")
    polls = _generate_polls(rng, 160)

    def build_dimension_rows(rows: list[dict], *key_columns: str) -> list[dict]:
        """Deduplicate by key, drop null keys and add load metadata with a random source batch."""
        rows_by_key = {tuple(row[name] for name in key_columns): row for row in rows}
        return [
            dict(
                row,
                source_batch_id=f"r{rng.randrange(40)}",
                loaded_at=timestamp_at(-9000),
            )
            for key, row in rows_by_key.items()
            if None not in key
        ]

    named_stations = [
        row for row in _generate_stations(rng) if row["station_name"] is not None
    ]
    return {
        "rail_lines": build_dimension_rows(_generate_lines(rng), "line_code"),
        "rail_stations": build_dimension_rows(named_stations, "station_code"),
        "route_circuits": build_dimension_rows(
            _generate_routes(rng), "line_code", "track_num", "seq_num", "circuit_id"
        ),
        "position_reports": _generate_reports(rng, polls),
        "position_responses": _generate_landed_responses(
            rng, _generate_position_bodies(rng, polls[70:])
        ),
        "reference_responses": _generate_landed_responses(rng, snapshots),
        "position_messages": _generate_position_messages(rng, polls[55:105]),
        "reference_messages": _generate_snapshot_messages(rng),
        "monitor_samples": _generate_monitor_samples(rng),
    }


def _biased_choice(rng: Random, default, *alternatives, share: float = 0.93):
    return default if rng.random() < share else rng.choice(alternatives)


def _generate_lines(rng: Random) -> list[dict]:
    return [
        {
            field.column: rng.choice([*_STATIONS[:3], None])
            for field in feeds.LINE_FIELDS
        }
        | {"line_code": code, "display_name": rng.choice([*_NAMES, None])}
        for code in rng.sample(_LINES, 5)
    ]


def _generate_stations(rng: Random) -> list[dict]:
    linked_codes = [*_STATIONS, "gone", *[None] * 20]
    return [
        {
            "station_code": code,
            "station_name": _biased_choice(
                rng, f"Stop {code}", *_NAMES, None, share=0.6
            ),
            "lat": _biased_choice(rng, -77.0, 1e-7, 2.5, None, share=0.7),
            "station_together_1": rng.choice(linked_codes),
            "station_together_2": rng.choice(linked_codes),
        }
        for code in rng.choices([*_STATIONS, None], k=20)
    ]


def _generate_routes(rng: Random) -> list[dict]:
    return [
        {
            "line_code": line,
            "track_num": track,
            "seq_num": _biased_choice(
                rng, 2 * position, 2 * position - 2, None, share=0.85
            ),
            "circuit_id": _biased_choice(rng, 20 * track + position, 20 + position, 21),
            "station_code": _biased_choice(
                rng, None if position % 2 else f"S{position // 2}", "", "S1"
            ),
        }
        for line in ("AM", "CO", "")
        for track in (1, 2)
        for position in range(16)
    ]


def _generate_polls(rng: Random, count: int) -> list[Poll]:
    """Generate polls of trains moving along their tracks, with the middle poll exactly at midnight."""
    trains = [{"train_id": train_id, "place": 0, "stood": 0} for train_id in _TRAINS]
    polls, elapsed = [], timedelta()
    for index in range(count):
        elapsed += timedelta(
            seconds=_biased_choice(rng, rng.choice(_POLL_GAPS), *_PAUSES)
        )
        records = [_next_record(rng, train) for train in trains if rng.random() < 0.8]
        for record in rng.sample(records, min(len(records), rng.randrange(3))):
            records.append(
                dict(record, **{rng.choice(["car_count", "circuit_id"]): 22})
            )
        polls.append((f"p{index * 37 % count}", elapsed, records))
    midpoint = polls[count // 2][1]
    return [
        (batch_id, timestamp_at(0) + elapsed - midpoint, records)
        for batch_id, elapsed, records in polls
    ]


def _next_record(rng: Random, train: dict) -> dict:
    if "line_code" not in train or rng.random() < 0.05:
        train.update(
            line_code=rng.choice(_LINES),
            track=rng.choice([1, 2]),
            destination=rng.choice([*_STATIONS[:4], "", None]),
        )
    is_moving = rng.random() < 0.5
    train.update(
        place=(train["place"] + is_moving) % 18,
        stood=0 if is_moving else train["stood"] + 60,
    )
    circuit_id = 20 * train["track"] + train["place"]
    return {
        "train_id": train["train_id"],
        "train_number": rng.choice(["9", "10", "", None]),
        "line_code": _biased_choice(rng, train["line_code"], *_LINES, share=0.97),
        "direction_num": _biased_choice(rng, train["track"], 0, 3, None),
        "circuit_id": _biased_choice(rng, circuit_id, 0, 2**40, None),
        "destination_station_code": train["destination"],
        "seconds_at_location": _biased_choice(
            rng, train["stood"], -1, 90, 2**31 - 1, None
        ),
        "service_type": _biased_choice(
            rng, "Normal", "NoPassengers", "normal", None, share=0.8
        ),
        "car_count": rng.choice([6, None]),
    }


def _generate_reports(rng: Random, polls: list[Poll]) -> list[dict]:
    rows = [
        dict(record, ingestion_batch_id=batch_id, record_index=index, fetched_at=time)
        for batch_id, time, records in polls
        for index, record in enumerate(records)
    ]
    for row in rng.sample(rows, 150) + rows[-8:]:
        shifted_time = row["fetched_at"] + timedelta(
            seconds=_biased_choice(rng, 0, -20, 20, 50, share=0.6)
        )
        rows.append(dict(row, fetched_at=shifted_time, record_index=rng.randrange(20)))
    for row in rows:
        delay = _biased_choice(rng, 2.5, -5, 45, 46, 4000)
        row["loaded_at"] = row["fetched_at"] + timedelta(seconds=delay)
    rows.sort(
        key=lambda row: row["loaded_at"]
        + timedelta(seconds=_biased_choice(rng, 0, -3000, 3000))
    )
    return [dict(row, report_id=3 * index - 100) for index, row in enumerate(rows)]


def _to_feed_record(rng: Random, row: dict, fields: tuple[feeds.Field, ...]) -> dict:
    members = {field.member: row.get(field.column) for field in fields}
    record = {
        key: value
        for key, value in members.items()
        if value is not None or rng.random() < 0.5
    }
    return _biased_choice(
        rng, record, record | {"Extra": {"z": [2.0, None], "é": "\x1f/"}}, {}
    )


def _generate_position_bodies(rng: Random, polls: list[Poll]) -> list[tuple]:
    bodies = []
    for batch_id, time, records in polls:
        trains = [
            _to_feed_record(rng, record, feeds.TRAIN_FIELDS) for record in records
        ]
        body = {
            "TrainPositions": _biased_choice(
                rng, trains, [], None, "[{}]", {"TrainId": "7"}
            )
        }
        repeat_previous = bodies and rng.random() < 0.3
        bodies.append(
            (
                "train_positions",
                batch_id,
                time,
                bodies[-1][3] if repeat_previous else body,
            )
        )
    return bodies


def _generate_snapshots(rng: Random, prefix: str) -> list[tuple]:
    def generate_route_records() -> list[dict]:
        rows = _generate_routes(rng)
        return [
            _to_feed_record(rng, rows[start], feeds.ROUTE_FIELDS)
            | {
                "TrackCircuits": [
                    _to_feed_record(rng, row, feeds.CIRCUIT_FIELDS)
                    for row in track_rows
                ]
            }
            for start in range(0, len(rows), 16)
            for track_rows in (
                rows[start : start + 16],
                [dict(rows[start], station_code=None)],
            )
        ]

    record_generators = {
        "lines": lambda: [
            _to_feed_record(rng, row, feeds.LINE_FIELDS) for row in _generate_lines(rng)
        ],
        "stations": lambda: [
            _to_feed_record(rng, row, feeds.STATION_FIELDS)
            for row in _generate_stations(rng)
        ],
        "standard_routes": generate_route_records,
    }
    return [
        (
            _biased_choice(rng, feed.name, "Lines", "", "a/b=c"),
            f"{prefix}{index}",
            timestamp_at(900 * rng.randrange(-3, 3)),
            {
                feed.list_name: _biased_choice(
                    rng, record_generators[feed.name](), [], None, "none", share=0.85
                )
            },
        )
        for index, feed in enumerate(feeds.REFERENCE_FEEDS * 8)
    ]


def _serialize_or_corrupt(rng: Random, value: dict) -> str | None:
    text = json.dumps(
        value,
        sort_keys=rng.random() < 0.5,
        ensure_ascii=rng.random() < 0.5,
        indent=rng.choice([None, 1]),
    )
    return _biased_choice(rng, text, *_MALFORMED_BODIES, share=0.9)


def _generate_landed_responses(rng: Random, bodies: list[tuple]) -> list[dict]:
    rows = [
        {
            "ingestion_batch_id": batch_id,
            "source_name": feed,
            "endpoint": f"/{feed}",
            "request_params": rng.choice([None, "{}", '{"z": "1", "a": "2"}']),
            "fetched_at": time,
            "response_status": _biased_choice(rng, 200, 399, 400, 503, share=0.8),
            "response_body": _serialize_or_corrupt(rng, body),
        }
        for feed, batch_id, time, body in bodies
    ]
    return rows + rng.choices(rows, k=8)


def _generate_envelope_json(
    rng: Random, feed: str, batch_id: str, time: datetime, **payload
) -> str | None:
    time += timedelta(seconds=_biased_choice(rng, 0, -86400, 1, share=0.98))
    timestamp_variants = [
        time.astimezone(timezone(timedelta(hours=5, minutes=30))).isoformat(),
        time.replace(tzinfo=None).isoformat(),
        time.strftime("%Y-%m-%dT%H:%M:%S.%f999Z"),
        time.isoformat(" "),
        "2025-02-30T00:00:00Z",
    ]
    envelope = {
        "source_name": feed,
        "endpoint": _biased_choice(rng, f"/{feed}", ""),
        "request_params": rng.choice([None, {}, {"z": "1", "a": "2"}]),
        "fetched_at": _biased_choice(
            rng, time.isoformat(), *timestamp_variants, share=0.8
        ),
        "ingestion_batch_id": batch_id,
        "response_status": _biased_choice(rng, 200, 500),
        "content_hash": f"claimed-{batch_id}",
        **payload,
    }
    if rng.random() < 0.15:
        del envelope[rng.choice(list(envelope))]
    return _serialize_or_corrupt(rng, envelope)


def _simulate_message_log(rng: Random, rows: list[dict]) -> list[dict]:
    """Simulate redelivered and late messages, with offsets that may be out of timestamp order."""
    rows = [dict(row) for row in rows + rng.choices(rows, k=len(rows) // 4)]
    for row in rows:
        row["appended_at"] += timedelta(
            seconds=_biased_choice(rng, 1, 20, 3000, share=0.8)
        )
    rows.sort(
        key=lambda row: row["appended_at"]
        + timedelta(seconds=_biased_choice(rng, 0, 3000))
    )
    return [dict(row, message_offset=99_900 + index) for index, row in enumerate(rows)]


def _generate_position_messages(rng: Random, polls: list[Poll]) -> list[dict]:
    rows = []
    for batch_id, time, records in polls:
        for index, record in enumerate(records):
            payload = {
                "record_count": _biased_choice(rng, len(records), 0, None),
                "record_index": _biased_choice(rng, index, -1, 0, 99),
                "record": _to_feed_record(rng, record, feeds.TRAIN_FIELDS),
            }
            rows.append(
                {
                    "topic": "rail.train_positions.raw",
                    "partition_num": _biased_choice(
                        rng, _TRAINS.index(record["train_id"]) % 3, 3
                    ),
                    "appended_at": time,
                    "message_key": record["train_id"],
                    "message_value": _generate_envelope_json(
                        rng, "train_positions", batch_id, time, **payload
                    ),
                }
            )
    return _simulate_message_log(rng, rows)


def _generate_snapshot_messages(rng: Random) -> list[dict]:
    rows = [
        {
            "topic": f"rail.{rng.choice(feeds.REFERENCE_FEED_NAMES)}.raw",
            "partition_num": 0,
            "appended_at": time,
            "message_key": f"{feed}:{batch_id}",
            "message_value": _generate_envelope_json(
                rng,
                feed,
                batch_id,
                time,
                response_body=_biased_choice(rng, body, None, [], "{}"),
            ),
        }
        for feed, batch_id, time, body in _generate_snapshots(rng, "s")
    ]
    return _simulate_message_log(rng, rows)


def _generate_monitor_samples(rng: Random) -> list[dict]:
    return [
        {name: rng.randrange(-1, 4) for name in INPUT_COLUMNS["monitor_samples"]}
        | {
            "sample_id": sample_id,
            "run_id": run_id,
            "captured_at": timestamp_at(rng.randrange(4) * 10.5),
        }
        for sample_id, run_id in enumerate([1, 2, 2, 3, 3, 3] + [4] * 20 + [5] * 60)
    ]
