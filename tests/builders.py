"""Builders for small test inputs. All trains, stations and feed payloads here are synthetic."""

import json
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from railboard.plans.network import Network
from railboard.sources.inputs import INPUT_COLUMNS

BASE_TIME = datetime(2025, 11, 1, tzinfo=UTC)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def timestamp_at(seconds: float) -> datetime:
    """Return a timestamp offset from ``BASE_TIME``, which is midnight UTC on a month boundary."""
    return BASE_TIME + timedelta(seconds=seconds)


def make_arrow_table(columns: Mapping[str, str], rows: Iterable[dict]) -> pa.Table:
    schema = pa.schema(
        {name: _ARROW_TYPES[data_type] for name, data_type in columns.items()}
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from tuples and a flat schema like ``"id int, name string"``."""
    columns = dict(column.split() for column in schema.split(","))
    row_dicts = [dict(zip(columns, row, strict=True)) for row in rows]
    return spark.createDataFrame(make_arrow_table(columns, row_dicts))


def table(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    """Build an input table. Columns omitted from a row default to null."""
    return spark.createDataFrame(make_arrow_table(INPUT_COLUMNS[name], rows))


def records(rows: DataFrame) -> list[dict]:
    """Collect rows in order as dicts, with timezone-aware timestamps."""
    return rows.toArrow().to_pylist()


def collect_sorted(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    values = [
        tuple(row.values()) for row in records(rows.select(*columns or rows.columns))
    ]
    return sorted(values, key=lambda row: [(value is not None, value) for value in row])


def make_red_line_network(spark: SparkSession) -> Network:
    """Build a single-track network with circuits 100 to 105 and stations on 101, 103 and 104."""
    station_by_circuit = {101: "A01", 103: "A02", 104: "A03"}
    station_names = {"A01": "Alpha", "A02": "Beta", "A03": "Gamma"}
    line = dict(
        line_code="RD",
        display_name="Red",
        start_station_code="A01",
        end_station_code="A03",
    )
    circuits = [
        dict(
            line_code="RD",
            track_num=1,
            seq_num=n - 100,
            circuit_id=n,
            station_code=station_by_circuit.get(n),
        )
        for n in range(100, 106)
    ]
    stations = [
        dict(station_code=code, station_name=name)
        for code, name in station_names.items()
    ]
    return Network(
        table(spark, "rail_lines", [line]),
        table(spark, "rail_stations", stations),
        table(spark, "route_circuits", circuits),
    )


def report(
    train_id: str | None, seconds: float, circuit_id: int | None, **overrides
) -> dict:
    """Build a red line position report with a batch ID derived from its fetch time."""
    return {
        "ingestion_batch_id": f"poll{seconds}",
        "record_index": 0,
        "fetched_at": timestamp_at(seconds),
        "loaded_at": timestamp_at(seconds + 1),
        "train_id": train_id,
        "line_code": "RD",
        "direction_num": 1,
        "circuit_id": circuit_id,
        "service_type": "Normal",
        **overrides,
    }


def reports(spark: SparkSession, *rows: dict) -> DataFrame:
    """Build a position reports DataFrame, assigning sequential report IDs in input order."""
    rows_with_ids = [
        {"report_id": report_id, **row} for report_id, row in enumerate(rows, 1)
    ]
    return table(spark, "position_reports", rows_with_ids)


def train(train_id: str | None, circuit_id: int | None, **overrides) -> dict:
    """Build a JSON record for a train on the red line."""
    return (
        dict(TrainId=train_id, LineCode="RD", DirectionNum=1, CircuitId=circuit_id)
        | overrides
    )


def response(
    feed: str, seconds: float, body: dict | str | None, status: int = 200
) -> dict:
    return {
        "ingestion_batch_id": f"{feed}{seconds}",
        "source_name": feed,
        "endpoint": f"/{feed}",
        "fetched_at": timestamp_at(seconds),
        "response_status": status,
        "response_body": json.dumps(body) if isinstance(body, dict) else body,
    }


def poll(seconds: float, *trains: dict, status: int = 200) -> dict:
    return response("train_positions", seconds, {"TrainPositions": trains}, status)


def responses(spark: SparkSession, *rows: dict) -> DataFrame:
    return table(spark, "position_responses", rows)


def envelope(feed: str, seconds: float, **overrides) -> dict:
    return {
        "source_name": feed,
        "endpoint": f"/{feed}",
        "fetched_at": timestamp_at(seconds).isoformat(),
        "ingestion_batch_id": f"{feed}{seconds}",
        "response_status": 200,
        "content_hash": f"hash{seconds}",
        **overrides,
    }


def make_train_envelope(
    seconds: float, record: dict | None, index: int = 0, **overrides
) -> dict:
    return envelope(
        "train_positions", seconds, record=record, record_index=index, **overrides
    )


def messages(
    spark: SparkSession, *payloads: dict | str | None, topic: str = "topic"
) -> DataFrame:
    """Build messages from envelopes or raw strings on one topic partition, starting at offset 0."""
    rows = [
        {
            "topic": topic,
            "partition_num": 0,
            "message_offset": offset,
            "appended_at": timestamp_at(offset),
            "message_value": (
                json.dumps(payload) if isinstance(payload, dict) else payload
            ),
        }
        for offset, payload in enumerate(payloads)
    ]
    return table(spark, "position_messages", rows)
