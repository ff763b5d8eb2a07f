"""Helpers for building small test inputs. All phone numbers, towns and ids in the tests are synthetic."""

import datetime
import json

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from callsieve import schemas

# 2024-10-15 10:00:00 UTC, noon in Berlin.
NOON = 1_728_986_400


def to_utc_datetime(epoch_seconds: float) -> datetime.datetime:
    return datetime.datetime(1970, 1, 1) + datetime.timedelta(seconds=epoch_seconds)


def call(
    call_id,
    start=NOON,
    caller="415-555-0100",
    duration=60,
    to="800-555-0101",
    town="Northtown",
) -> dict:
    start = None if start is None else float(start)
    return dict(zip(schemas.CALL_FIELDS, (call_id, caller, to, duration, start, town)))


def make_delivery(call_id, start=NOON, ingested=NOON, **fields) -> dict:
    return {**call(call_id, start, **fields), "ingested_at": to_utc_datetime(ingested)}


def message(message_id: int, payload, received=NOON) -> dict:
    if isinstance(payload, dict):
        payload = json.dumps(payload)
    if isinstance(payload, str):
        payload = payload.encode()
    return {
        "message_id": message_id,
        "received_at": to_utc_datetime(received),
        "payload": payload,
    }


def make_df(
    spark: SparkSession,
    rows,
    schema: str = schemas.DELIVERY_SCHEMA,
    partitions: int | None = None,
) -> DataFrame:
    """Create a DataFrame from dicts or tuples."""
    struct_type = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct_type.names, row))
        for row in rows
    ]
    df = spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
    return df.repartition(partitions) if partitions else df


def collect_by_id(df: DataFrame, *columns: str) -> dict:
    """Map each call_id to its column value, or to a tuple for multiple columns. Fails on duplicate ids."""
    rows = df.select("call_id", *columns).collect()
    values = {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}
    assert len(values) == len(rows)
    return values
