"""Builders for small synthetic test records. Times are given in seconds after ``START_TIME``."""

import json
from datetime import UTC, datetime, timedelta
from itertools import count

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from shoptrail.schemas import TABLES
from tests.comparing import INPUT_TABLES

START_TIME = datetime(2024, 2, 10, 10, tzinfo=UTC)
SECONDS_PER_DAY = 86_400

_id_counter = count(1)


def at(seconds):
    return START_TIME + timedelta(seconds=seconds)


def epoch_micros(seconds):
    return (at(seconds) - datetime(1970, 1, 1, tzinfo=UTC)) // timedelta(microseconds=1)


def event(
    user, seconds, name="view_item", platform="IOS", *, received=None, **overrides
):
    sequence_number = next(_id_counter)
    return {
        "event_id": f"e{sequence_number:06}",
        "message_id": f"m{sequence_number:06}",
        "event_timestamp": at(seconds),
        "event_timestamp_micros": epoch_micros(seconds),
        "user_id": user,
        "event_name": name,
        "platform": platform,
        "received_at": at(seconds if received is None else received),
    } | overrides


def item(parent_event, item_id, **overrides):
    ids = {
        "item_record_id": f"i{next(_id_counter):06}",
        "event_id": parent_event["event_id"],
        "item_id": item_id,
    }
    return ids | {"quantity": 1, "item_list_index": 1} | overrides


def body(user, seconds, name="view_item", platform="IOS", **fields):
    return dict(
        event_timestamp=epoch_micros(seconds),
        user_id=user,
        event_name=name,
        platform=platform,
        **fields,
    )


def delivery(message_id, payload, received=0, **overrides):
    body_text = payload if isinstance(payload, str) else json.dumps(payload)
    ids = {"message_id": message_id, "receipt_handle": f"r{next(_id_counter):06}"}
    return ids | {"body": body_text, "received_at": at(received)} | overrides


def make_bronze_file(path, message_id, payload):
    document = {
        "message_id": message_id,
        "receipt_handle": f"r{next(_id_counter):06}",
        "body": payload,
    }
    return {"file_path": path, "file_content": json.dumps(document, indent=2)}


def make_df(spark, table_name, rows):
    """Create a DataFrame with the named table's schema. Omitted columns are null."""
    return spark.createDataFrame(_to_arrow_table(table_name, rows), TABLES[table_name])


def write_data_dir(data_dir, **tables):
    """Write the input tables to ``data_dir`` as Parquet and return its path. Omitted tables are written empty."""
    for name in INPUT_TABLES:
        pq.write_table(
            _to_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def records(result):
    """Collect a DataFrame's rows as dictionaries with timezone-aware timestamps."""
    return result.toArrow().to_pylist()


def collect_sorted_tuples(result, *columns):
    """Collect the given columns (all by default) as sorted tuples."""
    rows = (
        tuple(row.values())
        for row in records(result.select(*columns) if columns else result)
    )
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def evaluate_expression(spark, texts, expression):
    """Apply ``expression`` to a string column of ``texts``, and return the results in input order."""
    df = spark.createDataFrame(pa.table({"text": pa.array(texts, pa.string())}))
    return [
        row["value"]
        for row in records(df.select(expression(df["text"]).alias("value")))
    ]


def _to_arrow_table(table_name, rows):
    return pa.Table.from_pylist(rows, to_arrow_schema(TABLES[table_name]))
