"""Helpers for building small input tables from inline test rows."""

import json
from datetime import UTC, date, datetime
from itertools import count
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from turnwise.sources.schemas import TABLES
from turnwise.sources.tables import Source

_ids = count(1)


def at(text: str) -> datetime:
    """Parse a string like ``02-10 09:30`` as a UTC timestamp in 2024."""
    return datetime.fromisoformat(f"2024-{text}").replace(tzinfo=UTC)


def make_date(text: str) -> date:
    """Parse a string like ``02-10`` as a date in 2024."""
    return at(text).date()


FIRST_RUN = at("03-01 09:00")
SECOND_RUN = at("03-02 09:00")
THIRD_RUN = at("03-03 09:00")


def interaction(
    code: str | None, sent_at: str | None, user_sent: int | None = 1, **overrides
) -> dict:
    row = {
        "session_code": code,
        "create_date": sent_at and at(sent_at),
        "user_sent": user_sent,
    }
    return {"interaction_id": next(_ids), **row, **overrides}


def model_call(
    code: str | None, tokens: int | None, sent_at: str | None = None, **overrides
) -> dict:
    row = {
        "session_code": code,
        "create_date": sent_at and at(sent_at),
        "used_tokens": tokens,
    }
    return {"request_id": next(_ids), **row, **overrides}


def item(
    code: str | None,
    day: str | None,
    *tags: str,
    run: datetime = FIRST_RUN,
    **overrides,
) -> dict:
    return {
        "item_id": next(_ids),
        "run_at": run,
        "session_code": code,
        "conversation_started_at": day and f"2024-{day}T12:00:00Z",
        "tags": [{"name": name} for name in tags],
        **overrides,
    }


def fetch(code: str | None, body: dict | str | None, run: datetime = FIRST_RUN) -> dict:
    row = {"run_at": run, "original_session_code": code, "body": _serialize_body(body)}
    return {"fetch_id": next(_ids), **row}


def page(
    page_no: int, body: dict | str | None, listing: int = 1, run: datetime = FIRST_RUN
) -> dict:
    return {
        "listing_id": listing,
        "page_no": page_no,
        "run_at": run,
        "body": _serialize_body(body),
    }


def _serialize_body(body: dict | str | None) -> str | None:
    return json.dumps(body) if isinstance(body, dict) else body


def make_arrow_table(table: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named input table's schema. Omitted columns are null."""
    return pa.Table.from_pylist(rows, to_arrow_schema(TABLES[table]))


def make_input_df(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows), TABLES[table])


def make_df(spark: SparkSession, rows: list[tuple], schema_ddl: str) -> DataFrame:
    """Build a DataFrame from tuples, using Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def make_source(spark: SparkSession, **tables: list[dict]) -> Source:
    """Build a stub source from the given input tables. All other tables are empty."""
    return SimpleNamespace(
        read=lambda table: make_input_df(spark, table, tables.get(table, []))
    )


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write every input table to ``data_dir`` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for table in TABLES:
        pq.write_table(
            make_arrow_table(table, tables.get(table, [])),
            data_dir / f"{table}.parquet",
        )
    return str(data_dir)
