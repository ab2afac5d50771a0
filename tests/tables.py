"""Helpers for building small Parquet tables. All test data is synthetic."""

import json
from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from stormledger.schemas import TABLE_SCHEMAS


def append_rows(data_dir: Path, table_name: str, rows: Iterable[tuple]) -> None:
    """Append one Parquet file to a table to simulate newly arrived data."""
    schema = TABLE_SCHEMAS[table_name]
    table_dir = Path(data_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    # Streaming queries ignore hidden files, so write to one and rename it to avoid partial reads.
    staging_path = table_dir / ".arriving"
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), staging_path)
    staging_path.rename(table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")


def write_tables(data_dir: Path, **rows: Iterable[tuple]) -> str:
    """Write all tables, leaving unspecified ones empty, and return the directory path."""
    for table_name in TABLE_SCHEMAS:
        append_rows(data_dir, table_name, rows.get(table_name, []))
    return str(data_dir)


def declaration(
    disaster,
    state="AA",
    incident="Flood",
    declared="2020-03-10",
    began="2020-03-01",
    ended="2020-03-05",
    kind="DR",
) -> tuple:
    """Build a ``declarations`` row."""
    return (disaster, state, incident, declared, began, ended, kind)


def summary(disaster, pa_total) -> tuple:
    """Build a ``disaster_summaries`` row with only the public assistance amount set."""
    return (
        disaster,
        None,
        None,
        None,
        None if pa_total is None else str(pa_total),
        None,
    )


def make_refresh_row(refresh_id, disaster, refresh_date: str, pa_total) -> tuple:
    """Build a ``summary_refreshes`` row with only the public assistance amount set."""
    return (
        refresh_id,
        disaster,
        datetime.fromisoformat(refresh_date),
        *summary(disaster, pa_total)[1:],
    )


def make_page_body(*records) -> str:
    """Build the JSON response body for a feed page."""
    return json.dumps({"metadata": {"orderby": []}, "Records": records})


def make_response_rows(
    *pulls: tuple[str, list[tuple]], first_id: int = 0
) -> list[tuple]:
    """Build ``feed_responses`` rows from each pull's source and ``(page_skip, status, body)`` list."""
    rows = [
        (source_name, pull_id, page_skip, status, datetime(2026, 1, 1), body)
        for pull_id, (source_name, responses) in enumerate(pulls)
        for page_skip, status, body in responses
    ]
    return [(response_id, *row) for response_id, row in enumerate(rows, start=first_id)]


def make_complete_pull(*records) -> list[tuple]:
    """Build the responses for a complete pull: one page of ``records``, then an empty page."""
    return [(0, 200, make_page_body(*records)), (1000, 200, make_page_body())]
