"""Streaming results match batch results regardless of micro-batch boundaries and restarts."""

import random
import time

import pytest
from stormledger.schemas import FEED_RESPONSES, PROJECTS
from stormledger.statements import build_statement
from stormledger.streaming.feed import stream_feed_ingest
from stormledger.workspace import materialize
from tests import odd_rows
from tests.comparing import assert_matches_sql, assert_rows
from tests.tables import append_rows, make_page_body, make_response_rows, write_tables


def remove_last_commit(output_dir):
    """Delete the last checkpoint commit to simulate a crash just after a batch is written."""
    last_commit = max(output_dir.glob("*/checkpoint/commits/[0-9]*"))
    for file in last_commit.parent.glob(f"*{last_commit.name}*"):
        file.unlink()


@pytest.mark.parametrize(
    ("job", "streamed"),
    [
        (stream_feed_ingest, FEED_RESPONSES),
    ],
)
def test_stream_matches_batch_after_out_of_order_input_and_replay(
    spark, tmp_path, job, streamed
):
    tables = odd_rows.generate_tables()
    rows = tables.pop(streamed)
    random.Random(0).shuffle(rows)
    data_dir = write_tables(tmp_path / "data", **tables)
    output_dir = tmp_path / "out"
    for batch_index in range(3):
        append_rows(data_dir, streamed, rows[batch_index::3])
        result_df = job(spark, data_dir, str(output_dir))
        if batch_index == 1:
            remove_last_commit(output_dir)
    assert_matches_sql(result_df, build_statement(job.__name__), data_dir)


def test_late_response_with_lower_id_replaces_page(spark, tmp_path):
    record = {"pwNumber": 1, "declarationDate": "2020-01-01"}
    initial_responses = make_response_rows(
        (
            PROJECTS,
            [(0, 200, make_page_body(record)), (1000, 200, make_page_body(record))],
        ),
        first_id=10,
    )
    data_dir = write_tables(tmp_path / "data", feed_responses=initial_responses)
    assert stream_feed_ingest(spark, data_dir, str(tmp_path)).count() == 2
    empty_and_truncated_responses = make_response_rows(
        (PROJECTS, [(0, 200, make_page_body()), (1000, 200, "{")])
    )
    append_rows(data_dir, FEED_RESPONSES, empty_and_truncated_responses)
    assert_rows(
        stream_feed_ingest(spark, data_dir, str(tmp_path)).select("page_skip"),
        [(1000,)],
    )
