"""Feed page unnesting, pagination and record ingestion. All responses are synthetic."""

import json
import logging

import pytest
from stormledger.plans.ingestion.feed import feed_envelope_unnest, feed_pull_scan
from stormledger.schemas import DECLARATIONS, PROJECTS, SUMMARIES
from tests.comparing import assert_rows
from tests.tables import (
    make_complete_pull,
    make_page_body,
    make_response_rows,
    write_tables,
)

ONE = make_page_body({})
TWO = make_page_body({}, {})
END = make_page_body()


def test_each_pull_stops_at_its_first_failed_or_empty_page(spark, tmp_path):
    cases = [
        ([(0, 200, TWO), (1000, 200, ONE), (2000, 200, END)], ("complete", 2000, 3)),
        ([(0, 200, ONE), (1000, 200, "{}"), (2000, 200, TWO)], ("complete", 1000, 1)),
        (
            [(0, 429, None)] * 4 + [(0, 200, ONE), (1000, 200, END)],
            ("complete", 1000, 1),
        ),
        (
            [(0, 200, ONE), (0, 200, TWO), (500, 500, None), (1000, 200, END)],
            ("complete", 1000, 1),
        ),
        ([(0, 503, None)] * 5 + [(0, 200, END)], ("busy", 0, 0)),
        ([(0, 200, ONE), (1000, 404, END), (1000, 200, END)], ("http_error", 1000, 0)),
        (
            [(0, 200, ONE), (1000, 200, ONE[:-1]), (2000, 200, END)],
            ("bad_body", 1000, 0),
        ),
        ([(0, 200, END + "," + END)], ("bad_body", 0, 0)),
        ([(0, 200, '{"R": [NaN]}')], ("bad_body", 0, 0)),
        ([(0, 200, "[]")], ("bad_body", 0, 0)),
        ([(0, 200, None)], ("bad_body", 0, 0)),
        ([(0, 200, ONE), (2000, 200, END)], ("missing_page", 1000, 0)),
        ([(1000, 200, END)], ("missing_page", 0, 0)),
        ([(-1000, 200, END), (1, 200, END)], ("missing_page", 0, 0)),
    ]
    response_rows = make_response_rows(
        *[(DECLARATIONS, responses) for responses, _ in cases]
    )
    expected = [
        (DECLARATIONS, pull_id, *outcome) for pull_id, (_, outcome) in enumerate(cases)
    ]
    assert_rows(
        feed_pull_scan(spark, write_tables(tmp_path, feed_responses=response_rows)),
        expected,
    )


def test_extracts_records_from_first_non_metadata_array(spark, tmp_path):
    records = [
        {"disasterNumber": 2**40, "a": [{"b": "é"}]},
        {"disasterNumber": 7.0},
        None,
        "{}",
    ]
    bodies = [
        {
            "metadata": [1],
            "text": "[2]",
            "inner": {"list": [3]},
            "z": records,
            "a": [4],
        },
        {"empty": [], "later": records},
    ]
    response_rows = make_response_rows(
        (PROJECTS, [(0, 200, json.dumps(body)) for body in bodies] + [(0, 500, TWO)])
    )
    rows = sorted(
        feed_envelope_unnest(
            spark, write_tables(tmp_path, feed_responses=response_rows)
        ).collect()
    )
    assert {(row.response_id, row.entity_key) for row in rows} == {(0, "z")}
    assert [row.disaster_number for row in rows] == [2**40, None, None, None]
    assert repr([json.loads(row.record_json) for row in rows]) == repr(records)


def test_preserves_numbers_that_overflow_a_double(spark, tmp_path):
    response_rows = make_response_rows(
        (PROJECTS, [(0, 200, '{"R": [{"a": [1e999, "\\u00e9"], "b": {}}, -1E+400]}')])
    )
    records_df = feed_envelope_unnest(
        spark, write_tables(tmp_path, feed_responses=response_rows)
    )
    assert_rows(
        records_df.select("record_json"),
        [('{"a":[1e999,"\\u00e9"],"b":{}}',), ("-1E+400",)],
    )


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    valid_record = {
        "disasterNumber": 1,
        "state": ' a,"b"\n',
        "declarationDate": "2010-01-01",
        "extra": 1,
    }
    pre_cutoff_record = {
        "disasterNumber": 2,
        "declarationDate": "2010-01-01T00:30:00+01:00",
    }
    failed_pull_record = {"disasterNumber": 3, "declarationDate": "2020-01-01"}
    disaster_numbers = (1, 1, 2, 3, None)
    summaries = [
        {"disasterNumber": n, "totalObligatedAmountPa": " 5e1"}
        for n in disaster_numbers
    ]
    response_rows = make_response_rows(
        (
            DECLARATIONS,
            make_complete_pull(valid_record, valid_record, pre_cutoff_record),
        ),
        (
            DECLARATIONS,
            [(0, 200, make_page_body(failed_pull_record)), (1000, 500, None)],
        ),
        (PROJECTS, make_complete_pull(pre_cutoff_record)),
        (SUMMARIES, make_complete_pull(*summaries)),
    )
    return write_tables(tmp_path_factory.mktemp("feed"), feed_responses=response_rows)


def get_file_mtimes(directory):
    return {path: path.stat().st_mtime_ns for path in directory.rglob("*")}
