"""Seeded generators for dirty test data. All values, including corrupted text, are synthetic."""

import csv
import io
import json
import random
from datetime import date, datetime, timedelta

from stormledger.schemas import (
    CSV_FILES,
    DECLARATIONS,
    FEED_RESPONSES,
    PROJECTS,
    REFRESHES,
    SUMMARIES,
    TABLE_SCHEMAS,
    field_name,
)
from tests.tables import make_page_body, make_response_rows

HOT_DISASTER = 4339
DISASTERS = [HOT_DISASTER, 0, -7, 2**40, 2**63 - 1, *range(100, 220)]

EDGE_CASE_DATES = [
    "2009-12-31T23:59:59.999999Z",
    "2010-01-01T01:00:00+01:00",
    "2019-12-31 23:30:00-02:00",
    " 2021-03-14t02:30:00.5z ",
    "2020-01-01T00:00:00+23:59",
    "9999-12-31T23:59:59.999999Z",
    "1582-10-10T00:00:00.000Z",
    "0001-01-01",
    "2016-02-29",
    "2015-02-29T00:00:00.000Z",
    "2020",
    "03/04/2020",
    "",
    None,
]
EDGE_CASE_AMOUNTS = [
    "0",
    "-0",
    "-0.4",
    "-1",
    "-250.75",
    "1.5E+06",
    " 7 ",
    "NaN",
    "12d",
    "$5",
    "",
    None,
]
EDGE_CASE_TEXTS = [None, "", "N/A", "flood", " Flood ", 'Zärn, "big"', "back\\slash"]
EDGE_CASE_TEXTS += [" ", "#x", "'", '"', "a\tb", "a\x00b", "${x}"]
# These two characters sort in opposite orders by code point and by UTF-16 code unit.
EDGE_CASE_TEXTS += ["\uff21", "\U0001f300"]
# Typical cost per declaration type, so the models have a signal to learn.
TYPICAL_COSTS = {"DR": 5e6, "EM": 2e3, "FM": 1e5}


def _maybe_edge_case(
    rng: random.Random, default, edge_cases: list, probability: float = 0.12
):
    return rng.choice(edge_cases) if rng.random() < probability else default


def _generate_amount(rng: random.Random, median: float) -> str | None:
    return _maybe_edge_case(
        rng, f"{median * rng.lognormvariate(0, 1):.2f}", EDGE_CASE_AMOUNTS
    )


def _generate_summary_amounts(rng: random.Random, median: float) -> list[str | None]:
    return [
        _maybe_edge_case(rng, _generate_amount(rng, median), [None], 0.4)
        for _ in range(5)
    ]


def _get_declaration_type(disaster: int | None) -> str:
    return list(TYPICAL_COSTS)[(disaster or 0) % 3]


def _generate_declarations(rng: random.Random) -> list[tuple]:
    rows = []
    for disaster in [
        *DISASTERS,
        None,
        None,
        *[HOT_DISASTER] * 25,
        *rng.sample(DISASTERS, 15),
    ]:
        declared_on = date(2008, 1, 1) + timedelta(rng.randrange(2500))
        dates = [
            declared_on,
            declared_on - timedelta(rng.randint(-3, 60)),
            declared_on + timedelta(rng.randint(-70, 30)),
        ]
        row = (
            disaster,
            _maybe_edge_case(rng, rng.choice("AAABBCDEFGHIJKL") * 2, EDGE_CASE_TEXTS),
            _maybe_edge_case(
                rng,
                rng.choice(["Flood", "Fire", "Freezing", "Drought"]),
                EDGE_CASE_TEXTS,
            ),
            *[
                _maybe_edge_case(rng, f"{day}T00:00:00.000Z", EDGE_CASE_DATES)
                for day in dates
            ],
            _maybe_edge_case(
                rng, _get_declaration_type(disaster), [None, "dr", "two\nlines"], 0.05
            ),
        )
        rows += [row] * rng.choice([1, 1, 2, 3, 4, 9])
    return [*rows, (None, "ZZ", None, None, None, None, None), (1, "AA", *rows[0][2:])]


def _generate_projects(rng: random.Random) -> list[tuple]:
    disasters = [
        *rng.choices(DISASTERS[:100], k=600),
        *[HOT_DISASTER] * 300,
        None,
        9999,
    ]
    rows = [
        (
            _maybe_edge_case(rng, rng.randrange(50), [None]),
            disaster,
            "06",
            _maybe_edge_case(rng, "Flood", EDGE_CASE_TEXTS),
            _generate_amount(rng, 4e4),
            _maybe_edge_case(
                rng, rng.choice(["Small", "Large"]), [None, "LARGE", " Small", "Medium"]
            ),
        )
        for disaster in disasters
    ]
    return [*rows, *rows[:40], (None, DISASTERS[-1], None, None, None, None)]


def _generate_summaries(rng: random.Random) -> list[tuple]:
    disasters = [
        HOT_DISASTER,
        *rng.sample(DISASTERS, 110),
        *DISASTERS[5:11],
        None,
        8888,
    ]
    rows = [
        (
            disaster,
            *_generate_summary_amounts(
                rng, TYPICAL_COSTS[_get_declaration_type(disaster)]
            ),
        )
        for disaster in disasters
    ]
    edge_case_rows = [
        (1, "3e9", "2e9", "1e9", None, None),
        (101, None, None, None, "-1", None),
    ]
    return [*rows, *rows[1:4], *edge_case_rows]


def _generate_refreshes(rng: random.Random) -> list[tuple]:
    disasters = [*rng.choices(DISASTERS, k=80), *[HOT_DISASTER] * 40, 7777]
    timestamps = [
        datetime(2026, 1, 31, 23, 59, 59),
        datetime(2026, 2, 1),
        datetime(2026, 3, 8, 2, 30),
    ]
    rows = [
        (
            refresh_id,
            disaster,
            rng.choice(timestamps),
            *_generate_summary_amounts(rng, 2e7),
        )
        for refresh_id, disaster in enumerate(disasters)
    ]
    return rng.sample([*rows, *rows[::7]], len(rows) + len(rows[::7]))


def _generate_feed_records(
    rng: random.Random, table_name: str, rows: list[tuple]
) -> list[dict]:
    fields = [field_name(column) for column in TABLE_SCHEMAS[table_name].names]
    records = [
        {"declarationDate": _maybe_edge_case(rng, "2012-05-05", EDGE_CASE_DATES, 0.3)}
        | dict(zip(fields, row))
        for row in rng.sample(rows, 12)
    ]
    records[0]["disasterNumber"] = rng.choice(["101", 101.0, 2**70, True, {"id": 101}])
    records[1] |= {
        "nested": {"state": "ZZ"},
        "totalObligated": 12.5,
        "totalObligatedAmountPa": 3,
    }
    return [*records, records[2], rng.choice([None, 7, "text", [records[2]], {}])]


def _generate_pull_responses(
    rng: random.Random, table_name: str, rows: list[tuple]
) -> list[tuple]:
    def generate_body() -> str | None:
        records = _generate_feed_records(rng, table_name, rows)
        edge_case_bodies = [
            json.dumps(
                {"metadata": [1], "note": "[2]", "Z": records, "A": records[:1]}
            ),
            json.dumps({"first": [], "second": records}),
            json.dumps(records),
            make_page_body(*records)[:-9],
            make_page_body(*records) + " trailing",
            "<html>",
            None,
        ]
        return _maybe_edge_case(rng, make_page_body(*records), edge_case_bodies, 0.15)

    num_pages = rng.randint(0, 3)
    responses = [(500, 200, generate_body())]
    for page in range(num_pages + 2):
        statuses = _maybe_edge_case(
            rng, [200], [[], [429, 503, 200], [503] * 5 + [200], [404]], 0.25
        )
        statuses += _maybe_edge_case(rng, [], [[200]])
        responses += [
            (page * 1000, s, make_page_body() if page == num_pages else generate_body())
            for s in statuses
        ]
    return responses


def _generate_csv_text(rng: random.Random, table_name: str, rows: list[tuple]) -> str:
    header = [*map(field_name, TABLE_SCHEMAS[table_name].names), "extra"]
    column_indices = rng.sample(range(len(header)), len(header) - rng.choice([0, 0, 1]))
    sampled_rows = [
        row
        for row in rng.sample(rows, rng.choice([0, 40, 90]))
        if "two\nlines" not in row
    ]
    lines = [[(*row, "x")[i] for i in column_indices] for row in sampled_rows]
    lines = [
        _maybe_edge_case(rng, line, [[], line[:2], [*line, "surplus"]])
        for line in lines
    ]
    buffer = io.StringIO()
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    writer = csv.writer(
        buffer, quoting=quoting, lineterminator=rng.choice(["\n", "\r\n"])
    )
    writer.writerows([[header[i] for i in column_indices], *lines])
    return rng.choice(["", "\ufeff"]) + buffer.getvalue().rstrip(
        rng.choice(["", "\r\n"])
    )


def generate_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate rows for all six tables, keyed by table name."""
    rng = random.Random(seed)
    sources = {
        DECLARATIONS: _generate_declarations(rng),
        PROJECTS: _generate_projects(rng),
        SUMMARIES: _generate_summaries(rng),
    }
    pulls = [
        (name, _generate_pull_responses(rng, name, rows))
        for name, rows in sources.items()
        for _ in range(14)
    ]
    csv_files = [
        (name, _generate_csv_text(rng, name, sources[name]))
        for name in sources
        for _ in range(6)
    ]
    csv_files.append(("other", csv_files[0][1]))
    return sources | {
        REFRESHES: _generate_refreshes(rng),
        FEED_RESPONSES: make_response_rows(*pulls, ("other", pulls[0][1])),
        CSV_FILES: [(file_id, *csv_file) for file_id, csv_file in enumerate(csv_files)],
    }
