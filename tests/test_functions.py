"""Column expressions: strict parsing, date arithmetic, monetary sums and incident groups."""

import itertools
import math
import random
import re
from datetime import UTC, date, datetime

from pyspark.sql.functions import col, when

from stormledger.functions.dates import elapsed_days, month_start
from stormledger.functions.incidents import incident_group
from stormledger.functions.money import money_sum
from stormledger.functions.parsing import (
    null_if_missing_word,
    parse_amount,
    parse_id,
    parse_timestamp,
)
from stormledger.workspace import create_local_dataframe


def evaluate_expression(spark, expression, texts):
    df = create_local_dataframe(
        spark, [(text,) for text in texts], "text string"
    ).repartition(1)
    return dict(df.select("text", expression("text")).collect())


def test_parse_timestamp_normalizes_to_utc(spark):
    expected = {
        "2016-10-07T00:00:00.000Z": datetime(2016, 10, 7),
        "2016-02-29": datetime(2016, 2, 29),
        "  2016-10-07t01:02:03z ": datetime(2016, 10, 7, 1, 2, 3),
        "2016-10-07 01:02:03.000456": datetime(2016, 10, 7, 1, 2, 3, 456),
        "2016-01-01T00:30:00+05:30": datetime(2015, 12, 31, 19),
        "2016-12-31T23:45:00.5-00:30": datetime(2017, 1, 1, 0, 15, 0, 500_000),
        "2020-01-01T00:00:00+23:59": datetime(2019, 12, 31, 0, 1),
        # This time falls in a daylight saving gap in the session time zone.
        "2021-03-14T02:30:00": datetime(2021, 3, 14, 2, 30),
    }
    assert evaluate_expression(spark, parse_timestamp, expected) == expected


def test_parse_timestamp_returns_null_for_invalid_input(spark):
    texts = [
        *[
            None,
            "",
            "unknown",
            "2020",
            "2020-01",
            "2020-1-5",
            "03/04/2020",
            "2020-01-01Z",
        ],
        *[
            "2015-02-29T00:00:00.000Z",
            "0000-01-01T00:00:00.000Z",
            "+10000-01-01T00:00:00.000Z",
        ],
        *["2020-01-01T24:00:00", "2020-01-01T10:00", "2020-01-01T10:00:00.1234567"],
        *[
            "2020-01-01T10:00:00+0100",
            "2020-01-01T10:00:00+01:60",
            "\t2020-01-01",
            "2020-01-01\n",
        ],
    ]
    assert evaluate_expression(spark, parse_timestamp, texts) == dict.fromkeys(texts)


def test_parse_timestamp_matches_stdlib_on_fuzzed_input(spark):
    pattern = r"\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3])(:\d\d){2}(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)?)?"

    def reference_parse(text):
        text = text.strip(" ").upper()
        try:
            timestamp = (
                datetime.fromisoformat(text) if re.fullmatch(pattern, text) else None
            )
        except ValueError:
            return None
        if timestamp and timestamp.tzinfo:
            return timestamp.astimezone(UTC).replace(tzinfo=None)
        return timestamp

    # Simulate typos by replacing, inserting or deleting one character of a valid date.
    rng = random.Random(3)
    texts = set()
    for _ in range(4000):
        text = rng.choice(
            ["2016-10-07T00:00:00.000Z", "2020-02-29 23:59:59-03:30", "2021-12-31"]
        )
        pos = rng.randrange(len(text))
        texts.add(
            text[:pos]
            + rng.choice(["", *"01239-+:.TZ "])
            + text[pos + rng.randint(0, 1) :]
        )
    assert evaluate_expression(spark, parse_timestamp, texts) == {
        text: reference_parse(text) for text in texts
    }


def test_parse_amount_accepts_only_finite_decimals(spark):
    valid_cases = {
        "12": 12,
        "-0.4": -0.4,
        " 1.5E+06 ": 1.5e6,
        "+.5": 0.5,
        "5.": 5,
        "2e-3": 0.002,
    }
    invalid_inputs = [
        None,
        "",
        "-",
        ".",
        "e5",
        "1e",
        "NaN",
        "Infinity",
        "1e999",
        "12d",
        "1f",
        "0x1p3",
    ]
    invalid_inputs += ["3,400.50", "$5", "1 000", "\t5", "5\n", "\u0663"]
    expected = valid_cases | dict.fromkeys(invalid_inputs)
    assert evaluate_expression(spark, parse_amount, expected) == expected


def test_parse_amount_matches_stdlib_on_short_strings(spark):
    def reference_parse(text):
        is_decimal = re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)? *", text)
        return float(text) if is_decimal and math.isfinite(float(text)) else None

    texts = [
        "".join(chars)
        for n in range(6)
        for chars in itertools.product("09.-edxp \t", repeat=n)
    ]
    assert evaluate_expression(spark, parse_amount, texts) == {
        text: reference_parse(text) for text in texts
    }


def test_ids_are_64_bit_integers(spark):
    expected = {
        "007": 7,
        "-3": -3,
        str(2**63 - 1): 2**63 - 1,
        str(2**63): None,
        "7.0": None,
    }
    assert evaluate_expression(spark, parse_id, expected) == expected


def test_missing_value_markers_match_exactly(spark):
    expected = {
        "": None,
        "N/A": None,
        "nan": None,
        None: None,
        "Na": "Na",
        " NA": " NA",
    }
    assert evaluate_expression(spark, null_if_missing_word, expected) == expected


def test_elapsed_days_are_floored(spark):
    noon = datetime(2021, 3, 13, 12)
    expected = {
        datetime(2021, 3, 13): -1,
        datetime(2021, 3, 12, 12): -1,
        datetime(2021, 3, 14, 11, 59, 59, 999_999): 0,
        datetime(2021, 3, 14, 12): 1,
        datetime(1500, 3, 13, 12): (date(1500, 3, 13) - noon.date()).days,
        None: None,
    }
    df = create_local_dataframe(
        spark, [(noon, end) for end in expected], "a timestamp_ntz, b timestamp_ntz"
    )
    assert dict(df.select("b", elapsed_days("a", "b")).collect()) == expected


def test_month_start_ignores_the_session_time_zone(spark):
    df = create_local_dataframe(
        spark, [(datetime(2021, 3, 1, 0, 5),)], "at timestamp_ntz"
    )
    assert df.select(month_start("at")).first()[0] == date(2021, 3, 1)


def test_money_sum_does_not_accumulate_rounding_error(spark):
    amount = when(col("id") == 0, 9e12).otherwise(0.01).alias("amount")
    total = (
        spark.range(200_001, numPartitions=1)
        .select(amount)
        .agg(money_sum("amount"))
        .first()[0]
    )
    assert math.isclose(total, 9e12 + 2000, rel_tol=0, abs_tol=0.004)


def test_incident_groups_match_exactly(spark):
    expected = {
        "Hurricane": "Storm",
        "Freezing": "Winter",
        "Mud/Landslide": "Earthquake",
        "Toxic Substances": "Chemical",
        "Tsunami": "Tsunami",
        "hurricane": "Other",
        "Typhoon": "Other",
        None: "Other",
    }
    assert evaluate_expression(spark, incident_group, expected) == expected
