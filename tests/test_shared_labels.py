"""The train/test split parses each summary once, despite needing each disaster's minimum label."""

import math

from stormledger.plans.modelling.design import train_test_split
from stormledger.schemas import DISASTER
from tests.comparing import assert_rows
from tests.plans import NO_BROADCASTS, final_plan, settings
from tests.tables import declaration, summary, write_tables


def test_train_test_split_scans_summaries_once(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        declarations=map(declaration, [1, 2, 3, None]),
        disaster_summaries=map(summary, [1, 1, 1, 2, None], [5, 5, 9, None, 7]),
    )
    with settings(spark, NO_BROADCASTS):
        split_df = train_test_split(spark, data_dir)
        assert final_plan(split_df).count("FileScan") == 2
    costs = [(1, 5), (1, 5), (1, 9), (2, 0)]
    assert_rows(
        split_df.select(DISASTER, "label"),
        [(disaster_number, math.log1p(cost)) for disaster_number, cost in costs],
    )
