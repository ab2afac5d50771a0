"""Exact medians for low-cardinality grouping keys, computed without shuffling most values."""

from unittest.mock import Mock

import numpy as np
import pytest

from stormledger.models.encoding import Encoding
from stormledger.operators import quantiles
from stormledger.plans.modelling.explanation import summarise_attributions
from stormledger.workspace import create_local_dataframe
from tests.comparing import assert_rows


def test_weighted_medians_match_numpy_on_expanded_values(spark):
    groups = {
        "single": [(3.5, 1)],
        "far apart": [(-1e9, 2), (-4.0, 1), (1e-30, 1), (7.0, 2)],
        "zeros": [(-1.0, 1), (-0.0, 2), (0.0, 2), (5.0, 3)],
        "hot": [(1.0, 1), (2.0, 1), (9.0, 1000)],
        "crowded": [(1 + step * 1e-4, 1 + step % 3) for step in range(500)],
    }
    rows = [(key, *pair) for key, pairs in groups.items() for pair in pairs]
    rows += [(None, 1.0, 1), ("single", None, 9), ("empty", None, 1)]
    weighted_df = create_local_dataframe(
        spark, rows, "key string, value double, copies long"
    )
    expanded_values = {key: np.repeat(*zip(*pairs)) for key, pairs in groups.items()}
    assert_rows(
        quantiles.low_cardinality_medians(weighted_df, "key", "value", "median"),
        [
            (key, len(values), float(np.median(values)))
            for key, values in expanded_values.items()
        ],
    )


def test_attribution_summary_shuffles_small_fraction_of_values(spark, monkeypatch):
    values = np.random.default_rng(6).normal([0, 2], 1, (10_000, 2))
    rows = [([1.0, 2.0], pair, 1) for pair in values.tolist()]
    schema = "features array<double>, attributions array<double>, copies long"
    monkeypatch.setattr(
        quantiles, "count_copies", count_spy := Mock(wraps=quantiles.count_copies)
    )
    summary_df = summarise_attributions(
        create_local_dataframe(spark, rows, schema), Encoding(["x", "y"], {})
    )
    medians = [row.median_value for row in summary_df.orderBy("slot").collect()]
    assert medians == pytest.approx(np.median(values, axis=0), abs=1e-12)
    shuffle_input_df, *columns = count_spy.call_args_list[0].args
    assert shuffle_input_df.select(columns).distinct().count() < values.size / 20
