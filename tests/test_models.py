"""Check encoding, train/test splits, least squares, the forest and SHAP against brute force."""

import itertools
import math

import numpy as np
import pytest
from stormledger.models import splits
from stormledger.models.encoding import Encoding
from stormledger.workspace import create_local_dataframe
from tests.comparing import assert_rows

SCHEMA = "year int, lag long, exposure int, state string, kind string, label double, copies long"
NUMERIC = ["year", "lag", "exposure"]
CATEGORIES = ["state", "kind"]


@pytest.fixture(scope="module")
def examples(spark):
    """Generate training data in which exposure is collinear with the state dummies.

    A null state has the same effect as the baseline (first) state.
    """
    rng = np.random.default_rng(2)
    effects = {"AA": 0, "BB": 4, "CC": -3, "it's": 1, None: 0}
    rows = []
    for _ in range(400):
        state = rng.choice(list(effects))
        kind = str(rng.choice(["DR", "EM"]))
        lag = None if rng.random() < 0.1 else int(rng.integers(-5, 60))
        label = (
            9
            + effects[state]
            - 6 * (kind == "EM")
            + ((lag or 0) > 30)
            + rng.normal(0, 0.2)
        )
        year = int(rng.integers(2010, 2026))
        copies = int(rng.integers(1, 5))
        rows.append((year, lag, 1000 * effects[state], state, kind, label, copies))
    return create_local_dataframe(spark, rows, SCHEMA)


@pytest.fixture(scope="module")
def encoding(examples):
    return Encoding.fit(examples, NUMERIC, CATEGORIES)


def collect_columns(df, *columns):
    return [np.array(values) for values in zip(*df.select(*columns).collect())]


def expected_tree_value(tree, row, coalition, node=0):
    """Return the tree's expected prediction given only the features in ``coalition``.

    Splits on any other feature take the weighted average of both branches.
    """
    if tree.is_leaf(node):
        return tree.value[node]
    children = (tree.left[node], tree.right[node])
    if tree.feature[node] in coalition:
        goes_right = bool(row[tree.feature[node]] > tree.threshold[node])
        return expected_tree_value(tree, row, coalition, children[goes_right])
    weighted_values = [
        tree.weight[child] * expected_tree_value(tree, row, coalition, child)
        for child in children
    ]
    return sum(weighted_values) / tree.weight[node]


def brute_force_shapley(tree, row):
    num_features = len(row)
    subsets = [
        s
        for size in range(num_features + 1)
        for s in itertools.combinations(range(num_features), size)
    ]
    coalition_values = {
        frozenset(coalition): expected_tree_value(tree, row, coalition)
        for coalition in subsets
    }
    return [
        sum(
            (coalition_values[coalition | {feature}] - value)
            / (num_features * math.comb(num_features - 1, len(coalition)))
            for coalition, value in coalition_values.items()
            if feature not in coalition
        )
        for feature in range(num_features)
    ]


def test_nulls_baselines_and_unseen_levels_encode_as_zeros(spark, encoding):
    assert encoding.names == [*NUMERIC, "state_BB", "state_CC", "state_it's", "kind_EM"]
    rows = [
        (2020, -1, 7, "it's", "EM", 0.0, 1),
        (None, None, None, None, "DR", 0.0, 1),
        (1, 2, 3, "BB", "unseen", 0.0, 1),
    ]
    assert_rows(
        encoding.with_features(create_local_dataframe(spark, rows, SCHEMA)).select(
            "features"
        ),
        [([2020, -1, 7, 0, 0, 1, 1],), ([0] * 7,), ([1, 2, 3, 1, 0, 0, 0],)],
    )


def test_inputs_map_one_to_one_to_feature_vectors(examples, encoding):
    pairs_df = (
        encoding.with_features(examples)
        .select(encoding.inputs(), "features")
        .distinct()
    )
    counts = [
        pairs_df.select(columns).distinct().count()
        for columns in ("inputs", "features", "*")
    ]
    assert (
        counts[0]
        == counts[1]
        == counts[2]
        < examples.select(encoding.columns).distinct().count()
    )


def test_cardinality_is_unlimited_unless_max_levels_is_set(spark):
    df = spark.range(4102).selectExpr("string(id) AS id")
    encoded_df = Encoding.fit(df, [], ["id"]).with_features(df.filter("id = '999'"))
    assert encoded_df.first().features == [0] * 4100 + [1]
    with pytest.raises(ValueError, match="more than 4096 levels"):
        Encoding.fit(df, [], ["id"], max_levels=4096)


def test_split_assigns_row_copies_independently(spark):
    weighted_df = create_local_dataframe(
        spark, [(1, 1_000_000), (None, 900)], "key int, copies bigint"
    )
    split_counts_df = (
        splits.split_rows(weighted_df, ["key"])
        .groupBy("key")
        .pivot("split")
        .sum("copies")
    )
    for row in split_counts_df.join(
        weighted_df, split_counts_df.key.eqNullSafe(weighted_df.key)
    ).collect():
        assert row.train + row.test == row.copies
        assert abs(row.test - 0.2 * row.copies) <= 2 * math.sqrt(row.copies)
