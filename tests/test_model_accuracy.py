"""Model quality checks for the full-size forests on the sample tables."""

import numpy as np
import pandas as pd
import pytest

from stormledger.plans.modelling import explanation
from stormledger.schemas import DISASTER
from stormledger.statements import build_statement
from tests.comparing import run_sql


@pytest.fixture(scope="module")
def labels(sample_dir):
    """Return the disaster number and label for each fact row."""
    sql = f"SELECT {DISASTER}, coalesce(log_cost, 0) FROM ({build_statement('costed_rows')})"
    return pd.DataFrame(run_sql(sql, sample_dir)[1], columns=[DISASTER, "label"])


def test_emergency_declaration_is_top_feature_and_lowers_predicted_cost(
    spark, sample_dir
):
    top_row = (
        explanation.shap_summary(spark, sample_dir).where("importance_rank = 1").first()
    )
    assert top_row.feature == "declaration_type_EM" and top_row.direction < 0
