"""Test tree ensembles and related jobs. Small ensembles keep the tests fast."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from demandlab.errors import EmptyDatasetError
from demandlab.operators.features import feature_rows
from demandlab.operators.panel import KEYS
from demandlab.operators.splits import split_at
from demandlab.queries import models
from demandlab.queries.preparation import FEATURE_TABLE_SQL, PANEL_SQL
from demandlab.runtime import checkpoint_dataframe
from tests.support import hour, make_panel, rmse, run_sql, to_pandas

HOURLY_AFTERNOON_PEAK_PATTERN = ([5] * 12 + [45] * 12) * 31


def with_tree_count(ensembles, n_trees=2):
    return {
        name: replace(ensemble, trees=n_trees) for name, ensemble in ensembles.items()
    }


@pytest.fixture(scope="module")
def learnable(spark):
    panel_df = make_panel(spark, dict.fromkeys(range(4), HOURLY_AFTERNOON_PEAK_PATTERN))
    return split_at(checkpoint_dataframe(feature_rows(panel_df)), "2024-01-25")


@pytest.fixture(scope="module")
def expected(data_dir):
    features_pdf = run_sql(
        data_dir, f"{FEATURE_TABLE_SQL} ORDER BY pickup_zone, pickup_hour"
    )
    return (
        features_pdf[features_pdf.pickup_hour < "2024-01-25"],
        features_pdf[features_pdf.pickup_hour >= "2024-01-25"],
    )


def test_empty_training_set_raises_empty_dataset_error(spark, empty_dir):
    with pytest.raises(EmptyDatasetError):
        models.random_forest_predictions(spark, empty_dir)
    with pytest.raises(EmptyDatasetError):
        models.full_demand_study(spark, empty_dir)
