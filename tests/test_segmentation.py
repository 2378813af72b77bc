"""Tests for scaling and clustering of zone profiles."""

import numpy as np
import pytest

from demandlab.errors import EmptyDatasetError
from demandlab.queries import segments
from demandlab.runtime import create_small_dataframe
from tests.support import run_sql, to_pandas


def make_profiles(spark, avg_demands):
    rows = [
        (zone, demand, 0.1 + 0.2 if zone % 2 else 0.3)
        for zone, demand in enumerate(avg_demands)
    ]
    return create_small_dataframe(
        spark, rows, "pickup_zone bigint, avg_demand double, avg_fare double"
    )


def standardize(pdf):
    return ((pdf - pdf.mean()) / pdf.std(ddof=0)).to_numpy()


def test_cluster_summary_includes_every_zone(spark, data_dir):
    summary = to_pandas(segments.cluster_summary(spark, data_dir), "cluster")
    profiles = run_sql(data_dir, segments.COMPACT_ZONE_PROFILE_SQL).drop(
        columns="pickup_zone"
    )
    assert summary.cluster.tolist() == [0, 1, 2, 3]
    assert summary.avg_demand.is_monotonic_increasing
    np.testing.assert_allclose(
        summary.n_zones @ summary[profiles.columns], profiles.sum()
    )


def test_saved_model_assigns_holdout_profiles_to_nearest_centroid(
    spark, data_dir, empty_dir
):
    actual = to_pandas(segments.assign_saved_clusters(spark, data_dir)).set_index(
        "pickup_zone"
    )
    profile_sql = segments.ZONE_PROFILE_SQL.removesuffix("GROUP BY pickup_zone")
    train, holdout = (
        run_sql(
            data_dir,
            f"{profile_sql} WHERE pickup_hour {operator} '2024-01-25' GROUP BY pickup_zone",
        )
        .set_index("pickup_zone")
        .sort_index()
        for operator in ("<", ">=")
    )
    assert sorted(actual.index) == sorted({*train.index, *holdout.index})
    assert sorted(actual.fitted_cluster.dropna().index) == list(train.index)
    assert sorted(actual.assigned_cluster.dropna().index) == list(holdout.index)
    train_scaled, holdout_scaled = (
        (pdf - train.mean()) / train.std(ddof=0) for pdf in (train, holdout)
    )
    centroids = train_scaled.groupby(actual.fitted_cluster).mean()
    assert len(centroids) == 4 and centroids.avg_demand.is_monotonic_increasing
    distances = np.linalg.norm(
        holdout_scaled.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert (
        actual.assigned_cluster[holdout.index].tolist()
        == distances.argmin(axis=1).tolist()
    )
    assert actual.centre_distance[holdout.index].tolist() == pytest.approx(
        distances.min(axis=1)
    )
    with pytest.raises(EmptyDatasetError):
        segments.assign_saved_clusters(spark, empty_dir)
