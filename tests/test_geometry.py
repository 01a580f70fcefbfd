"""Tests for geometric medians and clustering. Results are not unique, so tests check invariants."""

import random
from collections import defaultdict

import numpy as np
import pytest

from tests.support import assert_same_rows, report, rows, run_sql, zone
from wardpulse.operators.shared_sql import BOX_CONTAINS_POINT, IS_LOCATED
from wardpulse.plans.maps import crew_base_clusters, incident_median_location


def load_points_by_key(data_dir, sql):
    points_by_key = defaultdict(list)
    for key, lat, lon in rows(run_sql(data_dir, sql)):
        points_by_key[key].append(complex(lat, lon))
    return {key: np.array(points) for key, points in points_by_key.items()}


def grid_search_min_mean_distance(points):
    """Estimate the minimum mean distance by coarse-to-fine grid search from the best input point."""
    steps = np.linspace(-1, 1, 9)
    grid = (steps[:, None] + 1j * steps).ravel()
    candidates = points
    radius = np.abs(points - points[0]).max()
    for _ in range(40):
        costs = np.abs(candidates[:, None] - points).mean(axis=1)
        candidates = candidates[costs.argmin()] + radius * grid
        radius = radius / 2
    return costs.min()


def assert_medians_are_optimal(spark, data_dir):
    sql = f"SELECT incident_id, incident_lat, incident_lon FROM reports WHERE {IS_LOCATED}"
    points_by_incident = load_points_by_key(
        data_dir, f"{sql} AND incident_id IS NOT NULL"
    )
    medians = rows(incident_median_location(spark, data_dir))
    assert [median[0] for median in medians] == sorted(points_by_incident)
    for incident_id, count, lat, lon, mean_distance in medians:
        points = points_by_incident[incident_id]
        assert count == len(points)
        assert mean_distance == pytest.approx(
            np.abs(points - complex(lat, lon)).mean(), abs=1e-12
        )
        assert mean_distance <= 1.001 * grid_search_min_mean_distance(points) + 1e-6


@pytest.mark.parametrize("folder", ["sample_dir", "tangled_dir", "empty_dir"])
def test_medians_are_optimal_for_reported_incidents(spark, request, folder):
    assert_medians_are_optimal(spark, request.getfixturevalue(folder))


def test_medians_are_optimal_for_edge_cases(spark, tables, either_scale):
    rng = random.Random(0)

    def make_cluster(lat, lon, count):
        return [(rng.gauss(lat, 1e-4), rng.gauss(lon, 1e-4)) for _ in range(count)]

    cases = {
        "one point": [(1.0, 2.0)],
        "all alike": [(0.1, 0.7)] * 60,
        "a majority and a stray": [(26.0, -55.0)] * 31 + [(-55.0, 26.0)] * 30,
        "a line": [(1.0, step / 10) for step in range(50)],
        "the mean is a point but no median": [(5.0, 0.0)] * 20
        + [(5.0, 1.0), (5.0, 21.0)],
        "two even clouds": make_cluster(10, 10, 40) + make_cluster(11, 9, 40),
        "three clouds": make_cluster(10, 10, 40)
        + make_cluster(11, 10, 30)
        + make_cluster(10.4, 12, 45),
    }
    reports = [
        report(incident_id=name, incident_lat=lat, incident_lon=lon)
        for name, points in cases.items()
        for lat, lon in points
    ]
    assert_medians_are_optimal(spark, tables(reports=reports))


def get_validated_bases(spark, data_dir):
    """Validate the bases and return them with the baseline squared error (one base per district)."""
    points_by_district = load_points_by_key(
        data_dir,
        f"""SELECT DISTINCT district, incident_lat, incident_lon FROM reports
        JOIN zones USING (district) WHERE report_kind = 'new' AND {BOX_CONTAINS_POINT}""",
    )
    bases = rows(crew_base_clusters(spark, data_dir))
    assert {base[0] for base in bases} == set(points_by_district)
    for district, points in points_by_district.items():
        district_bases = [base for base in bases if base[0] == district]
        assert [base[1] for base in district_bases] == [1, 2, 3][: len(points)]
        assert district_bases == sorted(district_bases, key=lambda base: base[2:4])
        centroids = np.array([complex(*base[2:4]) for base in district_bases])
        labels = np.abs(points[:, None] - centroids).argmin(axis=1)
        for label, (*_, count, sse) in enumerate(district_bases):
            cluster_points = points[labels == label]
            assert count == len(cluster_points) > 0
            assert sse == pytest.approx(
                (np.abs(cluster_points - centroids[label]) ** 2).sum()
            )
            assert abs(cluster_points.mean() - centroids[label]) <= 0.0005
    return bases, sum(
        points.var() * len(points) for points in points_by_district.values()
    )


def test_three_bases_have_much_lower_squared_error_than_one(spark, sample_dir):
    bases, baseline_sse = get_validated_bases(spark, sample_dir)
    assert sum(base[-1] for base in bases) <= 0.32 * baseline_sse


def test_bases_are_deterministic_for_small_and_large_districts(
    spark, tables, either_scale
):
    rng = random.Random(0)
    sizes = {"one": 1, "two": 2, "three": 3, "four": 4, "large": 5_000}
    reports = [
        report(
            district=name, incident_lat=rng.random() / 10, incident_lon=rng.random() / 3
        )
        for name, size in sizes.items()
        for _ in range(size)
    ]
    data_dir = tables(
        reports=reports * 2, zones=[zone(name, "n", 0, 1, 0, 1) for name in sizes]
    )
    assert_same_rows(
        get_validated_bases(spark, data_dir)[0],
        rows(crew_base_clusters(spark, data_dir)),
    )


@pytest.mark.parametrize("folder", ["tangled_dir", "empty_dir"])
def test_bases_are_valid_for_edge_case_tables(spark, request, folder):
    get_validated_bases(spark, request.getfixturevalue(folder))
