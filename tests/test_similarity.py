"""Check co-occupancy groups, nearest neighbours and device clusters against brute-force results."""

import random
from unittest.mock import patch

import numpy as np
import pandas as pd
import pytest

from roomtide.jobs import reports
from roomtide.operators import co_occupancy
from roomtide.operators.co_occupancy import co_occupancy_groups
from roomtide.operators.components import find_component_roots
from roomtide.operators.neighbours import find_similar_devices
from roomtide.plans.shared_sql import ACTIVE_HOURS_CTE, PANEL_CTE
from roomtide.session import create_small_dataframe
from roomtide.sources.tables import load_device_locations, load_readings
from roomtide.sources.versioned import read_published
from tests.support import (
    HOUR,
    QUERIES,
    assert_same_rows,
    at,
    frame,
    make_reading,
    collect_sorted_rows,
    run_sql,
    run_sql_to_pandas,
    get_reference_sql,
    write_tables,
)


@pytest.fixture(scope="module")
def families_dir(spark, tmp_path_factory):
    """Write 300 devices with noisy variants of 15 active-hour patterns of varied size, plus 150 exact copies of one pattern."""
    rng = random.Random(4)
    sizes = (1, 2, 3, 7, 10, 10, 17, 30, 30, 50, 60, 80, 100, 150, 250)
    base_patterns = [set(rng.sample(range(400), size)) for size in sizes]
    hour_sets = [
        pattern
        ^ set(
            rng.sample(
                [*pattern, *rng.sample(range(400), len(pattern))],
                rng.randint(0, len(pattern) // 3),
            )
        )
        for pattern in base_patterns * 20
    ] + [base_patterns[4]] * 150
    return write_tables(
        tmp_path_factory.mktemp("families"),
        device_activations=[
            make_reading(at("2016-07-01") + hour * HOUR, f"d{n}")
            for n, hours in enumerate(hour_sets)
            for hour in hours
        ],
        device_rooms=[(f"d{n}", int(n % 7 == 0)) for n in range(len(hour_sets))],
        rooms=[(0, 1, 0, 1, "store"), (1, 2, 0, 1, "store")],
    )


def test_connected_components_of_long_chains_and_star_graph(spark):
    nodes = random.Random(1).sample(range(10_000), 900)
    components = [nodes[:500], nodes[500:700], nodes[700:]]
    edges = [edge for chain in components[:2] for edge in zip(chain, chain[1:])] + [
        (nodes[-1], n) for n in nodes[700:]
    ]
    roots = dict(
        collect_sorted_rows(
            find_component_roots(
                create_small_dataframe(spark, edges, "a int, b int"), "a", "b"
            )
        )
    )
    assert roots == {
        node: min(component)
        for component in components
        for node in component
        if node != min(component)
    }


def test_salted_similarity_join_matches_reference_sql(spark, families_dir):
    readings_df = load_readings(spark, families_dir)
    locations_df = load_device_locations(spark, families_dir)
    groups_df = co_occupancy_groups(readings_df, locations_df, devices_per_salt=5)
    assert_same_rows(
        groups_df, run_sql(families_dir, get_reference_sql("co_occupancy_groups"))
    )


def test_large_building_join_uses_short_posting_lists_banded_by_size(spark, tmp_path):
    rng = random.Random(8)
    hour_sets = [rng.sample(range(60), rng.randint(2, 50)) for _ in range(600)]
    data_dir = write_tables(
        tmp_path,
        device_activations=[
            make_reading(at("2016-07-01") + hour * HOUR, f"d{n}")
            for n, hours in enumerate(hour_sets)
            for hour in hours
        ],
        device_rooms=[(f"d{n}", 0) for n in range(len(hour_sets))],
        rooms=[(0, 1, 0, 1, "store")],
    )
    with patch.object(
        co_occupancy, "_candidates", wraps=co_occupancy._candidates
    ) as candidates_spy:
        groups_df = co_occupancy_groups(
            load_readings(spark, data_dir),
            load_device_locations(spark, data_dir),
            devices_per_salt=8,
        )
    assert_same_rows(
        groups_df, run_sql(data_dir, get_reference_sql("co_occupancy_groups"))
    )

    larger, smaller = map(frame, candidates_spy.call_args.args[:2])
    join_keys = [*co_occupancy.POSTING_LIST, "salt"]
    candidate_pairs = larger.merge(smaller, on=join_keys)
    assert smaller.groupby(join_keys).size().max() <= 3 * 8
    assert (
        (candidate_pairs.size_y / candidate_pairs.size_x)
        .between(0.7 / co_occupancy.BAND_RATIO, co_occupancy.BAND_RATIO)
        .all()
    )
    assert (
        len(candidate_pairs)
        < len(larger.drop_duplicates(["pattern", "hour"]).merge(smaller, on="hour")) / 3
    )


def check_top_k_similarity_ratio(result, data_dir):
    """Assert that Jaccard similarities are exact and sorted, and return their total as a fraction of the true top-5 total."""
    active_hours = run_sql_to_pandas(
        data_dir, f"WITH {ACTIVE_HOURS_CTE} SELECT * FROM active"
    )
    activity_matrix = pd.crosstab(active_hours.device, active_hours.time).astype(float)
    intersections = activity_matrix @ activity_matrix.T
    sizes = activity_matrix.sum(axis=1).to_numpy()
    jaccard = intersections / (sizes[:, None] + sizes - intersections) - np.eye(
        len(activity_matrix)
    )
    assert result.set_index("device").active_hours.to_dict() == dict(
        zip(activity_matrix.index, sizes)
    )
    for device, neighbours, similarities in zip(
        result.device, result.neighbours, result.similarities
    ):
        ranked = [
            (-jaccard.at[device, neighbour], neighbour) for neighbour in neighbours
        ]
        assert ranked == sorted(set(ranked)) and len(ranked) <= 5
        assert similarities.tolist() == [-value for value, _ in ranked if value < 0]
    return result.similarities.map(sum).sum() / np.sort(jaccard, axis=1)[:, -5:].sum()


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
def test_nearest_neighbours_are_exact_for_small_fleet(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    result = frame(QUERIES["approx_similar_devices"](spark, data_dir))
    assert check_top_k_similarity_ratio(result, data_dir) == pytest.approx(1)


def test_nearest_neighbours_are_near_optimal_with_small_blocks(spark, families_dir):
    result = frame(
        find_similar_devices(load_readings(spark, families_dir), block_size=8)
    )
    assert check_top_k_similarity_ratio(result, families_dir) >= 0.98


@pytest.mark.parametrize("name", ["approx_similar_devices", "room_usage_clusters"])
def test_empty_input_returns_no_rows(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).isEmpty()


@pytest.mark.parametrize(
    "tables", ["medium_dir", "awkward_dir", "short_dir", "families_dir"]
)
def test_every_device_is_assigned_to_nearest_centroid(spark, request, tables, tmp_path):
    data_dir = request.getfixturevalue(tables)
    hourly_panel = run_sql_to_pandas(
        data_dir,
        f"WITH {PANEL_CTE} SELECT *, (isodow(time) - 1) * 24 + hour(time) AS place FROM panel",
    )
    profiles = hourly_panel.pivot_table("is_active", "device", "place").reindex(
        columns=range(168), fill_value=0
    )
    assignments_df = reports.run_usage_clustering(
        load_readings(spark, data_dir).repartition(3), f"{tmp_path}/means"
    )
    assert_same_rows(assignments_df, QUERIES["room_usage_clusters"](spark, data_dir))

    result = frame(assignments_df).set_index("device").loc[profiles.index]
    centroids = profiles.groupby(result.cluster_no).mean()
    assert list(centroids.index) == list(range(min(5, len(profiles.drop_duplicates()))))
    squared_distances = (
        (profiles.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert result.distance.to_numpy() == pytest.approx(
        squared_distances[np.arange(len(result)), result.cluster_no]
    )
    assert result.distance.to_numpy() == pytest.approx(squared_distances.min(axis=1))
    assert (
        result.active_hours.to_dict()
        == hourly_panel.groupby("device").is_active.sum().to_dict()
    )
    stored_centroids = frame(read_published(spark, f"{tmp_path}/means")).sort_values(
        "cluster_no"
    )
    assert np.stack(stored_centroids.mean_profile) == pytest.approx(
        centroids.to_numpy()
    )
