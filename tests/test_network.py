"""Tests comparing graph queries with dense-matrix reference implementations."""

import numpy as np
import pytest

from fleetflow.network.districts import service_districts
from fleetflow.network.paths import (
    fleet_steady_state,
    reachable_zone_groups,
    shortest_zone_paths,
)
from fleetflow.operators.sql import TRIP_CTES
from tests.awkward_data import write_trips
from tests.support import collect_sorted_rows, run_sql, make_trip

NOON = "2019-06-01 12:00"


class ReferenceGraph:
    """Zone graph stored as matrices of trip counts, direct distances and shortest-path distances."""

    def __init__(self, data_dir):
        edges_sql = f"WITH {TRIP_CTES} SELECT * FROM route_means WHERE pu_zone > 0 AND do_zone > 0"
        edges = run_sql(data_dir, edges_sql).to_pandas()
        self.zones = np.union1d(edges.pu_zone, edges.do_zone)
        indices = self.index(edges.pu_zone), self.index(edges.do_zone)
        self.trips = np.zeros((len(self.zones),) * 2)
        self.trips[indices] = edges.trips
        self.direct = np.full_like(self.trips, np.inf)
        self.direct[indices] = edges.avg_distance
        self.shortest = self.direct.copy()
        np.fill_diagonal(self.shortest, 0)
        for via in range(len(self.zones)):
            self.shortest = np.minimum(
                self.shortest, self.shortest[:, [via]] + self.shortest[via]
            )

    def index(self, zones):
        return np.searchsorted(self.zones, zones)


@pytest.fixture
def graph(data_dir):
    return ReferenceGraph(data_dir)


def test_shortest_paths_match_floyd_warshall(spark, data_dir, graph):
    paths = shortest_zone_paths(spark, data_dir).toArrow().to_pandas()
    indices = graph.index(paths.from_zone), graph.index(paths.to_zone)

    assert len(paths) == np.isfinite(graph.shortest).sum() - len(graph.zones)
    assert not paths.duplicated(["from_zone", "to_zone"]).any()
    np.testing.assert_allclose(paths.path_distance, graph.shortest[indices], rtol=1e-11)
    np.testing.assert_allclose(
        paths.direct_distance.fillna(np.inf), graph.direct[indices]
    )
    assert not (paths.path_distance > paths.direct_distance).any()


def test_zone_groups_are_strongly_connected_components(spark, data_dir, graph):
    mutually_reachable = np.isfinite(graph.shortest) & np.isfinite(graph.shortest.T)
    expected = [
        (zone, graph.zones[mask].min(), mask.sum(), graph.trips[mask][:, ~mask].any())
        for zone, mask in zip(graph.zones, mutually_reachable, strict=True)
    ]
    assert collect_sorted_rows(reachable_zone_groups(spark, data_dir)) == expected


def test_steady_state_matches_pagerank(spark, data_dir, graph):
    uniform = np.full_like(graph.trips, 1 / max(len(graph.zones), 1))
    outbound_trips = graph.trips.sum(axis=1, keepdims=True)
    transition = np.where(
        outbound_trips, graph.trips / np.maximum(outbound_trips, 1), uniform
    )
    damped_transition = 0.85 * transition + 0.15 * uniform
    expected = np.diag(np.linalg.matrix_power(damped_transition, 512))

    shares = fleet_steady_state(spark, data_dir).toArrow().sort_by("zone")

    assert shares["zone"].to_pylist() == list(graph.zones)
    np.testing.assert_allclose(shares["fleet_share"], expected, rtol=1e-9)


def test_no_zone_move_or_district_merge_improves_modularity(spark, data_dir, graph):
    result = service_districts(spark, data_dir).toArrow().sort_by("zone")
    labels = result["district"].to_numpy()
    weights = graph.trips / max(graph.trips.sum(), 1)
    degrees = (weights.sum(axis=0) + weights.sum(axis=1)) / 2

    def compute_modularity(membership):
        return (
            (weights - np.outer(degrees, degrees)) * (membership[:, None] == membership)
        ).sum()

    assert result["zone"].to_pylist() == list(graph.zones)
    assert all(label == graph.zones[labels == label].min() for label in labels)
    move_masks = [graph.zones == zone for zone in graph.zones] + [
        labels == label for label in set(labels)
    ]
    upper_bound = compute_modularity(labels) + 1e-5
    for mask in move_masks:
        assert all(
            compute_modularity(np.where(mask, target, labels)) <= upper_bound
            for target in {*labels, -1}
        )


def test_shortest_path_prefers_multi_hop_path_over_longer_direct_edge(spark, tmp_path):
    chain = [make_trip(NOON, zone, zone + 1) for zone in range(1, 70)]
    rows = [*chain, make_trip(NOON, 1, 70, distance=69.5)]
    paths_df = shortest_zone_paths(spark, write_trips(tmp_path, rows))
    end_to_end_df = paths_df.where((paths_df.from_zone == 1) & (paths_df.to_zone == 70))
    assert collect_sorted_rows(end_to_end_df) == [(1, 70, 69.0, 69.5)]


def test_two_communities_joined_by_bridge_edge_form_separate_districts(spark, tmp_path):
    internal_edges = [(1, 2), (2, 3), (3, 1), (7, 8), (8, 9), (9, 7)]
    rows = [make_trip(NOON, *pair) for pair in [*internal_edges * 20, (3, 7)]]
    districts_df = service_districts(spark, write_trips(tmp_path, rows))
    assert collect_sorted_rows(districts_df) == [
        (1, 1),
        (2, 1),
        (3, 1),
        (7, 7),
        (8, 7),
        (9, 7),
    ]
