"""Check graph and proximity operators against brute force on worst-case inputs for naive grids and iteration."""

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, get, lit

from stationflow import schemas
from stationflow.operators import graph, proximity
from tests.support import pairwise_distances, plans_written, collect_records, table


def reference_components(nodes, edges) -> set[frozenset]:
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node |= dict.fromkeys(merged, merged)
    return set(map(frozenset, component_by_node.values()))


def collect_components(df, id_column: str) -> set[frozenset]:
    members = defaultdict(set)
    for row in collect_records(df.select(id_column, "component")):
        members[row["component"]].add(row[id_column])
    return set(map(frozenset, members.values()))


def registry(spark, positions):
    rows = [
        {"device_id": device_id, "lon": lon, "lat": lat}
        for device_id, (lon, lat) in enumerate(positions)
    ]
    return table(spark, schemas.DEVICES, rows)


def random_positions(rng, lon, lat, spread, count):
    def jitter(centre):
        return centre + rng.uniform(-spread, spread)

    return [
        ((jitter(lon) + 180) % 360 - 180, min(jitter(lat), 90)) for _ in range(count)
    ]


@pytest.mark.parametrize("chunk", [3, graph.EDGES_PER_CHUNK])
def test_connected_components_handle_long_path_star_and_isolated_nodes(spark, chunk):
    path = random.Random(0).sample(range(-200, 200), 400)
    edges = [
        *zip(path, path[1:]),
        *((1000, leaf) for leaf in range(1001, 1300)),
        (2000, 2000),
        (2001, 2002),
        (2002, 2001),
    ]
    nodes = sorted({node for edge in edges for node in edge} | {3000})
    components_df = graph.with_component(
        table(
            spark,
            schemas.columns(("id", schemas.LONG)),
            [{"id": node} for node in nodes],
        ),
        "id",
        table(
            spark,
            schemas.columns(("a b", schemas.LONG)),
            [{"a": a, "b": b} for a, b in edges],
        ),
        chunk,
    )
    assert collect_components(components_df, "id") == reference_components(nodes, edges)


def test_find_tree_roots_handles_deep_chain(spark):
    links_df = spark.range(300).selectExpr(
        "id AS node", "if(id IN (0, 290), NULL, id - 1) AS parent"
    )
    actual = [
        (row["root"], row["hops"])
        for row in collect_records(graph.find_tree_roots(links_df), "node")
    ]
    assert actual == [(0, hops) for hops in range(290)] + [
        (290, hops) for hops in range(10)
    ]


def test_nearest_stations_handles_dense_clusters_antimeridian_and_pole(spark):
    rng = random.Random(0)
    positions = [(5.0, 52.0)] * 40 + [(180.0, 10.0), (-180.0, 10.0), (100.0, -40.0)]
    for spread in (2e-6, 2e-5, 1e-3, 0.05, 0.6):
        positions += random_positions(rng, 5.0, 52.0, spread, 150)
    positions += random_positions(rng, 180, 10, 0.2, 60) + [
        (rng.uniform(-180, 180), lat) for lat in [90, 89.97, 89.9] * 10
    ]
    rng.shuffle(positions)

    expected = []
    for device_id, row in enumerate(pairwise_distances(positions)):
        neighbours = sorted(
            (metres, other)
            for other, metres in enumerate(row)
            if other != device_id and metres <= 10_000
        )
        expected += [
            (device_id, rank, other, metres)
            for rank, (metres, other) in enumerate(neighbours[:5], 1)
        ]
    actual = collect_records(
        proximity.nearest_stations(registry(spark, positions)), "device_id", "ranking"
    )
    assert [tuple(row.values()) for row in actual] == expected


def test_nearest_stations_avoids_all_pairs_comparison_in_dense_cluster(
    spark, monkeypatch
):
    positions = random_positions(random.Random(0), 5.0, 52.0, 5e-6, 2000)
    pair_counts = []
    original_first = proximity._first

    def spy_first(df, keys, k, *order):
        if "distance_m" in order:
            pair_counts.append(df.count())
        return original_first(df, keys, k, *order)

    monkeypatch.setattr(proximity, "_first", spy_first)
    nearest_df = proximity.nearest_stations(registry(spark, positions))
    distances_m = pairwise_distances(positions) + 10**6 * np.eye(
        len(positions), dtype=int
    )
    expected = np.argsort(distances_m, axis=1, kind="stable")[:, :5].ravel().tolist()
    assert [
        row["neighbour_id"]
        for row in collect_records(nearest_df, "device_id", "ranking")
    ] == expected
    assert sum(pair_counts) < 300 * len(positions)


@pytest.mark.parametrize("direct", [2, proximity.DIRECT_COMPARISONS])
def test_proximity_components_match_brute_force_near_distance_threshold(spark, direct):
    rng = random.Random(1)
    positions = [
        point
        for index in range(14)
        for point in random_positions(rng, 179.4 + index * 0.108, 1.0, 0.01, 40)
    ]
    positions += random_positions(rng, 20.0, 45.0, 0.5, 150)
    steps = np.array([(0, 1, 3)[device_id % 3] for device_id in range(len(positions))])
    adjacency = (pairwise_distances(positions) <= 10_000) & (
        abs(steps[:, None] - steps) <= 1
    )

    step = get(lit([0, 1, 3]), (col("device_id") % 3).cast("int"))
    devices_df = proximity.geolocated_devices(registry(spark, positions)).withColumn(
        "step", step
    )
    actual = collect_components(
        proximity.with_proximity_component(devices_df, 10_000, direct), "device_id"
    )
    assert actual == reference_components(
        range(len(positions)), np.argwhere(adjacency).tolist()
    )


def test_neighbouring_cell_join_is_not_broadcast(spark):
    devices_df = proximity.geolocated_devices(
        registry(spark, [(5.0, 52.0), (5.1, 52.0), (6.0, 52.0)])
    )
    with plans_written() as plans:
        components_df = proximity.with_proximity_component(
            devices_df.withColumn("step", lit(0)), 10_000
        )
    assert collect_components(components_df, "device_id") == {
        frozenset({0, 1}),
        frozenset({2}),
    }
    (join_plan,) = (plan for path, plan in plans if "/box-pairs-" in path)
    assert "Broadcast" not in join_plan
