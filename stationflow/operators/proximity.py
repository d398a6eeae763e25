"""Exact k-nearest neighbours and distance-based clustering, avoiding all-pairs comparison even in dense areas."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    element_at,
    explode,
    floor,
    get,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
)

from stationflow.functions import geo
from stationflow.operators import graph
from stationflow.operators.joins import look_up
from stationflow.sources.workspace import materialize

NEIGHBOUR_RADIUS_M = 10_000
# Two boxes are compared point by point if that takes no more comparisons than this; larger ones are subdivided.
DIRECT_COMPARISONS = 1024
# A site is compared with this many devices in a cube before the rest are subdivided into 4 x 4 x 4 parts.
DEVICES_PER_PART = 32


def geolocated_devices(devices: DataFrame) -> DataFrame:
    """Return ``device_id, lon, lat`` and the 3D ``point`` of every device with valid coordinates."""
    lon, lat = col("lon"), col("lat")
    return devices.filter(geo.has_valid_position(lon, lat)).select(
        "device_id", lon, lat, geo.point(lon, lat).alias("point")
    )


def nearest_stations(
    devices: DataFrame, k: int = 5, radius_m: int = NEIGHBOUR_RADIUS_M
) -> DataFrame:
    """Return each geolocated device's ``k`` nearest neighbours within ``radius_m``, ranked by whole metres, then id."""
    geolocated = geolocated_devices(devices)
    # Request k + 1 neighbours, since the results may include the device itself.
    neighbours_by_point = nearest_to(
        geolocated.select("point").distinct(), geolocated, k + 1, radius_m
    )
    neighbours = F.slice(
        F.filter(
            "nearest", lambda neighbour: neighbour["neighbour_id"] != col("device_id")
        ),
        1,
        k,
    )
    return (
        look_up(geolocated, neighbours_by_point, "point")
        .select("device_id", posexplode(neighbours))
        .select(
            "device_id",
            (col("pos") + 1).alias("ranking"),
            "col.neighbour_id",
            "col.distance_m",
        )
    )


def nearest_to(
    sites: DataFrame, placed: DataFrame, k: int, radius_m: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the ``k`` nearest devices to each distinct ``point`` in ``sites``, as the sorted array ``nearest``.

    The geolocated devices in ``placed`` are counted in nested grids, from the radius down to a metre. The smallest cube
    around a site that holds ``k`` devices gives an upper bound on its search radius: a few metres in a dense area, the
    full radius in a sparse one. A site is matched only with devices that have the same values in the ``by`` columns.
    """
    max_chord = geo.chord_limit(radius_m)
    point = col("point")
    side = col("side")
    site_keys = [*by, "point"]
    cube_keys = [*by, "side", "cube"]
    side_lengths = explode(
        lit(
            [
                max_chord / 2**level
                for level in range(max(1, math.ceil(math.log2(max_chord))))
            ]
        )
    )

    def explode_grid_levels(rows: DataFrame) -> DataFrame:
        return rows.withColumn("side", side_lengths).withColumn(
            "cube", geo.cube(point, side)
        )

    # Among co-located devices, only the k lowest ids can be in any site's k nearest.
    candidates = explode_grid_levels(
        _first(placed.select("device_id", *site_keys), site_keys, k, "device_id")
    )
    cubes_with_k_devices = (
        candidates.groupBy(cube_keys)
        .agg(geo.bounding_box(point).alias("box"))
        .filter(col("box.n") >= k)
    )
    # The extra metre includes every device whose rounded distance could tie with the kth.
    radius_bound = geo.max_chord_distance(geo.point_to_box(point), col("box")) + 1.001
    search_bounds = (
        look_up(
            explode_grid_levels(sites),
            cubes_with_k_devices.hint("merge"),
            cube_keys,
            "left",
        )
        .groupBy(site_keys)
        .agg(
            least(F.min(when(col("box").isNotNull(), side)), lit(max_chord)).alias(
                "side"
            ),
            least(F.min(radius_bound), lit(max_chord)).alias("reach"),
        )
    )
    probes = explode_nearby_cubes(
        materialize(search_bounds, "searches"),
        geo.point_to_box(point),
        col("reach"),
        side,
    )
    return _find_k_nearest(probes, candidates.withColumn("part", col("cube")), k, by)


def _find_k_nearest(
    probes: DataFrame, devices: DataFrame, k: int, by: Sequence[str]
) -> DataFrame:
    """Find each site's ``k`` nearest devices in the cubes listed for it in ``probes``.

    A site is first compared with the lowest-id devices in each ``part`` of a cube. The rest of a part is pruned unless
    a device there could outrank the current kth neighbour, by distance or by id. This avoids enumerating all pairs,
    however dense the cluster.
    """
    point = col("point")
    site_keys = [*by, "point"]
    cube_keys = [*by, "side", "cube"]
    batch_size = max(k, DEVICES_PER_PART)
    nearest = None
    sorted_devices = sort_array(
        collect_list(
            struct(col("device_id").alias("neighbour_id"), point.alias("other"))
        )
    )
    sorted_neighbours = sort_array(
        collect_list(struct("distance_m", "neighbour_id"))
    ).alias("nearest")
    distance = geo.chord_distance(point, col("other"))
    min_distance = geo.min_chord_distance(geo.point_to_box(point), col("box"))
    last_compared_id = element_at("lowest", -1)["neighbour_id"]
    # Spark's size estimates ignore the fan-out from probes and grid levels. The hints prevent broadcasting them.
    while True:
        parts = (
            _first(devices, [*cube_keys, "part"], batch_size, "device_id")
            .groupBy(*cube_keys, "part")
            .agg(sorted_devices.alias("lowest"))
        )
        boxes = devices.groupBy(*cube_keys, "part").agg(
            geo.bounding_box(point).alias("box")
        )
        parts = materialize(
            parts.join(boxes.hint("merge"), [*cube_keys, "part"]), "parts"
        ).hint("merge")
        candidates = (
            look_up(probes, parts, cube_keys)
            .filter(min_distance < col("reach"))
            .select(*site_keys, "reach", inline("lowest"))
            .filter(distance < col("reach"))
            .select(
                *site_keys,
                geo.chord_to_arc_metres(distance).alias("distance_m"),
                "neighbour_id",
            )
        )
        candidates = (
            candidates
            if nearest is None
            else candidates.union(nearest.select(*site_keys, inline("nearest")))
        )
        nearest = materialize(
            _first(candidates, site_keys, k, "distance_m", "neighbour_id")
            .groupBy(site_keys)
            .agg(sorted_neighbours),
            "nearest",
        )

        dense_parts = parts.filter(col("box.n") > batch_size).select(
            *cube_keys, "part", "box", last_compared_id.alias("neighbour_id")
        )
        lower_bound = struct(
            geo.chord_to_arc_metres(min_distance).alias("distance_m"), "neighbour_id"
        )
        next_level_cols = {"side": col("side") / 4, "cube": col("part")}
        probes = (
            look_up(probes, dense_parts, cube_keys)
            .filter(min_distance < col("reach"))
            .join(nearest, site_keys, "left")
            .filter(coalesce(lower_bound < get("nearest", k - 1), lit(True)))
        )
        probes = materialize(
            probes.withColumns(next_level_cols).select(*cube_keys, "point", "reach"),
            "visits",
        )
        if probes.isEmpty():
            return nearest
        remaining = look_up(devices, dense_parts, [*cube_keys, "part"]).filter(
            col("device_id") > col("neighbour_id")
        )
        remaining = look_up(
            remaining.withColumns(next_level_cols),
            probes.select(cube_keys).distinct(),
            cube_keys,
        )
        devices = remaining.select(
            *cube_keys, "device_id", "point", geo.cube(point, col("side")).alias("part")
        )
        devices = materialize(devices, "crowds")


def with_proximity_component(
    rows: DataFrame, radius_m: int, max_comparisons: int = DIRECT_COMPARISONS
) -> DataFrame:
    """Add a connected ``component`` id to rows with a ``point`` and an integer time ``step``.

    Rows are adjacent if they are within ``radius_m`` and at most one step apart. Grid cubes are small enough that all
    rows in the same cube and step are adjacent, so each such group becomes one graph node, whatever its size.
    ``rows`` is read several times.
    """
    max_chord = geo.chord_limit(radius_m)
    side = 0.999 * max_chord / math.sqrt(3)
    rows_with_cube = rows.withColumn("cube", geo.cube(col("point"), side))
    positions = rows_with_cube.select("step", "cube", "point").distinct()
    boxes = positions.groupBy("step", "cube").agg(
        geo.bounding_box(col("point")).alias("box")
    )
    nodes = materialize(
        boxes.withColumn("node", monotonically_increasing_id()), "cubes"
    )
    node_ids = nodes.select("step", "cube", "node")
    node_points = positions.join(node_ids.hint("merge"), ["step", "cube"]).select(
        "node", "point"
    )
    edges = _filter_pairs_within_distance(
        _find_candidate_pairs(nodes, max_chord),
        node_points,
        side,
        max_chord,
        max_comparisons,
    )
    labelled = graph.with_component(node_ids, "node", edges).drop("node")
    return rows_with_cube.join(labelled.hint("merge"), ["step", "cube"]).drop("cube")


def _first(rows: DataFrame, keys: Sequence[str], k: int, *order: str) -> DataFrame:
    """Return the first ``k`` rows per key. Spark also applies the limit before the shuffle."""
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("_rank", rank).filter(col("_rank") <= k).drop("_rank")


def explode_nearby_cubes(
    rows: DataFrame, box: Column, radius: Column | float, side: Column | float
) -> DataFrame:
    """Explode each row into one row per grid ``cube`` within ``radius`` of its bounding box along every axis."""
    for axis in geo.AXES:
        first = floor((box["low"][axis] - radius) / side)
        last = floor((box["high"][axis] + radius) / side)
        rows = rows.withColumn(axis, explode(sequence(first, last)))
    return rows.withColumn("cube", struct(*geo.AXES)).drop(*geo.AXES)


def _alias_edge_endpoint(
    boxes: DataFrame, end: str, *shared_cols: Column | str
) -> DataFrame:
    return boxes.select(
        *shared_cols,
        col("node").alias(end),
        *(col(c).alias(f"{c}_{end}") for c in ("cube", "box")),
    )


def _find_candidate_pairs(nodes: DataFrame, max_chord: float) -> DataFrame:
    """Return each potentially adjacent pair of nodes once.

    Nodes are joined on a coarser grid, with at most a few dozen per cube. Each node explodes into dozens of probe rows,
    but Spark estimates their size from the nodes' files and would broadcast them without the join hint.
    """
    coarse_side = 2 * max_chord
    build_df = _alias_edge_endpoint(
        nodes, "b", "step", geo.cube(col("box.low"), coarse_side).alias("cube")
    )
    probe_df = _alias_edge_endpoint(nodes, "a", col("step").alias("own_step"))
    return (
        explode_nearby_cubes(
            probe_df, col("box_a"), max_chord + max_chord / math.sqrt(3), coarse_side
        )
        .withColumn("step", explode(array("own_step", col("own_step") + 1)))
        .join(build_df.hint("shuffle_hash"), ["step", "cube"])
        .filter((col("step") > col("own_step")) | (col("a") < col("b")))
    )


def _filter_pairs_within_distance(
    pairs: DataFrame,
    node_points: DataFrame,
    side: float,
    max_chord: float,
    max_comparisons: int,
) -> DataFrame:
    """Return the node pairs ``(a, b)`` whose closest points are less than ``max_chord`` apart.

    Bounding box checks resolve most pairs. Of the rest, small ones are compared point by point, and large ones are
    subdivided and rechecked until all are resolved.
    """
    box_a, box_b = col("box_a"), col("box_b")
    classification = (
        when(geo.max_chord_distance(box_a, box_b) < max_chord, "touch")
        .when(box_a["n"] <= max_comparisons / box_b["n"], "compare")
        .otherwise("split")
    )
    edge_dfs = []
    while True:
        candidates = pairs.filter(geo.min_chord_distance(box_a, box_b) < max_chord)
        classified = materialize(
            candidates.select(
                "a", "b", "cube_a", "cube_b", classification.alias("verdict")
            ),
            "box-pairs",
        )
        cube = geo.cube(col("point"), side)
        pairs_to_compare = classified.filter(col("verdict") == "compare")
        for end in "ab":
            points = node_points.select(
                col("node").alias(end),
                cube.alias(f"cube_{end}"),
                col("point").alias(f"at_{end}"),
            )
            pairs_to_compare = pairs_to_compare.join(
                points.hint("merge"), [end, f"cube_{end}"]
            )
        matched_pairs = pairs_to_compare.filter(
            geo.chord_distance(col("at_a"), col("at_b")) < max_chord
        ).select("a", "b")
        new_edges = matched_pairs.union(
            classified.filter(col("verdict") == "touch").select("a", "b")
        ).distinct()

        pairs = classified.filter(col("verdict") == "split")
        if pairs.isEmpty():
            return reduce(DataFrame.union, edge_dfs, new_edges)
        edge_dfs.append(materialize(new_edges, "edges"))
        pairs = pairs.join(edge_dfs[-1].hint("merge"), ["a", "b"], "left_anti")
        side /= 2
        parts = node_points.groupBy(
            "node", cube.alias("parent"), geo.cube(col("point"), side).alias("cube")
        ).agg(geo.bounding_box(col("point")).alias("box"))
        for end in "ab":
            pairs = pairs.withColumnRenamed(f"cube_{end}", "parent")
            pairs = pairs.join(
                _alias_edge_endpoint(parts, end, "parent").hint("merge"),
                [end, "parent"],
            ).drop("parent")
