"""Interpolate hourly temperature and its uncertainty between stations using local ordinary kriging."""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asin,
    avg,
    ceil,
    col,
    collect_list,
    collect_set,
    cos,
    count,
    degrees,
    explode,
    floor,
    greatest,
    lit,
    log2,
    pmod,
    radians,
    sequence,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
)

from stationflow.functions import geo
from stationflow.functions.numeric import round_doubles
from stationflow.operators.climate import hourly_temperature
from stationflow.operators.joins import look_up
from stationflow.operators.proximity import (
    explode_nearby_cubes,
    nearest_stations,
    nearest_to,
    geolocated_devices,
)
from stationflow.operators.regional import join_neighbour_temperatures
from stationflow.session import parallelism
from stationflow.sources.workspace import materialize

NEIGHBOURS = 12
RADIUS_M = 50_000
NODES_PER_DEGREE = 10
# Tiles with up to this many stations in range use brute-force comparison; denser tiles use a nearest-neighbour search.
STATIONS_PER_TILE = 512
_TILE = ["hour_start", "cube"]
_REPORTS_PER_TASK = 50_000
_SITES_PER_STEP = 1024
# With a zero nugget, two co-located stations would make the kriging system singular.
_LEAST_NUGGET = 1e-4
_SURFACE = "lon double, lat double, hour_start timestamp, n_stations int, temperature_c double, uncertainty_c double"


@dataclass(frozen=True)
class Variogram:
    """Exponential variogram: the semivariance at a distance of ``d`` metres is ``nugget + sill(1 - e^(-d/range))``.

    ``nugget`` is the variance due to sensor error, and ``sill`` is the spatial variance of the temperature itself.
    """

    nugget: float = 1.0
    sill: float = 1.0
    range_m: float = RADIUS_M

    def covariance(self, distance_m: np.ndarray) -> np.ndarray:
        return self.sill * np.exp(-distance_m / self.range_m)


def temperature_surface(
    readings: DataFrame,
    devices: DataFrame,
    nodes_per_degree: int = NODES_PER_DEGREE,
    neighbours: int = NEIGHBOURS,
    radius_m: int = RADIUS_M,
) -> DataFrame:
    """Estimate ``temperature_c`` and its standard error for each grid node and hour with a station in range."""
    temperatures = materialize(hourly_temperature(readings), "station-hours")
    stations = materialize(
        devices.join(temperatures.select("device_id").distinct(), "device_id"),
        "stations",
    )
    variogram = fit_variogram(temperatures, stations, neighbours, radius_m)
    nodes = grid_nodes(temperatures, stations, nodes_per_degree, radius_m)
    return round_doubles(
        krige(nodes, temperatures, stations, variogram, neighbours, radius_m),
        keep=["lon", "lat"],
    )


def grid_nodes(
    temperatures: DataFrame,
    devices: DataFrame,
    nodes_per_degree: int = NODES_PER_DEGREE,
    radius_m: int = RADIUS_M,
) -> DataFrame:
    """Return ``lon, lat, hour_start`` for all grid nodes within ``radius_m`` of an observation, plus a few beyond."""
    max_lon_index = 180 * nodes_per_degree
    angular_radius = (radius_m + 1) / geo.EARTH_RADIUS_M
    lat_steps = math.ceil(math.degrees(angular_radius) * nodes_per_degree)
    # Longitude extent of the search circle around a node. A circle that contains a pole covers all longitudes.
    sin_dlon = math.sin(angular_radius) / greatest(
        cos(radians(col("lat") / nodes_per_degree)), lit(1e-12)
    )
    lon_steps = when(
        sin_dlon < 1, ceil(degrees(asin(sin_dlon)) * nodes_per_degree)
    ).otherwise(max_lon_index)
    return (
        temperatures.join(geolocated_devices(devices), "device_id")
        .select(
            "hour_start",
            *(
                floor(col(axis) * nodes_per_degree).alias(axis)
                for axis in ("lon", "lat")
            ),
        )
        .distinct()
        .withColumn(
            "lat", explode(sequence(col("lat") - lat_steps, col("lat") + lat_steps))
        )
        .filter(F.abs("lat") <= max_lon_index // 2)
        .distinct()
        .withColumn(
            "lon", explode(sequence(col("lon") - lon_steps, col("lon") + lon_steps))
        )
        .select(
            (
                (pmod(col("lon") + max_lon_index, 2 * max_lon_index) - max_lon_index)
                / nodes_per_degree
            ).alias("lon"),
            (col("lat") / nodes_per_degree).alias("lat"),
            "hour_start",
        )
        .distinct()
    )


def fit_variogram(
    temperatures: DataFrame,
    devices: DataFrame,
    neighbours: int = NEIGHBOURS,
    radius_m: int = RADIUS_M,
) -> Variogram:
    """Fit a variogram to the same-hour temperature differences between each device and its nearest neighbours.

    Pairs are aggregated into a few dozen distance bins with the Cressie-Hawkins estimator, which is robust to outliers
    from faulty sensors, and the model is fitted to those bins.
    """
    distance_bins = (
        join_neighbour_temperatures(
            temperatures, nearest_stations(devices, neighbours, radius_m)
        )
        .groupBy(floor(2 * log2(col("distance_m") + 100)).alias("class"))
        .agg(
            avg("distance_m"),
            avg(sqrt(F.abs(col("temperature_c") - col("their_c")))),
            count("*"),
        )
        .drop("class")
        .collect()
    )
    if not distance_bins:
        return Variogram()
    distance, mean_sqrt_diff, n_pairs = np.array(sorted(distance_bins)).T
    observed = mean_sqrt_diff**4 / (0.914 + 0.988 / n_pairs)
    weight = np.sqrt(n_pairs)

    def fit_for_range(range_m: float) -> tuple[float, Variogram]:
        design = np.column_stack(
            [np.ones_like(distance), 1 - np.exp(-distance / range_m)]
        )
        solution = np.linalg.lstsq(design * weight[:, None], observed * weight)[0]
        nugget, sill = np.maximum(
            solution, max(_LEAST_NUGGET, 0.01 * np.average(observed, weights=n_pairs))
        )
        return float(
            np.sum((weight * (design @ [nugget, sill] - observed)) ** 2)
        ), Variogram(nugget, sill, range_m)

    return min(
        map(fit_for_range, np.geomspace(radius_m / 50, 2 * radius_m, 25)),
        key=lambda fit: fit[0],
    )[1]


def krige(
    sites: DataFrame,
    temperatures: DataFrame,
    devices: DataFrame,
    variogram: Variogram,
    neighbours: int = NEIGHBOURS,
    radius_m: int = RADIUS_M,
) -> DataFrame:
    """Estimate the temperature at each ``lon, lat, hour_start`` in ``sites`` from that hour's nearest observations.

    Sites far outnumber stations, and nearby sites share the same few stations. Sites are therefore grouped into tiles
    keyed by hour and cube, so a station is replicated once per tile in range instead of once per site.
    """
    chord_limit = geo.chord_limit(radius_m)
    point = col("point")
    side = 2 * chord_limit
    reports = materialize(
        temperatures.join(geolocated_devices(devices).drop("lon", "lat"), "device_id"),
        "reports",
    )
    sites = materialize(sites.select("lon", "lat", "hour_start"), "sites")
    sites = sites.withColumn("point", geo.point(col("lon"), col("lat"))).withColumn(
        "cube", geo.cube(point, side)
    )
    in_range = explode_nearby_cubes(reports, geo.point_to_box(point), chord_limit, side)
    dense_tiles = materialize(
        in_range.groupBy(_TILE).count().filter(col("count") > STATIONS_PER_TILE),
        "crowded-tiles",
    )

    # Tiles are small but compute-intensive, so their partitions must not be coalesced by size.
    n_tasks = max(
        parallelism(sites.sparkSession), math.ceil(reports.count() / _REPORTS_PER_TASK)
    )
    tiles = (
        sites.repartition(n_tasks, *_TILE)
        .groupBy(_TILE)
        .agg(collect_set(struct("lon", "lat")).alias("sites"))
    )
    stations = (
        look_up(in_range, dense_tiles, _TILE, "anti")
        .repartition(n_tasks, *_TILE)
        .groupBy(_TILE)
        .agg(_collect_stations())
    )
    tiles = tiles.join(stations.hint("merge"), _TILE).drop("cube")
    if not dense_tiles.isEmpty():
        dense_reports = (
            look_up(in_range, dense_tiles, _TILE, "semi")
            .select("device_id", "hour_start")
            .distinct()
        )
        dense_reports = materialize(
            reports.join(dense_reports.hint("merge"), ["device_id", "hour_start"]),
            "crowds",
        )
        dense_sites = materialize(
            look_up(sites, dense_tiles, _TILE, "semi").drop("cube").distinct(), "sites"
        )
        tiles = tiles.unionByName(
            _build_single_site_tiles(dense_sites, dense_reports, neighbours, radius_m)
        )
    sites_with_points = transform(
        "sites",
        lambda site: site.withField("point", geo.point(site["lon"], site["lat"])),
    )
    return tiles.withColumn("sites", sites_with_points).mapInArrow(
        partial(_krige_batches, variogram, neighbours, radius_m), _SURFACE
    )


def _collect_stations() -> Column:
    """Aggregate a group's station reports into an array sorted by ``device_id``."""
    return sort_array(
        collect_list(struct("device_id", "point", "temperature_c"))
    ).alias("stations")


def _build_single_site_tiles(
    sites: DataFrame, reports: DataFrame, neighbours: int, radius_m: int
) -> DataFrame:
    """Build one tile per site containing only its nearest stations, regardless of how many are in range."""
    join_keys = ["hour_start", "point"]
    nearest = nearest_to(
        sites.select(join_keys), reports, neighbours, radius_m, ["hour_start"]
    )
    return (
        sites.join(nearest.hint("merge"), join_keys)
        .select(
            "lon",
            "lat",
            "hour_start",
            explode("nearest.neighbour_id").alias("device_id"),
        )
        .join(reports.hint("merge"), ["device_id", "hour_start"])
        .groupBy("lon", "lat", "hour_start")
        .agg(_collect_stations())
        .select("hour_start", array(struct("lon", "lat")).alias("sites"), "stations")
    )


def _krige_batches(
    variogram: Variogram,
    neighbours: int,
    radius_m: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Krige batches of tiles in bounded chunks of sites, producing one row per site with a station in range."""
    for batch in batches:
        lon, lat, site_points = batch["sites"].flatten().flatten()
        _, station_points, observed = batch["stations"].flatten().flatten()
        site_points, station_points = (
            np.column_stack(points.flatten())
            for points in (site_points, station_points)
        )
        tile_idx = np.repeat(np.arange(len(batch)), batch["sites"].value_lengths())
        n_stations = batch["stations"].value_lengths().to_numpy()
        ends = np.cumsum(n_stations)
        for start in range(0, len(tile_idx), _SITES_PER_STEP):
            chunk_tile_idx = tile_idx[start : start + _SITES_PER_STEP]
            counts = n_stations[chunk_tile_idx]
            site_idx = np.repeat(start + np.arange(len(chunk_tile_idx)), counts)
            station_idx = np.arange(len(site_idx)) + np.repeat(
                ends[chunk_tile_idx] - np.cumsum(counts), counts
            )
            offsets = station_points[station_idx] - site_points[site_idx]
            nearest = _nearest_pairs(site_idx, offsets, neighbours, radius_m)
            matched_sites, sizes = np.unique(site_idx[nearest], return_counts=True)
            hours = batch["hour_start"].take(tile_idx[matched_sites])
            key_columns = {
                "lon": lon.take(matched_sites),
                "lat": lat.take(matched_sites),
                "hour_start": hours,
            }
            results = _solve_kriging_systems(
                variogram,
                sizes,
                offsets[nearest],
                observed.to_numpy()[station_idx[nearest]],
            )
            yield pa.record_batch(
                key_columns | {"n_stations": sizes.astype(np.int32)} | results
            )


def _nearest_pairs(
    site_idx: np.ndarray, offsets: np.ndarray, k: int, radius_m: int
) -> np.ndarray:
    """Return indexes of each site's ``k`` nearest pairs in range, ranked by rounded metres, then input order."""
    chords = np.linalg.norm(offsets, axis=1)
    pair_idx = np.flatnonzero(chords < geo.chord_limit(radius_m))
    diameter = 2 * geo.EARTH_RADIUS_M
    distance_m = np.floor(diameter * np.arcsin(chords[pair_idx] / diameter) + 0.5)
    pair_idx = pair_idx[np.lexsort((distance_m, site_idx[pair_idx]))]
    rank = np.arange(len(pair_idx)) - np.searchsorted(
        site_idx[pair_idx], site_idx[pair_idx]
    )
    return pair_idx[rank < k]


def _solve_kriging_systems(
    variogram: Variogram, sizes: np.ndarray, offsets: np.ndarray, observed: np.ndarray
) -> dict[str, np.ndarray]:
    """Solve each site's kriging system, vectorized over sites with the same station count in ``sizes``."""
    starts = np.cumsum(sizes) - sizes
    estimate = np.empty(len(sizes))
    variance = np.empty(len(sizes))
    for size in np.unique(sizes):
        site_idx = np.flatnonzero(sizes == size)
        pair_idx = starts[site_idx, None] + np.arange(size)
        coords = offsets[pair_idx]
        distances = np.sqrt(
            sum(
                (coord[:, :, None] - coord[:, None]) ** 2
                for coord in np.moveaxis(coords, -1, 0)
            )
        )
        # The last row and column constrain the weights to sum to 1.
        lhs = np.ones((len(site_idx), size + 1, size + 1))
        rhs = np.ones((len(site_idx), size + 1))
        lhs[:, :size, :size] = variogram.covariance(
            distances
        ) + variogram.nugget * np.eye(size)
        lhs[:, size, size] = 0
        rhs[:, :size] = variogram.covariance(np.linalg.norm(coords, axis=-1))
        weights = np.linalg.solve(lhs, rhs[..., None])[..., 0]
        estimate[site_idx] = np.sum(weights[:, :size] * observed[pair_idx], axis=1)
        variance[site_idx] = variogram.sill - np.sum(weights * rhs, axis=1)
    return {
        "temperature_c": estimate,
        "uncertainty_c": np.sqrt(np.maximum(variance, 0)),
    }
