"""Cluster station-hours into weather regimes with k-means."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    collect_set,
    count,
    floor,
    lit,
    stddev_pop,
    struct,
)

from stationflow.functions.numeric import round_doubles
from stationflow.operators.climate import aggregate_hourly
from stationflow.sources.workspace import materialize

MEASURES = ("temperature_c", "humidity", "wind_speed_avg_ms")
# Side length, in standard deviations, of the grid cells used to pre-aggregate points for k-means training.
CELL_SIDE = 0.05

Centre = Sequence[float]


def weather_regimes(readings: DataFrame, k: int = 6, seed: int = 1) -> DataFrame:
    """Cluster device-hours into ``k`` regimes by standardised temperature, humidity and wind, numbered coldest first.

    K-means is trained on the weighted cell means of a fine grid, so the training set barely grows with fleet size. Each
    device-hour is then assigned to the centre nearest to its own feature values.
    """
    hourly = round_doubles(
        aggregate_hourly(readings, *(avg(name).alias(name) for name in MEASURES))
    ).dropna(subset=MEASURES)
    hourly = materialize(hourly, "station-hours")
    moments = hourly.agg(
        *(struct(avg(name), stddev_pop(name)) for name in MEASURES)
    ).first()
    if not any(stddev for _, stddev in moments):
        return hourly.withColumn("regime", lit(0))
    features = [
        (col(name) - mean) / (stddev or 1.0)
        for name, (mean, stddev) in zip(MEASURES, moments)
    ]

    cells = hourly.groupBy(*(floor(feature / CELL_SIDE) for feature in features)).agg(
        array(*map(avg, features)).alias("mean"), count("*").alias("weight")
    )
    cells = materialize(cells.select("mean", "weight"), "cells").withColumn(
        "features", array_to_vector("mean")
    )
    # KMeans fails if initialisation finds fewer centres than requested. Each initialisation step finds at least one.
    kmeans = KMeans(
        k=min(k, cells.count()),
        initSteps=k,
        seed=seed,
        weightCol="weight",
        maxIter=100,
        tol=0.005,
    )
    model = kmeans.fit(cells)
    centres = _reseed_empty_clusters(
        hourly, features, [centre.tolist() for centre in model.clusterCenters()], k
    )
    return hourly.withColumn(
        "regime", _nearest_centre(features, sorted(centres))["label"]
    )


def _nearest_centre(features: Sequence[Column], centres: Sequence[Centre]) -> Column:
    """Return a struct with the squared ``distance`` to the nearest centre and that centre's ``label``."""
    candidates = (
        struct(
            sum(
                (feature - coord) * (feature - coord)
                for feature, coord in zip(features, centre)
            ).alias("distance"),
            lit(label).alias("label"),
        )
        for label, centre in enumerate(centres)
    )
    return array_min(array(*candidates))


def _reseed_empty_clusters(
    hourly: DataFrame, features: Sequence[Column], centres: list[Centre], k: int
) -> list[Centre]:
    """Reseed missing or empty clusters with the points farthest from their nearest centre.

    K-means can leave such clusters when there are few points.
    """
    while True:
        assignments = hourly.select(
            _nearest_centre(features, centres).alias("nearest"),
            array(*features).alias("point"),
        )
        summary = assignments.agg(
            collect_set("nearest.label"), F.max(struct("nearest.distance", "point"))
        )
        used_labels, (max_distance, farthest_point) = summary.first()
        centres = [centres[label] for label in used_labels]
        if len(centres) == k or not max_distance > 0:
            return centres
        centres.append(farthest_point)
