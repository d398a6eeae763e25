"""Radio reception: link quality, packet deduplication, overlapping coverage and radio id changes."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bitwise_not,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    min_by,
    struct,
    when,
)

from stationflow.functions.numeric import round_doubles
from stationflow.functions.times import HOUR, elapsed_micros, to_micros
from stationflow.operators import graph, ordered
from stationflow.operators.joins import look_up
from stationflow.operators.packets import filter_model, station_packets
from stationflow.operators.rain import EVENT_ORDER
from stationflow.sources.workspace import materialize

TRANSMISSION_KEY = ["model", "model_id", "ts"]
LINK_KEY = ["model_id", "receiver_id"]


def has_transmission_key() -> Column:
    """Return whether all columns of the packet's deduplication key are non-null."""
    return (
        col("model").isNotNull() & col("model_id").isNotNull() & col("ts").isNotNull()
    )


def best_packet_copies(packets: DataFrame) -> DataFrame:
    """Deduplicate packets by transmission, keeping the highest-SNR copy and counting copies and receivers."""
    value_cols = ("seq", "receiver_id", "snr", "temperature_c", "humidity", "rain_mm")
    best_copy = F.min(
        struct(_descending_sort_key("snr").alias("weakness"), *value_cols)
    )
    return (
        packets.filter(has_transmission_key())
        .groupBy(*TRANSMISSION_KEY)
        .agg(
            best_copy.alias("best"),
            count("*").alias("n_copies"),
            count_distinct("receiver_id").alias("n_receivers"),
        )
        .select(
            *TRANSMISSION_KEY,
            *(f"best.{name}" for name in value_cols),
            "n_copies",
            "n_receivers",
        )
    )


def link_quality(packets: DataFrame) -> DataFrame:
    """Compute reception metrics per station and receiver, and flag each station's best receiver."""
    received = station_packets(packets)
    link_stats = received.groupBy(*LINK_KEY).agg(
        count("*").alias("n_packets"),
        count_distinct("ts").alias("n_heard"),
        avg("rssi").alias("mean_rssi"),
        avg("noise").alias("mean_noise"),
    )
    medians = exact_median(received, LINK_KEY, "snr").withColumnRenamed(
        "median", "median_snr"
    )
    links = materialize(
        round_doubles(link_stats.join(medians, LINK_KEY, "left")), "links"
    )
    sort_key = struct(
        -col("n_heard"), _descending_sort_key("median_snr"), "receiver_id"
    )
    best_receivers = links.groupBy("model_id").agg(
        min_by("receiver_id", sort_key).alias("best_receiver")
    )
    sent_counts = received.groupBy("model_id").agg(count_distinct("ts").alias("n_sent"))
    return look_up(
        links, best_receivers.join(sent_counts, "model_id"), "model_id"
    ).select(
        *LINK_KEY,
        "n_packets",
        "n_heard",
        (col("n_heard") / col("n_sent")).alias("heard_share"),
        "mean_rssi",
        "mean_noise",
        "median_snr",
        (col("receiver_id") == col("best_receiver")).alias("is_best"),
    )


def exact_median(df: DataFrame, keys: Sequence[str], col_name: str) -> DataFrame:
    """Compute a column's exact ``median`` per key. Unlike the built-in, this never buffers a group in one task."""
    histogram = (
        df.filter(col(col_name).isNotNull())
        .groupBy(*keys, col_name)
        .agg(count("*").alias("copies"))
    )
    frequency = col("copies")
    n_at_or_below = col("up_to")
    n_at_or_above = col("from_here")
    sums = {
        "up_to": ordered.running_sum(frequency),
        "from_here": ordered.running_sum(frequency, backwards=True),
    }
    cumulative = ordered.scan(histogram, keys, [col_name], **sums)
    # The one or two middle values have at least half of the group on each side, including their own occurrences.
    is_middle_value = F.abs(n_at_or_below - n_at_or_above) <= frequency
    return (
        cumulative.filter(is_middle_value)
        .groupBy(*keys)
        .agg(avg(col_name).alias("median"))
    )


def receiver_coverage_groups(packets: DataFrame) -> DataFrame:
    """Group receivers into connected components, linked by shared stations.

    Each station adds an edge from each of its receivers to the one with the lowest id. This gives the same components
    as adding an edge for every pair.
    """
    received = filter_model(packets).filter(col("model_id").isNotNull())
    links = materialize(received.select(*LINK_KEY).distinct(), "links")
    stations = links.groupBy("model_id").agg(
        F.min("receiver_id").alias("anchor"), (count("*") > 1).alias("shared")
    )
    links_with_anchor = look_up(links, stations, "model_id")
    is_anchor = col("receiver_id") == col("anchor")
    receivers = links_with_anchor.groupBy("receiver_id").agg(
        count_if(is_anchor).alias("stations"),
        count_if(is_anchor & col("shared")).alias("shared_stations"),
    )
    edges = links_with_anchor.select(
        col("receiver_id").alias("a"), col("anchor").alias("b")
    )
    members = graph.with_component(receivers, "receiver_id", edges)
    groups = members.groupBy("component").agg(
        F.min("receiver_id").alias("group_id"),
        count("*").alias("n_receivers"),
        F.sum("stations").alias("n_stations"),
        F.sum("shared_stations").alias("n_shared"),
    )
    return look_up(
        members.select("receiver_id", "component"), groups, "component"
    ).drop("component")


def sensor_id_chains(readings: DataFrame, max_gap: timedelta = HOUR) -> DataFrame:
    """Link the successive device ids of each station, which gets a new radio id on every battery change.

    A device's predecessor is the device whose final reading most recently preceded its first reading, at the same
    receiver and at most ``max_gap`` earlier.
    """
    reception = struct(*EVENT_ORDER, "receiver_id")

    def build_event(row: Column, is_end: bool) -> Column:
        return struct(
            row["receiver_id"].alias("receiver_id"),
            row["ts"].alias("ts"),
            lit(is_end).alias("is_end"),
        )

    lifetimes = readings.groupBy("device_id").agg(
        F.min(reception).alias("first"), F.max(reception).alias("last")
    )
    events = lifetimes.select(
        "device_id",
        bitwise_not("device_id").alias("lowest_id_last"),
        inline(array(build_event(col("first"), False), build_event(col("last"), True))),
    )
    # Start events sort first on equal timestamps, so an end event only matches strictly later starts.
    latest_end = ordered.previous(when(col("is_end"), struct("ts", "device_id")))
    starts = ordered.scan(
        materialize(events, "lives"),
        ["receiver_id"],
        ["ts", "is_end", "lowest_id_last"],
        ended=latest_end,
    ).filter(~col("is_end"))
    parent = when(
        elapsed_micros("ended.ts", "ts") <= to_micros(max_gap), col("ended.device_id")
    )
    chains = graph.find_tree_roots(
        starts.select(col("device_id").alias("node"), parent.alias("parent"))
    )
    chain_sizes = chains.groupBy("root").agg(count("*").alias("chain_size"))
    return look_up(chains, chain_sizes, "root").select(
        col("node").alias("device_id"),
        col("parent").alias("predecessor_id"),
        col("root").alias("root_id"),
        "hops",
        "chain_size",
    )


def _descending_sort_key(col_name: str) -> Column:
    """Build a sort key that orders a numeric column descending, with nulls last."""
    return coalesce(-col(col_name), lit(float("inf")))
