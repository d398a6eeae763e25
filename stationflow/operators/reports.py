"""Build network reports by mapping device conditions to each network's fields and units."""

from collections.abc import Iterable
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, unix_seconds, when

from stationflow.functions.codegen import unfused
from stationflow.functions.numeric import round_doubles
from stationflow.functions.times import (
    DAY,
    QUARTER_HOUR,
    instant,
    start_of_utc_day,
    shift_time,
    format_utc,
)
from stationflow.networks import NETWORKS, Field, Network
from stationflow.operators.accounts import ACCOUNT_KEY, enabled_accounts
from stationflow.operators.enrich import with_dew_point
from stationflow.operators.horizons import (
    RAIN_SPANS,
    RECENT_WIND_SPAN,
    Spans,
    conditions_at,
    conditions_by_tick,
)

# The extra span is only used by legacy reports, which computed yearly rainfall over 730 days.
_SPANS = RAIN_SPANS | {"rain_two_years": 730 * DAY}


def network_report(
    readings: DataFrame,
    network: Network,
    interval: timedelta = QUARTER_HOUR,
    as_of: datetime | None = None,
    legacy: bool = False,
) -> DataFrame:
    """Build each device's report for ``network``, at every historical tick or only at ``as_of``.

    A device is included only if it has a reading in every lookback window the network requires. ``legacy`` reproduces
    the legacy uploader's output: its dew point, its longer rain spans, and interval means in the two-minute fields.
    """
    spans = _required_spans([network], legacy)
    if as_of is None:
        conditions = conditions_by_tick(readings, interval, spans)
    else:
        conditions = conditions_at(readings, as_of, interval, spans)
    report = with_dew_point(conditions.filter(is_due(network, as_of)), legacy).select(
        "device_id",
        "ts",
        report_time(network).alias(network.time_parameter),
        *(
            _field_value(spec, legacy).alias(name)
            for name, spec in network.fields.items()
        ),
    )
    return round_doubles(report, keep=_unrounded_fields([network]))


def max_lookback(
    network: Network, interval: timedelta = QUARTER_HOUR, legacy: bool = False
) -> timedelta:
    """Return the maximum age of a reading that can contribute to a report for ``network``."""
    return max(DAY, interval, *_required_spans([network], legacy).values())


def filter_subscribed(
    df: DataFrame, accounts: DataFrame, network: Network
) -> DataFrame:
    """Keep rows whose device has an enabled account for ``network``."""
    return df.join(
        enabled_accounts(accounts).filter(col("network") == network.name),
        "device_id",
        "left_semi",
    )


def reports_at(
    readings: DataFrame,
    accounts: DataFrame,
    as_of: datetime,
    interval: timedelta = QUARTER_HOUR,
    legacy: bool = False,
) -> DataFrame:
    """Build the ``network_report`` result at ``as_of`` for every enabled account, in one pass over the readings."""
    conditions = conditions_at(
        readings, as_of, interval, _required_spans(NETWORKS.values(), legacy)
    )
    subscriptions = enabled_accounts(accounts).select(*ACCOUNT_KEY)
    return multi_network_reports(
        conditions.join(subscriptions, "device_id").filter(is_due_by_network(as_of)),
        legacy,
    )


def multi_network_reports(conditions: DataFrame, legacy: bool = False) -> DataFrame:
    """Build a report for each row's ``network``, leaving the fields of other networks null."""
    values_by_field: dict[str, dict[str, Column]] = {}
    for network in NETWORKS.values():
        for name, spec in network.fields.items():
            values_by_field.setdefault(name, {})[network.name] = _field_value(
                spec, legacy
            )
    fields = (
        by_network(network_values).alias(name)
        for name, network_values in values_by_field.items()
    )
    reports = with_dew_point(conditions, legacy).select(
        "network", "device_id", "ts", *fields
    )
    return round_doubles(reports, keep=_unrounded_fields(NETWORKS.values())).withColumn(
        "dewptf", unfused("dewptf")
    )


def is_due(network: Network, as_of: datetime | None = None) -> Column:
    """Return whether the device's latest reading falls within the network's short lookback windows.

    Only windows that can be shorter than the interval are checked: the two-minute wind window and, for an ``as_of``
    just after midnight, the day-to-date window.
    """
    due = lit(True)
    if "wind_speed_2min" in network.sources():
        due &= col("last_ts") >= shift_time("ts", -RECENT_WIND_SPAN)
    if as_of and "rain_today" in network.sources():
        due &= col("last_ts") >= instant(start_of_utc_day(as_of))
    return due


def is_due_by_network(as_of: datetime | None = None) -> Column:
    return by_network(
        {name: is_due(network, as_of) for name, network in NETWORKS.items()}
    )


def report_time(network: Network) -> Column:
    return unix_seconds("ts") if network.time_parameter == "dt" else format_utc("ts")


def by_network(values: dict[str, Column]) -> Column:
    """Select the value for the row's ``network``, or null if that network is not in ``values``."""
    return coalesce(
        *(when(col("network") == name, value) for name, value in values.items())
    )


def _field_value(spec: Field, legacy: bool = False) -> Column:
    source = col(spec.source_for(legacy))
    return spec.convert(source) if spec.convert else source


def _required_spans(networks: Iterable[Network], legacy: bool) -> Spans:
    sources = {source for network in networks for source in network.sources(legacy)}
    return {name: span for name, span in _SPANS.items() if name in sources}


def _unrounded_fields(networks: Iterable[Network]) -> list[str]:
    return [
        name
        for network in networks
        for name, spec in network.fields.items()
        if not spec.rounded
    ]
