"""Report formats and expected acknowledgement responses for the supported public weather networks."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column

from stationflow.functions.units import fahrenheit, inches, mph


@dataclass(frozen=True)
class Field:
    """A report field: its source column, its unit conversion, and whether it is rounded."""

    source: str
    convert: Callable[[Column], Column] | None = None
    rounded: bool = True
    legacy_source: str | None = None

    def source_for(self, legacy: bool) -> str:
        return self.legacy_source if legacy and self.legacy_source else self.source


@dataclass(frozen=True)
class Network:
    """A network's report format.

    ``parameters`` lists the request parameters in order. Endpoints and API keys are left to the caller's transport,
    so secrets are never stored in a table.
    """

    name: str
    fields: Mapping[str, Field]
    parameters: str
    station_parameter: str
    acknowledgement: tuple[int, str]
    time_parameter: str = "dateutc"
    constants: Mapping[str, str] = field(default_factory=dict)
    sends_json: bool = False

    def sources(self, legacy: bool = False) -> set[str]:
        return {spec.source_for(legacy) for spec in self.fields.values()}


METOFFICE = Network(
    name="metoffice",
    fields={
        "dailyrainin": Field("rain_today", inches),
        "dewptf": Field("dew_point_c", fahrenheit),
        "humidity": Field("humidity"),
        "rainin": Field("rain_interval", inches),
        "tempf": Field("temperature_c", fahrenheit),
        "winddir": Field("wind_direction_degrees"),
        "windspeedmph": Field("wind_speed_avg_ms", mph),
    },
    parameters="siteid dateutc softwaretype dailyrainin dewptf humidity rainin tempf winddir windspeedmph",
    station_parameter="siteid",
    acknowledgement=(200, "{}"),
)

OPENWEATHERMAP = Network(
    name="openweathermap",
    fields={
        "temperature": Field("temperature_c"),
        "wind_speed": Field("wind_speed_avg_ms"),
        "wind_deg": Field("wind_direction_degrees"),
        "humidity": Field("humidity"),
        "rain_1h": Field("rain_1h"),
        "rain_6h": Field("rain_6h"),
        "rain_24h": Field("rain_24h"),
    },
    parameters="station_id dt temperature wind_speed wind_deg humidity rain_1h rain_6h rain_24h",
    station_parameter="station_id",
    time_parameter="dt",
    acknowledgement=(204, ""),
    sends_json=True,
)

PWSWEATHER = Network(
    name="pwsweather",
    fields={
        "winddir": Field("wind_direction_degrees"),
        "windspeedmph": Field("wind_speed_avg_ms", mph),
        "tempf": Field("temperature_c", fahrenheit),
        "rainin": Field("rain_1h", inches, legacy_source="rain_24h"),
        "dailyrainin": Field("rain_24h", inches),
        "monthrainin": Field("rain_month", inches),
        "yearrainin": Field("rain_year", inches, legacy_source="rain_two_years"),
        "dewptf": Field("dew_point_c", fahrenheit),
        "humidity": Field("humidity"),
    },
    parameters=(
        "ID dateutc winddir windspeedmph tempf rainin dailyrainin monthrainin yearrainin dewptf humidity"
        " softwaretype action"
    ),
    station_parameter="ID",
    constants={"action": "updateraw"},
    acknowledgement=(200, '{"error":null,"success":true}\n'),
)

WUNDERGROUND = Network(
    name="wunderground",
    fields={
        "winddir": Field("wind_direction_degrees"),
        "windspeedmph": Field("wind_speed_avg_ms", mph),
        "windspdmph_avg2m": Field(
            "wind_speed_2min", mph, legacy_source="wind_speed_avg_ms"
        ),
        "winddir_avg2m": Field(
            "wind_direction_2min", legacy_source="wind_direction_degrees"
        ),
        "humidity": Field("humidity"),
        "dewptf": Field("dew_point_c", fahrenheit),
        "tempf": Field("temperature_c", fahrenheit),
        "rainin": Field("rain_1h", inches),
        "dailyrainin": Field("rain_today", inches),
    },
    parameters=(
        "action ID dateutc winddir windspeedmph windspdmph_avg2m winddir_avg2m humidity dewptf tempf rainin"
        " dailyrainin softwaretype"
    ),
    station_parameter="ID",
    constants={"action": "updateraw"},
    acknowledgement=(200, "success\n"),
)

WINDY = Network(
    name="windy",
    fields={
        "temp": Field("temperature_c"),
        "wind": Field("wind_speed_avg_ms"),
        "winddir": Field("wind_direction_degrees"),
        "rh": Field("humidity"),
        "dewpoint": Field("dew_point_c", rounded=False),
        "precip": Field("rain_1h"),
    },
    parameters="station dateutc temp wind winddir rh dewpoint precip",
    station_parameter="station",
    acknowledgement=(200, "SUCCESS"),
)

NETWORKS = {
    network.name: network
    for network in (METOFFICE, OPENWEATHERMAP, PWSWEATHER, WUNDERGROUND, WINDY)
}
