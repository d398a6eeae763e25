"""Explicit schemas for the input and stored tables. The library never uses schema inference."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOLEAN = BooleanType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING, TIMESTAMP = StringType(), TimestampType()


def columns(*groups: tuple[str, DataType]) -> StructType:
    """Build a schema from groups of space-separated column names that share a data type."""
    return StructType(
        [
            StructField(name, data_type)
            for names, data_type in groups
            for name in names.split()
        ]
    )


def double_column_names(schema: StructType) -> list[str]:
    return [field.name for field in schema if field.dataType == DOUBLE]


RECEIVERS = columns(("receiver_id", LONG), ("receiver_name time_zone", STRING))

DEVICES = columns(
    ("device_id", LONG),
    ("model model_id", STRING),
    ("lon lat", DOUBLE),
    ("location", STRING),
)

NETWORK_ACCOUNTS = columns(
    ("device_id", LONG),
    ("network station_id softwaretype", STRING),
    ("enabled", BOOLEAN),
    ("interval_minutes digest_every", INT),
)

RECEIVER_LINES = columns(
    ("seq receiver_id", LONG), ("received_at", TIMESTAMP), ("line", STRING)
)

REJECTED_LINES = columns(
    ("seq receiver_id", LONG),
    ("received_at", TIMESTAMP),
    ("line reject_reason", STRING),
)

# Text capture files already ingested, with each file's starting line offset for its receiver.
CAPTURE_FILES = columns(
    ("receiver_id", LONG), ("file", STRING), ("bytes lines_before n_lines", LONG)
)

OPERATOR_LOG = columns(
    ("seq", LONG),
    ("event", STRING),
    ("receiver_id", LONG),
    ("received_at", TIMESTAMP),
    ("device_id", LONG),
    ("radio_name", STRING),
    ("n_saved", LONG),
)

PACKETS = columns(
    ("seq receiver_id", LONG),
    ("received_at ts", TIMESTAMP),
    ("model model_id", STRING),
    ("battery_ok", INT),
    ("temperature_c humidity wind_max_m_s wind_avg_m_s wind_dir_deg rain_mm", DOUBLE),
    ("modulation", STRING),
    ("freq1 freq2 rssi snr noise", DOUBLE),
)

READINGS = columns(
    ("seq receiver_id", LONG),
    ("received_at", TIMESTAMP),
    ("device_id", LONG),
    ("ts", TIMESTAMP),
    ("temperature_c humidity rainfall_mm rainfall_mm_accumulated_since_boot", DOUBLE),
    ("wind_speed_max_ms wind_speed_avg_ms wind_direction_degrees", DOUBLE),
    ("device_battery_status", BOOLEAN),
    ("device_noise device_rssi device_snr", DOUBLE),
    ("device_modulation", STRING),
    ("device_frequency_1 device_frequency_2", DOUBLE),
)

# Rainfall for readings that the live service stored before their rainfall was confirmed.
BOOKED_RAIN = columns(
    ("seq receiver_id", LONG), ("ts", TIMESTAMP), ("rainfall_mm", DOUBLE)
)

# Rainfall in the short interval ending at own_tick. first_tick is the earliest tick for which it was available.
WET_TICKS = columns(
    ("device_id", LONG), ("own_tick first_tick", TIMESTAMP), ("rainfall_mm", DOUBLE)
)

RAIN_COUNTERS = columns(
    ("device_id", LONG),
    ("ts", TIMESTAMP),
    ("seq", LONG),
    ("rainfall_mm_accumulated_since_boot", DOUBLE),
)

SUMMARIES = columns(
    ("device_id", LONG),
    ("ts", TIMESTAMP),
    ("temperature_c temperature_f temperature_k humidity", DOUBLE),
    (
        "rainfall_mm rainfall_inch rainfall_mm_accumulated_since_boot rainfall_inch_accumulated_since_boot",
        DOUBLE,
    ),
    ("dew_point_c dew_point_f dew_point_k cloud_base_m cloud_base_f", DOUBLE),
    (
        "wind_speed_max_ms wind_speed_max_mph wind_speed_max_kmh wind_speed_max_knots",
        DOUBLE,
    ),
    ("wind_speed_max_bft", INT),
    (
        "wind_speed_avg_ms wind_speed_avg_mph wind_speed_avg_kmh wind_speed_avg_knots",
        DOUBLE,
    ),
    ("wind_speed_avg_bft", INT),
    ("wind_chill heat_index wind_direction_degrees", DOUBLE),
    ("wind_direction_cardinal", STRING),
    ("device_battery_status", BOOLEAN),
    ("device_noise device_rssi device_snr", DOUBLE),
    ("device_modulation", STRING),
    ("device_frequency_1 device_frequency_2", DOUBLE),
)

WEATHER_ARCHIVE = StructType([StructField("weatherreport_id", LONG), *SUMMARIES])

# Rows imported from another installation with their original ids. load_no identifies the import run.
IMPORTED_ARCHIVE = StructType([*WEATHER_ARCHIVE, StructField("load_no", INT)])

REFUSED_SUMMARIES = columns(("device_id", LONG), ("ts", TIMESTAMP), ("error", STRING))

QUEUED_REPORTS = columns(
    ("report_id", LONG),
    ("network", STRING),
    ("device_id", LONG),
    ("ts", TIMESTAMP),
    (
        "tempf dewptf windspeedmph windspdmph_avg2m rainin dailyrainin monthrainin yearrainin",
        DOUBLE,
    ),
    ("humidity rh winddir winddir_avg2m wind_deg", DOUBLE),
    (
        "temperature temp dewpoint wind_speed wind rain_1h rain_6h rain_24h precip",
        DOUBLE,
    ),
)

# A report with its request. The last three columns are null if the account has no station id.
OUTBOX = StructType(
    [*QUEUED_REPORTS, *columns(("station_id query_string body", STRING))]
)

DELIVERIES = columns(
    ("delivery_id report_id", LONG),
    ("network", STRING),
    ("device_id", LONG),
    ("sent_at", TIMESTAMP),
    ("elapsed_ms status", INT),
    ("response error", STRING),
)

# One row per delivery attempt made by this library. report_id is null for reports that were never queued.
OUTCOMES = columns(
    ("report_id", LONG),
    ("network", STRING),
    ("device_id", LONG),
    ("ts sent_at", TIMESTAMP),
    ("elapsed_ms status", INT),
    ("response error", STRING),
    ("delivered", BOOLEAN),
)

NOTIFICATIONS = columns(
    ("receiver_id", LONG), ("ts", TIMESTAMP), ("category caller message", STRING)
)

ALERTS = columns(
    ("ts", TIMESTAMP),
    ("category", STRING),
    ("receiver_id delivery_id", LONG),
    ("alert_text", STRING),
)

# Live service output per destination, with the weather measurements for the report's interval. The outcome is
# "stored" or "refused" for the archive, and "delivered", "failed" or "no_station" for a network.
JOURNAL = columns(
    ("destination", STRING),
    ("device_id", LONG),
    ("ts", TIMESTAMP),
    ("n_readings", LONG),
    ("temperature_c humidity rainfall_mm", DOUBLE),
    ("outcome", STRING),
)

INPUT_TABLES = {
    "receivers": RECEIVERS,
    "devices": DEVICES,
    "cached_devices": DEVICES,
    "network_accounts": NETWORK_ACCOUNTS,
    "receiver_lines": RECEIVER_LINES,
    "packets": PACKETS,
    "readings": READINGS,
    "weather_archive": WEATHER_ARCHIVE,
    "queued_reports": QUEUED_REPORTS,
    "deliveries": DELIVERIES,
    "notifications": NOTIFICATIONS,
}
