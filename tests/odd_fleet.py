"""A small synthetic fleet that covers the edge cases the schemas allow.

Timestamps cluster around interval boundaries, midnight and lateness thresholds at microsecond precision. Rows are
skewed towards one station and one timestamp, IDs can be zero or negative, sequence numbers do not follow arrival
times, and measurements are often null, out of range or non-finite.
"""

import json
import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from stationflow import schemas
from stationflow.networks import NETWORKS
from stationflow.plans.defaults import AS_OF
from tests.support import STATION_MODEL, arrow_table

DEVICE_IDS = range(-2, 38)
RECEIVER_IDS = range(-1, 9)
LOCATIONS = [(5.0, 52.0), (179.99, -17.0), (-179.99, -17.0), (40.0, 89.97)]


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> Path:
    """Write all input tables as Parquet. Tables missing from ``tables`` are written empty."""
    for name, schema in schemas.INPUT_TABLES.items():
        pq.write_table(
            arrow_table(schema, tables.get(name, [])),
            data_dir / f"{name}.parquet",
            row_group_size=1000,
        )
    return data_dir


class EdgeCaseFleet:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def tables(self) -> dict[str, list[dict]]:
        devices = self.devices()
        reports = self.queued_reports()
        return {
            "receivers": [
                {
                    "receiver_id": receiver_id,
                    "time_zone": self.pick(
                        [None, "Europe/Berlin", "Asia/Kolkata", "Nowhere", "+02:00"]
                    ),
                }
                for receiver_id in range(1, 12)
            ],
            "devices": devices,
            "cached_devices": [
                self.pick(pair) for pair in zip(devices[3:], self.devices()[3:])
            ]
            + [{"device_id": 99}],
            "network_accounts": self.accounts(),
            "receiver_lines": self.lines(),
            "packets": self.packets(2500),
            "readings": self.readings(),
            "weather_archive": self.archive(),
            "queued_reports": reports,
            "deliveries": self.deliveries(reports),
            "notifications": self.notifications(),
        }

    def nudge(self) -> timedelta:
        return timedelta(
            microseconds=self.pick(
                [0, 0, 0, -1, 1, 999, self.random.randrange(900_000_000)]
            )
        )

    def moment(self, long_ago: bool = True) -> datetime:
        hours = self.pick(
            [0, 0, 0, 6, 18, 18, 24] + ([730, 8760, 17520] if long_ago else [])
        )
        minutes = 15 * self.random.randint(-10, 3) - self.pick([0, 0, 1, 2, 7])
        return (
            AS_OF - timedelta(hours=hours) + timedelta(minutes=minutes) + self.nudge()
        )

    def measure(self, low: float, high: float, *edge_values: float) -> float | None:
        if self.random.random() < 0.2:
            return self.pick(
                [None, None, math.nan, math.inf, -math.inf, *edge_values, *edge_values]
            )
        return round(self.random.uniform(low, high), self.pick([0, 1, 1, 3]))

    def device_id(self) -> int:
        return self.pick([1, self.pick(DEVICE_IDS), self.pick(DEVICE_IDS)])

    def arrivals(self, count: int, long_ago: bool) -> list[dict]:
        rows = []
        for seq in self.random.sample(range(-count, 5 * count), count):
            ts = AS_OF if self.random.random() < 0.1 else self.moment(long_ago)
            delay = (
                timedelta(minutes=self.pick([0, 0, 0, 0, -10, -600, 10, 11, 25, 1500]))
                + self.nudge()
            )
            rows.append(
                {
                    "seq": seq,
                    "receiver_id": self.pick(RECEIVER_IDS),
                    "received_at": ts + delay,
                    "ts": ts,
                }
            )
        rows[0]["ts"] = datetime(1969, 12, 31, 23, 59, 59, 500_000, UTC)
        return rows

    def devices(self) -> list[dict]:
        rows = []
        for device_id in range(0, 42):
            lon, lat = self.pick(LOCATIONS)
            nearby = (
                lon - math.copysign(self.random.uniform(0, 0.2), lon),
                lat - self.random.uniform(0, 0.1),
            )
            lon, lat = self.pick(
                [nearby] * 8
                + [
                    (lon, lat),
                    (lon, 90.0),
                    (0.0, 0.0),
                    (None, lat),
                    (181.0, lat),
                    (math.nan, 1.0),
                ]
            )
            rows.append(
                {
                    "device_id": device_id,
                    "model": self.pick(
                        [STATION_MODEL] * 8 + [None, STATION_MODEL.lower()]
                    ),
                    "model_id": self.pick(
                        [str(device_id)] * 6
                        + ["1", f"0{device_id}", f"{device_id} ", None]
                    ),
                    "lon": lon,
                    "lat": lat,
                    "location": self.pick([None, "", "Unknown", "Café", "Café"]),
                }
            )
        return rows

    def accounts(self) -> list[dict]:
        return [
            {
                "device_id": device_id,
                "network": network,
                "station_id": self.pick(
                    [None, "", " ", "A1", "A1", 'a b&c=d~*"\\é%7E']
                ),
                "softwaretype": self.pick([None, "", "vane/1.0 (β)"]),
                "enabled": self.pick([True, True, True, False, None]),
                "interval_minutes": self.pick([None, -5, 0, 1, 2, 7, 15, 60, 2000]),
                "digest_every": self.pick([None, 0, 1, 3, 10]),
            }
            for device_id in DEVICE_IDS[:25]
            for network in (*NETWORKS, "archive", "Windy")
        ]

    def packets(self, count: int) -> list[dict]:
        return [
            row
            | {
                name: self.measure(-30, 30, 0.0)
                for name in schemas.double_column_names(schemas.PACKETS)
            }
            | {
                "ts": self.pick([row["ts"]] * 30 + [None]),
                "model": self.pick([STATION_MODEL] * 12 + [None, "", "Doorbell"]),
                "model_id": self.pick(
                    [str(self.device_id())] * 20 + [None, "", f"r{row['receiver_id']}"]
                ),
                "battery_ok": self.pick([None, 0, 1, 2]),
                "rain_mm": self.measure(0, 5, 0.0),
                "modulation": self.pick([None, "", "FSK", "ASK"]),
            }
            for row in self.arrivals(count, long_ago=False)
        ]

    def lines(self) -> list[dict]:
        rows = []
        for packet in self.packets(1500):
            row = {
                name: packet.pop(name) for name in ("seq", "receiver_id", "received_at")
            }
            ts = packet.pop("ts")
            suffix = self.pick(["Z"] * 8 + ["", ".25Z", "+0000", "-00:05", " UTC"])
            json_keys = {
                "temperature_c": "temperature_C",
                "modulation": "mod",
                "model_id": "id",
            }
            fields = {
                "time": ts and f"{ts:%Y-%m-%d}{self.pick('T ')}{ts:%H:%M:%S}{suffix}"
            } | {
                json_keys.get(name, name): (
                    str(value)
                    if isinstance(value, float) and not math.isfinite(value)
                    else value
                )
                for name, value in packet.items()
            }
            fields[self.pick([*fields, "extra"])] = self.pick(
                [True, 7, "7", "-7.50", "1e2", [1], {"time": 1}, None]
            )
            line = json.dumps(fields)
            malformed = [
                None,
                "",
                line[:90],
                line + line,
                f" {line}\t",
                "Found",
                "Found  time µ ",
                "Foundry",
                "uptime",
            ]
            rows.append(row | {"line": self.pick([line] * 40 + malformed)})
        return rows + rows[:50] + rows[7:8] * 100

    def readings(self) -> list[dict]:
        rows = []
        for row in self.arrivals(6000, long_ago=True):
            device_id = self.device_id()
            is_stuck = (
                device_id in (1, 2)
                and row["ts"] < AS_OF - timedelta(hours=12)
                and self.random.random() < 0.99
            )
            rows.append(
                row
                | {
                    name: self.measure(0, 35, -1.0, 0.0, 3.0, 5.5)
                    for name in schemas.double_column_names(schemas.READINGS)
                }
                | {
                    "device_id": device_id,
                    "temperature_c": (
                        4.2 if is_stuck else self.measure(-25, 45, 10.0, 2.5, -237.7)
                    ),
                    "humidity": self.measure(1, 110, 0.0, -4.0),
                    "rainfall_mm": self.pick([0.0] * 5 + [self.measure(0, 3, -40.0)]),
                    "wind_direction_degrees": self.measure(
                        -40, 400, 11.25, -22.5, 360.0
                    ),
                    "device_battery_status": self.pick(
                        [None, True, False, False, False]
                    ),
                    "device_modulation": self.pick(
                        [None, "", "FSK", "fsk", "FSK_WIDE", "\U0001f4e1", "￮"]
                    ),
                }
            )
        return rows + self.short_lived()

    def short_lived(self) -> list[dict]:
        """Generate readings for a long chain of device replacements at one receiver, including ties and branches."""
        start_times = (
            AS_OF
            - timedelta(minutes=20 * self.random.randrange(60))
            + self.nudge() / 1000
            for _ in range(90)
        )
        return [
            {
                "seq": 10**6 + 2 * device_index + copy_index,
                "receiver_id": 50,
                "received_at": ts,
                "ts": ts,
                "device_id": 100 + device_index,
            }
            for device_index, ts in enumerate(start_times)
            for copy_index in range(self.pick([1, 2]))
        ]

    def archive(self) -> list[dict]:
        month_starts = [
            datetime(2024, 1, 1, tzinfo=UTC),
            datetime(2024, 10, 1, 0, 15, tzinfo=UTC),
        ]
        return [
            {
                name: self.measure(-5, 60, 0.0)
                for name in schemas.double_column_names(schemas.SUMMARIES)
            }
            | {
                "weatherreport_id": report_id,
                "device_id": self.device_id(),
                "ts": self.pick([self.moment()] * 9 + month_starts),
            }
            for report_id in self.random.sample(range(5000), 600)
        ]

    def queued_reports(self) -> list[dict]:
        return [
            {
                name: self.measure(-5, 100, 0.0004, -1e-9, 1e7)
                for name in schemas.double_column_names(schemas.QUEUED_REPORTS)
            }
            | {
                "report_id": report_id,
                "network": self.pick([*NETWORKS, "Windy"]),
                "device_id": self.device_id(),
            }
            | {"ts": self.moment(long_ago=False)}
            for report_id in range(-1, 400)
        ]

    def deliveries(self, reports: list[dict]) -> list[dict]:
        rows = []
        for delivery_id in self.random.sample(range(5000), 1200):
            report = self.pick([reports[1], self.pick(reports), self.pick(reports)])
            status, body = NETWORKS[report["network"].lower()].acknowledgement
            rows.append(
                {name: report[name] for name in ("network", "device_id")}
                | {
                    "delivery_id": delivery_id,
                    "report_id": self.pick([report["report_id"]] * 9 + [999]),
                    "sent_at": report["ts"]
                    + timedelta(minutes=self.pick([0, 1, 15, 15, 300]))
                    + self.nudge(),
                    "elapsed_ms": self.pick([None, 5, 2**31 - 1]),
                    "status": self.pick([status] * 6 + [None, 200, 399, 400, 599, 600]),
                    "response": self.pick(
                        [body] * 6 + [None, "", body.strip(), body + "\n"]
                    ),
                    "error": self.pick([None, "timeout"]),
                }
            )
        return rows + rows[:40] + rows[3:4] * 200

    def notifications(self) -> list[dict]:
        rows = [
            {
                "receiver_id": self.pick(RECEIVER_IDS),
                "ts": self.moment(long_ago=False) + timedelta(hours=self.pick([0, 3])),
                "category": self.pick(
                    ["error", "error", "report", "info", "Error", "error ", None]
                ),
                "caller": self.pick([None, "", "send", "it's"]),
                "message": self.pick([None, "two\nlines %s", "é" * 3000]),
            }
            for _ in range(300)
        ]
        return rows + rows[:30]
