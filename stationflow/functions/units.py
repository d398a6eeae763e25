"""Conversions from the stations' metric units."""

from pyspark.sql import Column

# Conversion factors, at the precision used by existing archives and uploads.
MPH_PER_MS = 2.2369362920544025
KMH_PER_MS = 3.6
KNOTS_PER_MS = 1.943844
INCHES_PER_MM = 0.0393700787
FEET_PER_METRE = 3.281
FREEZING_KELVIN = 273.15


def fahrenheit(degrees_c: Column) -> Column:
    return degrees_c * 1.8 + 32


def fahrenheit_to_celsius(degrees_f: Column) -> Column:
    return (degrees_f - 32) * 5 / 9


def kelvin(degrees_c: Column) -> Column:
    return degrees_c + FREEZING_KELVIN


def mph(speed_ms: Column) -> Column:
    return speed_ms * MPH_PER_MS


def kmh(speed_ms: Column) -> Column:
    return speed_ms * KMH_PER_MS


def knots(speed_ms: Column) -> Column:
    return speed_ms * KNOTS_PER_MS


def inches(millimetres: Column) -> Column:
    return millimetres * INCHES_PER_MM


def feet(metres: Column) -> Column:
    return metres * FEET_PER_METRE
