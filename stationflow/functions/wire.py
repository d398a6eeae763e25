"""Strict JSON decoding for receiver payloads, and URL encoding for network uploads."""

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    format_string,
    from_json,
    get,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    rint,
    schema_of_variant,
    size,
    to_json,
    transform,
    url_encode,
    when,
    xxhash64,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_QUOTED_DECIMAL = r'\A"[+-]?(\d+(\.\d*)?|\.\d+)"\z'
# Unless this is enabled on the session, a value that contains duplicate keys is treated as missing.
ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"


def parse_json_with_sentinel(text: Column, keys: Iterable[str]) -> Column:
    """Parse ``text`` as the first element of an array that ends with a sentinel; see ``unwrap_json_object``.

    ``from_json`` stops reading after the first value, so by itself it would accept an object with trailing content.
    The sentinel, a hash of the text, is only reached if nothing follows the object. The requested top-level ``keys``
    are read as variants, which distinguish ``5`` from ``"5"``.
    """
    fields = ", ".join(f"`{key}` variant" for key in keys)
    wrapped = concat(lit("["), text, lit(',{"_seal":"'), _seal(text), lit('"}]'))
    return from_json(
        wrapped, f"array<struct<{fields}, _seal string>>", _STRICT_JSON_OPTIONS
    )


def unwrap_json_object(parsed: Column, text: Column) -> Column:
    """Return the object from ``parse_json_with_sentinel``, or null unless ``text`` is exactly one valid JSON object."""
    is_valid = (size(parsed) == 2) & (get(parsed, 1)["_seal"] == _seal(text))
    return when(is_valid, get(parsed, 0))


def json_string(value: Column) -> Column:
    """Return the value of a JSON string, or null for any other type."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def json_identifier(value: Column, text: Column, key: str) -> Column:
    """Return the ``value`` of ``key`` in ``text`` as a string if it is a JSON string or integer, otherwise null.

    Beyond 64 bits, a variant does not record whether a number was written as an integer, so these rare cases are
    reparsed from ``text``.
    """
    raw_value = from_json(text, f"`{key}` string")[key]
    return when(
        schema_of_variant(value).isin("STRING", "BIGINT"), value.cast("string")
    ).otherwise(nullif(regexp_extract(raw_value, r"\A-?\d+\z", 0), lit("")))


def json_numbers(values: Column) -> Column:
    """Convert an array of variants to doubles.

    Accepts finite numbers, quoted plain decimals and booleans (as 1 or 0); anything else becomes null. Parsing the
    serialized JSON is several times faster than casting variants.
    """

    def parse_number(literal: Column) -> Column:
        return (
            when(F.ascii(literal).between(ord("-"), ord("9")), literal)
            .when(literal == "true", "1")
            .when(literal == "false", "0")
            .when(literal.rlike(_QUOTED_DECIMAL), btrim(literal, lit('"')))
            .cast("double")
        )

    numbers = transform(transform(values, lambda value: to_json(value)), parse_number)
    return transform(numbers, lambda value: when(F.abs(value) < math.inf, value))


def format_decimal(number: Column) -> Column:
    """Format a number in fixed-point notation with one to six decimals, trimming trailing zeros: 68.0, 0.0004."""
    # Fast path: nearly all reported values have at most two decimals, which a much cheaper cast formats correctly.
    can_cast = (rint(number * 100) / 100 == number) & (F.abs(number) < 1e7)
    overflow_fallback = when(number.isNotNull(), format_string("%.6f", number))
    fixed_point = coalesce(
        number.try_cast("decimal(38,6)").cast("string"), overflow_fallback
    )
    return when(can_cast, (number + 0.0).cast("string")).otherwise(
        regexp_replace(fixed_point, r"0{1,5}\z", "")
    )


def form_encode(text: Column) -> Column:
    """Form-encode text. Unlike ``url_encode``, this leaves exactly the RFC 3986 unreserved characters unescaped."""
    return replace(
        replace(url_encode(text), lit("*"), lit("%2A")), lit("%7E"), lit("~")
    )


def _seal(text: Column) -> Column:
    return F.hex(xxhash64(text))
