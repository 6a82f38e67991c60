"""Wire format of a trade: decode JSON messages into typed columns and encode rows back.

Every function returns a ``Column`` built from Spark built-ins, so plans stay inside
whole-stage code generation and no Python runs per row. Times are handled as UTC instants
regardless of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradelake.schema import WIRE_FIELDS

# Wire time format, whole seconds and no zone; the text is read as UTC.
WIRE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# A plain decimal number inside a JSON string.
_PLAIN_NUMBER = r"\A-?[0-9]+(\.[0-9]+)?\z"

# The price keeps its JSON type: a number may have an exponent, a text may not.
_WIRE_STRUCT = "struct<" + ",".join(
    f"`{f}`:{'variant' if f == 'price' else 'string'}" for f in WIRE_FIELDS) + ">"

_MICROS_PER_SECOND = 1_000_000
_MICROS_PER_HOUR = 3_600 * _MICROS_PER_SECOND
_MICROS_PER_DAY = 86_400 * _MICROS_PER_SECOND


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parsed_json(value: Column | str) -> Column:
    """The message body as a VARIANT, or NULL when it is not valid JSON."""
    return F.try_parse_json(_col(value))


def is_one_object(value: Column | str) -> Column:
    """True when the body is exactly one JSON object (no array, scalar, null or trailing text)."""
    objects = _as_list(value, "map<string,variant>")
    return F.coalesce((F.size(objects) == 1) & objects[0].isNotNull(), F.lit(False))


def _as_list(value: Column | str, element: str) -> Column:
    """The body as a list of JSON values, read in brackets: two objects in one body are then two."""
    body = F.concat(F.lit("["), _col(value), F.lit("]"))
    return F.try_variant_get(F.try_parse_json(body), "$", f"array<{element}>")


def wire_fields(value: Column | str) -> Column:
    """Struct of the eight wire fields as raw text; NULL when the body is not one object.

    Fields are looked up by exact, case-sensitive name. Absent fields and JSON nulls give
    NULL; numbers give their text; extra fields are ignored.
    """
    return _only(_as_list(value, _WIRE_STRUCT))


def _only(values: Column) -> Column:
    return F.when(F.size(values) == 1, values[0])


def parse_event_time(text: Column | str) -> Column:
    """Strict ``yyyy-MM-dd HH:mm:ss`` in UTC; any other text, or an invalid date, gives NULL."""
    t = _col(text)
    return F.try_to_timestamp(F.concat(t, F.lit(" +0000")), F.lit(WIRE_TIME_FORMAT + " Z"))


def parse_price(text: Column | str) -> Column:
    """A plain decimal number as DOUBLE; other text ('x', '', '12,50', '1e5', 'NaN') gives NULL."""
    t = _col(text)
    return F.when(t.rlike(_PLAIN_NUMBER), t.try_cast("double"))


def price_value(price: Column) -> Column:
    """A JSON price as DOUBLE: any number, or text that is a plain decimal number."""
    is_number = F.schema_of_variant(price).rlike("^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)")
    return F.when(is_number, F.try_variant_get(price, "$", "double")).otherwise(
        F.when(F.schema_of_variant(price) == "STRING", parse_price(F.try_variant_get(price, "$", "string"))))


def decode_wire(value: Column | str) -> tuple[Column, list[Column]]:
    """Decode a message body into ``(is_corrupt, [eight typed trade columns])``.

    Every output column repeats the parse; to parse each body once, project
    :func:`wire_fields` into a column first and use :func:`typed_fields` on it, as
    :func:`decode_frame` does.
    """
    return typed_fields(wire_fields(value))


def typed_fields(fields: Column) -> tuple[Column, list[Column]]:
    """``(is_corrupt, [eight typed columns])`` from the struct of :func:`wire_fields`."""
    is_corrupt = fields.isNull()
    cols = []
    for name in WIRE_FIELDS:
        raw = fields.getField(name)
        if name == "timestamp":
            cols.append(parse_event_time(raw).alias(name))
        elif name == "price":
            cols.append(price_value(raw).alias(name))
        else:
            cols.append(raw.alias(name))
    return is_corrupt.alias("is_corrupt"), cols


def decode_frame(df, keep: tuple[str, ...] = (), value: str = "value"):
    """``df``'s ``keep`` columns, ``is_corrupt`` and the eight typed fields, parsing once.

    The parsed body passes through a one-element ``explode``. Catalyst neither copies the parse into
    later uses nor pushes filters on its fields below it, so each body is parsed a single time.
    """
    parsed = F.explode_outer(F.array(_as_list(value, _WIRE_STRUCT))).alias("_wire")
    staged = df.select(*[F.col(c) for c in keep], parsed)
    is_corrupt, cols = typed_fields(_only(F.col("_wire")))
    return staged.select(*[F.col(c) for c in keep], is_corrupt, *cols)


def encode_wire_json(
    operation_id: Column | str = "operation_id",
    person_name: Column | str = "person_name",
    symbol: Column | str = "symbol",
    timestamp: Column | str = "timestamp",
    exchange: Column | str = "exchange",
    currency: Column | str = "currency",
    price: Column | str = "price",
    operation: Column | str = "operation",
) -> Column:
    """Encode a trade as one wire JSON object: eight fields in wire order, NULLs as JSON null.

    The time is written as ``yyyy-MM-dd HH:mm:ss`` UTC text and the price as a number rounded
    half-even to cents.
    """
    payload = F.struct(
        _col(operation_id).alias("operation_id"),
        _col(person_name).alias("person_name"),
        _col(symbol).alias("symbol"),
        utc_text(_col(timestamp)).alias("timestamp"),
        _col(exchange).alias("exchange"),
        _col(currency).alias("currency"),
        F.bround(_col(price), 2).alias("price"),
        _col(operation).alias("operation"),
    )
    return F.to_json(payload, {"ignoreNullFields": "false"})


def utc_text(ts: Column | str) -> Column:
    """An instant as ``yyyy-MM-dd HH:mm:ss`` in UTC, whatever the session time zone; NULL stays NULL."""
    micros = F.unix_micros(_col(ts))
    day = F.floor(micros / _MICROS_PER_DAY)
    second_of_day = F.floor((micros - day * _MICROS_PER_DAY) / _MICROS_PER_SECOND).cast("int")
    return F.when(micros.isNotNull(), F.format_string(
        "%s %02d:%02d:%02d",
        F.date_from_unix_date(day.cast("int")).cast("string"),
        F.floor(second_of_day / 3_600).cast("int"),
        F.floor((second_of_day % 3_600) / 60).cast("int"),
        (second_of_day % 60).cast("int"),
    ))


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / _MICROS_PER_DAY).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """An instant truncated to its UTC hour."""
    return utc_window_start(ts, 3_600)


def utc_window_start(ts: Column | str, seconds: int) -> Column:
    """Start of the aligned UTC interval of ``seconds`` holding an instant."""
    width = seconds * _MICROS_PER_SECOND
    return F.timestamp_micros(F.floor(F.unix_micros(_col(ts)) / width) * width)


def lag_seconds(later: Column | str, earlier: Column | str) -> Column:
    """Whole seconds from ``earlier`` to ``later``, rounded down (negative when later is before)."""
    diff = F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))
    return F.floor(diff / _MICROS_PER_SECOND).cast("long")


def text_norm(text: Column | str) -> Column:
    """Text with surrounding white space removed and letters lower-cased."""
    return F.lower(F.regexp_replace(_col(text), r"(?U)^\s+|\s+$", ""))
