"""Column expressions: JVM-side building blocks shared by batch and streaming plans."""

from tradelake.functions.wire import (
    decode_wire,
    encode_wire_json,
    is_one_object,
    lag_seconds,
    parse_event_time,
    parse_price,
    text_norm,
    utc_day,
    utc_hour,
    utc_text,
    utc_window_start,
)

__all__ = [
    "decode_wire",
    "encode_wire_json",
    "is_one_object",
    "lag_seconds",
    "parse_event_time",
    "parse_price",
    "text_norm",
    "utc_day",
    "utc_hour",
    "utc_text",
    "utc_window_start",
]
