"""Small hand-built inputs: message tables and starting tables made up for the tests."""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone

from tradelake.schema import BRONZE_SCHEMA, MESSAGE_SCHEMA

T0 = datetime(2025, 3, 3, tzinfo=timezone.utc)


def trade(op, ts, exchange, price, operation, name="Ana Test", symbol="ABC", currency="USD"):
    """One made-up wire trade as a JSON object (fields left out when given as ...)."""
    fields = {"operation_id": op, "person_name": name, "symbol": symbol, "timestamp": ts,
              "exchange": exchange, "currency": currency, "price": price, "operation": operation}
    return json.dumps({k: v for k, v in fields.items() if v is not ...})


def messages(spark, rows):
    """rows: (seq, batch_id, value) -> a message table with made-up delivery columns."""
    data = [(seq, "shard-0", T0 + timedelta(seconds=100 * batch + seq), batch, "K", value)
            for seq, batch, value in rows]
    return spark.createDataFrame(data, MESSAGE_SCHEMA)


def empty_base(spark):
    return spark.createDataFrame([], BRONZE_SCHEMA)


# Upsert edge cases: (seq, batch, op, time, exchange, price, operation); times on 2024-01-01.
UPSERT_CASES = [
    (1, 0, "a", "10:00:00", "NASDAQ", 100, "sale"),
    (2, 0, "a", "10:05:00", "NASDAQ", 101, "sale"),
    (3, 0, "b", "10:00:00", "HKEX", 200, "purchase"),
    (4, 0, "c", "10:00:00", "JPX", 300, "sale"),
    (5, 0, "c", "10:00:00", "JPX", 301, "sale"),
    (6, 0, "d", "09:00:00", "SSE", 400, "purchase"),
    (7, 0, "d", None, "SSE", 401, "purchase"),
    (8, 0, None, "10:00:00", "SSE", 500, "sale"),
    (9, 0, None, "10:01:00", "SSE", 501, "sale"),
    (10, 1, "a", "09:00:00", "NASDAQ", 99, "sale"),
    (11, 1, "b", "11:00:00", "Euronext", 201, "sale"),
    (12, 1, "e", "10:00:00", "JPX", 600, "Sale"),
    (13, 1, None, "10:02:00", "SSE", 502, "sale"),
    (14, 1, "f", "10:00:00", None, 700, "purchase"),
]


def upsert_messages(spark, max_batch=None):
    rows = []
    for seq, batch, op, t, ex, price, side in UPSERT_CASES:
        if max_batch is not None and batch > max_batch:
            continue
        ts = None if t is None else f"2024-01-01 {t}"
        rows.append((seq, batch, trade(op, ts, ex, price, side)))
    return messages(spark, rows)
