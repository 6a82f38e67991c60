"""Structured Streaming jobs over a landing folder of delivered messages.

Messages land as Parquet files with the columns of the raw stream (``seq``, ``shard``,
``arrived_at``, ``batch_id``, ``key``, ``value``), as a connector drops them. A Kafka source
gives the same columns by configuration (``key``/``value`` cast to text, delivery metadata as
extra columns).
"""

from tradelake.streaming.bronze_ingest import BronzeIngest, IngestConfig

__all__ = ["BronzeIngest", "IngestConfig"]
