"""Bronze built from the feed's tables, and the reports about how it evolved.

Bronze is the fold of :mod:`tradelake.operators.keyed` over ``trade_base`` and every decoded
message; it equals applying the stream's per-batch dedupe and upsert batch after batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.functions.wire import encode_wire_json as encode
from tradelake.operators import analytics, history, keyed, layers, quality
from tradelake.session import use_utc
from tradelake.sources import TradeTables


def _tables(spark: SparkSession, tables_dir: str) -> TradeTables:
    use_utc(spark)
    return TradeTables(spark, tables_dir)


def final_bronze(spark: SparkSession, tables_dir: str, precedence: str = keyed.ARRIVAL) -> DataFrame:
    """Bronze after the whole feed: one row per trade, plus the NULL-key rows."""
    t = _tables(spark, tables_dir)
    return keyed.bronze(t.messages(), t.base(), precedence)


def bronze_as_of_batch(spark: SparkSession, tables_dir: str, as_of: int = 863) -> DataFrame:
    """Time travel: bronze exactly as it stood after batch ``as_of`` (-1: before the stream)."""
    t = _tables(spark, tables_dir)
    return keyed.bronze(t.messages(), t.base(), as_of=as_of)


def bronze_event_time_precedence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze where the version with the newest trade time wins, whatever batch it came in."""
    return final_bronze(spark, tables_dir, keyed.EVENT_TIME)


def _versions(t: TradeTables) -> DataFrame:
    return keyed.base_versions(t.base()).unionByName(keyed.message_versions(t.messages()))


def _kept(t: TradeTables) -> DataFrame:
    return history.kept_versions(keyed.message_versions(t.messages()))


def precedence_disagreements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trades whose final row differs between arrival and event-time precedence."""
    return history.precedence_disagreements(_versions(_tables(spark, tables_dir)))


def exchange_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trades that updates moved to another exchange or the other side between batches."""
    t = _tables(spark, tables_dir)
    return history.exchange_moves(t.base(), _kept(t))


def unrouted_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze rows reaching neither silver side, per exact operation value."""
    return layers.unrouted_counts(final_bronze(spark, tables_dir))


def null_key_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze rows without operation_id, with the batch that inserted each."""
    t = _tables(spark, tables_dir)
    return history.null_key_rows(keyed.bronze_state(t.messages(), t.base()))


def upsert_batch_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch: rows updated and inserted by the upsert, and bronze's size after it."""
    t = _tables(spark, tables_dir)
    return history.upsert_batch_changes(t.base(), _kept(t))


def bronze_change_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row each batch's upsert inserted or updated, with old and new values."""
    t = _tables(spark, tables_dir)
    return history.bronze_change_feed(t.base(), _kept(t))


def bronze_snapshot_diff(spark: SparkSession, tables_dir: str, from_batch: int = 863,
                         to_batch: int = 1727) -> DataFrame:
    """Trades added, changed or unchanged between two as-of snapshots, per exchange."""
    return history.snapshot_diff(_versions(_tables(spark, tables_dir)), from_batch, to_batch)


def stream_gold_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales, purchases and unrouted bronze rows after every batch, as a live dashboard shows."""
    t = _tables(spark, tables_dir)
    return history.side_totals_by_batch(t.base(), _kept(t))


def currency_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze rows per currency other than exactly USD."""
    return quality.currency_audit(final_bronze(spark, tables_dir))


def encode_wire_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze rows encoded back into the feed's wire JSON."""
    return final_bronze(spark, tables_dir).select("operation_id", encode().alias("value"))


def stratified_trade_sample(spark: SparkSession, tables_dir: str, fraction: float = 0.01,
                            seed: int = 42) -> DataFrame:
    """A repeatable sample of about ``fraction`` of bronze rows from every exchange."""
    return analytics.stratified_sample(final_bronze(spark, tables_dir), fraction, seed)


def enrich_exchange_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze trades with the region, country and time zone of their exchange."""
    t = _tables(spark, tables_dir)
    return analytics.enrich(keyed.bronze(t.messages(), t.base()), t.regions())


def routed_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze rows whose operation is exactly 'sale' or 'purchase' (both silver sides)."""
    return layers.routed(final_bronze(spark, tables_dir))


