"""Dashboard reports over routed trades: trends, patterns, anomalies and estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.operators import analytics, keyed, layers, segments, surveillance
from tradelake.plans.bronze import _tables, routed_trades
from tradelake.session import new_work_dir


def daily_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per exchange, side and day: count, total and mean price, and the 7-day trailing mean count."""
    return analytics.daily_trend(routed_trades(spark, tables_dir))


def top_symbols(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The most traded symbols per exchange, with purchase and sale counts."""
    return analytics.top_symbols(routed_trades(spark, tables_dir), k)


def price_outliers(spark: SparkSession, tables_dir: str, z: float = 3.0) -> DataFrame:
    """Trades more than ``z`` sample standard deviations from their symbol's mean price."""
    return analytics.price_outliers(routed_trades(spark, tables_dir), z)


def symbol_daily_ohlc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open, high, low and close price per symbol and day."""
    return analytics.symbol_daily_ohlc(routed_trades(spark, tables_dir))


def exchange_hourly_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per exchange and hour: trades, distinct traders and distinct symbols."""
    return analytics.exchange_hourly_activity(routed_trades(spark, tables_dir))


def trade_side_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buy and sell balance per symbol."""
    return analytics.trade_side_balance(routed_trades(spark, tables_dir))


def top_traders(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The most active traders overall."""
    return analytics.top_traders(routed_trades(spark, tables_dir), k)


def price_moving_average(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """Moving average of price over each symbol's last ``n`` trades."""
    return analytics.price_moving_average(routed_trades(spark, tables_dir), n)


def trader_sessions(spark: SparkSession, tables_dir: str, gap_seconds: int = 1_800) -> DataFrame:
    """Each trader's activity split into sessions separated by gaps over ``gap_seconds``."""
    return analytics.trader_sessions(routed_trades(spark, tables_dir), gap_seconds)


def exchange_local_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trades per exchange by local hour of day in the exchange's time zone."""
    t = _tables(spark, tables_dir)
    return analytics.exchange_local_hours(routed_trades(spark, tables_dir), t.regions())


def approx_distinct_traders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct traders per exchange and day."""
    return analytics.approx_distinct_traders(routed_trades(spark, tables_dir))


def approx_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of price per symbol."""
    return analytics.approx_price_quantiles(routed_trades(spark, tables_dir))


def gold_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold counts rolled up from exchanges to regions, per side."""
    t = _tables(spark, tables_dir)
    silver = layers.routed(keyed.bronze(t.messages(), t.base()))
    return analytics.gold_by_region(analytics.enrich(silver, t.regions()))


def gold_exchange_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each exchange's share of all sales and of all purchases, to watch how they concentrate."""
    t = _tables(spark, tables_dir)
    return analytics.exchange_share(layers.routed(keyed.bronze(t.messages(), t.base())))


def trade_volume_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trade count per exchange and side for the day on which the feed's last message arrived.

    That day is not over yet, so it is forecast from the full days before it.
    """
    today = _tables(spark, tables_dir).messages().agg(F.max(F.to_date("arrived_at"))).scalar()
    return analytics.volume_forecast(daily_trend(spark, tables_dir), today)


def price_anomaly_model(spark: SparkSession, tables_dir: str, threshold: float = 3.5) -> DataFrame:
    """Score each trade that the stream brought against its symbol's learned normal price.

    The profile (median and median absolute deviation per symbol) is learned from the
    starting table, the trades as they stood before the stream. Rows that still come from that
    table are history, not new trades, and get no score.
    """
    t = _tables(spark, tables_dir)
    profile = analytics.price_profile(t.base())
    streamed = keyed.bronze_state(t.messages(), t.base()).where(F.col("batch_id") > keyed.BASE_BATCH)
    trades = layers.routed(keyed.bronze_rows(streamed)).select(
        "operation_id", "symbol", "timestamp", "exchange", "price")
    return analytics.score_price_anomalies(trades, profile, threshold)


def best_execution_check(spark: SparkSession, tables_dir: str, max_age_seconds: int = 600) -> DataFrame:
    """Each trade's price against the last price of its symbol on another exchange."""
    return surveillance.best_execution(routed_trades(spark, tables_dir), max_age_seconds)


def quick_reversals(spark: SparkSession, tables_dir: str, max_gap_seconds: int = 600) -> DataFrame:
    """Trades that reverse the same trader's previous trade in the same symbol within minutes."""
    return surveillance.quick_reversals(routed_trades(spark, tables_dir), max_gap_seconds)


def symbols_traded_together(spark: SparkSession, tables_dir: str, min_traders: int = 5) -> DataFrame:
    """Symbols that several traders trade in one session."""
    path = new_work_dir(spark, "sessions")
    analytics.session_trades(routed_trades(spark, tables_dir)).select("person_name", "session", "symbol").distinct().write.parquet(path)
    return surveillance.traded_together(spark.read.parquet(path), min_traders)


def trader_segments(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Traders in up to ``k`` segments of similar behaviour, for the dashboard's view of patterns."""
    path = new_work_dir(spark, "traders")
    segments.trader_profiles(routed_trades(spark, tables_dir)).write.parquet(path)
    return segments.segment_traders(spark.read.parquet(path), k)
