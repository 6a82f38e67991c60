"""Reports over the raw message feed: decoding, quality, schema, sizes, lateness and bursts.

Stream-shaped reports (per-batch lag, event-time windows with a watermark, bursts) are computed
here as batch replays over the whole table with the stream's per-batch semantics; the live
versions are in :mod:`tradelake.streaming`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelake.functions.wire import lag_seconds, utc_window_start
from tradelake.operators import analytics, quality
from tradelake.operators.keyed import latest_per_key_in_batch as keep_latest
from tradelake.operators.keyed import message_versions
from tradelake.session import use_utc
from tradelake.sources import TradeTables
from tradelake.sources import decode_messages as decode
from tradelake.sources import infer_feed_schema as infer

ARRIVAL_KEEP = ("seq", "batch_id", "arrived_at")


def _tables(spark: SparkSession, tables_dir: str) -> TradeTables:
    use_utc(spark)
    return TradeTables(spark, tables_dir)


def decoded_feed(spark: SparkSession, tables_dir: str,
                 keep: tuple[str, ...] = ARRIVAL_KEEP) -> DataFrame:
    return decode(_tables(spark, tables_dir).messages(), keep)


def decode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message decoded into the eight typed trade columns, flagged when corrupt."""
    return decode(_tables(spark, tables_dir).messages())


def latest_per_key_in_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch, the newest non-corrupt message of each operation_id (NULL ids as one group)."""
    return keep_latest(message_versions(_tables(spark, tables_dir).messages()))


def batch_quality_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch: messages, corrupt ones, distinct trades, NULL keys and rows after dedupe."""
    return quality.batch_quality_counts(decoded_feed(spark, tables_dir, ("batch_id",)))


def quarantine_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per message: 'valid' or 'rejected', with the first failing reason."""
    return quality.quarantine_status(decoded_feed(spark, tables_dir, ("seq", "batch_id")))


def conform_to_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages whose field names differ from the wire schema: missing and extra names."""
    return quality.schema_drift(_tables(spark, tables_dir).messages())


def field_quality_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per wire field: absent, null, unparseable, valid and distinct-value counts."""
    return quality.field_quality_profile(_tables(spark, tables_dir).messages())


def infer_feed_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per top-level field of the feed's objects: the narrowest covering type and presence."""
    return infer(_tables(spark, tables_dir).messages())


def avg_record_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean UTF-8 size of the delivered messages in KiB."""
    return quality.avg_record_size(_tables(spark, tables_dir).messages())


def duplicate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages delivered more than once with byte-identical key and body."""
    return quality.duplicate_deliveries(_tables(spark, tables_dir).messages())


def message_key_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages, bytes, share and batches per partition key of the stream."""
    return quality.message_key_distribution(_tables(spark, tables_dir).messages())


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late trades arrive relative to their event time, per decoded exchange."""
    return quality.late_arrivals(decoded_feed(spark, tables_dir))


def trade_revision_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trade: how often and over what period it was published and revised."""
    t = _tables(spark, tables_dir)
    return quality.trade_revision_history(decode(t.messages(), ARRIVAL_KEEP), t.base())


def text_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Symbols, exchanges and operations spelled several ways (case or surrounding spaces)."""
    t = _tables(spark, tables_dir)
    return quality.text_variants(decode(t.messages(), ()), t.base())


def approx_heavy_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Symbols with at least 1% of the messages that carry a symbol, with their share."""
    return analytics.heavy_symbols(decoded_feed(spark, tables_dir, ()))


def approx_distinct_trades_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per exchange and arrival hour: messages and estimated distinct trades."""
    return analytics.approx_distinct_trades_by_hour(decoded_feed(spark, tables_dir))


def _timed(spark: SparkSession, tables_dir: str) -> DataFrame:
    d = decoded_feed(spark, tables_dir)
    return d.where(~F.col("is_corrupt") & F.col("timestamp").isNotNull())


def stream_arrival_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per micro-batch: how far behind arrival the trade times are."""
    return mean_lags(lag_sums(_timed(spark, tables_dir)))


def lag_sums(rows: DataFrame) -> DataFrame:
    """Per batch, the counts and sums of :func:`mean_lags`, which add up over parts of a batch."""
    lags = rows.select("batch_id", lag_seconds("arrived_at", "timestamp").alias("lag"))
    return lags.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n_messages"), F.sum("lag").alias("total_lag"), F.max("lag").alias("max_lag_seconds"),
        F.count_if(F.col("lag") < 0).alias("n_future"), F.count_if(F.col("lag") > 600).alias("n_late"))


def mean_lags(sums: DataFrame) -> DataFrame:
    """Messages, mean and largest lag per batch, how many were dated ahead, and how many came over ten minutes late."""
    total = {name: F.sum(name).alias(name) for name in ("n_messages", "n_future", "n_late")}
    return sums.groupBy("batch_id").agg(
        total["n_messages"], (F.sum("total_lag") / F.sum("n_messages")).alias("mean_lag_seconds"),
        F.max("max_lag_seconds").alias("max_lag_seconds"), total["n_future"], total["n_late"])


def batch_maxima(rows: DataFrame) -> DataFrame:
    """The largest event time of each delivery batch, as ``batch_max``."""
    return rows.groupBy("batch_id").agg(F.max("timestamp").alias("batch_max"))


def watermarked(rows: DataFrame, delay_seconds: int = 600, known: DataFrame | None = None) -> DataFrame:
    """Rows with ``late`` set as a stream with an event-time watermark would drop them.

    The watermark of batch b is the largest event time of all earlier batches minus the
    delay; a row at or before it is late. Per-batch maxima form a table bounded by the number
    of batches, so the running maximum is cheap. ``known`` holds such maxima of batches that were seen before.
    """
    per_batch = batch_maxima(rows)
    if known is not None:
        per_batch = per_batch.unionByName(known).groupBy("batch_id").agg(F.max("batch_max").alias("batch_max"))
    earlier = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    marks = per_batch.select(
        "batch_id",
        (F.max("batch_max").over(earlier) - F.make_interval(secs=F.lit(delay_seconds)))
        .alias("watermark"))
    # Rows stay where they are: the marks, one for each batch, are sent to them.
    joined = rows.join(F.broadcast(marks), "batch_id")
    late = F.col("watermark").isNotNull() & (F.col("timestamp") <= F.col("watermark"))
    return joined.withColumn("late", late)


def stream_event_time_windows(spark: SparkSession, tables_dir: str, window_seconds: int = 300,
                              delay_seconds: int = 600) -> DataFrame:
    """Five-minute event-time windows per exchange, dropping messages behind a ten-minute
    watermark, as the stream computes them with one micro-batch per delivery batch."""
    return window_totals(watermarked(_timed(spark, tables_dir), delay_seconds).where(~F.col("late")), window_seconds)


def window_totals(rows: DataFrame, window_seconds: int = 300) -> DataFrame:
    """Messages and total price per exchange and aligned window of event time."""
    return rows.groupBy("exchange", utc_window_start("timestamp", window_seconds).alias("window_start")).agg(
        F.count(F.lit(1)).alias("n_messages"), F.sum("price").alias("total_price"))


def late_drops_per_batch(spark: SparkSession, tables_dir: str, delay_seconds: int = 600) -> DataFrame:
    """Per batch with timed messages: its watermark, those messages, and how many it drops as late."""
    rows = watermarked(_timed(spark, tables_dir), delay_seconds)
    return rows.groupBy("batch_id").agg(
        F.first("watermark").alias("watermark"), F.count(F.lit(1)).alias("n_messages"), F.count_if("late").alias("n_dropped"))


def stream_symbol_bursts(spark: SparkSession, tables_dir: str, min_trades: int = 20) -> DataFrame:
    """Symbols with at least ``min_trades`` distinct trades in one minute of event time."""
    rows = _timed(spark, tables_dir).where(F.col("symbol").isNotNull()
                                           & F.col("operation_id").isNotNull())
    per_minute = rows.groupBy("symbol", utc_window_start("timestamp", 60).alias("window_start")).agg(
        F.count_distinct("operation_id").alias("n_trades"))
    return per_minute.where(F.col("n_trades") >= min_trades)
