"""Streaming jobs besides bronze: raw landing, running counts, first-arrival dedupe, windows.

Stateful jobs keep their state in the checkpoint (Spark's state store) and write each
micro-batch's updated rows under ``epoch=<n>`` of their output folder, replacing only that
folder, so a replayed batch is idempotent. Reading the output takes, per key, the row of the
latest epoch.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelake.functions.wire import decode_frame, utc_window_start
from tradelake.plans.feed import lag_sums, mean_lags, watermarked, window_totals
from tradelake.plans.store import path_exists
from tradelake.schema import MESSAGE_SCHEMA, WIRE_FIELDS
from tradelake.session import state_on_disk
from tradelake.streaming.source import read_message_stream


def _decoded_stream(stream: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    return decode_frame(stream, keep)


def _latest_epoch(df: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, the row written by the latest micro-batch."""
    w = Window.partitionBy(*keys).orderBy(F.desc("epoch"))
    return df.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r", "epoch")


@dataclass
class StreamJob:
    """Common shape: a landing folder in, an output folder and a checkpoint."""

    spark: SparkSession
    landing_dir: str
    output_dir: str
    checkpoint: str
    max_files_per_trigger: int | None = None

    def stream(self) -> DataFrame:
        return read_message_stream(self.spark, self.landing_dir, self.checkpoint,
                                   max_files_per_trigger=self.max_files_per_trigger)

    def _write_epoch(self, batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.output_dir}/epoch={epoch}")

    def _start(self, df: DataFrame, mode: str, available_now: bool, trigger: str,
               write: Callable[[DataFrame, int], None] | None = None):
        writer = (df.writeStream.outputMode(mode).foreachBatch(write or self._write_epoch)
                  .option("checkpointLocation", self.checkpoint))
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
            processingTime=trigger)
        return writer.start()

    def _epochs(self, schema: str) -> DataFrame:
        if not path_exists(self.spark, self.output_dir):
            return self.spark.createDataFrame([], schema + ", epoch bigint")
        return self.spark.read.schema(schema + ", epoch bigint").parquet(self.output_dir)


class RawLanding(StreamJob):
    """Append every delivered message, unchanged, to a raw Parquet table.

    Uses the file sink, whose commit log makes the output exactly-once across restarts:
    each ``seq`` appears once however often the job stops.
    """

    def start(self, available_now: bool = True, trigger: str = "100 seconds"):
        writer = (self.stream().writeStream.format("parquet").option("path", self.output_dir)
                  .option("checkpointLocation", self.checkpoint))
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
            processingTime=trigger)
        return writer.start()

    def table(self) -> DataFrame:
        return self.spark.read.schema(MESSAGE_SCHEMA).parquet(self.output_dir)


RUNNING_SCHEMA = "exchange string, operation string, n_messages bigint, total_price double"


class RunningCounts(StreamJob):
    """Running message count and price total per decoded exchange and operation."""

    def start(self, available_now: bool = True, trigger: str = "100 seconds"):
        d = _decoded_stream(self.stream(), ("batch_id",)).where(~F.col("is_corrupt"))
        agg = d.groupBy("exchange", "operation").agg(
            F.count(F.lit(1)).alias("n_messages"), F.sum("price").alias("total_price"))
        return self._start(agg, "update", available_now, trigger)

    def table(self) -> DataFrame:
        return _latest_epoch(self._epochs(RUNNING_SCHEMA), ["exchange", "operation"])


FIRST_ARRIVAL_SCHEMA = ("operation_id string, seq bigint, arrived_at timestamp, person_name string, "
                        "symbol string, timestamp timestamp, exchange string, currency string, "
                        "price double, operation string")


class FirstArrivalDedupe(StreamJob):
    """Keep only the first arrival (smallest ``arrived_at``, then ``seq``) of each trade.

    A streaming ``min_by`` per ``operation_id`` holds one row per trade in the state store, on disk;
    in update mode a key is emitted when first seen (and again only if an earlier arrival
    shows up later), so the output is the first arrival whatever the file order.
    """

    def start(self, available_now: bool = True, trigger: str = "100 seconds"):
        d = _decoded_stream(self.stream(), ("seq", "arrived_at"))
        d = d.where(~F.col("is_corrupt") & F.col("operation_id").isNotNull())
        payload = F.struct("seq", "arrived_at", *[c for c in WIRE_FIELDS if c != "operation_id"])
        first = d.groupBy("operation_id").agg(
            F.min_by(payload, F.struct("arrived_at", "seq")).alias("m")).select(
            "operation_id", "m.*")
        with state_on_disk(self.spark):
            return self._start(first, "update", available_now, trigger)

    def table(self) -> DataFrame:
        return _latest_epoch(self._epochs(FIRST_ARRIVAL_SCHEMA), ["operation_id"])


def _timed_stream(stream: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    d = _decoded_stream(stream, keep)
    return d.where(~F.col("is_corrupt") & F.col("timestamp").isNotNull())


WINDOW_SCHEMA = "exchange string, window_start timestamp, n_messages bigint, total_price double"
MARK_SCHEMA = "batch_id bigint, batch_max timestamp, n_dropped bigint"


@dataclass
class EventTimeWindows(StreamJob):
    """Event-time windows per exchange behind a watermark; late messages are dropped.

    A message is dropped when its own time is at or before the largest event time of earlier delivery batches minus the
    delay. Spark's watermark judges a row by the end of its window instead, so the job keeps its own: each micro-batch
    stores the largest time of its delivery batches, and reads those of the micro-batches before it. It may hold any
    number of delivery batches. Windows are stored as partial sums, so none is kept in memory, and a replayed micro-batch replaces its own.
    """

    window_seconds: int = 300
    delay_seconds: int = 600

    def _marks(self) -> StreamJob:
        return StreamJob(self.spark, self.landing_dir, f"{self.output_dir}/marks", self.checkpoint)

    def _windows(self) -> StreamJob:
        return StreamJob(self.spark, self.landing_dir, f"{self.output_dir}/windows", self.checkpoint)

    def _add(self, batch: DataFrame, epoch: int) -> None:
        batch = batch.persist()
        try:
            known = self._marks()._epochs(MARK_SCHEMA).where(F.col("epoch") < epoch).select("batch_id", "batch_max")
            rows = watermarked(batch, self.delay_seconds, known)
            marks = rows.groupBy("batch_id").agg(F.max("timestamp").alias("batch_max"), F.count_if("late").alias("n_dropped"))
            self._windows()._write_epoch(window_totals(rows.where(~F.col("late")), self.window_seconds), epoch)
            self._marks()._write_epoch(marks, epoch)
        finally:
            batch.unpersist()

    def start(self, available_now: bool = True, trigger: str = "100 seconds"):
        return self._start(_timed_stream(self.stream(), ("batch_id",)), "append", available_now, trigger, self._add)

    def table(self) -> DataFrame:
        return self._windows()._epochs(WINDOW_SCHEMA).groupBy("exchange", "window_start").agg(
            F.sum("n_messages").alias("n_messages"), F.sum("total_price").alias("total_price"))

    def dropped(self) -> DataFrame:
        """Late messages dropped per delivery batch."""
        return self._marks()._epochs(MARK_SCHEMA).groupBy("batch_id").agg(F.sum("n_dropped").alias("n_dropped"))


LAG_SCHEMA = "batch_id bigint, n_messages bigint, total_lag bigint, max_lag_seconds bigint, n_future bigint, n_late bigint"


class ArrivalLag(StreamJob):
    """How far behind arrival the trade times of each delivery batch are."""

    def _add(self, batch: DataFrame, epoch: int) -> None:
        self._write_epoch(lag_sums(batch), epoch)

    def start(self, available_now: bool = True, trigger: str = "100 seconds"):
        return self._start(_timed_stream(self.stream(), ("batch_id", "arrived_at")), "append", available_now, trigger, self._add)

    def table(self) -> DataFrame:
        return mean_lags(self._epochs(LAG_SCHEMA))


BURST_SCHEMA = "symbol string, window_start timestamp, n_trades bigint"


@dataclass
class SymbolBursts(StreamJob):
    """Symbols with many distinct trades in one minute of event time.

    The checkpoint's state, kept on disk, holds every (symbol, minute, trade) once, so redeliveries and corrections count once across
    micro-batches and restarts. Each micro-batch writes only the trades that are new in it.
    """

    min_trades: int = 20

    def _add(self, batch: DataFrame, epoch: int) -> None:
        self._write_epoch(batch.groupBy("symbol", "window_start").agg(F.count("*").alias("n_trades")), epoch)

    def start(self, available_now: bool = True, trigger: str = "100 seconds"):
        trades = _timed_stream(self.stream(), ()).where(F.col("symbol").isNotNull() & F.col("operation_id").isNotNull()).select(
            "symbol", utc_window_start("timestamp", 60).alias("window_start"), "operation_id")
        with state_on_disk(self.spark):
            return self._start(trades.dropDuplicates(), "append", available_now, trigger, self._add)

    def table(self) -> DataFrame:
        counts = self._epochs(BURST_SCHEMA).groupBy("symbol", "window_start").agg(F.sum("n_trades").alias("n_trades"))
        return counts.where(F.col("n_trades") >= self.min_trades)
