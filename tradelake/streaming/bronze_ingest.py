"""Bronze ingest: decode, dedupe per delivery batch and upsert, one micro-batch at a time.

Each micro-batch (``foreachBatch``) decodes its messages, keeps the newest row per delivery
batch and key, and writes that change set to the bronze store under its own epoch folder,
together with per-batch quality counts. The write replaces only that epoch's folder, so a
batch replayed after a failure between write and commit changes nothing. Errors propagate
out of the batch function, which fails the query; on restart the uncommitted batch is replayed
from the checkpoint.

With ``cleanse``, only valid trades reach bronze; the rejected messages go to a quarantine table
with their reason. With ``compact_every``, earlier change sets are folded into a new base after
every so many micro-batches, so reads stay cheap.

Run it as a module::

    python -m tradelake.streaming.bronze_ingest --landing DIR --bronze DIR \
        --checkpoint DIR [--base-table PATH] [--trigger "100 seconds" | --available-now] \
        [--cleanse] [--compact-every N] [--table NAME] [--primary-key COLUMN] [--partition-key COLUMN] \
        [--precedence arrival|event_time] [--source-format FORMAT] [--source-schema DDL] [--source-options JSON]

Any Spark stream source will do whose rows have the message's body in ``value``. Without a ``batch_id``, each micro-batch is
a delivery batch of its own; with event-time precedence the result then doesn't depend on how messages are cut into them.
"""

from __future__ import annotations

import argparse
import json
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tradelake.operators import keyed, quality
from tradelake.plans.store import BronzeStore
from tradelake.schema import BRONZE_COLUMNS, BRONZE_SCHEMA, MESSAGE_SCHEMA
from tradelake.sources.messages import decode_messages
from tradelake.streaming.source import has_checkpoint, read_message_stream

DEFAULT_TRIGGER = "100 seconds"


@dataclass(frozen=True)
class IngestConfig:
    """Arguments of the bronze ingest job."""

    landing_dir: str
    bronze_dir: str
    checkpoint: str
    primary_key: str = "operation_id"
    partition_key: str = "exchange"
    trigger: str | None = DEFAULT_TRIGGER
    start_at: str | None = None
    max_files_per_trigger: int | None = None
    cleanse: bool = False
    compact_every: int | None = None
    table: str | None = None
    precedence: str = keyed.ARRIVAL
    source_format: str = "parquet"
    source_schema: StructType | str = MESSAGE_SCHEMA
    source_options: dict[str, str] = field(default_factory=dict)

    @property
    def table_dir(self) -> str:
        """The folder of the bronze table: ``bronze_dir``, or the folder named after the table in it."""
        return "/".join(part.rstrip("/") for part in (self.bronze_dir, self.table) if part)

    @property
    def metrics_dir(self) -> str:
        return f"{self.table_dir}/batch_metrics"

    @property
    def quarantine_dir(self) -> str:
        return f"{self.table_dir}/quarantine"


def bronze_store(spark: SparkSession, config: IngestConfig) -> BronzeStore:
    """The bronze store of a job, in its table's folder."""
    return BronzeStore(spark, config.table_dir, config.partition_key, config.primary_key, config.precedence)


class BronzeIngest:
    """The streaming bronze job; ``start()`` returns the running ``StreamingQuery``."""

    def __init__(self, spark: SparkSession, config: IngestConfig):
        unknown = {config.primary_key, config.partition_key} - set(BRONZE_COLUMNS)
        if unknown:
            raise ValueError(f"bronze has no column {', '.join(sorted(unknown))}")
        self.spark = spark
        self.config = config
        self.store = bronze_store(spark, config)

    def prepare(self, base_rows: DataFrame | None = None) -> None:
        """Create the bronze store, seeded with ``base_rows`` (empty when None).

        A fresh checkpoint against a store that already holds change sets is refused: batch
        ids restart with a new checkpoint, so old change sets would be misordered.
        """
        if not has_checkpoint(self.spark, self.config.checkpoint) and self.store.has_changes():
            raise RuntimeError("the bronze store has change sets from another checkpoint")
        if base_rows is None:
            base_rows = self.spark.createDataFrame([], BRONZE_SCHEMA)
        self.store.initialize(base_rows.select(*BRONZE_COLUMNS))

    def process_batch(self, batch: DataFrame, epoch: int) -> None:
        """Apply one micro-batch; raising here fails the query so the batch is replayed."""
        if not self.store.has_base():
            self.store.initialize(self.spark.createDataFrame([], BRONZE_SCHEMA))
        if batch.isEmpty():
            return
        # Sources without batch and sequence numbers count each micro-batch as one delivery batch.
        batch = batch.withColumns({name: F.lit(value).cast("long") for name, value in (("batch_id", epoch), ("seq", None))
                                   if name not in batch.columns})
        # Decoding costs the most, so all the writes below share it.
        decoded = decode_messages(batch, keep=("seq", "batch_id")).persist()
        try:
            metrics = quality.batch_quality_counts(decoded)
            metrics.write.mode("overwrite").parquet(f"{self.config.metrics_dir}/epoch={epoch}")
            accepted = decoded.where(~F.col("is_corrupt"))
            if self.config.cleanse:
                accepted, rejected = quality.quarantine(decoded)
                rejected.write.mode("overwrite").parquet(f"{self.config.quarantine_dir}/epoch={epoch}")
            versions = accepted.select(*keyed.VERSION_COLUMNS)
            self.store.write_changes(keyed.latest_per_key_in_batch(versions, self.config.primary_key), epoch)
        finally:
            decoded.unpersist()
        # This micro-batch may still be replayed, so only the ones before it are folded.
        if self.config.compact_every and epoch and epoch % self.config.compact_every == 0:
            self.store.compact(epoch - 1)

    def start(self, available_now: bool = False):
        """Start the stream on the configured trigger, or once over all landed data."""
        c = self.config
        stream = read_message_stream(self.spark, c.landing_dir, c.checkpoint, c.start_at,
                                     c.max_files_per_trigger, c.source_format, c.source_schema, c.source_options)
        writer = stream.writeStream.foreachBatch(self.process_batch).option(
            "checkpointLocation", c.checkpoint)
        if available_now or not c.trigger:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=c.trigger)
        return writer.start()

    def run_available(self) -> None:
        """Process everything landed so far, then stop."""
        self.start(available_now=True).awaitTermination()

    def batch_metrics(self) -> DataFrame:
        """Per delivery batch: messages, corrupt messages and NULL-key messages."""
        m = self.spark.read.parquet(self.config.metrics_dir)
        return m.groupBy("batch_id").agg(*[F.sum(c).cast("long").alias(c) for c in
                                           ("n_messages", "n_corrupt", "n_null_key")])

    def quarantined(self) -> DataFrame:
        """The rejected messages as decoded, each with its ``reason``."""
        return self.spark.read.parquet(self.config.quarantine_dir).drop("epoch")

    def bronze(self) -> DataFrame:
        return self.store.read()


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Stream landed trade messages into bronze.")
    parser.add_argument("--landing", required=True)
    parser.add_argument("--bronze", required=True)
    parser.add_argument("--checkpoint", required=True)
    parser.add_argument("--base-table", help="Parquet path of bronze as it stood before the stream")
    parser.add_argument("--primary-key", default="operation_id")
    parser.add_argument("--partition-key", default="exchange")
    parser.add_argument("--trigger", default=DEFAULT_TRIGGER)
    parser.add_argument("--available-now", action="store_true")
    parser.add_argument("--start-at")
    parser.add_argument("--cleanse", action="store_true", help="keep rejected messages out of bronze")
    parser.add_argument("--compact-every", type=int, help="micro-batches between two compactions")
    parser.add_argument("--table", help="keep the table in this folder of the bronze folder")
    parser.add_argument("--precedence", choices=keyed.PRECEDENCES, default=keyed.ARRIVAL)
    parser.add_argument("--source-format", default="parquet")
    parser.add_argument("--source-schema", default=MESSAGE_SCHEMA, help="columns of the source, as in CREATE TABLE")
    parser.add_argument("--source-options", type=json.loads, default={}, help="options of the source, as a JSON object")
    args = parser.parse_args(argv)
    from tradelake.session import build_session

    spark = build_session("bronze_ingest")
    config = IngestConfig(args.landing, args.bronze, args.checkpoint, args.primary_key,
                          args.partition_key, None if args.available_now else args.trigger,
                          args.start_at, cleanse=args.cleanse, compact_every=args.compact_every, table=args.table,
                          precedence=args.precedence, source_format=args.source_format,
                          source_schema=args.source_schema, source_options=args.source_options)
    job = BronzeIngest(spark, config)
    job.prepare(spark.read.parquet(args.base_table) if args.base_table else None)
    job.start().awaitTermination()


if __name__ == "__main__":
    main()
