"""The message stream: a file source over a landing folder with an explicit schema."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tradelake.plans.store import path_exists
from tradelake.schema import MESSAGE_SCHEMA


def has_checkpoint(spark: SparkSession, checkpoint: str) -> bool:
    """Whether a streaming query already committed progress at ``checkpoint``."""
    return path_exists(spark, f"{checkpoint.rstrip('/')}/offsets")


def start_position(spark: SparkSession, checkpoint: str, start_at: datetime | str | None) -> str | None:
    """The cut-off that the checkpoint's first start was given, stored beside its progress.

    The first start stores ``start_at``. Later ones return the stored value whatever they are given, so a restart
    neither skips messages of its own accord nor brings back those that the first start left out.
    """
    stored = f"{checkpoint.rstrip('/')}/start"
    if path_exists(spark, f"{stored}/_SUCCESS"):
        return spark.read.text(stored).first()[0] or None
    if has_checkpoint(spark, checkpoint):
        return None
    spark.createDataFrame([("" if start_at is None else str(start_at),)], "value string").write.mode("overwrite").text(stored)
    return None if start_at is None else str(start_at)


def read_message_stream(spark: SparkSession, landing_dir: str, checkpoint: str | None = None,
                        start_at: datetime | str | None = None,
                        max_files_per_trigger: int | None = None,
                        source_format: str = "parquet", schema: StructType | str = MESSAGE_SCHEMA,
                        options: dict[str, str] | None = None) -> DataFrame:
    """Stream the landed messages in file-arrival order.

    ``source_format``, ``schema`` and ``options`` are those of any Spark stream source; the rows need a ``value`` with the
    message's body. ``start_at`` skips messages that arrived before it. It belongs to the checkpoint: only its first
    start sets it, and a batch that is replayed after a failure leaves out the same messages.
    """
    reader = spark.readStream.format(source_format).schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.options(**(options or {})).load(landing_dir)
    if checkpoint is not None:
        start_at = start_position(spark, checkpoint, start_at)
    if start_at is not None:
        stream = stream.where(F.col("arrived_at") >= F.lit(start_at).cast("timestamp"))
    return stream
