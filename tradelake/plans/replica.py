"""A second lakehouse fed by what the first one publishes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.operators import keyed
from tradelake.plans.bronze import final_bronze
from tradelake.plans.medallion import PUBLISHED_SCHEMA, publish
from tradelake.session import new_work_dir
from tradelake.streaming.bronze_ingest import BronzeIngest, IngestConfig


def replica_ingest(spark: SparkSession, published: str, root: str, files_per_batch: int | None = None,
                   compact_every: int | None = None) -> BronzeIngest:
    """The ingest of a bronze table of its own from published text files, under ``root``.

    The files carry no batch or sequence numbers. The version with the newest trade time therefore wins, so that the table
    doesn't depend on the order in which files are read.
    """
    return BronzeIngest(spark, IngestConfig(
        published, f"{root}/bronze", f"{root}/checkpoint", trigger=None, max_files_per_trigger=files_per_batch,
        compact_every=compact_every, precedence=keyed.EVENT_TIME, source_format="text", source_schema=PUBLISHED_SCHEMA))


def bronze_from_published(spark: SparkSession, tables_dir: str, files_per_batch: int = 200) -> DataFrame:
    """Publish final bronze as keyed text messages, stream them into an empty bronze table, and return its keyed trades.

    Each trade appears once. Rows without a key are stored too but left out here, as their number depends on the micro-batches.
    """
    root = new_work_dir(spark, "replica")
    publish(final_bronze(spark, tables_dir), f"{root}/published")
    job = replica_ingest(spark, f"{root}/published", root, files_per_batch)
    job.prepare()
    job.run_available()
    return job.bronze().where(F.col("operation_id").isNotNull())
