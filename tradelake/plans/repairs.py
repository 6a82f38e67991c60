"""Repairs of the stored layers: undoing a faulty release, and erasing traders on request."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.operators import keyed
from tradelake.plans.bronze import _tables
from tradelake.plans.catalog import LayerCatalog
from tradelake.plans.medallion import new_catalog, run_medallion, store_bronze
from tradelake.plans.store import BronzeStore
from tradelake.schema import BRONZE_SCHEMA
from tradelake.session import new_work_dir

BATCHES_PER_CHANGE_SET = 216
"""Six hours of delivery batches."""


def stored_feed(spark: SparkSession, tables_dir: str, label: str) -> BronzeStore:
    """A new bronze store that holds the feed as a stream leaves it: the starting table and a change set for every six hours."""
    t = _tables(spark, tables_dir)
    store = BronzeStore(spark, f"{new_work_dir(spark, label)}/bronze")
    store.initialize(t.base())
    kept = keyed.latest_per_key_in_batch(keyed.message_versions(t.messages()))
    store.load_changes(kept.withColumn("epoch", F.floor(F.col("batch_id") / BATCHES_PER_CHANGE_SET)))
    return store


def undo_batches(store: BronzeStore, first: int, last: int) -> DataFrame:
    """Take delivery batches back out of bronze and report each of their messages that supplied a row.

    Columns: ``bad_seq``, the trade's key, ``action`` ('removed' when no version remains, else 'reverted') and ``restored_seq``, the
    message that supplies the row now (NULL for the starting table). A second run finds nothing to undo.
    """
    spark, work = store.spark, new_work_dir(store.spark, "undone")
    bad, supplier = F.col("batch_id").between(first, last), ("batch_id", "seq", store.key)
    store.state(columns=supplier).where(bad).select(F.col("seq").alias("bad_seq"), store.key).distinct().write.parquet(work)
    undone = spark.read.schema(f"bad_seq long, {store.key} string").parquet(work)
    store.remove_batches(first, last)
    now = store.state(columns=supplier).groupBy(F.col(store.key).alias("now")).agg(F.max("seq").alias("restored_seq"))
    return undone.join(now, F.col(store.key) == F.col("now"), "left").select(
        "bad_seq", store.key, F.when(F.col("now").isNull(), "removed").otherwise("reverted").alias("action"), "restored_seq")


def undo_bad_batches(spark: SparkSession, tables_dir: str, from_batch: int = 864, to_batch: int = 899) -> DataFrame:
    """Undo a faulty producer release: bronze without the messages of its batches, then silver and gold refreshed."""
    store = stored_feed(spark, tables_dir, "undo")
    report = undo_batches(store, from_batch, to_batch)
    catalog = new_catalog(spark, "undo")
    run_medallion(catalog, store_bronze(catalog, store.read()))
    return report


def erase_from_layers(store: BronzeStore, catalog: LayerCatalog, names: Sequence[str]) -> DataFrame:
    """Delete the rows of the named traders from bronze, its history and silver, and count gold again.

    Returns ``table_name``, ``rows_before``, ``rows_erased`` and ``rows_after`` for bronze and both silver tables. Names must match
    exactly. Messages kept outside the layers, such as landed files or the quarantine, are not touched.
    """
    theirs = F.col("person_name").isin(*names)
    silver = dict(zip(("silver_sales", "silver_purchases"), catalog.create_silver_tables(), strict=True))

    def counts() -> dict[str, tuple[int, int]]:
        tables = {"bronze": store.read()} | {name: catalog.read(table, BRONZE_SCHEMA) for name, table in silver.items()}
        return {name: tuple(rows.agg(F.count("*"), F.count_if(theirs)).first()) for name, rows in tables.items()}

    before = counts()
    if any(erased for _, erased in before.values()) or not store.changes().where(theirs).isEmpty():
        store.erase(theirs)
        run_medallion(catalog, store_bronze(catalog, store.read()))
    after = counts()
    return store.spark.createDataFrame(
        [(name, *before[name], after[name][0]) for name in before], "table_name string, rows_before long, rows_erased long, rows_after long")


def erase_traders(spark: SparkSession, tables_dir: str, names: Sequence[str] = ("Mara Okonkwo-Villalobos",)) -> DataFrame:
    """Erase traders on request from the layers as a full refresh leaves them."""
    store, catalog = stored_feed(spark, tables_dir, "erase"), new_catalog(spark, "erase")
    # Bronze is read several times below, so it is folded once beforehand.
    store.compact(store.last_epoch())
    run_medallion(catalog, store_bronze(catalog, store.read()))
    return erase_from_layers(store, catalog, names)
