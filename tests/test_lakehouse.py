"""The stored layers together: a compacted bronze store, cleansing, and the refresh after the stream."""

import uuid

import pytest
from pyspark.sql import functions as F

from tests.builders import empty_base, messages, trade, upsert_messages
from tradelake.operators import keyed
from tradelake.plans import medallion, refresh
from tradelake.plans.catalog import LayerCatalog
from tradelake.plans.store import BronzeStore
from tradelake.schema import SchemaMismatchError, conform
from tradelake.session import new_name, shared_root
from tradelake.streaming import BronzeIngest, IngestConfig


def _root(spark):
    return f"{shared_root(spark)}/lakehouse-test-{uuid.uuid4().hex[:8]}"


def _rows(df):
    return sorted(tuple("" if v is None else str(v) for v in r) for r in df.collect())


def test_a_compacted_store_opened_anew_returns_the_same_rows(spark):
    root, msgs = _root(spark), upsert_messages(spark)
    store = BronzeStore(spark, root)
    store.initialize(empty_base(spark))
    versions = keyed.message_versions(msgs)
    # Messages 8 and 9 of batch 0 arrive only after that batch was folded.
    late = F.col("seq").isin(8, 3)
    parts = (versions.where((F.col("batch_id") == 0) & ~late), versions.where((F.col("batch_id") == 1) | late))
    for epoch, part in enumerate(parts):
        store.write_changes(keyed.latest_per_key_in_batch(part), epoch)
        store.compact(epoch - 1)
    expected = _rows(keyed.bronze(msgs, empty_base(spark)))
    assert _rows(store.read()) == expected
    store.compact(0)
    reopened = BronzeStore(spark, root)
    assert reopened.folded_through() == 0
    assert _rows(reopened.read()) == expected
    plan = reopened.read()._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(epoch" in plan
    with pytest.raises(ValueError):
        reopened.read(precedence=keyed.EVENT_TIME)
    with pytest.raises(ValueError):
        reopened.read(as_of=-1)


def test_clean_stream_then_silver_then_gold(spark, monkeypatch):
    # Made-up trades: one correction has a bad price, one message is broken, one has an unknown side.
    bodies = [(1, 0, trade("a", "2024-01-01 10:00:00", "X", 5, "sale")), (2, 0, "{broken"),
              (3, 1, trade("b", "2024-01-01 10:00:00", "X", 6, "purchase")),
              (4, 2, trade("a", "2024-01-01 11:00:00", "Y", -1, "sale")),
              (5, 2, trade("c", "2024-01-01 11:00:00", "Y", 1, "Sale"))]
    root, msgs = _root(spark), messages(spark, bodies)
    config = IngestConfig(f"{root}/landing", f"{root}/bronze", f"{root}/checkpoint", trigger=None,
                          max_files_per_trigger=1, cleanse=True, compact_every=1)
    for batch in range(3):
        msgs.where(F.col("batch_id") == batch).coalesce(1).write.mode("append").parquet(config.landing_dir)
        job = BronzeIngest(spark, config)
        job.prepare(empty_base(spark))
        job.run_available()
    assert job.store.folded_through() == 1
    assert {(r.operation_id, r.exchange) for r in job.bronze().collect()} == {("a", "X"), ("b", "X")}
    assert {r.seq: r.reason for r in job.quarantined().collect()} == {
        2: "corrupt", 4: "bad_price", 5: "unknown_operation"}

    names = new_name("clean")
    refresh.main(["--bronze", config.bronze_dir, "--warehouse", f"{root}/warehouse", "--databases", names,
                  "--sales-table", "sold"], spark)
    gold = f"SELECT exchange, count_operations FROM {names}_gold.sold"
    assert [tuple(r) for r in spark.sql(gold).collect()] == [("X", 1)]

    def fails(*_):
        raise OSError("the silver table cannot be written")

    monkeypatch.setattr(medallion, "refresh_silver", fails)
    catalog = LayerCatalog(spark, f"{root}/warehouse", names, sales_table="sold")
    with pytest.raises(OSError):
        refresh.refresh_from_store(catalog, config.bronze_dir)
    assert [tuple(r) for r in spark.sql(gold).collect()] == [("X", 1)]


def test_conform_casts_drops_and_refuses(spark):
    target = spark.createDataFrame([], "a long, b double").schema
    rows = spark.createDataFrame([("1.5", "7", "x"), ("no", None, "y")], "b string, a string, extra string")
    assert [tuple(r) for r in conform(rows, target).collect()] == [(7, 1.5), (None, None)]
    with pytest.raises(SchemaMismatchError):
        conform(rows.drop("a"), target)
