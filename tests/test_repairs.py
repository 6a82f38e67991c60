"""Repairs of stored layers and a replica fed by published text, against bronze folded anew."""

import uuid

import pytest
from pyspark.sql import functions as F

from tests.builders import T0, empty_base, messages, trade, upsert_messages
from tests.support import data_dir
from tradelake.operators import keyed
from tradelake.plans import repairs, replica
from tradelake.plans.catalog import LayerCatalog
from tradelake.plans.medallion import publish, run_medallion, store_bronze
from tradelake.plans.store import BronzeStore
from tradelake.schema import BRONZE_SCHEMA
from tradelake.session import new_name, shared_root
from tradelake.sources import TradeTables


def _root(spark):
    return f"{shared_root(spark)}/repair-test-{uuid.uuid4().hex[:8]}"


def _rows(df):
    return sorted(tuple("" if v is None else str(v) for v in r) for r in df.collect())


@pytest.fixture
def trades(spark):
    """Made-up trades over four batches; the table starts with one trade and one row without a key."""
    rows = [(1, 0, "a", "X", 1, "Ana"), (2, 0, "b", "X", 2, "Bo"), (3, 1, "a", "Y", 3, "Ana"), (4, 1, "c", "Y", 4, "Cy"),
            (5, 1, "s", "Y", 5, "Bo"), (6, 1, None, "Y", 6, "Ana"), (7, 2, "b", "Z", 7, "Ana"), (8, 3, "a", "Z", 8, "Bo"), (9, 3, "d", "Z", 9, None)]
    msgs = messages(spark, [(seq, batch, trade(op, f"2024-01-01 10:0{batch}:00", ex, price, "sale", name=name))
                            for seq, batch, op, ex, price, name in rows])
    base = spark.createDataFrame([("s", "Cy", "ABC", T0, "S", "USD", 1.0, "sale"), (None, "Ana", "ABC", T0, "S", "USD", 1.0, "sale")], BRONZE_SCHEMA)
    return msgs, base


def _store(spark, msgs, base, compact=None):
    store = BronzeStore(spark, _root(spark))
    store.initialize(base)
    for batch in range(4):
        store.write_changes(keyed.latest_per_key_in_batch(keyed.message_versions(msgs.where(F.col("batch_id") == batch))), batch)
    for epoch in compact or ():
        store.compact(epoch)
    return store


@pytest.mark.parametrize("compact", [(), (0,), (1, 3)])
def test_undone_batches_leave_no_trace(spark, trades, compact):
    msgs, base = trades
    store = _store(spark, msgs, base, compact)
    report = {tuple(r) for r in repairs.undo_batches(store, 1, 2).collect()}
    assert report == {(4, "c", "removed", None), (5, "s", "reverted", None), (6, None, "removed", None), (7, "b", "reverted", 2)}
    expected = _rows(keyed.bronze(msgs.where(~F.col("batch_id").between(1, 2)), base))
    assert _rows(BronzeStore(spark, store.root).read()) == expected
    assert repairs.undo_batches(store, 1, 2).count() == 0
    store.compact(3)
    assert _rows(store.read()) == expected
    assert repairs.undo_batches(store, 3, 3).count() == 2
    assert _rows(store.read()) == _rows(keyed.bronze(msgs.where("batch_id = 0"), base))


@pytest.mark.parametrize("compact", [(), (1,)])
def test_erased_traders_are_in_no_stored_file(spark, trades, compact):
    store = _store(spark, *trades, compact)
    catalog = LayerCatalog(spark, _root(spark), new_name("erase"))
    run_medallion(catalog, store_bronze(catalog, store.read()))
    got = {r.table_name: tuple(r)[1:] for r in repairs.erase_from_layers(store, catalog, ["Ana"]).collect()}
    assert got == {"bronze": (7, 3, 4), "silver_sales": (7, 3, 4), "silver_purchases": (0, 0, 0)}
    left = {(r.operation_id, r.person_name) for r in store.read().collect()}
    assert left == {("a", "Bo"), ("c", "Cy"), ("s", "Bo"), ("d", None)}
    # Parquet keeps short texts as they are, so a search through all files finds a name that is left anywhere.
    for root in (store.root, catalog.root):
        files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").load(root)
        assert files.where(F.contains("content", F.lit(b"Ana"))).count() == 0
    again = {r.table_name: tuple(r)[1:] for r in repairs.erase_from_layers(store, catalog, ["Ana"]).collect()}
    assert again["bronze"] == (4, 0, 4)
    # The trade that passed from Ana to Bo stays, but undoing that change can't bring Ana's version back.
    repairs.undo_batches(store, 3, 3)
    assert {r.operation_id for r in store.read().collect()} == {"c", "s"}


def test_a_compacted_store_is_read_without_folding_it_again(spark, trades):
    store = _store(spark, *trades, (3,))
    assert "Exchange" not in store.read()._jdf.queryExecution().executedPlan().toString()
    assert _rows(store.read()) == _rows(keyed.bronze(*trades))


def test_the_fold_carries_only_the_columns_asked_for(spark, trades):
    store = _store(spark, *trades)
    supplier = store.state(columns=("seq", "operation_id"))
    assert "person_name" not in supplier._jdf.queryExecution().executedPlan().toString()
    assert _rows(supplier) == _rows(store.state().select("seq", "operation_id"))


def test_published_messages_of_one_key_share_a_file(spark, trades):
    root = _root(spark)
    publish(keyed.bronze(*trades).repartition(8, "price"), root)
    files = [f.rsplit("/", 2)[1] for f in spark.read.text(root).inputFiles()]
    assert len(files) == len(set(files)) > 1


def test_replica_is_the_same_however_files_are_split(spark):
    bronze = keyed.bronze(TradeTables(spark, data_dir("odd")).messages(), TradeTables(spark, data_dir("odd")).base())
    results = []
    for parts, per_batch, compact in ((1, 7, 1), (5, None, None)):
        root = _root(spark)
        publish(bronze.repartition(parts, "price"), f"{root}/published")
        job = replica.replica_ingest(spark, f"{root}/published", root, per_batch, compact)
        job.prepare()
        job.run_available()
        results.append(job.bronze().where("operation_id IS NOT NULL"))
    one, two = ({r.operation_id: r.timestamp for r in df.collect()} for df in results)
    newest = bronze.where("operation_id IS NOT NULL").groupBy("operation_id").agg(F.max("timestamp").alias("t"))
    assert one == two == {r.operation_id: r.t and r.t.replace(microsecond=0) for r in newest.collect()}


def test_bronze_may_have_another_key_and_table(spark):
    from tradelake.streaming import BronzeIngest, IngestConfig

    root = _root(spark)
    upsert_messages(spark).write.parquet(f"{root}/landing")
    config = IngestConfig(f"{root}/landing", f"{root}/bronze", f"{root}/checkpoint", primary_key="exchange",
                          partition_key="operation", trigger=None, table="by_exchange")
    job = BronzeIngest(spark, config)
    job.prepare(empty_base(spark))
    job.run_available()
    assert {(r.exchange, r.price) for r in job.bronze().collect()} == {
        ("NASDAQ", 99), ("HKEX", 200), ("JPX", 600), ("SSE", 502), ("Euronext", 201), (None, 700)}
    assert BronzeStore(spark, f"{root}/bronze/by_exchange", "operation", "exchange").read().count() == 6
    with pytest.raises(ValueError):
        BronzeIngest(spark, IngestConfig(root, root, root, primary_key="nothing"))
