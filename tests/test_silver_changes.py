"""Silver and gold kept by changes equal a full refresh after every run, at the cost of the changes alone."""

import uuid

import pytest
from pyspark.sql import functions as F

from tests.builders import messages, trade
from tradelake.operators import keyed, layers
from tradelake.plans.incremental import SilverChanges
from tradelake.schema import BRONZE_SCHEMA, PURCHASE, SALE, SIDES
from tradelake.session import shared_root

# Made-up trades. Per batch: a changes side and exchange, b leaves both sides and returns, t is held twice.
TRADES = [
    (1, 0, "a", "X", "sale"), (2, 0, "b", "X", "purchase"), (3, 0, None, "X", "sale"), (4, 0, "c", None, "sale"),
    (5, 1, "a", "Y", "purchase"), (6, 1, "b", "X", "Purchase"), (7, 1, None, "X", "sale"), (8, 1, "t", "Z", "sale"),
    (9, 2, "b", "", "purchase"), (10, 2, "c", "X", None), (11, 2, "t", "Y", "purchase"), (12, 2, None, "Y", "sale"),
]


def _rows(df):
    return sorted(tuple("" if v is None else str(v) for v in r) for r in df.collect())


@pytest.fixture
def feed(spark):
    msgs = messages(spark, [(seq, batch, trade(key, "2024-01-01 10:00:00", exchange, seq, side))
                            for seq, batch, key, exchange, side in TRADES])
    held = [("t", "Ana Test", "ABC", None, "W", "USD", 1.0, "hold"), ("t", "Ana Test", "ABC", None, "W", "USD", 2.0, "sale"),
            ("u", "Ana Test", "ABC", None, "W", "USD", 3.0, "sale"), (None, "Ana Test", "ABC", None, "W", "USD", 4.0, "sale"),
            (None, "Ana Test", "ABC", None, "W", "USD", 4.0, "sale")]
    return msgs, spark.createDataFrame(held, BRONZE_SCHEMA)


def _changed(msgs, batch):
    return keyed.bronze_rows(keyed.fold_versions(keyed.message_versions(msgs).where(F.col("batch_id") == batch)))


def test_each_run_equals_a_full_refresh_and_may_be_repeated(spark, feed):
    msgs, base = feed
    silver = SilverChanges(spark, f"{shared_root(spark)}/changes-{uuid.uuid4().hex[:8]}")
    silver.start(keyed.bronze(msgs, base, as_of=0), 0)
    for run in (0, 1, 1, 2, 2):
        if run:
            silver.apply(_changed(msgs, run), run)
        full = keyed.bronze(msgs, base, as_of=run)
        for side in SIDES:
            assert _rows(silver.read(side)) == _rows(layers.side_rows(full, side))
        assert _rows(silver.counts()) == _rows(layers.side_exchange_counts(full))
    assert {(r.side, r.exchange): r.count_operations for r in silver.counts().collect()} == {
        (SALE, "X"): 2, (SALE, "Y"): 1, (SALE, "W"): 3, (PURCHASE, "Y"): 3, (PURCHASE, None): 1}
    with pytest.raises(ValueError):
        silver.apply(_changed(msgs, 1), 1)


def test_a_run_writes_only_changed_trades(spark, feed):
    msgs, base = feed
    root = f"{shared_root(spark)}/changes-{uuid.uuid4().hex[:8]}"
    silver = SilverChanges(spark, root)
    silver.start(keyed.bronze(msgs, base, as_of=1), 1)
    silver.apply(_changed(msgs, 2), 2)
    assert {r[0] for r in spark.read.parquet(f"{root}/changes/run=2").select("operation_id").collect()} == {"b", "c", "t", None}
    silver.apply(_changed(msgs, 9), 3)
    assert spark.read.schema(BRONZE_SCHEMA).parquet(f"{root}/changes/run=3").isEmpty()
    assert _rows(silver.counts()) == _rows(layers.side_exchange_counts(keyed.bronze(msgs, base)))


def test_changed_trades_are_not_sent_to_every_task(spark, feed, monkeypatch):
    msgs, base = feed
    silver = SilverChanges(spark, f"{shared_root(spark)}/changes-{uuid.uuid4().hex[:8]}")
    silver.start(keyed.bronze(msgs, base, as_of=0), 0)
    plans, write = [], SilverChanges._write

    def noted(self, rows, part):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        write(self, rows, part)

    monkeypatch.setattr(SilverChanges, "_write", noted)
    for run in (1, 2):
        silver.apply(_changed(msgs, run), run)
    plans.append(silver.rows()._jdf.queryExecution().executedPlan().toString())
    assert len(plans) == 3 and not any("Broadcast" in plan for plan in plans)


@pytest.mark.parametrize("precedence", keyed.PRECEDENCES)
def test_bronze_reads_the_feed_once(spark, feed, precedence):
    msgs, base = feed
    root = f"{shared_root(spark)}/feed-{uuid.uuid4().hex[:8]}"
    msgs.write.parquet(root)
    final = keyed.bronze(spark.read.parquet(root), base, precedence)
    assert final._jdf.queryExecution().executedPlan().toString().count("FileScan parquet") == 1
