from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.builders import empty_base, messages, trade, upsert_messages
from tradelake.operators import keyed, layers
from tradelake.schema import BRONZE_SCHEMA


def _seqs(state):
    return sorted(r.seq for r in state.select("seq").collect())


def test_bronze_after_first_batch(spark):
    state = keyed.bronze_state(upsert_messages(spark), empty_base(spark), as_of=0)
    assert _seqs(state) == [2, 3, 5, 6, 9]


def test_later_batch_wins_under_arrival_precedence(spark):
    state = keyed.bronze_state(upsert_messages(spark), empty_base(spark))
    assert _seqs(state) == [5, 6, 9, 10, 11, 12, 13, 14]


def test_newest_time_wins_under_event_time_precedence(spark):
    state = keyed.bronze_state(upsert_messages(spark), empty_base(spark), keyed.EVENT_TIME)
    assert _seqs(state) == [2, 5, 6, 9, 11, 12, 13, 14]


def test_routing_and_gold_counts(spark):
    bronze = keyed.bronze(upsert_messages(spark), empty_base(spark))
    sales = {r.exchange: r.count_operations for r in layers.gold_counts(layers.silver_sales(bronze)).collect()}
    purchases = {r.exchange: r.count_operations
                 for r in layers.gold_counts(layers.silver_purchases(bronze)).collect()}
    assert sales == {"Euronext": 1, "JPX": 1, "NASDAQ": 1, "SSE": 2}
    assert purchases == {"SSE": 1, None: 1}
    unrouted = {r.operation: r.n_rows for r in layers.unrouted_counts(bronze).collect()}
    assert unrouted == {"Sale": 1}


def test_append_mode_counts_unchanged_trades_again(spark):
    msgs = upsert_messages(spark)
    totals = Counter()
    for as_of in (0, 1):
        bronze = keyed.bronze(msgs, empty_base(spark), as_of=as_of)
        for r in layers.side_exchange_counts(bronze).collect():
            totals[(r.side, r.exchange)] += r.count_operations
    assert {k[1]: v for k, v in totals.items() if k[0] == "sale"} == {
        "Euronext": 1, "JPX": 2, "NASDAQ": 2, "SSE": 3}
    assert {k[1]: v for k, v in totals.items() if k[0] == "purchase"} == {
        "HKEX": 1, "SSE": 2, None: 1}


def test_repeated_base_keys_are_all_replaced_and_never_deleted(spark):
    # Made-up starting table holding key "k" twice and key "u" twice.
    base = spark.createDataFrame([
        ("k", "A", "S", None, "X", "USD", 1.0, "sale"),
        ("k", "B", "S", None, "Y", "USD", 2.0, "purchase"),
        ("u", "C", "S", None, "X", "USD", 3.0, "sale"),
        ("u", "D", "S", None, "X", "USD", 4.0, "sale"),
        (None, "E", "S", None, "X", "USD", 5.0, "sale"),
    ], BRONZE_SCHEMA)
    msgs = messages(spark, [(1, 0, trade("k", "2024-01-01 10:00:00", "Z", 9, "sale"))])
    rows = keyed.bronze(msgs, base).collect()
    assert sorted((r.operation_id or "", r.price) for r in rows) == [
        ("", 5.0), ("k", 9.0), ("k", 9.0), ("u", 3.0), ("u", 4.0)]


def test_redelivery_of_a_batch_changes_nothing(spark):
    msgs = upsert_messages(spark)
    again = msgs.where(F.col("batch_id") == 1).withColumn("seq", F.col("seq") + 100)
    once = keyed.bronze(msgs, empty_base(spark)).collect()
    twice = keyed.bronze(msgs.unionByName(again), empty_base(spark)).collect()
    def key(r):
        return tuple("" if v is None else str(v) for v in r)

    assert sorted(map(key, once)) == sorted(map(key, twice))


versions_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c", None]), st.integers(0, 3),
              st.one_of(st.none(), st.integers(0, 3)), st.integers(1, 50)),
    min_size=1, max_size=12)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=versions_strategy, cut=st.integers(0, 3))
def test_fold_does_not_depend_on_how_changes_are_grouped(spark, rows, cut):
    """Folding everything equals folding a prefix into a new base and the rest on top."""
    msgs = messages(spark, [
        (seq, batch, trade(op, None if t is None else f"2024-01-01 1{t}:00:00", "X", price, "sale"))
        for seq, (op, batch, t, price) in enumerate(rows)])
    versions = keyed.as_changes(keyed.message_versions(msgs))
    whole = keyed.fold_versions(versions)
    prefix = keyed.fold_versions(versions.where(F.col("batch_id") <= cut))
    rest = versions.where(F.col("batch_id") > cut)
    stepwise = keyed.fold_versions(keyed.as_base(prefix).unionByName(rest))
    def key(r):
        return tuple("" if v is None else str(v) for v in r)

    assert sorted(map(key, whole.collect())) == sorted(map(key, stepwise.collect()))
