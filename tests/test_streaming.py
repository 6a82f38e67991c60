import os
import uuid

from pyspark.sql import functions as F

from tests.builders import empty_base, messages, trade, upsert_messages
from tradelake.operators import keyed
from tradelake.plans import feed
from tradelake.session import shared_root
from tradelake.streaming import BronzeIngest, IngestConfig
from tradelake.streaming.jobs import (
    EventTimeWindows,
    FirstArrivalDedupe,
    RawLanding,
    RunningCounts,
    SymbolBursts,
)


def _root(spark):
    return f"{shared_root(spark)}/stream-test-{uuid.uuid4().hex[:8]}"


def _land(df, landing, batch):
    df.where(F.col("batch_id") == batch).coalesce(1).write.mode("append").parquet(landing)


def _rows(df):
    return sorted(tuple("" if v is None else str(v) for v in r) for r in df.collect())


def _job(spark, root, **kw):
    return BronzeIngest(spark, IngestConfig(f"{root}/landing", f"{root}/bronze", f"{root}/checkpoint",
                                            trigger=None, max_files_per_trigger=1, **kw))


def test_stream_equals_batch_fold_across_restart_and_replay(spark):
    root = _root(spark)
    msgs = upsert_messages(spark)
    _land(msgs, f"{root}/landing", 0)
    job = _job(spark, root)
    job.prepare(empty_base(spark))
    job.run_available()
    assert sorted(r.operation_id or "" for r in job.bronze().collect()) == ["", "a", "b", "c", "d"]
    # Forget the last commit: the restarted query replays that batch, which must change nothing.
    commits = f"{root}/checkpoint/commits"
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(f"{commits}/{last}")
    if os.path.exists(f"{commits}/.{last}.crc"):
        os.remove(f"{commits}/.{last}.crc")
    _land(msgs, f"{root}/landing", 1)
    restarted = _job(spark, root)
    restarted.prepare(empty_base(spark))
    restarted.run_available()
    assert _rows(restarted.bronze()) == _rows(keyed.bronze(msgs, empty_base(spark)))
    metrics = {r.batch_id: (r.n_messages, r.n_null_key) for r in restarted.batch_metrics().collect()}
    assert metrics == {0: (9, 2), 1: (5, 1)}


def test_fresh_checkpoint_refuses_a_used_store(spark):
    root = _root(spark)
    msgs = upsert_messages(spark)
    _land(msgs, f"{root}/landing", 0)
    job = _job(spark, root)
    job.prepare(empty_base(spark))
    job.run_available()
    other = BronzeIngest(spark, IngestConfig(f"{root}/landing", f"{root}/bronze", f"{root}/other-cp",
                                             trigger=None))
    try:
        other.prepare(empty_base(spark))
    except RuntimeError:
        return
    raise AssertionError("a fresh checkpoint must not reuse change sets")


def test_start_position_applies_only_to_a_new_checkpoint(spark):
    root = _root(spark)
    msgs = upsert_messages(spark)
    cut = msgs.where(F.col("batch_id") == 1).agg(F.min("arrived_at")).first()[0]
    _land(msgs, f"{root}/landing", 0)
    _land(msgs, f"{root}/landing", 1)
    job = _job(spark, root, start_at=str(cut))
    job.prepare(empty_base(spark))
    job.run_available()
    expected = keyed.bronze(msgs.where(F.col("arrived_at") >= F.lit(cut)), empty_base(spark))
    assert _rows(job.bronze()) == _rows(expected)
    # A restart goes on from its checkpoint, whatever start it is given.
    later = msgs.select(F.col("seq") + 100, "shard", "arrived_at", F.lit(2).cast("long").alias("batch_id"), "key",
                        F.replace("value", F.lit('"operation_id": "'), F.lit('"operation_id": "new-'))).toDF(*msgs.columns)
    later.coalesce(1).write.mode("append").parquet(f"{root}/landing")
    restarted = _job(spark, root, start_at="2030-01-01 00:00:00")
    restarted.prepare(empty_base(spark))
    restarted.run_available()
    everything = msgs.unionByName(later).where(F.col("arrived_at") >= F.lit(cut))
    assert _rows(restarted.bronze()) == _rows(keyed.bronze(everything, empty_base(spark)))


def test_other_stream_jobs_survive_a_restart(spark):
    msgs = upsert_messages(spark)
    for job_type in (RawLanding, RunningCounts, FirstArrivalDedupe):
        root = _root(spark)
        for batch in (0, 1):
            _land(msgs, f"{root}/landing", batch)
            job = job_type(spark, f"{root}/landing", f"{root}/out", f"{root}/cp", 1)
            job.start(available_now=True).awaitTermination()
        table = job.table()
        if job_type is RawLanding:
            assert sorted(r.seq for r in table.collect()) == list(range(1, 15))
        elif job_type is RunningCounts:
            got = {(r.exchange, r.operation): r.n_messages for r in table.collect()}
            assert got[("NASDAQ", "sale")] == 3 and got[("SSE", "sale")] == 3
        else:
            got = {r.operation_id: r.seq for r in table.collect()}
            assert got == {"a": 1, "b": 3, "c": 4, "d": 6, "e": 12, "f": 14}


def test_late_rows_are_found_without_moving_the_rows(spark):
    rows = upsert_messages(spark).select("batch_id", F.col("arrived_at").alias("timestamp")).persist()
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        plan = feed.watermarked(rows)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(limit, before)
        rows.unpersist()
    assert "BuildRight" in plan and "SortMergeJoin" not in plan


def test_event_time_windows_drop_rows_by_their_own_time(spark):
    # Made-up trades: after 10:30 the watermark is 10:20:00, and the row one second before it is dropped.
    rows = [(1, 0, trade("a", "2024-01-01 10:00:00", "X", 1, "sale")), (2, 1, trade("b", "2024-01-01 10:30:00", "X", 2, "sale")),
            (3, 2, trade("c", "2024-01-01 10:20:00", "X", 4, "sale")), (4, 2, trade("d", "2024-01-01 10:20:01", "X", 8, "sale"))]
    root = _root(spark)
    messages(spark, rows).write.parquet(f"{root}/landing")
    job = EventTimeWindows(spark, f"{root}/landing", f"{root}/out", f"{root}/cp")
    job.start(available_now=True).awaitTermination()
    assert {(r.window_start.minute, r.total_price) for r in job.table().collect()} == {(0, 1.0), (30, 2.0), (20, 8.0)}
    assert {r.batch_id: r.n_dropped for r in job.dropped().collect()} == {0: 0, 1: 0, 2: 1}


def test_state_of_every_trade_lies_on_disk_whatever_the_session_says(spark):
    root, key = _root(spark), "spark.sql.streaming.stateStore.providerClass"
    own = spark.conf.get(key, None)
    upsert_messages(spark).coalesce(1).write.parquet(f"{root}/landing")
    for job_type in (FirstArrivalDedupe, SymbolBursts):
        checkpoint = f"{root}/{job_type.__name__}"
        job_type(spark, f"{root}/landing", f"{checkpoint}-out", checkpoint).start().awaitTermination()
        with open(f"{checkpoint}/offsets/0") as offsets:
            assert "RocksDBStateStoreProvider" in offsets.read()
    assert spark.conf.get(key, None) == own
