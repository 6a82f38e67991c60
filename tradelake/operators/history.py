"""How bronze evolved: per-batch upsert effects, change feed, snapshots, moves and precedence.

All reports derive from the same versions as :mod:`tradelake.operators.keyed`: the base rows
(batch -1) and the kept row of each batch per key. Where two states are compared (two
snapshots, two precedences), both winners are picked in one aggregation with conditional
orderings, so the comparison costs a single shuffle and no join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelake.operators.keyed import (
    ARRIVAL,
    BASE_BATCH,
    EVENT_TIME,
    VERSION_COLUMNS,
    base_versions,
    latest_per_key_in_batch,
    precedence_order,
)
from tradelake.schema import BRONZE_COLUMNS, SIDES


def kept_versions(versions_from_messages: DataFrame) -> DataFrame:
    """The kept row of each batch per key, as versions (bronze columns, batch_id, seq)."""
    return latest_per_key_in_batch(versions_from_messages).select(*VERSION_COLUMNS)


def _as_stored(versions: DataFrame) -> DataFrame:
    """Versions as the stored table holds them: an empty exchange reads as NULL."""
    return versions.withColumn("exchange", F.nullif(F.col("exchange"), F.lit("")))


def base_representatives(base: DataFrame, order: Column | None = None) -> DataFrame:
    """One base version per non-null key: the highest under ``order`` (arrival order unless given) when the
    base holds several rows for a key (an update replaces all of them with the same new row)."""
    order = precedence_order(ARRIVAL) if order is None else order
    row = F.struct(*[F.col(c) for c in VERSION_COLUMNS])
    return (base_versions(base).where(F.col("operation_id").isNotNull())
            .groupBy("operation_id").agg(F.max_by(row, order).alias("w"))
            .select("w.*"))


def _steps(base: DataFrame, kept: DataFrame, order: Column | None = None) -> DataFrame:
    """Non-null-key versions in batch order with the previous version's values alongside."""
    versions = _as_stored(base_representatives(base, order).unionByName(
        kept.where(F.col("operation_id").isNotNull())
    ))
    w = Window.partitionBy("operation_id").orderBy("batch_id")
    prev = [F.lag(c).over(w).alias(f"prev_{c}") for c in ("timestamp", "exchange", "price",
                                                          "operation", "batch_id")]
    return versions.select("*", *prev)


def upsert_batch_changes(base: DataFrame, kept: DataFrame) -> DataFrame:
    """Per batch: rows the upsert updates and inserts, and bronze's size after it.

    An update is a kept row whose non-null key is already in bronze before the batch; every
    other kept row, the batch's NULL-key row included, is an insert.
    """
    keyed = base_versions(base).where(F.col("operation_id").isNotNull()).select(
        "operation_id", "batch_id"
    ).unionByName(kept.where(F.col("operation_id").isNotNull()).select("operation_id", "batch_id"))
    first_seen = F.min("batch_id").over(Window.partitionBy("operation_id"))
    flagged = (
        keyed.select("batch_id", (first_seen < F.col("batch_id")).alias("is_update"))
        .where(F.col("batch_id") != BASE_BATCH)
        .unionByName(kept.where(F.col("operation_id").isNull())
                     .select("batch_id", F.lit(False).alias("is_update")))
    )
    per_batch = flagged.groupBy("batch_id").agg(
        F.count_if(F.col("is_update")).alias("n_updates"),
        F.count_if(~F.col("is_update")).alias("n_inserts"),
    )
    start = base.groupBy().agg(
        F.lit(BASE_BATCH).cast("long").alias("batch_id"),
        F.lit(0).cast("long").alias("n_updates"),
        F.count(F.lit(1)).alias("n_inserts"),
    )
    # One row per batch: the running sum runs over a table bounded by the number of batches.
    running = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, 0)
    return (
        per_batch.unionByName(start)
        .select("batch_id", "n_updates", "n_inserts",
                F.sum("n_inserts").over(running).cast("long").alias("bronze_rows"))
        .where(F.col("batch_id") != BASE_BATCH)
    )


def bronze_change_feed(base: DataFrame, kept: DataFrame) -> DataFrame:
    """Every row the upsert inserted or updated, with old and new values."""
    steps = _steps(base, kept).where(F.col("batch_id") != BASE_BATCH)
    is_update = F.col("prev_batch_id").isNotNull()
    keyed = steps.select(
        "batch_id", "seq", "operation_id",
        F.when(is_update, F.lit("update")).otherwise(F.lit("insert")).alias("change_type"),
        *[c for f in ("timestamp", "exchange", "price", "operation")
          for c in (F.col(f"prev_{f}").alias(f"old_{f}"), F.col(f).alias(f"new_{f}"))],
    )
    nulls = _as_stored(kept.where(F.col("operation_id").isNull())).select(
        "batch_id", "seq", "operation_id", F.lit("insert").alias("change_type"),
        *[c for f, t in (("timestamp", "timestamp"), ("exchange", "string"), ("price", "double"),
                         ("operation", "string"))
          for c in (F.lit(None).cast(t).alias(f"old_{f}"), F.col(f).alias(f"new_{f}"))],
    )
    return keyed.unionByName(nulls)


def _changed(a: str, b: str) -> Column:
    return ~F.col(a).eqNullSafe(F.col(b))


def exchange_moves(base: DataFrame, kept: DataFrame) -> DataFrame:
    """Trades whose successive versions changed exchange or side, with change counts.

    Of several base rows with one key, the newest counts; ties go to the greater exchange, then the greater operation.
    """
    newest = F.struct(F.col("timestamp").isNotNull(), "timestamp", F.nullif("exchange", F.lit("")), "operation")
    steps = _steps(base, kept, newest).select(
        "operation_id", "batch_id", "exchange",
        (F.col("prev_batch_id").isNotNull() & _changed("exchange", "prev_exchange"))
        .alias("exchange_changed"),
        (F.col("prev_batch_id").isNotNull() & _changed("operation", "prev_operation"))
        .alias("side_changed"),
    )
    order = F.col("batch_id")
    per_trade = steps.groupBy("operation_id").agg(
        F.count(F.lit(1)).alias("n_versions"),
        F.count_if("exchange_changed").alias("n_exchange_changes"),
        F.count_if("side_changed").alias("n_side_changes"),
        F.min_by(F.struct("exchange"), order).alias("first"),
        F.max_by(F.struct("exchange"), order).alias("last"),
    )
    return per_trade.where((F.col("n_exchange_changes") > 0) | (F.col("n_side_changes") > 0)).select(
        "operation_id", "n_versions", "n_exchange_changes", "n_side_changes",
        F.col("first.exchange").alias("first_exchange"),
        F.col("last.exchange").alias("last_exchange"),
    )


def precedence_disagreements(versions: DataFrame) -> DataFrame:
    """Non-null keys whose winner under arrival and under event-time precedence differ."""
    payload = F.struct("batch_id", "seq", "timestamp")
    winners = (
        versions.where(F.col("operation_id").isNotNull())
        .groupBy("operation_id")
        .agg(F.max_by(payload, precedence_order(ARRIVAL)).alias("a"),
             F.max_by(payload, precedence_order(EVENT_TIME)).alias("e"))
    )
    differs = ~(F.col("a.batch_id").eqNullSafe(F.col("e.batch_id"))
                & F.col("a.seq").eqNullSafe(F.col("e.seq")))
    return winners.where(differs).select(
        "operation_id",
        F.col("a.seq").alias("arrival_seq"),
        F.col("e.seq").alias("event_time_seq"),
        F.col("a.timestamp").alias("arrival_timestamp"),
        F.col("e.timestamp").alias("event_time_timestamp"),
    )


def snapshot_diff(versions: DataFrame, from_batch: int, to_batch: int) -> DataFrame:
    """Trades added, changed or unchanged between bronze as of two batches, per exchange."""
    if from_batch >= to_batch:
        raise ValueError("from_batch must be before to_batch")
    row = F.struct(*[F.col(c) for c in BRONZE_COLUMNS])
    order = precedence_order(ARRIVAL)
    at = (
        versions.where(F.col("operation_id").isNotNull() & (F.col("batch_id") <= to_batch))
        .groupBy("operation_id")
        .agg(F.max_by(row, order).alias("new"),
             F.max_by(row, F.when(F.col("batch_id") <= from_batch, order)).alias("old"))
    )
    same = F.lit(True)
    for c in BRONZE_COLUMNS:
        new_c = F.nullif(F.col(f"new.{c}"), F.lit("")) if c == "exchange" else F.col(f"new.{c}")
        old_c = F.nullif(F.col(f"old.{c}"), F.lit("")) if c == "exchange" else F.col(f"old.{c}")
        same = same & new_c.eqNullSafe(old_c)
    status = (F.when(F.col("old").isNull(), F.lit("added"))
              .when(same, F.lit("unchanged")).otherwise(F.lit("changed")))
    return (
        at.select(F.nullif(F.col("new.exchange"), F.lit("")).alias("exchange"),
                  status.alias("status"))
        .groupBy("exchange", "status")
        .agg(F.count(F.lit(1)).alias("n_trades"))
    )


def null_key_rows(state: DataFrame) -> DataFrame:
    """Bronze rows with no operation_id, with the batch that inserted each (NULL for base rows)."""
    return state.where(F.col("operation_id").isNull()).select(
        F.when(F.col("batch_id") != BASE_BATCH, F.col("batch_id")).alias("source_batch"),
        "seq",
        *[F.nullif(F.col(c), F.lit("")).alias(c) if c == "exchange" else F.col(c)
          for c in BRONZE_COLUMNS if c != "operation_id"],
    )


def _side(c: str) -> Column:
    return (F.when(F.col(c) == "sale", F.lit(0)).when(F.col(c) == "purchase", F.lit(1))
            .otherwise(F.lit(2)))


_SIDE_TOTALS = ("n_sales", "n_purchases", "n_unrouted")


def side_totals_by_batch(base: DataFrame, kept: DataFrame) -> DataFrame:
    """Routed and unrouted bronze rows after every batch with non-corrupt messages.

    Totals are running sums of per-batch deltas. The base adds each of its rows at batch -1.
    A key's first kept row replaces all of its base rows (at least one copy results); each
    later kept row replaces those copies again. Per-key base side counts ride along in the
    same window partition as the key's kept rows, so this costs one shuffle by key plus a
    running sum over the small per-batch table.
    """
    has_key = F.col("operation_id").isNotNull()
    base_rows = base.select("operation_id", "operation")
    summary = base_rows.where(has_key).groupBy("operation_id").agg(
        *[F.count_if(_side("operation") == i).alias(f"b{i}") for i in range(3)],
        F.count(F.lit(1)).alias("n_base"),
    ).select("operation_id", F.lit(BASE_BATCH).cast("long").alias("batch_id"),
             F.lit(None).cast("string").alias("operation"), "b0", "b1", "b2", "n_base")
    changes = kept.where(has_key).select(
        "operation_id", "batch_id", "operation",
        *[F.lit(None).cast("long").alias(c) for c in ("b0", "b1", "b2", "n_base")])
    w_key = Window.partitionBy("operation_id")
    w_order = w_key.orderBy("batch_id")
    steps = summary.unionByName(changes).select(
        "batch_id", "operation",
        *[F.coalesce(F.max(f"b{i}").over(w_key), F.lit(0)).alias(f"b{i}") for i in range(3)],
        F.greatest(F.coalesce(F.max("n_base").over(w_key), F.lit(0)), F.lit(1)).alias("copies"),
        F.lag("operation").over(w_order).alias("prev_operation"),
        F.lag("batch_id").over(w_order).alias("prev_batch_id"),
    ).where(F.col("batch_id") != BASE_BATCH)
    first = F.col("prev_batch_id").isNull() | (F.col("prev_batch_id") == BASE_BATCH)
    change_deltas = steps.select("batch_id", *[
        (F.when(_side("operation") == i, F.col("copies")).otherwise(0)
         - F.when(first, F.col(f"b{i}"))
         .otherwise(F.when(_side("prev_operation") == i, F.col("copies")).otherwise(0)))
        .alias(name) for i, name in enumerate(_SIDE_TOTALS)])
    plain = base_rows.select(F.lit(BASE_BATCH).cast("long").alias("batch_id"), "operation").unionByName(
        kept.where(~has_key).select("batch_id", "operation"))
    plain_deltas = plain.select("batch_id", *[
        F.when(_side("operation") == i, 1).otherwise(0).alias(name)
        for i, name in enumerate(_SIDE_TOTALS)])
    per_batch = change_deltas.unionByName(plain_deltas).groupBy("batch_id").agg(
        *[F.sum(n).alias(n) for n in _SIDE_TOTALS])
    # One row per batch: the running sum runs over a table bounded by the number of batches.
    running = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, 0)
    return per_batch.select(
        "batch_id", *[F.sum(n).over(running).cast("long").alias(n) for n in _SIDE_TOTALS]
    ).where(F.col("batch_id") != BASE_BATCH)


__all__ = [
    "SIDES",
    "base_representatives",
    "bronze_change_feed",
    "exchange_moves",
    "kept_versions",
    "null_key_rows",
    "precedence_disagreements",
    "side_totals_by_batch",
    "snapshot_diff",
    "upsert_batch_changes",
]
