"""Keyed table operators: in-batch dedupe, upsert folding, time travel and precedence.

Bronze is the current state of a table keyed by ``operation_id``, or by another column if a job says so. Every message and every row
of the table as it stood before the stream (the *base*) is a *version* of a trade. Instead of
applying ``MERGE`` batch after batch, bronze is computed as one keyed aggregation over all
versions: per key, the version ranked highest by the precedence order wins. For arrival
precedence that order is (batch, known time, time, seq): the later batch wins across batches
and the newest time inside a batch, which is exactly what a per-batch dedupe followed by an
upsert gives. Because the winner does not depend on how versions are grouped, the same fold
serves the batch build, the stream (one change set per micro-batch), time travel
(``batch_id <= n``) and compaction (folding an old base again changes nothing).

A NULL ``operation_id`` never matches an existing row, so NULL-key versions are grouped per
batch: each batch with NULL-key messages contributes one row, and the base's NULL-key rows
all stay.

The base may hold several rows with one key. An upsert replaces every row it matches, so under
arrival precedence a key that any message touched ends with as many copies of its winning
version as the base had rows for it (at least one), and a key no message touched keeps its base
rows unchanged. Nothing is ever deleted, so bronze's row count only grows by inserts.

The fold is a ``max`` over structs that hold the order and the row in one, so each value is shuffled once. Spark runs a partial aggregation before the shuffle and
a hot key (many versions of one trade, or many NULL-key messages in one batch) is collapsed
map-side instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelake.schema import BRONZE_COLUMNS, VERSION_SCHEMA
from tradelake.sources.messages import decode_messages

ARRIVAL = "arrival"
EVENT_TIME = "event_time"
PRECEDENCES = (ARRIVAL, EVENT_TIME)

KEY = "operation_id"
VERSION_COLUMNS: tuple[str, ...] = tuple(VERSION_SCHEMA.fieldNames())
BASE_BATCH = -1


def _time_known() -> Column:
    return F.col("timestamp").isNotNull()


def _seq() -> Column:
    return F.coalesce(F.col("seq"), F.lit(-1).cast("long"))


# Final tie-break between versions equal on the precedence order (only possible among
# duplicate base rows), so that the winner never depends on partitioning.
_CONTENT = ("price", "exchange", "operation", "person_name", "symbol", "currency")


def precedence_order(precedence: str = ARRIVAL) -> Column:
    """Ordering struct of a version; the highest wins."""
    content = [F.col(c) for c in _CONTENT]
    if precedence == ARRIVAL:
        return F.struct(F.col("batch_id"), _time_known(), F.col("timestamp"), _seq(), *content)
    if precedence == EVENT_TIME:
        return F.struct(_time_known(), F.col("timestamp"), F.col("batch_id"), _seq(), *content)
    raise ValueError(f"precedence must be one of {PRECEDENCES}, not {precedence!r}")


def in_batch_order() -> Column:
    """Within one batch: newest time first, NULL times last, then the larger seq."""
    return F.struct(_time_known(), F.col("timestamp"), _seq())


def base_versions(base: DataFrame) -> DataFrame:
    """The table as it stood before the stream, as versions of batch -1 with no seq."""
    return base.select(
        *BRONZE_COLUMNS,
        F.lit(BASE_BATCH).cast("long").alias("batch_id"),
        F.lit(None).cast("long").alias("seq"),
    )


def as_base(versions: DataFrame) -> DataFrame:
    """Mark versions as rows of the starting table (``in_base``)."""
    return versions.select(*VERSION_COLUMNS, F.lit(True).alias("in_base"))


def as_changes(versions: DataFrame) -> DataFrame:
    """Mark versions as changes applied on top of the starting table."""
    return versions.select(*VERSION_COLUMNS, F.lit(False).alias("in_base"))


def message_versions(messages: DataFrame, as_of: int | None = None) -> DataFrame:
    """Non-corrupt decoded messages as versions, optionally only batches up to ``as_of``."""
    if as_of is not None:
        messages = messages.where(F.col("batch_id") <= F.lit(as_of))
    decoded = decode_messages(messages)
    return decoded.where(~F.col("is_corrupt")).select(*VERSION_COLUMNS)


def latest_per_key_in_batch(versions: DataFrame, key: str = KEY) -> DataFrame:
    """Per batch and key, the newest version; all NULL keys of a batch form one group.

    Output columns: ``batch_id``, ``seq`` and the eight bronze columns.
    """
    grouped = ("batch_id", key)
    winner = F.max_by(F.struct(*[F.col(c) for c in VERSION_COLUMNS if c not in grouped]), in_batch_order())
    return versions.groupBy(*grouped).agg(winner.alias("w")).select(
        *[F.col(c if c in grouped else f"w.{c}").alias(c) for c in ("batch_id", "seq", *BRONZE_COLUMNS)])


def _ranked(precedence: str, key: str, columns: Sequence[str]) -> tuple[Column, list[Column]]:
    """A version as one struct that sorts by precedence, and the ``columns`` read back from such a struct named ``kept``."""
    if precedence not in PRECEDENCES:
        raise ValueError(f"precedence must be one of {PRECEDENCES}, not {precedence!r}")
    by_time = [_time_known().alias("has_time"), F.col("timestamp")]
    order = [F.col("batch_id"), *by_time] if precedence == ARRIVAL else [*by_time, F.col("batch_id")]
    ties = [c for c in _CONTENT if c in columns]
    held = {"batch_id", "timestamp", *ties}
    rest = [c for c in columns if c not in held and c != key]
    held.update(rest)
    return (F.struct(*order, _seq().alias("known_seq"), *[F.col(c) for c in (*ties, *rest)]),
            [F.col(f"kept.{c}" if c in held else "group_key").alias(c) for c in columns])


def fold_versions(versions: DataFrame, precedence: str = ARRIVAL, key: str = KEY,
                  columns: Sequence[str] = VERSION_COLUMNS) -> DataFrame:
    """Keyed state after applying every version: the rows of bronze, with version columns.

    ``versions`` may carry ``in_base`` (rows of the starting table); without it, rows of batch
    -1 are taken as the base. The result keeps ``batch_id`` and ``seq``, so it can itself
    serve as a base for a later fold. With fewer ``columns``, only these are carried along.
    """
    if "in_base" not in versions.columns:
        versions = versions.withColumn("in_base", F.col("batch_id") == BASE_BATCH)
    ranked, kept = _ranked(precedence, key, columns)
    has_key = F.col(key).isNotNull()
    in_base = F.col("in_base")
    # Groups with and without a key share one aggregation, so that the feed is read once.
    group = [F.col(key).alias("group_key"),
             F.when(has_key, F.lit(BASE_BATCH).cast("long")).otherwise(F.col("batch_id")).alias("group_batch")]

    keyless_base = versions.where(~has_key & in_base).select(*columns)
    if precedence == EVENT_TIME:
        winners = versions.where(has_key | ~in_base).groupBy(*group).agg(F.max(ranked).alias("kept"))
        return winners.select(*kept).unionByName(keyless_base)
    # Arrival: the upsert replaces every matched base row with the winner. Winners are already spread by the join's keys.
    winners = versions.where(~in_base).groupBy(*group).agg(F.max(ranked).alias("new"))
    held = versions.where(has_key & in_base).select(*group, ranked.alias("old"))
    merged = held.join(winners, ["group_key", "group_batch"], "full").select("group_key", F.greatest("old", "new").alias("kept"))
    return merged.select(*kept).unionByName(keyless_base)


def bronze_rows(state: DataFrame) -> DataFrame:
    """The eight bronze columns of a folded state; an empty exchange reads as NULL.

    A partitioned table cannot hold an empty partition value, so this matches what reading
    the stored table returns.
    """
    return state.select(
        *[F.nullif(F.col(c), F.lit("")).alias(c) if c == "exchange" else F.col(c)
          for c in BRONZE_COLUMNS]
    )


def bronze_state(messages: DataFrame, base: DataFrame, precedence: str = ARRIVAL,
                 as_of: int | None = None) -> DataFrame:
    """Folded bronze with version columns, from raw messages and the starting table."""
    versions = as_base(base_versions(base))
    if as_of is None or as_of >= 0:
        versions = versions.unionByName(as_changes(message_versions(messages, as_of)))
    return fold_versions(versions, precedence)


def bronze(messages: DataFrame, base: DataFrame, precedence: str = ARRIVAL,
           as_of: int | None = None) -> DataFrame:
    """Bronze after all messages (or those of batches up to ``as_of``; -1 means none)."""
    return bronze_rows(bronze_state(messages, base, precedence, as_of))
