"""Data quality of the feed: corrupt bodies, schema drift, field profiles, spellings, repeats.

These reports read the raw or decoded messages. Redeliveries count each time unless a report
says otherwise, and text is compared exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelake.functions.wire import (
    decode_wire,
    lag_seconds,
    parsed_json,
    text_norm,
    typed_fields,
    wire_fields,
)
from tradelake.schema import BRONZE_COLUMNS, SIDES, WIRE_FIELDS

REJECT_REASONS = ("corrupt", "null_key", "null_time", "bad_price", "unknown_operation")


def batch_quality_counts(decoded: DataFrame) -> DataFrame:
    """Per batch: messages, corrupt ones, distinct trades, NULL keys and rows after dedupe."""
    ok = ~F.col("is_corrupt")
    return (
        decoded.groupBy("batch_id")
        .agg(
            F.count(F.lit(1)).alias("n_messages"),
            F.count_if(F.col("is_corrupt")).alias("n_corrupt"),
            F.count_distinct(F.when(ok, F.col("operation_id"))).alias("n_trades"),
            F.count_if(ok & F.col("operation_id").isNull()).alias("n_null_key"),
        )
        .withColumn("n_deduped",
                    F.col("n_trades") + F.when(F.col("n_null_key") > 0, 1).otherwise(0).cast("long"))
    )


def rejection_reason(decoded: DataFrame) -> Column:
    """The first failing check of a decoded message, or NULL when it is a valid trade."""
    return (
        F.when(F.col("is_corrupt"), F.lit("corrupt"))
        .when(F.col("operation_id").isNull(), F.lit("null_key"))
        .when(F.col("timestamp").isNull(), F.lit("null_time"))
        .when(F.col("price").isNull() | (F.col("price") <= 0), F.lit("bad_price"))
        .when(~F.col("operation").isin(*SIDES) | F.col("operation").isNull(),
              F.lit("unknown_operation"))
    )


def quarantine(decoded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split decoded messages into ``(valid, rejected)``; rejected rows carry ``reason``."""
    tagged = decoded.withColumn("reason", rejection_reason(decoded))
    valid = tagged.where(F.col("reason").isNull()).drop("reason")
    rejected = tagged.where(F.col("reason").isNotNull())
    return valid, rejected


def quarantine_status(decoded: DataFrame) -> DataFrame:
    """Per message: ``seq``, ``batch_id``, ``status`` ('valid' or 'rejected') and ``reason``."""
    reason = rejection_reason(decoded)
    return decoded.select(
        "seq", "batch_id",
        F.when(reason.isNull(), F.lit("valid")).otherwise(F.lit("rejected")).alias("status"),
        reason.alias("reason"),
    )


def _object_map() -> Column:
    return F.try_variant_get(parsed_json("value"), "$", "map<string,variant>")


def schema_drift(messages: DataFrame) -> DataFrame:
    """Messages whose top-level names differ from the eight wire fields.

    ``missing`` lists wire fields absent from the object and ``extra`` names outside the eight,
    both sorted; a field present as JSON null is not missing.
    """
    is_corrupt, _ = decode_wire("value")
    wire = F.array(*[F.lit(f) for f in WIRE_FIELDS])
    keys = F.map_keys(_object_map())
    return (
        messages.where(~is_corrupt)
        .select("seq", keys.alias("keys"))
        .select(
            "seq",
            F.array_sort(F.array_except(wire, F.col("keys"))).alias("missing"),
            F.array_sort(F.array_except(F.col("keys"), wire)).alias("extra"),
        )
        .where((F.size("missing") > 0) | (F.size("extra") > 0))
    )


def field_quality_profile(messages: DataFrame) -> DataFrame:
    """Per wire field over non-corrupt messages: absent, null, invalid, valid and distinct counts.

    All eight fields are listed, also when no message is valid.
    """
    staged = messages.select(wire_fields("value").alias("_wire"), _object_map().alias("_obj"))
    is_corrupt, fields = typed_fields(F.col("_wire"))
    obj = F.col("_obj")
    per_field = []
    for name, decoded in zip(WIRE_FIELDS, fields):
        present = F.map_contains_key(obj, F.lit(name))
        json_null = F.is_variant_null(F.element_at(obj, F.lit(name)))
        status = (F.when(~present, F.lit("absent")).when(json_null, F.lit("null"))
                  .when(decoded.isNull(), F.lit("invalid")).otherwise(F.lit("valid")))
        per_field.append(F.struct(F.lit(name).alias("field"), status.alias("status"),
                                  decoded.cast("string").alias("value")))
    exploded = staged.where(~is_corrupt).select(F.explode(F.array(*per_field)).alias("f")).select("f.*")
    counts = exploded.groupBy("field").agg(
        *[F.count_if(F.col("status") == s).alias(f"n_{s}") for s in ("absent", "null", "invalid", "valid")],
        F.count_distinct("value").alias("n_distinct"),
    )
    names = messages.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, WIRE_FIELDS))).alias("field"))
    return names.join(counts, "field", "left").fillna(0)


def text_variants(decoded: DataFrame, base: DataFrame) -> DataFrame:
    """Values of symbol, exchange and operation spelled several ways that differ only in case
    or surrounding white space, with the spellings found and the rows carrying them."""
    cols = ("symbol", "exchange", "operation")
    values = decoded.where(~F.col("is_corrupt")).select(*cols).unionByName(base.select(*cols))
    pairs = values.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("field"), F.col(c).alias("value")) for c in cols
    ])).alias("p")).select("p.*").where(F.col("value").isNotNull() & (F.col("value") != ""))
    spellings = pairs.groupBy("field", "value").agg(F.count(F.lit(1)).alias("n"))
    return (
        spellings.withColumn("norm", text_norm(F.col("value")))
        .groupBy("field", "norm")
        .agg(F.array_sort(F.collect_list("value")).alias("variants"),
             F.sum("n").alias("n_rows"))
        .where(F.size("variants") >= 2)
        .select("field", "norm", "variants", F.col("n_rows").cast("long"))
    )


def currency_audit(bronze: DataFrame) -> DataFrame:
    """Bronze rows per currency other than exactly 'USD' (NULL its own row)."""
    return (
        bronze.where(~F.col("currency").eqNullSafe(F.lit("USD")))
        .groupBy("currency")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("exchange").alias("n_exchanges"))
    )


def duplicate_deliveries(messages: DataFrame) -> DataFrame:
    """Groups of byte-identical messages (same key and value) delivered two or more times."""
    return (
        messages.groupBy("key", "value")
        .agg(F.min("seq").alias("first_seq"), F.count(F.lit(1)).alias("copies"),
             F.min("batch_id").alias("first_batch"), F.max("batch_id").alias("last_batch"))
        .where(F.col("copies") >= 2)
        .select("first_seq", "key", "copies", "first_batch", "last_batch")
    )


def message_key_distribution(messages: DataFrame) -> DataFrame:
    """Messages, bytes, share and batches per partition key of the stream."""
    per_key = messages.groupBy("key").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).cast("long").alias("total_bytes"),
        F.count_distinct("batch_id").alias("n_batches"),
    )
    total = messages.agg(F.count(F.lit(1))).scalar()
    return per_key.select("key", "n_messages", "total_bytes",
                          (F.col("n_messages") / total).alias("share"), "n_batches")


def avg_record_size(messages: DataFrame) -> DataFrame:
    """Row count, UTF-8 bytes and mean size in KiB of the delivered messages."""
    agg = messages.agg(F.count(F.lit(1)).alias("n_messages"),
                       F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).cast("long")
                       .alias("total_bytes"))
    return agg.select("n_messages", "total_bytes",
                      F.when(F.col("n_messages") > 0,
                             F.col("total_bytes") / F.col("n_messages") / 1024.0).alias("avg_kib"))


def late_arrivals(decoded_with_arrival: DataFrame) -> DataFrame:
    """Per decoded exchange: how late messages arrive relative to their event time."""
    lag = lag_seconds("arrived_at", "timestamp")
    rows = decoded_with_arrival.where(~F.col("is_corrupt") & F.col("timestamp").isNotNull())
    return rows.select("exchange", lag.alias("lag")).groupBy("exchange").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count_if(F.col("lag") > 600).alias("n_late"),
        F.count_if(F.col("lag") > 86_400).alias("n_very_late"),
        F.count_if(F.col("lag") < 0).alias("n_future"),
        F.max("lag").alias("max_lag_seconds"),
    )


def trade_revision_history(decoded_with_arrival: DataFrame, base: DataFrame) -> DataFrame:
    """Per trade on the stream: messages, batches, first and last arrival, distinct prices and
    whether the starting table holds it. The base is unioned in rather than joined, so the
    whole report is one aggregation keyed by operation_id."""
    msgs = decoded_with_arrival.where(~F.col("is_corrupt") & F.col("operation_id").isNotNull()).select(
        "operation_id", "batch_id", "arrived_at", "price", F.lit(False).alias("from_base"))
    base_keys = base.where(F.col("operation_id").isNotNull()).select(
        "operation_id", F.lit(None).cast("long").alias("batch_id"),
        F.lit(None).cast("timestamp").alias("arrived_at"), F.lit(None).cast("double").alias("price"),
        F.lit(True).alias("from_base"))
    agg = msgs.unionByName(base_keys).groupBy("operation_id").agg(
        F.count_if(~F.col("from_base")).alias("n_messages"),
        F.count_distinct("batch_id").alias("n_batches"),
        F.min("arrived_at").alias("first_arrival"),
        F.max("arrived_at").alias("last_arrival"),
        F.count_distinct("price").alias("n_prices"),
        F.bool_or("from_base").alias("in_base"),
    )
    return agg.where(F.col("n_messages") > 0)


__all__ = [
    "BRONZE_COLUMNS",
    "REJECT_REASONS",
    "avg_record_size",
    "batch_quality_counts",
    "currency_audit",
    "duplicate_deliveries",
    "field_quality_profile",
    "late_arrivals",
    "message_key_distribution",
    "quarantine",
    "quarantine_status",
    "rejection_reason",
    "schema_drift",
    "text_variants",
    "trade_revision_history",
]
