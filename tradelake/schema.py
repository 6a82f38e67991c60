"""Schemas of the trade model and the conform step that enforces them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The eight fields of one wire trade, in wire (and bronze) order.
WIRE_FIELDS: tuple[str, ...] = (
    "operation_id",
    "person_name",
    "symbol",
    "timestamp",
    "exchange",
    "currency",
    "price",
    "operation",
)

BRONZE_SCHEMA = T.StructType(
    [
        T.StructField("operation_id", T.StringType()),
        T.StructField("person_name", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("exchange", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("operation", T.StringType()),
    ]
)
BRONZE_COLUMNS: tuple[str, ...] = tuple(BRONZE_SCHEMA.fieldNames())

# The raw stream as delivered: one row per message.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("shard", T.StringType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

GOLD_SCHEMA = T.StructType(
    [
        T.StructField("exchange", T.StringType()),
        T.StructField("count_operations", T.LongType()),
    ]
)

# A bronze version: the bronze columns plus where the version came from. batch_id is -1 and
# seq NULL for rows of the table as it stood before the stream started.
VERSION_SCHEMA = T.StructType(
    list(BRONZE_SCHEMA.fields)
    + [T.StructField("batch_id", T.LongType()), T.StructField("seq", T.LongType())]
)

SALE = "sale"
PURCHASE = "purchase"
SIDES: tuple[str, ...] = (SALE, PURCHASE)


class SchemaMismatchError(ValueError):
    """A DataFrame cannot be conformed to a target schema."""


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Return ``df`` with exactly the columns of ``schema``, in its order and types.

    Extra columns are dropped. A column of another type is cast, and values that do not fit become
    NULL. A missing column raises ``SchemaMismatchError`` before anything is written.
    """
    present = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise SchemaMismatchError(f"missing target columns: {', '.join(missing)}")
    return df.select(*[
        F.col(f.name) if present[f.name] == f.dataType else F.col(f.name).try_cast(f.dataType).alias(f.name)
        for f in schema.fields])


def ddl_columns(schema: T.StructType) -> str:
    """Column list of a ``CREATE TABLE`` statement for ``schema``."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in schema.fields)
