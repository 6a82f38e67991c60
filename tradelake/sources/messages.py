"""Decoding of the JSON message feed, and what the feed's objects look like."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.functions.wire import decode_frame, is_one_object, parsed_json
from tradelake.schema import WIRE_FIELDS

DECODED_COLUMNS: tuple[str, ...] = ("seq", "batch_id", "is_corrupt") + WIRE_FIELDS


def decode_messages(messages: DataFrame, keep: tuple[str, ...] = ("seq", "batch_id")) -> DataFrame:
    """One row per message: the ``keep`` columns, ``is_corrupt`` and the eight typed fields.

    A message is corrupt unless its body is one JSON object; then all trade fields are NULL.
    Decoding is a projection, so it runs inside the scan's code-generated stage.
    """
    return decode_frame(messages, keep)


def feed_fields(messages: DataFrame, keep: tuple[str, ...] = ("seq",)) -> DataFrame:
    """One row per top-level field of every message that is one JSON object.

    Columns: the ``keep`` columns, ``field`` (exact name), ``is_null`` (present as JSON null)
    and ``json_type``: 'bigint' for a number written without fraction and exponent, 'double' for
    another number, 'string' for text and other values, 'null' for JSON null.
    """
    obj = F.try_variant_get(parsed_json("value"), "$", "map<string,variant>")
    exploded = (
        messages.where(is_one_object("value"))
        .select(*[F.col(c) for c in keep], F.from_json("value", "map<string,string>").alias("written"),
                F.explode(obj).alias("field", "v"))
    )
    kind = F.schema_of_variant(F.col("v"))
    is_number = kind.isin("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE") | kind.startswith("DECIMAL")
    json_type = (
        F.when(F.is_variant_null(F.col("v")), F.lit("null"))
        .when(~is_number, F.lit("string"))
        # A variant forgets how a number was written: 100.0 becomes 100.
        .when(F.try_element_at("written", F.col("field")).rlike(r"\A-?[0-9]+\z"), F.lit("bigint"))
        .otherwise(F.lit("double"))
    )
    return exploded.select(*[F.col(c) for c in keep], "field",
                           F.is_variant_null(F.col("v")).alias("is_null"),
                           json_type.alias("json_type"))


def infer_feed_schema(messages: DataFrame) -> DataFrame:
    """Schema of the feed: per top-level field, the narrowest type covering its values.

    'bigint' when all non-null values are whole numbers, 'double' when all are numbers and
    some are not whole, 'string' when any is text (or values mix) and when all are null.
    ``n_present`` counts objects holding the field, JSON null included.
    """
    f = feed_fields(messages, keep=())
    return (
        f.groupBy("field")
        .agg(
            F.count(F.lit(1)).alias("n_present"),
            F.count_if(F.col("json_type") == "bigint").alias("n_int"),
            F.count_if(F.col("json_type") == "double").alias("n_double"),
            F.count_if(F.col("json_type") == "string").alias("n_string"),
        )
        .select(
            "field",
            F.when((F.col("n_string") > 0) | ((F.col("n_int") + F.col("n_double")) == 0),
                   F.lit("string"))
            .when(F.col("n_double") > 0, F.lit("double"))
            .otherwise(F.lit("bigint"))
            .alias("data_type"),
            "n_present",
        )
    )
