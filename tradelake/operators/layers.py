"""Silver and gold: split bronze by side, count per exchange.

Routing is exact and case-sensitive: only ``operation == 'sale'`` and ``'purchase'`` reach a
side; any other value, or NULL, stays in bronze only. Gold counts rows (not distinct trades)
per exact exchange text, with NULL as a group of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.schema import BRONZE_COLUMNS, PURCHASE, SALE, SIDES


def side_rows(bronze: DataFrame, side: str) -> DataFrame:
    """Bronze rows of one side, with the bronze columns and the price as DOUBLE."""
    if side not in SIDES:
        raise ValueError(f"side must be one of {SIDES}")
    return bronze.where(F.col("operation") == F.lit(side)).select(
        *[F.col(c).try_cast("double").alias(c) if c == "price" else F.col(c)
          for c in BRONZE_COLUMNS]
    )


def silver_sales(bronze: DataFrame) -> DataFrame:
    return side_rows(bronze, SALE)


def silver_purchases(bronze: DataFrame) -> DataFrame:
    return side_rows(bronze, PURCHASE)


def routed(bronze: DataFrame) -> DataFrame:
    """Both sides together: bronze rows whose operation is exactly 'sale' or 'purchase'."""
    return bronze.where(F.col("operation").isin(*SIDES))


def gold_counts(silver: DataFrame) -> DataFrame:
    """Rows per exchange: ``exchange``, ``count_operations``. Reads only the exchange column."""
    return silver.groupBy("exchange").agg(F.count(F.lit(1)).alias("count_operations"))


def side_exchange_counts(bronze: DataFrame) -> DataFrame:
    """Routed rows per side and exchange: ``side``, ``exchange``, ``count_operations``."""
    return (
        routed(bronze)
        .groupBy(F.col("operation").alias("side"), "exchange")
        .agg(F.count(F.lit(1)).alias("count_operations"))
    )


def unrouted_counts(bronze: DataFrame) -> DataFrame:
    """Bronze rows reaching neither side, per exact operation value (NULL its own row)."""
    return (
        bronze.where(~F.col("operation").isin(*SIDES) | F.col("operation").isNull())
        .groupBy("operation")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
