"""Layer databases and tables: DDL, partitioned writes and SQL access.

Tables are Parquet, partitioned by exchange, created with ``CREATE TABLE IF NOT EXISTS`` at a
fixed location. Overwrites are static (the whole table is replaced, so groups that vanished
disappear); appends add files. Reads always reselect the columns in model order, because a
partitioned table lists its partition column last.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tradelake.schema import BRONZE_SCHEMA, GOLD_SCHEMA, conform, ddl_columns

BRONZE_TABLE = "financial_transactions"
SALES_TABLE = "financial_transactions_sales"
PURCHASES_TABLE = "financial_transactions_purchases"


@contextmanager
def overwrite_mode(spark: SparkSession, mode: str) -> Iterator[None]:
    """Set ``spark.sql.sources.partitionOverwriteMode`` for the writes inside the block.

    ``insertInto`` ignores the per-write option, so the session setting decides whether an
    overwrite replaces the whole table (static) or only the partitions written (dynamic).
    """
    key = "spark.sql.sources.partitionOverwriteMode"
    previous = spark.conf.get(key, None)
    spark.conf.set(key, mode)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)


@dataclass(frozen=True)
class LayerCatalog:
    """The bronze, silver and gold databases of one deployment.

    ``prefix`` names the databases (``<prefix>_bronze`` and so on) and ``root`` is the
    storage folder under which each database keeps its tables. Silver and gold use the same two
    table names.
    """

    spark: SparkSession
    root: str
    prefix: str = "trades"
    partition_column: str = "exchange"
    bronze_table: str = BRONZE_TABLE
    sales_table: str = SALES_TABLE
    purchases_table: str = PURCHASES_TABLE

    def database(self, layer: str) -> str:
        return f"{self.prefix}_{layer}"

    def location(self, layer: str, table: str | None = None) -> str:
        base = f"{self.root.rstrip('/')}/{self.database(layer)}"
        return f"{base}/{table}" if table else base

    def qualified(self, layer: str, table: str) -> str:
        return f"`{self.database(layer)}`.`{table}`"

    def create_databases(self) -> None:
        for layer in ("bronze", "silver", "gold"):
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS `{self.database(layer)}` "
                f"LOCATION '{self.location(layer)}'"
            )

    def create_table(self, layer: str, table: str, schema: T.StructType) -> str:
        """Create a partitioned Parquet table if it is absent; returns its qualified name."""
        name = self.qualified(layer, table)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({ddl_columns(schema)}) USING parquet "
            f"PARTITIONED BY (`{self.partition_column}`) "
            f"LOCATION '{self.location(layer, table)}'"
        )
        return name

    def create_silver_tables(self) -> tuple[str, str]:
        self.create_databases()
        return (self.create_table("silver", self.sales_table, BRONZE_SCHEMA),
                self.create_table("silver", self.purchases_table, BRONZE_SCHEMA))

    def create_gold_tables(self) -> tuple[str, str]:
        self.create_databases()
        return (self.create_table("gold", self.sales_table, GOLD_SCHEMA),
                self.create_table("gold", self.purchases_table, GOLD_SCHEMA))

    def create_bronze_table(self) -> str:
        self.create_databases()
        return self.create_table("bronze", self.bronze_table, BRONZE_SCHEMA)

    def _insert(self, df: DataFrame, name: str, overwrite: bool) -> None:
        conformed = conform(df, self.spark.table(name).schema)
        with overwrite_mode(self.spark, "static"):
            conformed.write.insertInto(name, overwrite=overwrite)

    def overwrite(self, df: DataFrame, name: str) -> None:
        """Replace the whole content of a table (static overwrite)."""
        self._insert(df, name, overwrite=True)

    def append(self, df: DataFrame, name: str) -> None:
        """Add rows to a table; existing rows stay."""
        self._insert(df, name, overwrite=False)

    def read(self, name: str, schema: T.StructType) -> DataFrame:
        """A table's rows with the columns in model order."""
        return self.spark.table(name).select(*schema.fieldNames())

    def register_views(self, views: dict[str, DataFrame]) -> None:
        """Expose DataFrames to SQL under plain names for ad-hoc queries."""
        for view_name, df in views.items():
            df.createOrReplaceTempView(view_name)
