"""Readers for the Parquet tables of the trade feed."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tradelake.schema import BRONZE_COLUMNS


@dataclass(frozen=True)
class TradeTables:
    """The feed's tables in one folder: ``trade_messages``, ``trade_base``, ``exchange_regions``.

    ``trade_messages`` is the raw stream as delivered, ``trade_base`` is bronze as it stood
    before the stream started and ``exchange_regions`` is the exchange dimension.
    """

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder.rstrip('/')}/{name}.parquet")

    def messages(self) -> DataFrame:
        return self.table("trade_messages")

    def base(self) -> DataFrame:
        return self.table("trade_base").select(*BRONZE_COLUMNS)

    def regions(self) -> DataFrame:
        return self.table("exchange_regions")
