"""The scheduled refresh: both silver tables from the stored bronze table, then both gold tables.

An error while silver is written ends the job, and gold keeps its last counts. Run it as a module::

    python -m tradelake.plans.refresh --bronze DIR --warehouse DIR [--databases PREFIX] \
        [--sales-table NAME] [--purchases-table NAME]
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from tradelake.plans.catalog import PURCHASES_TABLE, SALES_TABLE, LayerCatalog
from tradelake.plans.medallion import gold_side_counts, run_medallion, store_bronze
from tradelake.plans.store import BronzeStore
from tradelake.session import build_session


def refresh_from_store(catalog: LayerCatalog, bronze_dir: str) -> DataFrame:
    """Refresh silver and gold from the bronze store that a stream writes; return gold per side."""
    bronze = BronzeStore(catalog.spark, bronze_dir, catalog.partition_column).read()
    _, gold = run_medallion(catalog, store_bronze(catalog, bronze))
    return gold_side_counts(catalog, gold)


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(description="Refresh the silver and gold tables from stored bronze.")
    parser.add_argument("--bronze", required=True, help="folder that the bronze ingest writes")
    parser.add_argument("--warehouse", required=True, help="folder of the silver and gold databases")
    parser.add_argument("--databases", default="trades", help="prefix of the database names")
    parser.add_argument("--sales-table", default=SALES_TABLE)
    parser.add_argument("--purchases-table", default=PURCHASES_TABLE)
    args = parser.parse_args(argv)
    catalog = LayerCatalog(spark or build_session("refresh"), args.warehouse, args.databases,
                           sales_table=args.sales_table, purchases_table=args.purchases_table)
    refresh_from_store(catalog, args.bronze).show(1000, truncate=False)


if __name__ == "__main__":
    main()
