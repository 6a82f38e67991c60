"""Silver and gold jobs: refresh, append, incremental refresh, checks and SQL access.

The refresh chain writes both silver tables, then both gold tables only if silver succeeded.
Silver refresh replaces each table (repeatable); append mode reproduces a job that re-appends
all of bronze on every run, so unchanged trades pile up and gold inflates.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.functions.wire import encode_wire_json
from tradelake.operators import keyed, layers
from tradelake.plans.bronze import _tables
from tradelake.plans.catalog import LayerCatalog
from tradelake.plans.store import BronzeStore
from tradelake.schema import BRONZE_SCHEMA, GOLD_SCHEMA, PURCHASE, SALE
from tradelake.session import new_name, new_work_dir

DEFAULT_RUNS = (575, 1151, 1727)


def new_catalog(spark: SparkSession, label: str) -> LayerCatalog:
    """Layer databases under a new work folder, with names unique to this run."""
    return LayerCatalog(spark, new_work_dir(spark, label), prefix=new_name(label))


@dataclass(frozen=True)
class SilverTables:
    sales: str
    purchases: str


def refresh_silver(catalog: LayerCatalog, bronze: DataFrame) -> SilverTables:
    """Replace both silver tables with bronze's sales and purchases."""
    sales, purchases = catalog.create_silver_tables()
    catalog.overwrite(layers.silver_sales(bronze), sales)
    catalog.overwrite(layers.silver_purchases(bronze), purchases)
    return SilverTables(sales, purchases)


def append_silver(catalog: LayerCatalog, bronze: DataFrame) -> SilverTables:
    """Append all of bronze's sales and purchases to the silver tables again."""
    sales, purchases = catalog.create_silver_tables()
    catalog.append(layers.silver_sales(bronze), sales)
    catalog.append(layers.silver_purchases(bronze), purchases)
    return SilverTables(sales, purchases)


def refresh_gold(catalog: LayerCatalog, silver: SilverTables) -> tuple[str, str]:
    """Overwrite both gold tables with row counts per exchange of the silver tables."""
    gold_sales, gold_purchases = catalog.create_gold_tables()
    for source, target in ((silver.sales, gold_sales), (silver.purchases, gold_purchases)):
        catalog.overwrite(layers.gold_counts(catalog.read(source, BRONZE_SCHEMA)), target)
    return gold_sales, gold_purchases


def gold_side_counts(catalog: LayerCatalog, gold: tuple[str, str]) -> DataFrame:
    """Both gold tables as ``side``, ``exchange``, ``count_operations``."""
    sales = catalog.read(gold[0], GOLD_SCHEMA).select(F.lit(SALE).alias("side"), "*")
    purchases = catalog.read(gold[1], GOLD_SCHEMA).select(F.lit(PURCHASE).alias("side"), "*")
    return sales.unionByName(purchases)


def run_medallion(catalog: LayerCatalog, bronze: DataFrame) -> tuple[SilverTables, tuple[str, str]]:
    """Refresh silver, then gold; an error in silver leaves gold untouched."""
    silver = refresh_silver(catalog, bronze)
    gold = refresh_gold(catalog, silver)
    return silver, gold


def store_bronze(catalog: LayerCatalog, bronze: DataFrame) -> DataFrame:
    """Store bronze as the partitioned bronze table, so that both sides read it without folding it again."""
    name = catalog.create_bronze_table()
    catalog.overwrite(bronze, name)
    return catalog.read(name, BRONZE_SCHEMA)


def materialize_bronze(spark: SparkSession, tables_dir: str, catalog: LayerCatalog) -> DataFrame:
    """Build final bronze from the feed and store it as the partitioned bronze table."""
    t = _tables(spark, tables_dir)
    return store_bronze(catalog, keyed.bronze(t.messages(), t.base()))


def silver_sales_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split final bronze into the silver sales table, replacing its content."""
    catalog = new_catalog(spark, "silver_sales")
    silver = refresh_silver(catalog, materialize_bronze(spark, tables_dir, catalog))
    return catalog.read(silver.sales, BRONZE_SCHEMA)


def silver_purchases_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split final bronze into the silver purchases table, replacing its content."""
    catalog = new_catalog(spark, "silver_purchases")
    silver = refresh_silver(catalog, materialize_bronze(spark, tables_dir, catalog))
    return catalog.read(silver.purchases, BRONZE_SCHEMA)


def gold_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver sales counted per exchange, overwriting the gold sales table."""
    catalog = new_catalog(spark, "gold_sales")
    _, gold = run_medallion(catalog, materialize_bronze(spark, tables_dir, catalog))
    return catalog.read(gold[0], GOLD_SCHEMA)


def gold_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver purchases counted per exchange, overwriting the gold purchases table."""
    catalog = new_catalog(spark, "gold_purchases")
    _, gold = run_medallion(catalog, materialize_bronze(spark, tables_dir, catalog))
    return catalog.read(gold[1], GOLD_SCHEMA)


def medallion_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh both silver tables, then both gold tables; return the gold counts per side."""
    catalog = new_catalog(spark, "medallion")
    _, gold = run_medallion(catalog, materialize_bronze(spark, tables_dir, catalog))
    return gold_side_counts(catalog, gold)


def layer_consistency_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """After a refresh: bronze, silver and gold row counts and whether they agree."""
    catalog = new_catalog(spark, "consistency")
    bronze = materialize_bronze(spark, tables_dir, catalog)
    silver, gold = run_medallion(catalog, bronze)

    # Every layer's rows in one union, tagged by source, counted in a single aggregation.
    def tagged(df: DataFrame, source: str, count: F.Column | None = None) -> DataFrame:
        return df.select(F.lit(source).alias("source"), F.col("operation"),
                         (count if count is not None else F.lit(None).cast("long")).alias("n"))

    parts = (
        tagged(bronze, "bronze")
        .unionByName(tagged(catalog.read(silver.sales, BRONZE_SCHEMA), "sales"))
        .unionByName(tagged(catalog.read(silver.purchases, BRONZE_SCHEMA), "purchases"))
        .unionByName(tagged(catalog.read(gold[0], GOLD_SCHEMA).withColumn("operation", F.lit(None).cast("string")),
                            "gold_sales", F.col("count_operations")))
        .unionByName(tagged(catalog.read(gold[1], GOLD_SCHEMA).withColumn("operation", F.lit(None).cast("string")),
                            "gold_purchases", F.col("count_operations")))
    )
    src = F.col("source")
    unrouted = ~F.col("operation").isin(SALE, PURCHASE) | F.col("operation").isNull()
    counts = parts.agg(
        F.count_if(src == "bronze").alias("bronze_rows"),
        F.count_if(src == "sales").alias("sales_rows"),
        F.count_if(src == "purchases").alias("purchases_rows"),
        F.count_if((src == "bronze") & unrouted).alias("unrouted_rows"),
        F.coalesce(F.sum(F.when(src == "gold_sales", F.col("n"))), F.lit(0)).cast("long")
        .alias("gold_sales_total"),
        F.coalesce(F.sum(F.when(src == "gold_purchases", F.col("n"))), F.lit(0)).cast("long")
        .alias("gold_purchases_total"),
    )
    ok = ((F.col("sales_rows") + F.col("purchases_rows") + F.col("unrouted_rows") == F.col("bronze_rows"))
          & (F.col("gold_sales_total") == F.col("sales_rows"))
          & (F.col("gold_purchases_total") == F.col("purchases_rows")))
    return counts.select("bronze_rows", "sales_rows", "purchases_rows", "unrouted_rows",
                         "gold_sales_total", "gold_purchases_total", ok.alias("ok"))


def _append_runs(spark: SparkSession, tables_dir: str, runs: tuple[int, ...],
                 catalog: LayerCatalog) -> SilverTables:
    t = _tables(spark, tables_dir)
    silver = None
    for as_of in runs:
        silver = append_silver(catalog, store_bronze(catalog, keyed.bronze(t.messages(), t.base(), as_of=as_of)))
    if silver is None:
        sales, purchases = catalog.create_silver_tables()
        silver = SilverTables(sales, purchases)
    return silver


def silver_append_runs(spark: SparkSession, tables_dir: str,
                       runs: tuple[int, ...] = DEFAULT_RUNS) -> DataFrame:
    """Append mode: after each listed batch, all of bronze as it stood is appended again."""
    catalog = new_catalog(spark, "silver_append")
    silver = _append_runs(spark, tables_dir, tuple(runs), catalog)
    sales = catalog.read(silver.sales, BRONZE_SCHEMA).select(F.lit(SALE).alias("side"), "*")
    purchases = catalog.read(silver.purchases, BRONZE_SCHEMA).select(F.lit(PURCHASE).alias("side"), "*")
    return sales.unionByName(purchases)


def gold_append_inflation(spark: SparkSession, tables_dir: str,
                          runs: tuple[int, ...] = DEFAULT_RUNS) -> DataFrame:
    """Per side and exchange: gold counts under append mode, under refresh mode, and the ratio."""
    catalog = new_catalog(spark, "inflation")
    silver = _append_runs(spark, tables_dir, tuple(runs), catalog)
    appended = gold_side_counts(catalog, refresh_gold(catalog, silver)).withColumnRenamed(
        "count_operations", "count_append")
    t = _tables(spark, tables_dir)
    refreshed = layers.side_exchange_counts(keyed.bronze(t.messages(), t.base())).withColumnRenamed(
        "count_operations", "count_refresh")
    # The join keys hold NULL exchanges; a NULL-safe key keeps the NULL group matched.
    joined = appended.alias("a").join(
        refreshed.alias("r"),
        (F.col("a.side") == F.col("r.side")) & F.col("a.exchange").eqNullSafe(F.col("r.exchange")),
        "full",
    ).select(
        F.coalesce("a.side", "r.side").alias("side"),
        F.coalesce("a.exchange", "r.exchange").alias("exchange"),
        F.coalesce("a.count_append", F.lit(0)).cast("long").alias("count_append"),
        F.coalesce("r.count_refresh", F.lit(0)).cast("long").alias("count_refresh"),
    )
    return joined.withColumn(
        "inflation",
        F.when(F.col("count_refresh") > 0, F.col("count_append") / F.col("count_refresh")))


def bronze_exchange_slice(spark: SparkSession, tables_dir: str, exchange: str = "NRDX") -> DataFrame:
    """One exchange's rows of the stored bronze table, read from that partition only."""
    catalog = new_catalog(spark, "bronze_slice")
    bronze = materialize_bronze(spark, tables_dir, catalog)
    return bronze.where(F.col("exchange") == F.lit(exchange))


PUBLISHED_SCHEMA = "value string, key string"


def publish(bronze: DataFrame, folder: str) -> None:
    """Write bronze rows as lines of wire JSON, one text folder per key (the exchange or 'None')."""
    key = F.coalesce(F.nullif(F.col("exchange"), F.lit("")), F.lit("None"))
    # Each key's messages are brought together, so that a reader finds few files.
    (bronze.select(encode_wire_json().alias("value"), key.alias("key")).hint("rebalance", "key")
     .write.partitionBy("key").text(folder))


def publish_keyed_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze rows published as wire JSON, one text folder per key (the exchange or 'None')."""
    t = _tables(spark, tables_dir)
    bronze = keyed.bronze(t.messages(), t.base())
    out = new_work_dir(spark, "publish")
    publish(bronze, out)
    return spark.read.schema(PUBLISHED_SCHEMA).text(out).select("key", "value")


def bronze_compaction(spark: SparkSession, tables_dir: str, fold_through: int = 863) -> DataFrame:
    """Bronze read after folding the batches up to ``fold_through`` into a new base.

    The store is filled with two change sets, the first is folded into a new base, and bronze is
    read back from a store opened anew; the result equals bronze over the whole feed.
    """
    t = _tables(spark, tables_dir)
    root = new_work_dir(spark, "compaction")
    store = BronzeStore(spark, root)
    store.initialize(t.base())
    kept = keyed.latest_per_key_in_batch(keyed.message_versions(t.messages()))
    store.write_changes(kept.where(F.col("batch_id") <= fold_through), 0)
    store.write_changes(kept.where(F.col("batch_id") > fold_through), 1)
    store.compact(0)
    return BronzeStore(spark, root).read()


def silver_incremental(spark: SparkSession, tables_dir: str,
                       runs: tuple[int, ...] = DEFAULT_RUNS) -> DataFrame:
    """Keep silver and gold by changes: gold counts per side after the last run.

    The first run writes all of bronze. Each later one writes only the trades changed since the run before, wherever
    they now belong, and adds to and takes from the counts accordingly.
    """
    from tradelake.plans.incremental import incremental_refresh

    catalog = new_catalog(spark, "silver_incremental")
    gold = incremental_refresh(spark, tables_dir, catalog, tuple(runs))
    return gold_side_counts(catalog, gold)


def layer_sql(spark: SparkSession, tables_dir: str, sql: str | None = None) -> DataFrame:
    """Ad-hoc SQL over the registered bronze, silver, gold and exchange tables.

    Views: ``bronze``, ``silver_sales``, ``silver_purchases``, ``gold_sales``,
    ``gold_purchases`` and ``exchange_regions``. The default query is the dashboard's
    side-by-side view of gold sales and purchases per exchange with its region.
    """
    catalog = new_catalog(spark, "layer_sql")
    bronze = materialize_bronze(spark, tables_dir, catalog)
    silver, gold = run_medallion(catalog, bronze)
    t = _tables(spark, tables_dir)
    views = {
        "bronze": bronze,
        "silver_sales": catalog.read(silver.sales, BRONZE_SCHEMA),
        "silver_purchases": catalog.read(silver.purchases, BRONZE_SCHEMA),
        "gold_sales": catalog.read(gold[0], GOLD_SCHEMA),
        "gold_purchases": catalog.read(gold[1], GOLD_SCHEMA),
        "exchange_regions": t.regions(),
    }
    catalog.register_views(views)
    return spark.sql(sql or DASHBOARD_SQL)


# The dashboard's default tile: sales and purchases per exchange, with the exchange's region.
DASHBOARD_SQL = """
SELECT coalesce(s.exchange, p.exchange) AS exchange,
       r.region,
       coalesce(s.count_operations, 0) AS sales,
       coalesce(p.count_operations, 0) AS purchases,
       coalesce(s.count_operations, 0) + coalesce(p.count_operations, 0) AS total
FROM gold_sales s
FULL OUTER JOIN gold_purchases p ON s.exchange <=> p.exchange
LEFT JOIN exchange_regions r ON r.exchange = coalesce(s.exchange, p.exchange)
"""
