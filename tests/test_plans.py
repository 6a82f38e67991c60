"""Physical plans: pruning, pushdown, partial aggregation, and no Python in the hot path."""

from pyspark.sql import functions as F

from tests.support import data_dir
from tradelake.operators import layers
from tradelake.plans import bronze as bronze_plans
from tradelake.plans import medallion


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_gold_reads_only_the_exchange_column(spark):
    catalog = medallion.new_catalog(spark, "plan_gold")
    silver = medallion.refresh_silver(catalog, bronze_plans.final_bronze(spark, data_dir("sf0.001")))
    gold = layers.gold_counts(spark.table(silver.sales))
    plan = gold._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<>" in plan or "ReadSchema: struct<exchange" in plan or "struct<>" in plan
    assert "partial_count" in plan


def test_exchange_slice_prunes_partitions(spark):
    df = medallion.bronze_exchange_slice(spark, data_dir("sf0.001"), "NRDX")
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(exchange" in text and "NRDX" in text


def test_side_filter_is_pushed_to_the_scan(spark):
    catalog = medallion.new_catalog(spark, "plan_push")
    name = catalog.create_bronze_table()
    catalog.overwrite(bronze_plans.final_bronze(spark, data_dir("sf0.001")), name)
    sales = layers.silver_sales(spark.table(name))
    assert "PushedFilters: [IsNotNull(operation), EqualTo(operation,sale)]" in _plan(sales)


def test_decoding_stays_in_generated_code(spark):
    df = bronze_plans.final_bronze(spark, data_dir("sf0.001")).where(F.col("exchange") == "NRDX")
    assert "PythonUDF" not in df._jdf.queryExecution().optimizedPlan().toString()
