"""Silver and gold kept by changes: a run writes what changed since the run before, not the tables again.

Under one root folder:

- ``start``: bronze as of the first run, by side and exchange.
- ``changes/run=<n>``: the new rows of every trade that run ``n`` changed, also of trades that now belong to
  neither side. The rows of a trade's newest run are its current ones; all its others are out of date.
- ``counts/run=<n>``: what run ``n`` adds to, or with negative numbers takes from, the rows per side and exchange.
  Gold is the sum over all runs, so no run counts silver again.

A run overwrites only its own folders, so one that failed half-way can be repeated. Reading silver costs a join
with the keys changed since the start; once these are many, start again in a new folder.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelake.operators import keyed, layers
from tradelake.plans.bronze import _tables
from tradelake.plans.catalog import LayerCatalog
from tradelake.plans.store import path_exists
from tradelake.schema import BRONZE_COLUMNS, BRONZE_SCHEMA, GOLD_SCHEMA, SIDES

SIDE = T.StructField("side", T.StringType())
RUN = T.StructField("run", T.LongType())
START_SCHEMA = T.StructType([*BRONZE_SCHEMA.fields, SIDE])
CHANGE_SCHEMA = T.StructType([*START_SCHEMA.fields, RUN])
COUNT_SCHEMA = T.StructType([SIDE, *GOLD_SCHEMA.fields, RUN])


def _side() -> Column:
    """The side a row belongs to; NULL for rows that stay in bronze only."""
    return F.when(F.col("operation").isin(*SIDES), F.col("operation")).alias("side")


@dataclass(frozen=True)
class SilverChanges:
    """Both silver sides as a start plus one change set per run; see the module docstring."""

    spark: SparkSession
    root: str

    def _path(self, part: str) -> str:
        return f"{self.root.rstrip('/')}/{part}"

    def _read(self, part: str, schema: T.StructType) -> DataFrame:
        if not path_exists(self.spark, self._path(part)):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self._path(part)).select(*schema.fieldNames())

    def _write(self, rows: DataFrame, part: str) -> None:
        (rows.select(*BRONZE_COLUMNS, _side()).hint("rebalance", "side", "exchange")
         .write.mode("overwrite").partitionBy("side", "exchange").parquet(self._path(part)))

    def _write_counts(self, signed: DataFrame, run: int) -> None:
        """Store the sums of ``n`` per side and exchange, without those that cancel out."""
        sums = (signed.where(F.col("side").isNotNull()).groupBy("side", "exchange")
                .agg(F.sum("n").alias("count_operations")).where(F.col("count_operations") != 0))
        sums.write.mode("overwrite").parquet(self._path(f"counts/run={run}"))

    def start(self, bronze: DataFrame, run: int) -> None:
        """Write all of bronze as it stands at ``run``, the first one."""
        self._write(bronze, "start")
        self._write_counts(self._read("start", START_SCHEMA).select("side", "exchange", F.lit(1).alias("n")), run)

    def rows(self, before: int | None = None) -> DataFrame:
        """Current bronze rows with their ``side``, or those before a run."""
        changes = self._read("changes", CHANGE_SCHEMA)
        if before is not None:
            changes = changes.where(F.col("run") < before)
        newest = (changes.where(F.col(keyed.KEY).isNotNull()).groupBy(keyed.KEY)
                  .agg(F.max("run").alias("newest")))
        # Rows without a key match nothing, so they all stay.
        # The changed trades may be as many as bronze's rows, so no join sends them to every task ("merge").
        newest = newest.hint("merge")
        untouched = self._read("start", START_SCHEMA).join(newest, keyed.KEY, "left_anti")
        changed = changes.join(newest, keyed.KEY, "left").where(F.col("newest").isNull() | (F.col("run") == F.col("newest")))
        return untouched.unionByName(changed.select(*START_SCHEMA.fieldNames()))

    def read(self, side: str) -> DataFrame:
        """The silver table of one side."""
        return layers.side_rows(self.rows().where(F.col("side") == F.lit(side)), side)

    def apply(self, changed: DataFrame, run: int) -> None:
        """Replace trades by their changed bronze rows, one for each key, and add the changed rows without a key.

        An update replaces every copy of a trade that the starting table held more than once. Runs come in ascending
        order; the last one may be repeated.
        """
        last = self._read("counts", COUNT_SCHEMA).agg(F.max("run")).first()[0]
        if last is not None and run < last:
            raise ValueError(f"run {last} has been applied already, so {run} comes too late")
        was = (self.rows(before=run).where(F.col(keyed.KEY).isNotNull())
               .groupBy(keyed.KEY).agg(F.collect_list(F.struct("side", "exchange")).alias("was")))
        steps = changed.join(was.hint("merge"), keyed.KEY, "left").persist()
        copies = F.greatest(F.size(F.coalesce("was", F.array())), F.lit(1))
        self._write(steps.select(F.explode(F.array_repeat(F.struct(*BRONZE_COLUMNS), copies)).alias("row")).select("row.*"),
                    f"changes/run={run}")
        gained = self._read("changes", CHANGE_SCHEMA).where(F.col("run") == run)
        lost = steps.select(F.explode("was").alias("row")).select("row.*", F.lit(-1).alias("n"))
        self._write_counts(gained.select("side", "exchange", F.lit(1).alias("n")).unionByName(lost), run)
        steps.unpersist()

    def counts(self) -> DataFrame:
        """Rows per side and exchange, summed over the runs: ``side``, ``exchange``, ``count_operations``."""
        return (self._read("counts", COUNT_SCHEMA).groupBy("side", "exchange")
                .agg(F.sum("count_operations").alias("count_operations")).where(F.col("count_operations") > 0))


def refresh_gold_from_counts(catalog: LayerCatalog, silver: SilverChanges) -> tuple[str, str]:
    """Overwrite both gold tables with the summed counts."""
    gold = catalog.create_gold_tables()
    for side, table in zip(SIDES, gold, strict=True):
        catalog.overwrite(silver.counts().where(F.col("side") == F.lit(side)).drop("side"), table)
    return gold


def incremental_refresh(spark: SparkSession, tables_dir: str, catalog: LayerCatalog,
                        runs: tuple[int, ...]) -> tuple[str, str]:
    """Bring silver and gold up to date after each batch in ``runs``; only the first run reads all of bronze."""
    if not runs:
        raise ValueError("runs must list at least one batch")
    t = _tables(spark, tables_dir)
    first, *later = sorted(set(runs))
    silver = SilverChanges(spark, catalog.location("silver", "by_changes"))
    silver.start(keyed.bronze(t.messages(), t.base(), as_of=first), first)
    gold = refresh_gold_from_counts(catalog, silver)
    versions, previous = keyed.message_versions(t.messages()), first
    for run in later:
        window = versions.where((F.col("batch_id") > previous) & (F.col("batch_id") <= run))
        silver.apply(keyed.bronze_rows(keyed.fold_versions(keyed.as_changes(window))), run)
        gold = refresh_gold_from_counts(catalog, silver)
        previous = run
    return gold
