"""Bronze on plain Parquet: a base table plus one change set per micro-batch, folded on read.

Parquet has no ``MERGE``, and overwriting a table while reading it fails (or, for a path,
deletes the data first). So bronze is kept as ordinary files and queries, under one root folder:

- ``bases/upto.<epoch>.<number>.<run>``: bronze as versions (bronze columns plus ``batch_id`` and ``seq``)
  with every micro-batch up to ``epoch`` folded in; -1 is the table as it stood before the stream.
  The finished base with the highest epoch, then the highest number, is the one that counts, so a store
  that is opened again continues where it was.
- ``changes/epoch=<n>``: per micro-batch, the kept row of each delivery batch and key. A
  micro-batch overwrites only its own folder, so replaying it after a failure is idempotent, and
  a write costs the size of the batch, not of the table.
- Reading bronze folds the base and the later change sets with
  :func:`tradelake.operators.keyed.fold_versions`. Folded change sets are not opened.
- Compaction writes a new base and never touches the one being read. History older than the new
  base is given up.
- Repairs take delivery batches back out (:meth:`BronzeStore.remove_batches`) or delete rows with all
  their history (:meth:`BronzeStore.erase`). Both rewrite the files that hold them.

One writer per store is assumed: a concurrent reader can see a partially written change set.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelake.operators import keyed
from tradelake.schema import VERSION_SCHEMA

NOTHING_FOLDED = -1
CHANGE_SCHEMA = T.StructType(list(VERSION_SCHEMA.fields) + [T.StructField("epoch", T.LongType())])


def _file_system(spark: SparkSession, path: str):
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a work folder that the calling job has made in this run."""
    files, hadoop_path = _file_system(spark, path)
    files.delete(hadoop_path, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Spark can reach."""
    files, hadoop_path = _file_system(spark, path)
    return files.exists(hadoop_path)


@dataclass(frozen=True)
class BronzeStore:
    """Bronze kept as a base plus change sets; see the module docstring.

    ``key`` is the column that identifies a trade, and ``precedence`` decides which of its versions a compaction keeps.
    """

    spark: SparkSession
    root: str
    partition_column: str = "exchange"
    key: str = keyed.KEY
    precedence: str = keyed.ARRIVAL

    @property
    def changes_path(self) -> str:
        return f"{self.root.rstrip('/')}/changes"

    @property
    def bases_path(self) -> str:
        return f"{self.root.rstrip('/')}/bases"

    def _bases(self) -> list[tuple[int, int, str]]:
        """Every finished base, oldest first: its last folded epoch, its number and its folder."""
        files, bases = _file_system(self.spark, self.bases_path)
        if not files.exists(bases):
            return []
        found = [s.getPath().toString() for s in files.listStatus(bases)]
        names = [(*path.rsplit("/", 1)[1].split(".")[1:3], path) for path in found if path_exists(self.spark, f"{path}/_SUCCESS")]
        return sorted((int(epoch), int(number), path) for epoch, number, path in names)

    def _newest_base(self) -> tuple[int, str] | None:
        """The last folded epoch and the folder of the newest base that was written to its end."""
        bases = self._bases()
        return (bases[-1][0], bases[-1][2]) if bases else None

    def _write_base(self, versions: DataFrame, epoch: int) -> str:
        number = max((number for _, number, _ in self._bases()), default=-1) + 1
        path = f"{self.bases_path}/upto.{epoch}.{number}.{uuid.uuid4().hex[:8]}"
        self._dealt(versions.select(*keyed.VERSION_COLUMNS)).write.partitionBy(self.partition_column).parquet(path)
        return path

    def _dealt(self, rows: DataFrame, *columns: str) -> DataFrame:
        """Rows brought together by partition, so that few files are written; large partitions are split again."""
        return rows.hint("rebalance", *columns, self.partition_column)

    def _retire(self, path: str) -> None:
        """Replace a base by nothing, without the mark of a finished one, so that it is never read again."""
        (self.spark.createDataFrame([], VERSION_SCHEMA).write.mode("overwrite")
         .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(path))

    def initialize(self, base_rows: DataFrame) -> None:
        """Write the starting table as the base unless a base already exists."""
        if not self.has_base():
            self._write_base(keyed.base_versions(base_rows), NOTHING_FOLDED)

    def has_base(self) -> bool:
        return self._newest_base() is not None

    def has_changes(self) -> bool:
        return path_exists(self.spark, self.changes_path)

    def folded_through(self) -> int:
        """The last micro-batch that is part of the base, or -1."""
        newest = self._newest_base()
        return newest[0] if newest else NOTHING_FOLDED

    def write_changes(self, kept: DataFrame, epoch: int) -> None:
        """Replace the change set of micro-batch ``epoch`` (kept rows with version columns)."""
        (self._dealt(kept.select(*keyed.VERSION_COLUMNS)).write.mode("overwrite")
         .partitionBy(self.partition_column).parquet(f"{self.changes_path}/epoch={epoch}"))

    def load_changes(self, kept: DataFrame) -> None:
        """Write the change sets of many micro-batches at once, told apart by ``epoch``; all others are replaced."""
        (self._dealt(kept.select(*keyed.VERSION_COLUMNS, "epoch"), "epoch").write.mode("overwrite").option("partitionOverwriteMode", "static")
         .partitionBy("epoch", self.partition_column).parquet(self.changes_path))

    def changes(self) -> DataFrame:
        if not self.has_changes():
            return self.spark.createDataFrame([], CHANGE_SCHEMA)
        return self.spark.read.schema(CHANGE_SCHEMA).parquet(self.changes_path)

    def last_epoch(self) -> int:
        """The last micro-batch with a change set, or -1."""
        if not self.has_changes():
            return NOTHING_FOLDED
        files, folder = _file_system(self.spark, self.changes_path)
        epochs = [s.getPath().getName().removeprefix("epoch=") for s in files.listStatus(folder)]
        return max((int(epoch) for epoch in epochs if epoch.isdigit()), default=NOTHING_FOLDED)

    def _base(self, path: str) -> DataFrame:
        return self.spark.read.schema(VERSION_SCHEMA).parquet(path)

    def _versions(self, through: int | None = None, as_of: int | None = None) -> DataFrame:
        newest = self._newest_base()
        if newest is None:
            raise ValueError(f"{self.root} holds no bronze table yet")
        folded, path = newest
        base = self._base(path)
        changes = self.changes().where(F.col("epoch") > folded)
        if through is not None:
            changes = changes.where(F.col("epoch") <= through)
        if as_of is not None:
            if folded > NOTHING_FOLDED and (base.agg(F.max("batch_id")).first()[0] or 0) > as_of:
                raise ValueError(f"batches after {as_of} are folded into the base already")
            changes = changes.where(F.col("batch_id") <= as_of)
        return self._marked(base, changes)

    def _marked(self, base: DataFrame, changes: DataFrame) -> DataFrame:
        # A batch adds one row without a key, also when a part of the batch arrives after its folding.
        open_batch = F.col(self.key).isNull() & (F.col("batch_id") > keyed.BASE_BATCH)
        return (keyed.as_base(base).withColumn("in_base", ~open_batch)
                .unionByName(keyed.as_changes(changes)))

    def state(self, precedence: str | None = None, as_of: int | None = None,
              columns: Sequence[str] = keyed.VERSION_COLUMNS) -> DataFrame:
        """Folded bronze with version columns, under the store's own precedence unless another is given.

        Where no change set is newer than the base, the base is read as it is. Fewer ``columns`` make the fold cheaper.
        """
        precedence = precedence or self.precedence
        if precedence != self.precedence and self.folded_through() > NOTHING_FOLDED:
            raise ValueError(f"a compacted store keeps only the versions that won by {self.precedence}")
        newest = self._newest_base()
        if newest and as_of is None and self.last_epoch() <= newest[0] and (newest[0] > NOTHING_FOLDED or precedence == keyed.ARRIVAL):
            return self._base(newest[1]).select(*columns)
        return keyed.fold_versions(self._versions(as_of=as_of), precedence, self.key, columns)

    def read(self, precedence: str | None = None, as_of: int | None = None) -> DataFrame:
        """Bronze rows: the eight bronze columns."""
        return keyed.bronze_rows(self.state(precedence, as_of))

    def compact(self, through: int) -> None:
        """Fold the micro-batches up to ``through`` into a new base, unless they are folded already."""
        if through > self.folded_through():
            self._write_base(keyed.fold_versions(self._versions(through), self.precedence, self.key), through)

    def remove_batches(self, first: int, last: int) -> None:
        """Take all messages of the delivery batches ``first`` to ``last`` back out, as if they had never arrived.

        Versions below them come back. Where a base holds these batches, a new one is folded from the newest base before them
        and the remaining changes; later bases that hold them are emptied. If the job is stopped half-way, running it
        again finishes it. The stream must be stopped, or it might write the same change sets.
        """
        gone = F.col("batch_id").between(first, last)
        touched = [r.epoch for r in self.changes().where(gone).select("epoch").distinct().orderBy("epoch").collect()]
        bases = self._bases()
        spoiled = [base for base in bases if touched and base[0] >= touched[0]]
        if not touched:
            return
        if spoiled:
            folded, _, path = max(base for base in bases if base[0] < touched[0])
            through = bases[-1][0]
            rest = self.changes().where(~gone & F.col("epoch").between(folded + 1, through))
            self._write_base(keyed.fold_versions(self._marked(self._base(path), rest), self.precedence, self.key), through)
        rest = f"{self.root.rstrip('/')}/repairs/{uuid.uuid4().hex}"
        self.changes().where(~gone & F.col("epoch").isin(touched)).write.parquet(rest)
        kept = self.spark.read.schema(CHANGE_SCHEMA).parquet(rest)
        for epoch in touched:
            self.write_changes(kept.where(F.col("epoch") == epoch), epoch)
        remove_own(self.spark, rest)
        for _, _, path in spoiled:
            self._retire(path)

    def erase(self, doomed: Column) -> None:
        """Delete the rows for which ``doomed`` holds, and every stored version that could bring them back.

        The current table without these rows becomes the new base. Of older versions, those for which ``doomed`` holds go, and all
        versions of trades that are deleted altogether. Time travel before the deletion ends. The stream must be stopped.
        """
        doomed = F.coalesce(doomed, F.lit(False))
        last = self.changes().agg(F.max("epoch")).first()[0]
        through = max(self.folded_through(), NOTHING_FOLDED if last is None else last)
        bases, state = self._bases(), self.state()
        rest = self._base(self._write_base(state.where(~doomed), through))
        keys = state.where(doomed & F.col(self.key).isNotNull()).select(self.key).distinct()
        work = f"{self.root.rstrip('/')}/repairs/{uuid.uuid4().hex}"
        keys.join(rest.select(self.key), self.key, "left_anti").write.parquet(f"{work}/keys")
        gone = self.spark.read.schema(keys.schema).parquet(f"{work}/keys")
        for label, versions, path in (("start", self._base(bases[0][2]), bases[0][2]), ("changes", self.changes(), self.changes_path)):
            if path_exists(self.spark, path):
                clean = versions.where(~doomed).join(gone, self.key, "left_anti")
                clean.write.parquet(f"{work}/{label}")
                by = [self.partition_column] if label == "start" else ["epoch", self.partition_column]
                (self._dealt(self.spark.read.schema(versions.schema).parquet(f"{work}/{label}"), *by[:-1]).write.mode("overwrite")
                 .option("partitionOverwriteMode", "static").partitionBy(*by).parquet(path))
        remove_own(self.spark, work)
        for _, _, path in bases[1:]:
            self._retire(path)
