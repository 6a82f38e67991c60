"""End-to-end jobs over the feed's tables: bronze, silver, gold and the reports on top.

Every public function of the form ``name(spark, tables_dir, ...)`` reads the Parquet tables
in ``tables_dir`` and returns a DataFrame; jobs that write do so under a new folder of the
session's shared work root (``spark.checkpoint.dir``).
"""
