"""Predefined reports and job runs over a directory of the shop's tables.

Every public function takes ``(spark, data_dir)`` and returns a DataFrame; any other parameters have
defaults. Plans that write tables use a new directory under ``spark.checkpoint.dir``. Each ``*_sql`` module
holds the DuckDB reference queries that the tests compare with the corresponding plan module's results.
"""
