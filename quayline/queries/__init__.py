"""Predefined queries that run each job over a data folder (see ``quayline.sources.inputs``).

Each public function takes ``(spark, data_dir)`` and returns a DataFrame. Those that write files
also take ``out_dir``, which defaults to a new folder under ``spark.checkpoint.dir``; the data
folder is never modified. Each module has a companion ``<module>_sql`` with equivalent DuckDB
reference queries, and the tests compare their results.
"""
