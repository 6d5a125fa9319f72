"""Predefined queries that run the library on a directory of Parquet tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. ``data_dir`` is never modified. Queries that write
tables, files or models also accept an ``output_root`` and write each output to a fixed subdirectory of it. If it is
omitted, outputs go to new directories under ``spark.checkpoint.dir``, so any query is safe to try on real data.
"""
