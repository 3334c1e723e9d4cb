"""Predefined pipelines over a data directory. Each plan takes ``(spark, data_dir)`` and returns a DataFrame.

Plans only connect input tables to the library's jobs. Plans that write output also accept an ``out_dir``. If it
is omitted, they write to a new directory under ``spark.checkpoint.dir`` and log its path.
"""
