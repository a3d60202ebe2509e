"""Batch jobs, each a function of ``(spark, data_dir)`` that returns a DataFrame.

Jobs read their extracts from ``data_dir``. Jobs that write output also accept ``output_dir``,
which defaults to a temporary directory kept for the lifetime of the application. Monetary amounts
are stored as decimals and returned as doubles.
"""
