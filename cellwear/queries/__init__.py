"""Predefined jobs that take ``(spark, data_dir)`` and return a DataFrame.

The data directory contains the tables in ``schemas.TABLES``. Queries use the default settings, and any tables
they write go to a new directory under ``spark.checkpoint.dir``. For custom settings or persistent output, call
the jobs in ``plans`` and ``streaming`` directly.
"""
