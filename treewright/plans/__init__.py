"""Predefined jobs that run on a data directory of purchases, measurements and PMML models.

Every job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write results also take
``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
