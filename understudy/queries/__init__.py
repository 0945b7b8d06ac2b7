"""Predefined jobs for a shop's help-desk dataset, each a function taking ``(spark, folder)``.

They only apply the library's operators and jobs to specific tables and columns, so they also serve
as usage examples. Any output is written to a new folder under ``spark.checkpoint.dir``.
"""
