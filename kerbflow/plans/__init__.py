"""Batch jobs and queries, grouped by domain.

Each module defines DataFrame transformations, followed by entry points that take
``(spark, data_dir)`` and apply them to the input tables in that directory. Entry points that write
tables put them under ``out``, which defaults to a new path in the cluster's checkpoint directory.
"""
