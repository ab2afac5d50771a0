"""Batch jobs, with one package per pipeline stage.

Functions that take ``(spark, data_dir)`` query the tables stored in ``data_dir``. Queries that
also write output take an ``output_dir``, which defaults to a scratch directory. They are composed
from the DataFrame transformations defined alongside them, which work on any input.
"""
