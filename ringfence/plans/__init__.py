"""Predefined jobs that run on a directory of input tables.

Each job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write tables also accept a
``warehouse`` directory to persist them across runs. Without one, they use temporary storage.
"""
