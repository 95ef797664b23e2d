"""Batch jobs: functions of ``(spark, data_dir)`` that read the inputs and return a DataFrame.

A job that writes tables also takes ``out_dir`` and returns its rows as they were written. Without
``out_dir``, it writes to a new directory under ``spark.checkpoint.dir``.
"""
