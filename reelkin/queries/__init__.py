"""Predefined queries: functions that take ``(spark, data_dir)`` and run a job or operator with its defaults.

``data_dir`` contains the input tables as ``<name>.parquet``. Queries write to the application's scratch
directory; call the job in ``reelkin.plans`` or ``reelkin.streaming`` to persist the output. Each ``*_sql``
module is a brute-force DuckDB reference implementation of the matching query module, used by the tests.
"""
