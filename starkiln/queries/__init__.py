"""Entry points that run each job and analysis on raw tables, given ``(spark, data_dir)``.

``data_dir`` contains the six bronze tables and the delivery archive as ``<table>.parquet``.
Analyses derive their inputs on the fly; jobs write to a scratch warehouse and return the data read
back from it. No state is shared between calls.

The ``*_SQL`` constant above a function is an independent reference implementation in plain DuckDB
SQL over the same tables. The tests check that both produce the same result.
"""
