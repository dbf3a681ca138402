"""Data lake jobs and reports, with one package per subject area.

Each package's transformations take and return DataFrames or stored tables. Its ``queries`` module
binds them to a data directory through functions that take ``(spark, data_dir)``. Queries that write
tables also accept ``lake_dir``, defaulting to a new scratch lake. The ``.sql`` files define the
same results independently; see :mod:`smeltery.definitions`.
"""
