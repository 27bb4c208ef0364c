"""Predefined queries: functions that take ``(spark, data_dir)`` and return a DataFrame.

Each topic's ``queries`` module connects the input tables in a data directory to operators, jobs and
models. Queries that persist tables write to a new directory under ``spark.checkpoint.dir``; call
the job directly to choose the output path. A ``<query>.sql`` file next to the module defines the
equivalent query in plain DuckDB SQL, and the tests compare the two results.
"""
