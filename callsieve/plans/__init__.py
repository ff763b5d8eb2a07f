"""Predefined queries: functions that take a SparkSession and a data directory and return a DataFrame.

Each query applies operators and jobs to the input tables defined in ``sources.inputs``.
Intermediate tables, models and checkpoints are written to scratch space. Companion ``_sql``
modules provide reference implementations in plain DuckDB SQL, and the tests check that the results match.
"""
