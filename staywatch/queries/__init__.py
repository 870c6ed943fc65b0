"""Predefined queries that run every job and report against a folder of the standard tables.

Each function takes ``(spark, folder)`` and returns a DataFrame. Output is written to fresh
scratch space, so the input folder is never modified. Where possible, the ``*_sql`` modules provide
equivalent DuckDB SQL, and the tests compare the results of the two implementations.
"""
