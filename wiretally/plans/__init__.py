"""Analyses of stored traffic, grouped by subject area.

Each package contains DataFrame transformations, a `queries` module that runs them on a dataset
directory, and an independent reference implementation in DuckDB SQL.
"""
