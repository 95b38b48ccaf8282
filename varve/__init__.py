"""Varve: warehouse modelling and product analytics on PySpark.

The packages build on each other in this order:

- ``functions``: column expressions.
- ``operators``: DataFrame transformations that take column names and thresholds as parameters.
- ``sources``: readers, writers and storage layouts for tables and files.
- ``streaming``: stream sources, sinks and query monitoring.
- ``jobs``: scheduled jobs that keep warehouse tables up to date.
- ``plans``: predefined queries over a directory of raw tables.
"""
