"""DataFrame transformations parameterized by column names, dates and thresholds.

Operators do not write tables or modify the session configuration. Those that need a size, or that reuse an
intermediate result, eagerly trigger a Spark job when called.
"""
