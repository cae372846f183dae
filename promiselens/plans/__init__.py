"""Query plans: each function takes ``(spark, data_dir)`` and returns a DataFrame.

A plan reads the input tables of ``data_dir`` and composes operators; it
performs no action itself, so the caller decides whether to collect, show or
write the result.
"""
