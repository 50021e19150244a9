"""Predefined queries over a data directory (see `sources.datasets`), each `f(spark, data_dir)`.

Queries only select datasets and parameters; the logic lives in `operators` and `plans`. Queries
that modify tables use a sandbox store, so the data directory is never written to.
"""
