"""Job entry points. Each job takes a SparkSession and a data directory, and returns a DataFrame.

A job that writes tables takes ``store_dir``, ``out_dir`` or both. These are table stores (see
``pitchledger.sources.store``) and default to scratch directories that are deleted when the
application exits. The ``sql`` directory holds the DuckDB reference queries that the tests compare
job results against.
"""
