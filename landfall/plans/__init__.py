"""Batch jobs.

Each job is a function over DataFrames, with a ``run_...(spark, data_dir)`` entry point that runs it
end to end on a directory of input tables. A ``.sql`` file next to the code defines the equivalent
DuckDB query; see ``landfall.definitions``.
"""
