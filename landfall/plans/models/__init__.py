"""Prediction, forecasting, clustering and anomaly scoring.

The arrival models are fitted on aggregated counts. They read all training rows in a single scan,
and their results are deterministic regardless of input order or partitioning.
"""
