"""NumPy mini-batch computations that run inside Spark tasks.

This package only operates on one batch at a time. Batching, sharding and aggregation of results
are handled in :mod:`newsieve.operators`.
"""
