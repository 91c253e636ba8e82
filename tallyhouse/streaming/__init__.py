"""Structured Streaming jobs that apply the batch transformations to newly arrived data.

State is stored in the warehouse itself. Loaded keys never expire and late data is always accepted,
so there are no watermarks, and no state accumulates on the executors.
"""
