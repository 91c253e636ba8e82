"""Jobs that apply the operators to stored tables.

Each step takes an open transaction, so the caller decides which steps are committed together.
:mod:`~tallyhouse.plans.daily` and :mod:`~tallyhouse.plans.backfill` are the end-to-end pipelines.
"""
