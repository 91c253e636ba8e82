"""Warehouse logic as DataFrame transformations that do not read or write tables.

Two conventions keep the operators robust to data skew. Rows are aggregated map-side before they
are shuffled by a skewed key, and window functions run only on data already aggregated to daily
grain, so the size of every window partition is bounded by the number of days.
"""
