"""Lightweight statistical models fitted with Spark aggregations.

Sums use decimal or integer arithmetic, so estimates do not depend on how Spark partitions
the rows.
"""
