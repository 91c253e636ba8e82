"""Table storage with atomic multi-table commits."""

from tallyhouse.storage.warehouse import Snapshot, Transaction, Warehouse

__all__ = ["Snapshot", "Transaction", "Warehouse"]
