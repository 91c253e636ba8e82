"""Tallyhouse: a retail sales, cost and stock warehouse on Apache Spark."""

from tallyhouse.plans.backfill import backfill
from tallyhouse.plans.replay import replay_quarantine
from tallyhouse.plans.star import Star
from tallyhouse.policy import Period, Policy, Thresholds
from tallyhouse.runtime import build_session
from tallyhouse.sources.landed import LandedFeeds
from tallyhouse.storage import Warehouse

__all__ = [
    "LandedFeeds",
    "Period",
    "Policy",
    "Star",
    "Thresholds",
    "Warehouse",
    "backfill",
    "build_session",
    "replay_quarantine",
]
