"""Decide which bank customers are worth calling, and why, with PySpark."""

from ringworthy.bank import Bank
from ringworthy.settings import DEFAULTS, Reason, Settings, Targeting, Thresholds

__all__ = ["DEFAULTS", "Bank", "Reason", "Settings", "Targeting", "Thresholds"]
