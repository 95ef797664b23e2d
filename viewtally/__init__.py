"""Audience analytics for TV and video services, built on Spark DataFrames."""

from viewtally.periods import Period, Weeks
from viewtally.sources.inputs import Inputs
from viewtally.sources.tables import StoredTable

__version__ = "0.1.0"

__all__ = ["Inputs", "Period", "StoredTable", "Weeks"]
