"""Ingestion, validation, operations and analytics for a lending library's records on Apache Spark."""

from lendlake.session import build_session
from lendlake.settings import Period, Policy
from lendlake.sources.outputs import OutputFolder
from lendlake.sources.tables import read_table, register_views

__all__ = [
    "Period",
    "Policy",
    "OutputFolder",
    "build_session",
    "read_table",
    "register_views",
]
