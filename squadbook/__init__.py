"""Spark jobs for fantasy football leagues: batch loads, reports, streaming tables and models."""

from squadbook.scratch import scratch_scope
from squadbook.session import build_session
from squadbook.sources.folder import DataFolder, StreamFolder, Tables
from squadbook.sources.landing import LandingArea, SavedResponses
from squadbook.sources.store import Store

__all__ = [
    "DataFolder",
    "LandingArea",
    "SavedResponses",
    "Store",
    "StreamFolder",
    "Tables",
    "build_session",
    "scratch_scope",
]
