"""Structured Streaming jobs: event-time windows emitted once on close, live lookups.

:mod:`windows` builds the windowed aggregations, :mod:`runner` runs queries
against checkpointed sinks, :mod:`refresh` enriches against a dimension that
changes mid-stream, and :mod:`jobs` holds the runnable jobs.
"""
