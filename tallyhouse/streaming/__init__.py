"""Structured Streaming jobs.

Each module builds :class:`~tallyhouse.streaming.flows.Flow` objects from streaming DataFrames and
sinks; :mod:`.flows` starts and supervises them.
"""
