"""Structured Streaming versions of the loads.

Each stream keeps its progress in a checkpoint folder and writes through a
sink that is safe to replay, so a query stopped at any point (or an executor
lost mid-batch) resumes without losing or repeating rows.
"""
