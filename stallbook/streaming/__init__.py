"""Restartable Structured Streaming jobs.

Exports can arrive months late and must still be processed, so no job uses a watermark. Each module provides a
function that accepts any streaming DataFrame, and a job that runs it on a folder of input tables.
"""
