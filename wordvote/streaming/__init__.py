"""Structured Streaming jobs.

Each job takes streaming DataFrames and an output path and returns the started query. Without
``every`` (a trigger interval such as ``"1 minute"``), it processes all available data and stops.
When restarted on the same path, it resumes without losing or duplicating records.

No job uses an event-time watermark, because rows must be processed however late they arrive.
"""
