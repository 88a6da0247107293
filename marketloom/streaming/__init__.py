"""Structured Streaming jobs that incrementally update stored tables.

The jobs don't use watermarks, so late data is never dropped. Results are independent of row order
and micro-batch boundaries.
"""
