"""Streaming jobs that consume the change logs and incrementally update persisted results.

Changes can arrive weeks late and must never be dropped, so these jobs use no watermarks. Their results
are independent of arrival order, duplicate deliveries and micro-batch boundaries.
"""
