"""Structured Streaming jobs that keep stored tables up to date.

Logs can arrive days late and out of order, and no record may be dropped, so these jobs do not use watermarks.
Their results are independent of arrival order, micro-batch boundaries and restarts.
"""
