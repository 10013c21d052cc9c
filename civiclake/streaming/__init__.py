"""Structured Streaming jobs.

Requests can be corrected months after creation, so no job uses a watermark or drops late data. Final results are
independent of micro-batch boundaries, input order and duplicate rows.
"""
