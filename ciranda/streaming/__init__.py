"""Structured Streaming jobs that process files as they arrive in an extract's folder.

Late data is always accepted, so no job uses a watermark. Each micro-batch ends by publishing a store,
and batch processing is idempotent, so a restart neither loses nor duplicates rows.
"""
