"""Streaming jobs that incrementally update stored tables as files arrive.

Results must not depend on arrival order, so these jobs cannot use watermarks, which drop late
rows. Without a watermark, Spark's state store would grow without bound. State is therefore kept
in stored tables, and each micro-batch reads only the time ranges or key ranges that it
affects.
"""
