"""Near-real-time versions of the loads, built on Structured Streaming.

A stay can be closed or corrected at any later time, so no watermark would be safe and none is used. State
that grows with event volume is kept in tables; only counts bounded by the number of dates use Spark's state store.
"""
