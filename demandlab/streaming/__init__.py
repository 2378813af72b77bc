"""Structured Streaming jobs that incrementally update tables as files arrive.

Late trips must never be dropped, so there is no watermark, and Spark's state store would have to
hold a second, unbounded copy of each result. Instead, the tables themselves serve as state: each
micro-batch is aggregated independently and merged into the affected partitions exactly once.
"""
