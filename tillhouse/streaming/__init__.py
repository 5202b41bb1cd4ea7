"""Structured Streaming jobs that incrementally update tables as batches arrive in Bronze.

Late rows must never be dropped, so there are no watermarks, and Spark's state store could never
evict anything. State is kept in Parquet tables instead. Each micro-batch is first reduced by key,
and then appended to those tables or merged into the affected partitions.
"""
