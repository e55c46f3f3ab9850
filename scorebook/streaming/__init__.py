"""Structured Streaming jobs for incoming exports, deliveries and scoring events.

Results are independent of arrival order and micro-batch boundaries. Events can arrive days late
and must not be dropped by a watermark, so the unbounded state is stored in partitioned tables
instead of executor memory. Each micro-batch reads only the partitions it affects.
"""
