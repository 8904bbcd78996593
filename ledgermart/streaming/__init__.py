"""Structured Streaming jobs that incrementally update tables as source rows arrive.

Source rows can arrive days late and must not be dropped, so no job sets a watermark. The
resulting unbounded state is kept in the job's tables instead of the executors' state stores.
"""
