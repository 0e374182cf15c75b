"""Structured Streaming jobs.

Change feeds contain late, duplicate and out-of-order events. Every job relies on the timestamps and sequence numbers
in the rows, so its result is independent of read order and micro-batch boundaries.
"""
