"""Structured Streaming versions of the ingest and end-of-day jobs.

Streams read files as they land, keep their progress in a checkpoint so a
restart neither loses nor repeats input, and reach the same final tables
as the batch jobs whatever the batch boundaries or the arrival order.
"""
