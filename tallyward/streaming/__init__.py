"""Structured Streaming versions of the warehouse jobs.

Each job takes a streaming DataFrame and returns a writer that can be started with any trigger. No job sets a
watermark, so late data is never dropped and results do not depend on micro-batch boundaries.
Writes are idempotent: each micro-batch overwrites either a small table or its own batch ID partition.
"""
