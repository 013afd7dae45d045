"""Structured Streaming jobs. Each takes a stream and returns a writer for the caller to start.

No job uses a watermark: uploads can arrive months late, and late rows are never dropped. All jobs
resume from their checkpoint and write idempotently, so replaying a micro-batch changes nothing.
"""
