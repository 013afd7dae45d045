"""Batch jobs that read and write data zones and report rejected input."""
