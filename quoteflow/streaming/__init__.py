"""Structured Streaming jobs: orders, moving averages, archive, ingestion,
rule submission and watermarked windows.

Every job keeps its source progress in a checkpoint folder and writes
idempotently, so a restart after a failure repeats no output and loses none.
"""
