"""Structured Streaming jobs: landed files in, keyed tables and card files out.

Every job keeps its progress in a checkpoint folder, so a stopped job resumes where it
left off, and writes each micro-batch idempotently (a replayed batch rewrites the same
partition or merges to the same keyed rows).
"""
