"""Structured Streaming jobs: arrivals, time-bounded pairing, routing, counts and loads.

Every job reads a fixed-schema file stream, keeps its progress in a checkpoint folder and
writes idempotently (file sinks, or per-batch writes that a replayed batch overwrites or
anti-joins away), so a restart neither loses nor repeats work.
"""
