"""Readers and writers: input tables, CSV scans, month slices, landing and key-value tables."""
