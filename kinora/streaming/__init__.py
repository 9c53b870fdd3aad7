"""Structured Streaming jobs over arriving feed files.

Every job reads a landing folder incrementally with Spark's file source and
keeps its progress in a checkpoint folder.  Sinks are exactly-once: either
Spark's file sink, or per-batch folders that a replayed batch overwrites.
"""
