"""Structured Streaming jobs over landing folders of arriving files.

Every job keeps its progress in a checkpoint folder, so a stopped job
resumes where it left off.  Sinks are either Spark's file sink (exactly
once through its commit log) or ``foreachBatch`` writers that replace the
partition of their batch id, which makes a replayed micro-batch harmless.
"""
