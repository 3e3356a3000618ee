"""Structured Streaming jobs over the raw document feeds.

Every job reads new Parquet files of a feed as they land, keeps its progress in
a checkpoint folder, and writes idempotently (a replayed micro-batch rewrites
the same folder), so a job stopped at any point resumes from its checkpoint
without losing or repeating documents.  Run with ``availableNow`` the jobs
consume everything that has landed and stop; with a processing-time trigger
they run continuously.
"""
