"""Structured Streaming versions of the ingest, counting and ranking jobs.

Logs are read as file streams in landing order.  Every query writes through
a checkpointed sink (Spark's file sink, or ``foreachBatch`` with idempotent,
partition-scoped writes), so a stopped query resumes where it left off and
each input row is counted exactly once across restarts.
"""
