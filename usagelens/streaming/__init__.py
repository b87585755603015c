"""Structured Streaming versions of ingestion and the usage metrics.

All queries keep their progress in a checkpoint folder on shared storage, so a restart
after a stop resumes where it left off: file sinks commit each micro-batch exactly once,
and ``foreachBatch`` writers replace the outputs a batch owns, so a replayed batch writes
the same files again.  Run them with ``trigger(availableNow=True)`` from a scheduler, or
with a processing-time trigger to keep them running.
"""
