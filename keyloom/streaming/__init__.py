"""Structured Streaming jobs: records flow from file streams into stored tables.

Every job runs with a checkpoint, so a stopped job resumes where it left off.
Outputs go either to Spark's exactly-once file sink or through ``foreachBatch``
writes that name their micro-batch, so one that is delivered again replaces or
repeats what it stored and never counts twice.
"""
