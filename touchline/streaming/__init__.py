"""Structured Streaming versions of the loading jobs.

Each job reads a landing folder as a file stream, processes every micro-batch
with ``foreachBatch`` and publishes new table versions.  Progress (which files
have been read) lives in a checkpoint under ``spark.checkpoint.dir``; a batch
that is run again after a failure gets the same batch id and its writes are
designed to be repeatable, so a restart neither loses nor double-applies input.
"""
