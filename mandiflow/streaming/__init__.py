"""Structured Streaming forms of the ingest and transform jobs.

Sources are landing folders (the raw batch store, stored responses, stored
pages) read with the file source, which records every processed file in the
checkpoint so each landed file is read once.  Sinks are Parquet folders
(exactly-once through the sink's commit log) or ``foreachBatch`` merges that
are idempotent per micro-batch, so a stop and restart from the checkpoint
neither loses nor repeats output.
"""
