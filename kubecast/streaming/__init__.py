"""Structured Streaming jobs over series records and raw dump text.

Every job reads files as they land, keeps its progress in a checkpoint folder and writes to
sinks that tolerate replays: Spark's file sink (exactly-once through its commit log), or a
``foreachBatch`` writer that overwrites only the partition of its own batch id, so a batch
replayed after a failure replaces its earlier output instead of adding to it.  A restart with
the same checkpoint folder resumes where the last committed batch ended.
"""
