"""Structured Streaming versions of the polling loops.

Every job reads landed files as a stream, keeps exactly-once file sinks or
batch-partitioned ``foreachBatch`` writes with a checkpoint, and produces
the same rows as its batch counterpart over the data seen so far (up to the
event-time watermark where the batch rule needs later rows to decide).
"""
