"""Streaming forms of the jobs (Structured Streaming, micro-batches).

Every job keeps one checkpoint folder per query, so a stopped job restarts
from its saved position.  Sinks are either Spark's exactly-once file sink
or ``foreachBatch`` writers that write each micro-batch to its own folder,
named by batch id and written once: a replayed batch finds its folder
committed and leaves the output unchanged.
"""
