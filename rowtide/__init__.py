"""rowtide: change-data-capture analytics on Spark.

The package turns raw row-change feeds (connector records, landed topic
messages, upsert logs and table snapshots) into the things a data team
needs from them: compact and standard change envelopes, the current or
past state of every captured table, typed mirrors, retraction
changelogs, per-table activity windows, feed health reports and webhook
alerts.  Every operator is a ``DataFrame -> DataFrame`` function built
from Spark SQL expressions, so the same code runs in batch and, where
Spark allows it, in Structured Streaming.

Subpackages:

* ``functions``  column expressions (topic parts, operation codes, JSON
  images, temporal formatting, window labels)
* ``sources``    readers with declared schemas for feeds, topics and
  snapshots (Parquet folders, JDBC, Kafka when its connector is present)
* ``operators``  the change-log operators themselves
* ``sinks``      writers: text lines, topics, upsert logs, partitioned feeds
* ``streaming``  the streaming forms of the jobs, with checkpoints
* ``plans``      whole jobs wired from tables in one folder
"""

__all__ = ["session"]
