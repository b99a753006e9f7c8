"""Writers at the edges of a job.  Each takes a DataFrame and a destination;
the encoders that produce the DataFrames live in ``operators``."""

from rowtide.sinks.writers import (write_once, write_lines, read_lines, write_topic,
                                   read_topic_folder, write_ordered_log, write_partitioned,
                                   TopicSink)

__all__ = ["write_once", "write_lines", "read_lines", "write_topic", "read_topic_folder",
           "write_ordered_log", "write_partitioned", "TopicSink"]
