"""Column expressions shared by the operators.  All are built-in Spark
expressions, so they stay inside the JVM and whole-stage code generation."""

from rowtide.functions.topics import (topic_part_count, topic_server, topic_db, topic_tbl,
                                      is_valid_record, reject_reason)
from rowtide.functions.ops import short_op, compact_op
from rowtide.functions.images import (image_object, image_object_or_empty, image_variant,
                                      image_field, image_digest)
from rowtide.functions.temporal import (epoch_ntz, date_from_days, date_text, time_text,
                                        wall_clock_from_millis, instant_wall_clock,
                                        wall_clock_text, instant_text, utc_second_text)
from rowtide.functions.labels import bracket_label, half_open_label

__all__ = [
    "topic_part_count", "topic_server", "topic_db", "topic_tbl", "is_valid_record",
    "reject_reason", "short_op", "compact_op", "image_object", "image_object_or_empty",
    "image_variant", "image_field", "image_digest", "epoch_ntz", "date_from_days", "date_text", "time_text",
    "wall_clock_from_millis", "instant_wall_clock", "wall_clock_text", "instant_text",
    "utc_second_text", "bracket_label", "half_open_label",
]
