"""Erasing a field of rows that were deleted at the source from all their landed images."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.functions import topic_db


def erase_deleted(records: DataFrame, db: str, field: str) -> DataFrame:
    """``records`` without ``field`` in the images of database ``db``'s rows whose last change is a delete.

    All else stays as it is, repeats and malformed records included.  Doing it twice changes nothing."""
    own = F.coalesce(topic_db() == db, F.lit(False))
    last = (records.where(own).groupBy("record_key").agg(F.max_by("operation", "seq").alias("last"))
            .where(F.upper("last") == "DELETE").select("record_key", F.lit(True).alias("_erased")))
    # Only images that may hold the field are looked up and written again.
    holds = own & F.coalesce(F.coalesce("before", F.lit("")).contains(f'"{field}"')
                             | F.coalesce("after", F.lit("")).contains(f'"{field}"'), F.lit(False))

    def without(image: str) -> F.Column:
        fields = F.try_parse_json(image).try_cast("map<string,variant>")
        return F.coalesce(F.to_json(F.map_filter(fields, lambda k, _: k != field)), F.col(image)).alias(image)

    looked_up = records.where(holds).join(last, "record_key", "left")
    erased = looked_up.where("_erased").withColumns({"before": without("before"), "after": without("after")})
    parts = [records.where(~holds), looked_up.where("_erased IS NULL"), erased]
    return parts[0].unionByName(parts[1].select(records.columns)).unionByName(parts[2].select(records.columns))
