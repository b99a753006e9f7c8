"""Row images carried as JSON text.

Images are parsed into Spark variants, which keep every digit of a
number (a 22-digit decimal survives), and written back with ``to_json``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def image_variant(image) -> Column:
    """The image as a variant; SQL NULL when the image is absent or JSON null."""
    v = F.parse_json(_col(image))
    return F.when(F.is_variant_null(v), F.lit(None).cast("variant")).otherwise(v)


def image_object(image) -> Column:
    """The image as a JSON object with null-valued fields left out.

    SQL NULL when the image is absent, blank or the JSON literal null.  Numbers
    keep every digit.  Text without the token ``null`` cannot hold a null
    field, so it passes through unchanged and unparsed; other images are
    parsed as variants, filtered and written back (keys then sorted)."""
    text = F.when(F.trim(_col(image)) != "", _col(image))
    fields = F.parse_json(text).cast("map<string,variant>")
    kept = F.to_json(F.map_filter(fields, lambda k, v: ~F.is_variant_null(v)))
    return F.when(text.isNull(), F.lit(None).cast("string")) \
        .when(~text.contains("null"), F.trim(text)) \
        .otherwise(kept)


def image_object_or_empty(image) -> Column:
    """As ``image_object``, but an absent image is the empty object ``{}``."""
    return F.coalesce(image_object(image), F.lit("{}"))


def image_digest(image, nulls: bool = True) -> Column:
    """A digest that images share if they are equal as parsed JSON: key order and spelling of
    numbers don't matter.  Without ``nulls`` a null field equals a missing one.  Null if the image is absent."""
    value = image_variant(F.when(F.trim(_col(image)) != "", _col(image)))
    fields = value.try_cast("map<string,variant>")
    if not nulls:
        fields = F.map_filter(fields, lambda k, v: ~F.is_variant_null(v))
    # Only numbers with an exponent are not yet in one form.
    text = F.when(_col(image).rlike("[0-9][eE][+-]?[0-9]"), F.to_json(F.transform_values(fields, lambda k, v: _plain_number(v)))) \
        .otherwise(F.to_json(fields))
    return F.when(value.isNotNull(), F.md5(F.coalesce(text, F.to_json(value))))


def _plain_number(value: Column) -> Column:
    """A variant number written with an exponent as the equal plain one; other values as they are."""
    exact = F.coalesce(value.try_cast("decimal(38,18)").cast("string"), value.try_cast("decimal(38,0)").cast("string"))
    return F.when(F.schema_of_variant(value) == "DOUBLE", F.coalesce(F.parse_json(exact), value)).otherwise(value)


def image_field(image, path: str, type_: str) -> Column:
    """One typed field of an image, null when the image or field is absent."""
    return F.try_variant_get(F.parse_json(_col(image)), path, type_)
