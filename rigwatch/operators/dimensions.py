"""Readers for the two dimension deliveries.

Equipment arrives as JSON documents (normally an array of
``{equipment_id, name, group_name}`` objects) and sensor assignments as CSV
files whose columns are taken by position. Both readers work on a DataFrame
of whole documents or of lines, so any number of deliveries is read in one
distributed pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A CSV field is a bigint only if it is an optional sign and ASCII digits.
INTEGER_FIELD_PATTERN = r"^[+-]?[0-9]+$"


def _json_field(record: Column, field: str, kind: str) -> Column:
    """A field of a parsed JSON object, or null unless its JSON type is ``kind``.

    ``kind`` is 'BIGINT' for integers within bigint range or 'STRING' for
    JSON strings. Other JSON types (a string id, a fractional number, a
    nested value) give null rather than a coerced value.
    """
    value = F.variant_get(record, f"$.{field}", "variant")
    target = "bigint" if kind == "BIGINT" else "string"
    return F.when(F.schema_of_variant(value) == kind, F.try_variant_get(value, "$", target))


def scan_equipment_json(docs: DataFrame, body_col: str = "body") -> DataFrame:
    """One row per equipment record of each document.

    A document is a JSON array of objects or a single object. ``record_no``
    is the 1-based position in the array. Fields are matched by exact name;
    extra fields are ignored and missing ones are null. A document that does
    not parse (or is a bare scalar) yields one record with all fields null;
    an empty array yields none. Document columns other than the body pass
    through.
    """
    v = F.try_parse_json(F.col(body_col))
    as_array = F.try_variant_get(v, "$", "array<variant>")
    as_object = F.try_variant_get(v, "$", "map<string,variant>")
    records = (
        F.when(as_array.isNotNull(), as_array)
        .when(as_object.isNotNull(), F.array(v))
        .otherwise(F.array(F.lit(None).cast("variant")))
    )
    keep = [c for c in docs.columns if c != body_col]
    exploded = docs.select(*keep, F.posexplode(records).alias("_pos", "_rec"))
    rec = F.col("_rec")
    return exploded.select(
        *keep,
        (F.col("_pos") + 1).cast("bigint").alias("record_no"),
        _json_field(rec, "equipment_id", "BIGINT").alias("equipment_id"),
        _json_field(rec, "name", "STRING").alias("name"),
        _json_field(rec, "group_name", "STRING").alias("group_name"),
    )


def integer_field(field: Column) -> Column:
    """Strict bigint parse of a CSV field: sign and ASCII digits only."""
    return F.when(field.rlike(INTEGER_FIELD_PATTERN), field.try_cast("bigint"))


def scan_sensors_csv(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Typed sensor assignments from CSV lines, columns taken by position.

    Line 1 of each file is the header and is skipped whatever it names, as
    are empty lines. The first field is ``equipment_id`` and the second
    ``sensor_id``; later fields are ignored and a missing field is null.
    """
    fields = F.split(F.col(line_col), ",", -1)
    keep = [c for c in lines.columns if c != line_col]
    return lines.where((F.col("line_no") > 1) & (F.col(line_col) != "")).select(
        *keep,
        integer_field(F.get(fields, 0)).alias("equipment_id"),
        integer_field(F.get(fields, 1)).alias("sensor_id"),
    )
