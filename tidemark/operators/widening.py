"""Lossless type widening rules for schema evolution."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DecimalType,
    NullType,
    StringType,
    StructField,
    StructType,
)

# Maps each numeric type to the types that can represent all of its values exactly.
_NUMERIC_PROMOTIONS = {
    "byte": ("short", "integer", "long", "double"),
    "short": ("integer", "long", "double"),
    "integer": ("long", "double"),
    "float": ("double",),
}


class IncompatibleTypeError(ValueError):
    """Raised when a column's type changes and neither type can be losslessly widened to the other."""


def is_lossless_widening(target: DataType, source: DataType) -> bool:
    """Return whether every ``source`` value can be stored as ``target`` without rounding or truncation."""
    if isinstance(target, DecimalType) and isinstance(source, DecimalType):
        return (
            target.scale >= source.scale
            and target.precision - target.scale >= source.precision - source.scale
        )
    return (
        target.simpleString() == source.simpleString()
        or isinstance(target, StringType)
        or isinstance(source, NullType)
        or target.typeName() in _NUMERIC_PROMOTIONS.get(source.typeName(), ())
    )


def widen_schema(stored_schema: StructType, incoming_schema: StructType) -> StructType:
    """Merge two schemas, using the wider type for each stored column and appending new incoming columns.

    Column names are matched case-insensitively, as in Spark.
    """
    incoming_fields = {field.name.lower(): field for field in incoming_schema}
    merged_fields = []
    conflicts = []
    for field in stored_schema:
        old_type = field.dataType
        new_type = incoming_fields.pop(field.name.lower(), field).dataType
        merged_fields.append(
            field
            if is_lossless_widening(old_type, new_type)
            else StructField(field.name, new_type)
        )
        if not (
            is_lossless_widening(old_type, new_type)
            or is_lossless_widening(new_type, old_type)
        ):
            conflicts.append(
                f"column {field.name} cannot go from {old_type.simpleString()} to {new_type.simpleString()}"
            )
    if conflicts:
        raise IncompatibleTypeError(f"{' and '.join(conflicts)} without loss")
    return StructType([*merged_fields, *incoming_fields.values()])
