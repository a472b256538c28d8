"""Encoding and decoding of message-log values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, LongType, StringType, StructField, StructType, VariantType

_END = "__end__"
_STRICT = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def bytes_text(col: Column) -> Column:
    """Binary key or value as UTF-8 text, null when absent."""
    return col.cast("string")


def looks_like_object(text: Column) -> Column:
    return text.rlike(r"^\s*\{")


def is_json(text: Column) -> Column:
    """Whether the whole text is exactly one JSON value in valid UTF-8 (false for null).

    Spark's JSON readers stop after the first value. The text is therefore read as the first
    element of an array whose second element is a hash of the text: it is one value only if
    the array has two elements and the second is that hash. Repeated keys are allowed.
    """
    mark = F.xxhash64(text).cast("string")
    parsed = F.from_json(F.concat(F.lit("["), text, F.lit(',"'), mark, F.lit('"]')), "array<string>", _STRICT)
    return F.coalesce(F.is_valid_utf8(text) & (F.size(parsed) == 2) & (F.get(parsed, F.lit(1)) == mark), F.lit(False))


def is_json_object(text: Column) -> Column:
    """Whether the whole text is exactly one JSON object."""
    return F.coalesce(looks_like_object(text), F.lit(False)) & is_json(text)


def _untyped(schema: StructType) -> StructType:
    """The schema with text fields read as variants, which keep their JSON type."""

    def loose(kind: DataType) -> DataType:
        if isinstance(kind, StructType):
            return _untyped(kind)
        return VariantType() if isinstance(kind, StringType) else kind

    return StructType([StructField(f.name, loose(f.dataType)) for f in schema.fields])


def _typed(struct: Column, schema: StructType) -> Column:
    fields = []
    for f in schema.fields:
        value = struct.getField(f.name)
        if isinstance(f.dataType, StructType):
            value = F.when(value.isNotNull(), _typed(value, f.dataType))
        elif isinstance(f.dataType, StringType):
            value = F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))
        fields.append(value.alias(f.name))
    return F.struct(*fields)


def decode_value(value: Column, schema: StructType) -> Column:
    """UTF-8 JSON bytes -> typed struct.

    Null when the bytes are not exactly one JSON object (see `is_json` for how the end of
    the text is checked); a field of the wrong JSON type is null alone.
    """
    text = bytes_text(value)
    mark = F.xxhash64(text)
    marked = ArrayType(StructType([*_untyped(schema).fields, StructField(_END, LongType())]))
    closing = F.concat(F.lit(',{"' + _END + '":'), mark.cast("string"), F.lit("}]"))
    parsed = F.from_json(F.concat(F.lit("["), text, closing), marked, _STRICT)
    whole = F.is_valid_utf8(text) & (F.size(parsed) == 2) & (F.get(parsed, F.lit(1)).getField(_END) == mark)
    return F.when(looks_like_object(text) & whole, _typed(F.get(parsed, F.lit(0)), schema))


def encode_json(struct: Column) -> Column:
    """Struct -> UTF-8 JSON bytes with null fields written out."""
    return F.encode(F.to_json(struct, {"ignoreNullFields": "false"}), "UTF-8")


def message_key(user_id: Column, local_time: Column) -> Column:
    """'<user_id>-<local ISO play time>'."""
    return F.concat(user_id, F.lit("-"), local_time)
