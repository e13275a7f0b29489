"""Strict parsing of strings expected to contain a single JSON object."""

from __future__ import annotations

import secrets
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    flatten,
    from_json,
    get,
    isnotnull,
    isnull,
    lit,
)
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

_STRICT_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "damaged",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}
_SENTINEL = secrets.token_hex(16)


def build_string_schema(names: Iterable[str]) -> StructType:
    """Build a schema that reads the given keys as strings, regardless of their JSON value types."""
    return StructType([StructField(name, StringType()) for name in names])


def parse_object(text: Column | str, schema: StructType | MapType) -> Column:
    """Parse `text` into a one-element array, or an empty array if it is not exactly one valid JSON object.

    Extract the object with `explode` or `explode_outer`. Unlike a projection, a generator is never
    inlined into downstream filters, so each string is parsed only once.

    `from_json` ignores anything after the first object and cannot distinguish `{}` from malformed
    input. To detect both, the text is wrapped in an array with a sentinel as its second element. The
    sentinel is random and also serves as the array's key, so input that closes the array or opens
    another cannot forge it. The schema's first field (struct) or value type (map) must be a string.
    """
    sentinel_field = schema.names[0] if isinstance(schema, StructType) else "seal"
    envelope_schema = (
        StructType().add(_SENTINEL, ArrayType(schema)).add("damaged", "string")
    )
    wrapped = concat(
        lit(f'{{"{_SENTINEL}":['),
        text,
        lit(f',{{"{sentinel_field}":"{_SENTINEL}"}}]}}'),
    )
    parsed = array(from_json(wrapped, envelope_schema, _STRICT_JSON_OPTIONS))

    def is_valid(envelope: Column) -> Column:
        content = get(envelope[_SENTINEL], 0)
        sentinel = get(envelope[_SENTINEL], 1)
        return (
            isnull(envelope["damaged"])
            & isnotnull(content)
            & (sentinel[sentinel_field] == _SENTINEL)
        )

    return F.slice(flatten(F.filter(parsed, is_valid)[_SENTINEL]), 1, 1)
