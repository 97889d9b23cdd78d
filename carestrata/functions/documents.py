"""SQL expression builders for extracting values from JSON documents stored as VARIANT.

A path such as ``code.coding[0].code`` returns null if any segment is missing, JSON null or of the wrong type.
An empty path refers to the document root.
"""

from __future__ import annotations

from carestrata.functions.sql import literal, translate
from carestrata.functions.times import parse_iso_timestamp

_DECIMAL_NUMBER = r"^[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?\z"
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)
_SCALAR_SHAPES = {"STRING": "text", "BOOLEAN": "boolean", "VOID": "null"}


def parse_wrapped_json(json_text: str) -> str:
    """Parse JSON text as the first element of a two-element array; use `unwrap_json` to extract it.

    Spark's JSON parsers stop after the first value, so a file with two bundles would be accepted as one.
    Wrapping makes any trailing content a parse error. Duplicate keys within an object are also rejected.
    """
    return f"from_json(concat('[', {json_text}, ',0]'), 'array<variant>', {_STRICT_JSON_OPTIONS})"


def unwrap_json(wrapped: str) -> str:
    """Extract the document from a `parse_wrapped_json` result; null unless the text was a single valid JSON value."""
    return f"if(array_size({wrapped}) = 2, {wrapped}[0], NULL)"


def value(path: str, sql_type: str = "variant", of: str = "resource") -> str:
    """Extract the value at `path` as `sql_type`, or null if the cast fails."""
    return f"try_variant_get({of}, '${'.' if path else ''}{path}', '{sql_type}')"


def text(path: str, of: str = "resource") -> str:
    """Extract the value at `path` as a string. Non-string values are serialized as JSON."""
    return value(path, "string", of)


def quoted_text(path: str, of: str = "resource") -> str:
    """Extract the value at `path` if it is a JSON string, otherwise null."""
    return f"if(schema_of_variant({value(path, of=of)}) = 'STRING', {text(path, of)}, NULL)"


def number(path: str, of: str = "resource") -> str:
    """Extract a JSON number or decimal string as a double. A plain cast would also accept `true` and "NaN"."""
    return f"try_cast(regexp_extract({text(path, of)}, {literal(_DECIMAL_NUMBER)}, 0) AS DOUBLE)"


def time(path: str, of: str = "resource") -> str:
    """Parse the value at `path` as an ISO 8601 timestamp."""
    return parse_iso_timestamp(text(path, of))


def is_present(path: str, of: str = "resource") -> str:
    """Check whether `path` exists and is not JSON null. The result is never null."""
    return f"(NOT is_variant_null(coalesce({value(path, of=of)}, parse_json('null'))))"


def array_elements(path: str, of: str = "resource") -> str:
    """Extract the array at `path`, or null if the value is not an array."""
    return value(path, "array<variant>", of)


def array_length(path: str, of: str = "resource") -> str:
    """Return the length of the array at `path` without copying its elements; null for non-arrays."""
    return f"array_size({value(path, 'array<struct<>>', of)})"


def object_fields(of: str = "resource") -> str:
    """Extract the top-level fields as a map, or null if the document is not an object."""
    return value("", "map<string,variant>", of)


def shape(of: str) -> str:
    """Return the JSON type of a value: 'object', 'list', 'text', 'number', 'boolean' or 'null'."""
    scalar_type = translate(f"schema_of_variant({of})", _SCALAR_SHAPES, "'number'")
    return (
        f"CASE WHEN {value('', 'struct<>', of)} IS NOT NULL THEN 'object'"
        f" WHEN {array_length('', of)} IS NOT NULL THEN 'list' ELSE {scalar_type} END"
    )


def is_non_empty(of: str) -> str:
    """Return false for JSON null and empty strings, arrays and objects; true otherwise, including for 0."""
    field_count = f"array_size(map_keys({value('', 'map<string,struct<>>', of)}))"
    return f"coalesce({field_count}, {array_length('', of)}, octet_length({text('', of)}), 0) > 0"
