"""JSON canonicalization, so that a document's hash ignores whitespace, key order and escaping.

Keys are sorted at every level, `, ` and `: ` are the only separators, and numeric literals are
preserved verbatim. That last rule is why this is an Arrow UDF: Spark's JSON functions reformat
numbers, so `17.0` and `17` would share a hash.
"""

import json
import sys
from json.encoder import encode_basestring

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import BooleanType, StringType

from furlong.runtime import register_pickle_by_value

# Top-level keys whose values the source regenerates on every fetch.
VOLATILE_KEYS = ("cached", "timestampApi")

# Python's parser handles about 10,000 levels of nesting. Serialization must reach the same depth.
_RECURSION_LIMIT = 50_000

_LITERALS = {None: "null", True: "true", False: "false"}


def _reject_json_constant(constant: str):
    raise ValueError(f"{constant} is not JSON")


def _serialize_canonical(value) -> str:
    """Serialize a parsed value to canonical JSON. Numbers are expected as raw source bytes."""
    value_type = type(value)
    if value_type is str:
        return encode_basestring(value)
    if value_type is bytes:
        return value.decode()
    if value_type is dict:
        members = [
            f"{encode_basestring(key)}: {_serialize_canonical(value[key])}"
            for key in sorted(value)
        ]
        return "{" + ", ".join(members) + "}"
    if value_type is list:
        return (
            "[" + ", ".join([_serialize_canonical(element) for element in value]) + "]"
        )
    return _LITERALS[value]


def _try_parse_json(content: bytes | None) -> list:
    """Return `[value]` if `content` is exactly one JSON value, otherwise an empty list."""
    hooks = {
        "parse_int": str.encode,
        "parse_float": str.encode,
        "parse_constant": _reject_json_constant,
    }
    try:
        return [json.loads(content.decode(), **hooks)] if content else []
    except (ValueError, RecursionError):
        return []


def _canonical_bytes(
    content: bytes | None, excluded_keys: tuple[str, ...]
) -> bytes | None:
    match _try_parse_json(content):
        case [dict() as members]:
            filtered = {
                key: value for key, value in members.items() if key not in excluded_keys
            }
            return _serialize_canonical(filtered).encode(errors="backslashreplace")
    return None


def is_valid_json(content: Column) -> Column:
    """Check that `content` is strict UTF-8 and exactly one JSON value, with no token size limit."""

    @arrow_udf(BooleanType())
    def is_valid_json_udf(batch: pa.Array) -> pa.Array:
        return pa.array(
            [bool(_try_parse_json(payload)) for payload in batch.to_pylist()],
            pa.bool_(),
        )

    return is_valid_json_udf(content)


def canonicalize_json(
    content: Column | str, excluded_keys: tuple[str, ...] = VOLATILE_KEYS
) -> Column:
    """Return canonical JSON without `excluded_keys`, or null if `content` is not a JSON object."""

    @arrow_udf(StringType())
    def canonicalize_udf(batch: pa.Array) -> pa.Array:
        sys.setrecursionlimit(max(sys.getrecursionlimit(), _RECURSION_LIMIT))
        texts = [
            _canonical_bytes(payload, excluded_keys) for payload in batch.to_pylist()
        ]
        return pa.array(texts, pa.string())

    return canonicalize_udf(content)


register_pickle_by_value(__name__)
