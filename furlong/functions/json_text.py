"""Strict JSON parsing with built-in expressions.

Spark's parser stops after the first value, so it accepts `{"a": 1} junk` as a document. The text
is therefore parsed inside an envelope, `[<text>, <hash of text>]`. The hash is parsed as the second
element only if the text was exactly one JSON value.

The parser also reformats numbers: `1.50` loses a digit and `1e400` becomes infinite. To avoid this,
numbers other than short integers can be encoded as marked strings before parsing, then restored.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    equal_null,
    expr,
    isnull,
    lit,
    regexp_replace,
    try_variant_get,
    when,
)

from furlong.functions.canonical import is_valid_json

NOT_JSON = "not_json"
NOT_OBJECT = "not_object"

_NUMBER_MARKER = "~number-7f3a91c4e2d8~"
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_SHORT_WHOLE_NUMBER = r"(?:0|-?[1-9][0-9]{0,17}+)(?![0-9.eE])"
_NUMBER = r"-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
# Each match resumes after the previous one, skips strings, and ends at a number not used as a key.
_UP_TO_NUMBER = (
    rf'\G((?:[^"0-9-]++|{_STRING}|{_SHORT_WHOLE_NUMBER})*+)({_NUMBER})(?!\s*+:)'
)


def protect_numbers(text: str) -> Column:
    """Encode numbers as marked strings so parsing preserves them. Invalid JSON stays invalid."""
    return regexp_replace(text, _UP_TO_NUMBER, f'$1"{_NUMBER_MARKER}$2"')


def restore_numbers(text: str) -> str:
    """Build SQL that reverses `protect_numbers` in a JSON fragment or a single value's text."""
    restored = f"""regexp_replace({text}, '"?{_NUMBER_MARKER}([^"]*)"?', '$1')"""
    return f"if(contains({text}, '{_NUMBER_MARKER}'), {restored}, {text})"


def parse_with_envelope(text: str) -> Column:
    """Parse `text` inside its envelope. Store the result in a column to extract several paths."""
    return expr(f"try_parse_json(concat('[', {text}, ',', xxhash64({text}), ']'))")


def is_single_json_value(text: str, parsed: Column | str | None = None) -> Column:
    """Check that `text` is exactly one JSON value, reusing the `parsed` envelope if provided."""
    checksum = try_variant_get(
        parse_with_envelope(text) if parsed is None else parsed, "$[1]", "bigint"
    )
    return equal_null(checksum, expr(f"xxhash64({text})"))


def extract_json_value(
    text: str, parsed: Column | str, path: str, data_type: str
) -> Column:
    """Extract the value at `path`, such as `.a.b`; null if absent or `text` is not one JSON value.

    Any part of the value that doesn't match `data_type` becomes null without affecting the rest.
    """
    return when(
        is_single_json_value(text, parsed),
        try_variant_get(parsed, f"$[0]{path}", data_type),
    )


def json_type(value: str) -> Column:
    """Return a variant's JSON type: string, number, boolean, null, array or object.

    Numbers encoded by `protect_numbers` are still reported as numbers.
    """
    return expr(f"""
        CASE substring_index(schema_of_variant({value}), '<', 1)
            WHEN 'STRING' THEN if(startswith(string({value}), '{_NUMBER_MARKER}'), 'number', 'string')
            WHEN 'BOOLEAN' THEN 'boolean'
            WHEN 'VOID' THEN 'null'
            WHEN 'ARRAY' THEN 'array'
            WHEN 'OBJECT' THEN 'object'
            ELSE 'number'
        END
    """)


def rejection_reason(content: str, canonical: str | None = None) -> Column:
    """Return the reason `content` is not a JSON object in strict UTF-8, or null if it is one.

    All loads and reports validate files with this check. Spark's parser accepts nearly all files,
    but rejects very long numbers, keys and strings, so its rejects fall back to the Python parser.

    If the `canonical` text column is provided, files with a non-null value are not parsed again.
    """
    text = f"CAST({content} AS STRING)"
    starts_with_brace = expr(rf"{text} RLIKE r'^\s*\{{'")
    if canonical is None:
        is_json = is_valid_json(
            when(is_single_json_value(text), lit(b"0")).otherwise(col(content))
        )
    else:
        # Files starting with a brace were already parsed in Python during canonicalization.
        unchecked_content = expr(
            f"if(substr({content}, 1, 1) = binary('{{'), NULL, {content})"
        )
        is_json = is_single_json_value(text) | is_valid_json(unchecked_content)
    reason = (
        when(isnull(content), "missing")
        .when(expr(f"length({content}) = 0"), "empty")
        .when(expr(f"NOT is_valid_utf8({text})"), "not_utf8")
        .when(~is_json, NOT_JSON)
        .when(~starts_with_brace, NOT_OBJECT)
    )
    return reason if canonical is None else when(isnull(canonical), reason)
