"""Flatten raw documents into one typed row per race or runner, without a shuffle.

Each document is parsed into a variant and cast, in one pass, to structs that hold every declared
field as a string. The strings are then cast to their declared types, so `"12"` is a valid int and
`1.7` is not. A row with a failed cast is quarantined and never fails the load.

A document that Spark can't parse produces one row with `element_num` 0 and a null `fits`, so that
it is quarantined too. This happens if it is malformed, or has a key of over 50,000 characters, a
string of over 20 million, or 1,000 levels of nesting.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    date_format,
    flatten,
    from_json,
    get_json_object,
    isnotnull,
    lit,
    posexplode,
    try_variant_get,
    when,
    zip_with,
)

from furlong.functions import json_text, keys
from furlong.functions.keys import RACE_KEY, RUNNER_KEY
from furlong.operators.document_fields import (
    JSON,
    MEETING_FIELDS,
    RACE_FIELDS,
    RUNNER_FIELDS,
    Field,
)

LINEAGE = ["raw_id", "source_file", "file_hash", "ingested_at"]
STAGED_RACE_COLUMNS = [
    *LINEAGE,
    "date_str",
    *(field.column for field in MEETING_FIELDS + RACE_FIELDS),
    RACE_KEY,
    "course_json",
]
STAGED_RUNNER_COLUMNS = [
    *LINEAGE,
    "course_date",
    "reunion_num",
    "course_num_ordre",
    RACE_KEY,
    RUNNER_KEY,
    *(field.column for field in RUNNER_FIELDS),
    "participant_json",
]


def _string_struct_type(fields: Sequence[Field], **extra_fields: str) -> str:
    """Build the DDL for a struct that holds `fields` as strings, nested by their paths."""
    members, nested = dict(extra_fields), {}
    for field in fields:
        name, _, subpath = field.path.partition(".")
        if subpath:
            nested.setdefault(name, []).append(field._replace(path=subpath))
        else:
            members[name] = "variant" if field.type == JSON else "string"
    members |= {
        name: _string_struct_type(children) for name, children in nested.items()
    }
    return (
        "struct<"
        + ", ".join(f"{name}: {dtype}" for name, dtype in members.items())
        + ">"
    )


def _extract_array(path: str, element_type: str) -> Column:
    return json_text.extract_json_value(
        "_text", "_parsed", f".{path}", f"array<{element_type}>"
    )


def _extract_json_elements(document: Column | str, path: str, enabled: bool) -> Column:
    """Return the array at `path` as JSON strings, or an empty array if not `enabled`."""
    if not enabled:
        return F.expr("CAST(array() AS ARRAY<STRING>)")
    schema = "array<string>"
    for name in reversed(path.split(".")):
        schema = f"struct<{name}: {schema}>"
    parsed = from_json(document, schema)
    for name in path.split("."):
        parsed = parsed[name]
    return parsed


def _explode(
    documents: DataFrame, elements: Column, alias: str, element_type: str
) -> DataFrame:
    """Explode `elements` into rows numbered from 1, casting each `value` into the column `alias`.

    An object's `text` preserves its key order. Splitting a JSON array unquotes its strings and
    drops its nulls, so the text of non-object elements is serialized from `value` instead.
    """
    passthrough_cols = [column for column in documents.columns if column != "json_data"]
    parse_failed = isnotnull("_text") & ~json_text.is_single_json_value(
        "_text", "_parsed"
    )
    text_sql = f"if({alias} IS NULL, coalesce(to_json(value), 'null'), text)"
    return (
        documents.withColumn("_text", json_text.protect_numbers("json_data"))
        .withColumn("_parsed", json_text.parse_with_envelope("_text"))
        .select(
            *passthrough_cols,
            posexplode(when(parse_failed, lit([None])).otherwise(elements)),
        )
        .selectExpr(
            *passthrough_cols, "if(col IS NULL, 0, pos + 1) AS element_num", "col.*"
        )
        .withColumn(alias, try_variant_get("value", "$", element_type))
        .withColumn("text", F.expr(f"if(element_num = 0, NULL, {text_sql})"))
        .withColumn("text", F.expr(json_text.restore_numbers("text")))
        .drop("value")
    )


def explode_races(
    documents: DataFrame, race_type: str | None = None, *, with_text: bool = False
) -> DataFrame:
    """Explode `programme.reunions[].courses[]` in `json_data` into one row per race.

    Keeps the other columns of `documents` and adds `element_num`, `meeting`, `race` and optionally
    the race's JSON `text`. `race` holds the declared fields as strings unless `race_type` overrides
    its schema. A null document, or a missing or non-array value at the path, produces no rows.
    """

    def extract_races(meeting: Column, meeting_text: Column) -> Column:
        meeting_fields = meeting.dropFields("courses").alias("meeting")
        return zip_with(
            meeting["courses"],
            _extract_json_elements(meeting_text, "courses", with_text),
            lambda race, text: F.struct(
                meeting_fields, race.alias("value"), text.alias("text")
            ),
        )

    races_by_meeting = zip_with(
        _extract_array(
            "programme.reunions",
            _string_struct_type(MEETING_FIELDS, courses="array<variant>"),
        ),
        _extract_json_elements("_text", "programme.reunions", with_text),
        extract_races,
    )
    races = flatten(array_compact(races_by_meeting))
    return _explode(
        documents, races, "race", race_type or _string_struct_type(RACE_FIELDS)
    )


def explode_runners(
    documents: DataFrame, runner_type: str | None = None, *, with_text: bool = False
) -> DataFrame:
    """Explode `participants[]` into a `runner` column; otherwise the same as `explode_races`."""
    runners = zip_with(
        _extract_array("participants", "variant"),
        _extract_json_elements("_text", "participants", with_text),
        lambda runner, text: F.struct(runner.alias("value"), text.alias("text")),
    )
    return _explode(
        documents, runners, "runner", runner_type or _string_struct_type(RUNNER_FIELDS)
    )


def _non_null_map_sql(exprs: dict[str, str]) -> str:
    """Build SQL for a map of the non-null `exprs`, evaluating to null if all of them are null."""
    pairs = ", ".join(f"'{column}', {expr}" for column, expr in exprs.items())
    map_sql = f"map_filter(CAST(map({pairs}) AS MAP<STRING, STRING>), (_, bad) -> bad IS NOT NULL)"
    return (
        f"if(coalesce({', '.join(['NULL', *exprs.values()])}) IS NULL, NULL, {map_sql})"
    )


def _cast_fields(df: DataFrame, **fields_by_struct: Sequence[Field]) -> DataFrame:
    """Replace the string structs with typed columns and flag rows that cast cleanly in `fits`.

    Two maps hold the invalid raw values by column: `misfits` for failed casts, and `overflows` for
    values that are valid in staging but overflow the clean table's type.
    """
    raw_exprs = {}
    cast_exprs = []
    cast_errors = {}
    overflows = {}
    for struct, fields in fields_by_struct.items():
        for field in fields:
            column = field.column
            raw_col = f"_{field.column}"
            path = f"{struct}.{field.path}"
            is_json = field.type == JSON
            raw_exprs[raw_col] = json_text.restore_numbers(
                f"to_json({path})" if is_json else path
            )
            cast_exprs.append(
                f"try_cast({raw_col} AS {'string' if is_json else field.type}) AS {column}"
            )
            if field.can_misfit:
                cast_errors[column] = f"if({column} IS NULL, {raw_col}, NULL)"
            if field.clean_type:
                narrowed = f"try_cast({column} AS {field.clean_type})"
                overflows[column] = (
                    f"if({column} IS NOT NULL AND {narrowed} IS NULL, {raw_col}, NULL)"
                )
    return (
        df.selectExpr("*", *(f"{sql} AS {name}" for name, sql in raw_exprs.items()))
        .selectExpr("*", *cast_exprs)
        .selectExpr(
            "*",
            f"if(element_num = 0, NULL, coalesce({', '.join(cast_errors.values())}) IS NULL) AS fits",
            f"{_non_null_map_sql(cast_errors)} AS misfits",
            f"{_non_null_map_sql(overflows)} AS overflows",
        )
        .drop("text", *raw_exprs, *fields_by_struct)
    )


def extract_staged_field(json_col: str, column: str) -> Column:
    """Extract a staged column that the clean table omits from the race or runner JSON."""
    [field] = (field for field in RACE_FIELDS + RUNNER_FIELDS if field.column == column)
    return get_json_object(json_col, f"$.{field.path}").try_cast(field.type)


def add_file_name_metadata(runner_files: DataFrame) -> DataFrame:
    """Add the date, meeting, race number and race key, which only the file name provides."""
    return runner_files.withColumns(
        {
            "course_date": keys.file_day("participant"),
            "reunion_num": keys.extract_filename_number("r"),
            "course_num_ordre": keys.extract_filename_number("c"),
        }
    ).withColumn(
        RACE_KEY, keys.race_key("course_date", "reunion_num", "course_num_ordre")
    )


def flatten_races(raw: DataFrame, *, with_json: bool = True) -> DataFrame:
    """Return every race with its staged columns, `element_num`, `fits` and `misfits`.

    `with_json=False` leaves `course_json` null, which avoids a second pass over each document.
    """
    documents = raw.withColumnRenamed("id", "raw_id").withColumn(
        "_day", keys.file_day("course")
    )
    races = explode_races(documents, with_text=with_json).withColumn(
        "course_json", col("text") if with_json else F.expr("string(NULL)")
    )
    natural_key = keys.race_key("_day", "course_num_reunion", "course_num_ordre")
    return (
        _cast_fields(races, meeting=MEETING_FIELDS, race=RACE_FIELDS)
        .withColumns(
            {"date_str": date_format("_day", "yyyyMMdd"), RACE_KEY: natural_key}
        )
        .drop("_day")
    )


def flatten_runners(raw: DataFrame, *, with_json: bool = True) -> DataFrame:
    """Return every runner with its staged columns, `element_num`, `fits` and `misfits`."""
    documents = add_file_name_metadata(raw.withColumnRenamed("id", "raw_id"))
    runners = explode_runners(documents, with_text=with_json).withColumn(
        "participant_json", col("text") if with_json else F.expr("string(NULL)")
    )
    natural_key = keys.runner_key(RACE_KEY, "participant_num")
    return _cast_fields(runners, runner=RUNNER_FIELDS).withColumn(
        RUNNER_KEY, natural_key
    )


def stage_races(raw: DataFrame) -> DataFrame:
    """Return one typed row per race that passes type validation, without deduplicating."""
    return flatten_races(raw).filter("fits").select(STAGED_RACE_COLUMNS)


def stage_runners(raw: DataFrame) -> DataFrame:
    """Return one typed row per runner that passes type validation, without deduplicating."""
    return flatten_runners(raw).filter("fits").select(STAGED_RUNNER_COLUMNS)
