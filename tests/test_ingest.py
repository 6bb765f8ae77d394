"""Test ingestion of on-disk files from nested landing directories."""

from hashlib import sha256

from furlong.plans.ingest import LoadReport, backfill_history, load_day
from furlong.sources.catalog import LOAD_LOG, PROGRAMMES, RUNNER_LISTS
from furlong.sources.landing import Landing
from tests.builders import DAY, at, write_landing_files, collect_sorted_rows

NAME = "substring_index(source_file, '/course/', -1)"


def test_load_day_ingests_valid_files_and_quarantines_invalid_files(
    spark, tmp_path, warehouse
):
    # Synthetic test files, deliberately corrupted.
    files = {
        "course/feed é+1/100%/20260415_course.json": {"b": 1, "a": 2, "cached": True},
        "course/20260415_broken.json": b"{bad",
        "course/20260415_bytes.json": b'{"a": "\xff"}',
        "course/a b/20260415_empty.json": b"",
        "course/20260415_list.json": b"[1]",
        "course/20260415_course.json.tmp": {},
        "course/20260416_course.json": {},
    }
    write_landing_files(tmp_path, files)
    reports = load_day(Landing(spark, str(tmp_path)), warehouse, DAY, now=at(3))

    assert reports == [
        LoadReport("raw_course", 5, 1, 4),
        LoadReport("raw_participant", 0, 0, 0),
    ]
    assert warehouse[LOAD_LOG].read().count() == 2
    canonical_json = '{"a": 2, "b": 1}'
    assert collect_sorted_rows(
        warehouse[PROGRAMMES.raw].read(), NAME, "json_data", "file_hash"
    ) == [
        (
            "feed é+1/100%/20260415_course.json",
            canonical_json,
            sha256(canonical_json.encode()).hexdigest(),
        )
    ]
    assert collect_sorted_rows(
        warehouse[PROGRAMMES.rejected_files].read(), NAME, "reason", "file_bytes"
    ) == [
        ("20260415_broken.json", "not_json", b"{bad"),
        ("20260415_bytes.json", "not_utf8", b'{"a": "\xff"}'),
        ("20260415_list.json", "not_object", b"[1]"),
        ("a b/20260415_empty.json", "empty", b""),
    ]
    assert warehouse[RUNNER_LISTS.raw].read().isEmpty()


def test_reload_upserts_document_and_preserves_id_and_ingested_at(
    spark, tmp_path, warehouse
):
    landing = Landing(spark, str(tmp_path))
    raw_table = warehouse[PROGRAMMES.raw]
    paths = [f"course/{feed}/20260415_course.json" for feed in "abc"]
    write_landing_files(tmp_path, {paths[0]: {"version": 1}, paths[1]: {"version": 1}})
    load_day(landing, warehouse, DAY, now=at(3))
    initial_ids = collect_sorted_rows(raw_table.read(), "source_file", "id")

    write_landing_files(
        tmp_path,
        {paths[0]: {"version": 2}, paths[1]: b"cut off", paths[2]: {"version": 2}},
    )
    load_day(landing, warehouse, DAY, now=at(9))
    columns = ("source_file", "json_data", "ingested_at", "updated_at", "import_count")
    assert [row[1:] for row in collect_sorted_rows(raw_table.read(), *columns)] == [
        ('{"version": 2}', at(3), at(9), 2),
        ('{"version": 1}', at(3), at(3), 1),
        ('{"version": 2}', at(9), at(9), 1),
    ]
    ids = collect_sorted_rows(raw_table.read(), "source_file", "id")
    assert ids[:2] == initial_ids
    assert len({row_id for _, row_id in ids}) == 3

    version = raw_table.version()
    load_day(landing, warehouse, DAY.replace(day=20))
    assert raw_table.version() == version


def test_backfill_deduplicates_by_content_and_skips_loaded_files(
    spark, tmp_path, warehouse
):
    landing = Landing(spark, str(tmp_path))
    raw_table = warehouse[PROGRAMMES.raw]
    content = b'{"cached": true}'
    write_landing_files(
        tmp_path,
        {"course/b.json": content, "course/a.json": content, "course/c.json": b"[1]"},
    )
    backfill_history(landing, warehouse, now=at(3))
    initial_rows = collect_sorted_rows(raw_table.read())
    assert collect_sorted_rows(raw_table.read(), NAME, "json_data", "file_hash") == [
        ("a.json", content.decode(), sha256(content).hexdigest()),
        ("c.json", "[1]", sha256(b"[1]").hexdigest()),
    ]

    write_landing_files(tmp_path, {"course/c.json": b"[2]"})
    backfill_history(landing, warehouse, now=at(9))
    assert collect_sorted_rows(raw_table.read()) == initial_rows


def test_volatile_keys_are_configurable_per_source(spark, tmp_path, warehouse):
    write_landing_files(
        tmp_path, {"course/20260415_course.json": {"servedAt": 5, "cached": True}}
    )
    load_day(Landing(spark, str(tmp_path), volatile_keys=("servedAt",)), warehouse, DAY)
    assert collect_sorted_rows(warehouse[PROGRAMMES.raw].read(), "json_data") == [
        ('{"cached": true}',)
    ]
