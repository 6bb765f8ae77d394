"""Tests for WARC round trips and random access to records in normalised archives."""

import gzip
import json
from hashlib import sha256

import pytest

from furlong.llm import warc
from tests.builders import at, make_dataframe, collect_sorted_rows
from tests.llm.texts import generate_text, add_conflicting_columns

PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"
LARGE, SMALL = "é" * 50, "é" * 49 + "x"
# Synthetic page whose content looks like a WARC record boundary.
HTML_WITH_WARC_HEADER = "<p>\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\r\n\r\n\0"


def make_third_party_record(number: int) -> bytes:
    """Build a synthetic WARC record formatted as a third-party tool might write it."""
    block = generate_text(number).encode()
    header = (
        b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Target-URI:\r\n file:///%d\r\n"
        % number
    )
    return header + b"content-length: %d\r\n\r\n" % len(block) + block + b"\r\n\r\n"


def round_trip(pages_df, tmp_path, **options):
    source_dir = str(tmp_path / "as streams")
    target_dir = str(tmp_path / "by member é")
    warc.write_archives(pages_df, source_dir, at(3), **options)
    assert (
        warc.normalise_archives(pages_df.sparkSession, source_dir, target_dir)
        .dropna()
        .isEmpty()
    )
    return warc.resolve_revisits(warc.read_archives(pages_df.sparkSession, target_dir))


@pytest.mark.usefixtures("broadcast_limit")
def test_pages_round_trip_as_response_and_revisit_records(spark, tmp_path):
    pages_and_originals = [
        ((None, "http://a.example/", LARGE), 0),
        ((-1, None, None), None),
        ((0, "http://a.example/é", LARGE), None),
        ((0, "http://a.example/é", LARGE), None),
        ((1, "http://b.example/", ""), None),
        ((2, "http://b.example/", SMALL), None),
        ((3, "http://b.example/", SMALL), None),
        ((4, "http://b.example/", HTML_WITH_WARC_HEADER), None),
        ((5, "http://b.example/", "x" * 3_000_000), None),
        *(((number, "http://c.example/", LARGE), 0) for number in range(6, 30)),
    ]
    pages_df = make_dataframe(
        spark, PAGES_SCHEMA, [page for page, _ in reversed(pages_and_originals)]
    )
    records_df = round_trip(
        add_conflicting_columns(pages_df, "digest", "payload"),
        tmp_path,
        archive_bytes=900,
    )
    columns = "page_id url record_type refers_to payload payload_bytes payload_digest date".split()
    expected = []
    for (page_id, url, html), original_id in pages_and_originals:
        content = (html or "").encode()
        record_fields = (
            ("response", None, content)
            if original_id is None
            else ("revisit", original_id, None)
        )
        digest = sha256(content).hexdigest()
        expected.append(
            (page_id, url, *record_fields, len(content), digest, "2026-04-15T03:00:00Z")
        )
    assert collect_sorted_rows(records_df, *columns) == expected


def test_url_is_escaped_to_prevent_header_injection(spark, tmp_path):
    pages_df = make_dataframe(
        spark, PAGES_SCHEMA, [(1, "http://a.example/a b\r\nWARC-Type: revisit", "x")]
    )
    assert collect_sorted_rows(
        round_trip(pages_df, tmp_path), "record_type", "url"
    ) == [("response", "http://a.example/a%20b%0D%0AWARC-Type:%20revisit")]


def test_empty_input_produces_no_records(spark, tmp_path):
    assert round_trip(make_dataframe(spark, PAGES_SCHEMA, []), tmp_path).isEmpty()


def test_normalise_writes_one_gzip_member_per_record_regardless_of_input_boundaries(
    spark, tmp_path
):
    records = [make_third_party_record(number) for number in range(40)]
    stream = b"".join(records)
    source_dir = tmp_path / "in"
    target_dir = tmp_path / "out"
    # The last three files are deliberately corrupt.
    files = {
        "a": gzip.compress(stream),
        "b": gzip.compress(stream[:1000]) + gzip.compress(stream[1000:]),
        "c": gzip.compress(stream[:-9]),
        "d": gzip.compress(stream)[:-3000],
        "e": b"not gzip at all",
    }
    for subdir, content in files.items():
        (source_dir / subdir).mkdir(parents=True)
        (source_dir / subdir / "crawl.warc.gz").write_bytes(content)

    report = collect_sorted_rows(
        warc.normalise_archives(spark, str(source_dir), str(target_dir))
    )
    assert [error is None for *_, error in report] == [True, True, False, False, False]
    counts = [count for _, _, count, _ in report]
    assert counts == [40, 40, 39, counts[3], 0] and 0 < counts[3] < 39
    for _, name, count, _ in report:
        content = (target_dir / name).read_bytes()
        index = map(json.loads, (target_dir / f"{name}.idx").read_text().splitlines())
        members = [content[entry["offset"] :][: entry["length"]] for entry in index]
        assert b"".join(members) == content
        assert list(map(gzip.decompress, members)) == records[:count]

    filtered_index_df = warc.read_index(spark, str(target_dir)).filter(
        "url = 'file:///39'"
    )
    actual_df = warc.read_archives(spark, str(target_dir), filtered_index_df)
    assert (
        collect_sorted_rows(actual_df, "record_type", "payload")
        == [("resource", generate_text(39).encode())] * 2
    )
    with pytest.raises(FileExistsError):
        warc.normalise_archives(spark, str(source_dir), str(target_dir))
