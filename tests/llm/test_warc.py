"""Test WARC archives with exact round trips and byte-level checks. All pages and URLs are synthetic."""

from __future__ import annotations

import gzip
import zlib
from base64 import b32encode
from datetime import UTC, datetime
from hashlib import sha1

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from boughline.errors import InvalidInputError
from boughline.llm import queries
from boughline.llm.warc import (
    deduplicate_archives,
    read_pages,
    read_records,
    resolve_revisits,
    write_archives,
)
from tests.llm.corpus import LONG_TEXT, query_rows
from tests.support import assert_rows_equal, timestamp_at, make_df

SCHEMA = "page_id bigint, url string, time timestamp, payload binary"
URL = "https://site.example/a"
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
WARC_LIKE_PAYLOAD = b"\xff\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
PAGES = [
    (5, URL, timestamp_at(0.000001), WARC_LIKE_PAYLOAD),
    (3, URL, timestamp_at(9), WARC_LIKE_PAYLOAD),
    (None, URL, timestamp_at(0), WARC_LIKE_PAYLOAD),
    (7, None, None, None),
    (8, "", timestamp_at(0), b""),
    *[(9, URL, timestamp_at(0), LONG_TEXT.encode())] * 3,
    (9, "https://site.example/é\r\nWARC-Type: other", timestamp_at(0), b"alone"),
]


def digest(payload):
    return b32encode(sha1(payload).digest()).decode()


def write(spark, output_dir, pages, **options):
    pages_df = make_df(spark, pages, SCHEMA).withColumns(
        {name: F.lit(1) for name in ("identity", "group", "date", "copy")}
    )
    return write_archives(pages_df, str(output_dir), F.col("time"), **options)


def read_resolved_records(spark, archive_dir):
    return resolve_revisits(read_records(spark, str(archive_dir))).select(
        "page_id", "record_type", "refers_to"
    )


def test_edge_case_pages_round_trip_with_deduplicated_payloads(spark, tmp_path):
    manifest = write(spark, tmp_path, PAGES, archive_bytes=1)
    assert_rows_equal(manifest, [(path.name, 1) for path in tmp_path.glob("*.warc.gz")])
    responses = [(page_id, "response", None) for page_id in (3, 7, 9, 9)]
    revisits = [
        (page_id, "revisit", original_id)
        for page_id, original_id in ((5, 3), (None, 3), (8, 7), (9, 9), (9, 9))
    ]
    assert_rows_equal(read_resolved_records(spark, tmp_path), responses + revisits)
    assert read_records(spark, str(tmp_path)).select(
        "record_id"
    ).distinct().count() == len(PAGES)

    sanitized_urls = {
        None: "about:blank",
        "": "about:blank",
        PAGES[-1][1]: "https://site.example/%C3%A9%0D%0AWARC-Type:%20other",
    }
    expected = [
        (page_id, sanitized_urls.get(url, url), fetched_at or EPOCH, payload or b"")
        for page_id, url, fetched_at, payload in PAGES
    ]
    assert_rows_equal(read_pages(spark, str(tmp_path)), expected)


def test_revisit_is_separate_gzip_member_referencing_original_response(spark, tmp_path):
    write(
        spark,
        tmp_path,
        [(1, URL, timestamp_at(0), b"<p>"), (2, f"{URL}2", timestamp_at(1), b"<p>")],
    )
    records = {}
    remaining_bytes = b"".join(path.read_bytes() for path in tmp_path.glob("*.warc.gz"))
    while remaining_bytes:
        decompressor = zlib.decompressobj(wbits=31)
        header, _, block = (
            decompressor.decompress(remaining_bytes)
            .removesuffix(b"\r\n\r\n")
            .partition(b"\r\n\r\n")
        )
        fields = dict(
            line.split(": ", 1)
            for line in header.decode().removeprefix("WARC/1.1\r\n").split("\r\n")
        )
        assert (fields["Content-Length"], fields["WARC-Block-Digest"]) == (
            str(len(block)),
            f"sha1:{digest(block)}",
        )
        records[fields["WARC-Type"]], remaining_bytes = (
            fields | {"block": block},
            decompressor.unused_data,
        )
    response = records["response"]
    revisit = records["revisit"]
    assert response["block"] == revisit["block"] + b"<p>"
    assert (
        response["WARC-Payload-Digest"]
        == revisit["WARC-Payload-Digest"]
        == f"sha1:{digest(b'<p>')}"
    )
    assert revisit["WARC-Profile"].endswith("identical-payload-digest")
    refers_to = [
        revisit[f"WARC-Refers-To{suffix}"] for suffix in ("", "-Target-URI", "-Date")
    ]
    assert refers_to == [response["WARC-Record-ID"], URL, "2025-03-04T23:50:00.000000Z"]


def test_payloads_below_minimum_size_are_not_deduplicated(spark, tmp_path):
    pages = [
        (page_id, URL, None, payload)
        for page_id, payload in ((1, b"a"), (1, b"a"), (3, b"ab"), (4, b"ab"))
    ]
    write(spark, tmp_path, pages, least_bytes=2)
    assert_rows_equal(
        read_resolved_records(spark, tmp_path),
        [*((n, "response", None) for n in (1, 1, 3)), (4, "revisit", 3)],
    )
    assert (
        read_records(spark, str(tmp_path)).select("record_id").distinct().count() == 4
    )


def make_external_record(
    record_type,
    name,
    payload,
    body=b"",
    http_header=b"HTTP/1.0 200 OK\r\n\r\n",
    second=0,
    digest_fn=digest,
):
    block = http_header + body
    warc_header = (
        f"WARC/1.0\r\nwarc-type: {record_type}\r\nWARC-Record-ID: <urn:{name}>\r\nWARC-Target-URI:\r\n\t{URL}/{name}\r\n"
        f"WARC-Date: 2025-03-04T23:50:{second:02}Z\r\nWARC-Payload-Digest: sha1:{digest_fn(payload)}\r\n"
        f"Content-Length: {len(block)}"
    )
    return warc_header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def test_resolves_external_revisits_by_digest_only(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(
        make_external_record("request", "q", b"")
        + make_external_record("response", "a", b"x", b"x")
    )
    revisits = make_external_record("revisit", "b", b"x") + make_external_record(
        "revisit", "lost", b"y"
    )
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(revisits))
    expected = [
        (None, f"{URL}/{name}", timestamp_at(0), payload)
        for name, payload in (("a", b"x"), ("b", b"x"), ("lost", None))
    ]
    assert_rows_equal(read_pages(spark, str(tmp_path)), expected)


def test_deduplication_keeps_earliest_capture_as_response_and_preserves_http_headers(
    spark, tmp_path
):
    not_found_header = b"HTTP/1.1 404 Not Found\r\nContent-Encoding: br"
    image_header = b"HTTP/1.0 200 OK\nContent-Type: image/png"
    records = [
        make_external_record(
            "response",
            "a",
            WARC_LIKE_PAYLOAD,
            WARC_LIKE_PAYLOAD,
            not_found_header + b"\r\n\r\n",
            second=3,
        ),
        make_external_record(
            "response",
            "b",
            WARC_LIKE_PAYLOAD,
            WARC_LIKE_PAYLOAD,
            image_header + b"\n\n",
            second=1,
        ),
        make_external_record(
            "revisit",
            "c",
            WARC_LIKE_PAYLOAD,
            b"",
            not_found_header + b"\r\n",
            2,
            lambda payload: sha1(payload).hexdigest(),
        ),
    ]
    (tmp_path / "old").mkdir()
    (tmp_path / "old" / "a.warc").write_bytes(b"".join(records))
    output_dir = str(tmp_path / "new é%20")
    deduplicate_archives(spark, str(tmp_path / "old"), output_dir)
    expected = [
        (f"{URL}/a", "revisit", not_found_header),
        (f"{URL}/b", "response", image_header),
        (f"{URL}/c", "revisit", not_found_header),
    ]
    assert_rows_equal(
        read_records(spark, output_dir).select("url", "record_type", "http_head"),
        expected,
    )
    assert_rows_equal(
        read_pages(spark, output_dir),
        [
            (None, f"{URL}/{name}", timestamp_at(n), WARC_LIKE_PAYLOAD)
            for n, name in enumerate("bca", 1)
        ],
    )


def test_deduplication_rejects_orphaned_revisit(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(make_external_record("revisit", "lost", b"y"))
    with pytest.raises(InvalidInputError, match="urn:lost"):
        deduplicate_archives(spark, str(tmp_path), str(tmp_path / "new"))
    assert not (tmp_path / "new").exists()


@pytest.mark.parametrize(
    ("body", "cut", "error"), [(b"y", None, "declared digest"), (b"x", -5, "cut off")]
)
def test_corrupt_or_truncated_archive_fails_job(spark, tmp_path, body, cut, error):
    (tmp_path / "a.warc").write_bytes(
        make_external_record("response", "a", b"x", body)[:cut]
    )
    with pytest.raises(PythonException, match=error):
        read_records(spark, str(tmp_path)).collect()


def test_write_is_deterministic_and_does_not_overwrite_existing_output(spark, tmp_path):
    for name in "ab":
        write(spark, tmp_path / name, PAGES[:5])
    first_output, second_output = (
        {path.name: path.read_bytes() for path in (tmp_path / name).glob("*.gz")}
        for name in "ab"
    )
    assert first_output == second_output
    with pytest.raises(FileExistsError):
        write(spark, tmp_path / "a", PAGES)


def test_empty_input_writes_no_archives(spark, tmp_path):
    assert (
        write(spark, tmp_path, []).isEmpty()
        and read_resolved_records(spark, tmp_path).isEmpty()
    )


def test_query_matches_reference_sql(spark, data_dirs):
    result = queries.report_archive_revisits(spark, data_dirs["sample"])
    assert result.columns == [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    ]
    assert_rows_equal(
        result, query_rows(data_dirs["sample"], "pages", queries.ARCHIVE_REVISITS_SQL)
    )
