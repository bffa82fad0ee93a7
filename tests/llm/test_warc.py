import base64
import gzip
import hashlib
import io
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from ordermill.llm import joins, queries
from ordermill.llm.warc.archives import (
    deduplicate_archives,
    read_records,
    write_archives,
)
from ordermill.llm.warc.records import format_record, parse_records
from ordermill.llm.warc.revisits import resolve_revisits
from tests.support import create_df, rows

SCHEMA = (
    "page_id long, url string, payload binary, fetched_at timestamp_ntz, digest string"
)
# Synthetic payload that mimics the boundary between two WARC records.
HEADER_LIKE_PAYLOAD = b"\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\xff\x00"


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def read_decompressed_archives(folder):
    return b"".join(
        gzip.decompress(f.read_bytes()) for f in Path(folder.path).glob("*.warc.gz")
    )


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, -1])
def test_payloads_are_deduplicated_and_round_trip(
    spark, folder, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    large_payload = b"<p>long</p>" * 400_000
    captures = [
        (
            3,
            "http://a.example/\r\nWARC-Type: x",
            HEADER_LIKE_PAYLOAD,
            "2024-03-10 02:30:00.5",
            "x",
        ),
        (2, "http://b.example/é", HEADER_LIKE_PAYLOAD, "2024-03-10 02:30:00", "x"),
        (2, "http://b.example/é", HEADER_LIKE_PAYLOAD, "2024-03-10 02:30:00", "x"),
        (None, "http://c.example/", HEADER_LIKE_PAYLOAD),
        (4, None, None),
        (5, "", b""),
        (6, "http://d.example/", large_payload),
    ]
    write_archives(create_df(spark, SCHEMA, captures), folder)
    columns = [
        "page_id",
        "record_type",
        "refers_to",
        "payload",
        "payload_bytes",
        "payload_digest",
    ]
    expected = [
        (None, "revisit", 2, HEADER_LIKE_PAYLOAD),
        (2, "response", None, HEADER_LIKE_PAYLOAD),
        (3, "revisit", 2, HEADER_LIKE_PAYLOAD),
        (4, "response", None, b""),
        (5, "revisit", 4, b""),
        (6, "response", None, large_payload),
    ]
    assert rows(resolve_revisits(read_records(folder)), *columns) == [
        (*row, len(row[-1]), digest(row[-1])) for row in expected
    ]
    stored = read_decompressed_archives(folder)
    assert stored.count(HEADER_LIKE_PAYLOAD) == 1
    assert stored.count(b"WARC-Refers-To-Date: 2024-03-10T02:30:00Z\r\n") == 2
    assert (
        stored.count("WARC-Refers-To-Target-URI: http://b.example/é\r\n".encode()) == 2
    )


def test_deduplicates_existing_archives_on_rewrite(spark, folder):
    captures = [
        (n, f"http://a.example/{n}", b"same", "2024-07-01 12:00:00") for n in range(5)
    ]
    write_archives(
        create_df(spark, SCHEMA, captures), folder / "plain", min_revisit_bytes=5
    )
    write_archives(resolve_revisits(read_records(folder / "plain")), folder / "lean")
    assert read_decompressed_archives(folder / "plain").count(b"same") == 5
    assert read_decompressed_archives(folder / "lean").count(b"same") == 1
    assert (
        read_decompressed_archives(folder / "lean").count(
            b"WARC-Date: 2024-07-01T12:00:00Z"
        )
        == 5
    )
    with pytest.raises(FileExistsError):
        write_archives(create_df(spark, SCHEMA, captures), folder / "lean")


def test_revisits_in_external_archives_resolve_by_digest(spark, folder):
    def build_record(record_type, record_id, payload, block):
        fields = (
            f"WARC-Type: {record_type}\r\nWARC-Record-ID:\r\n <urn:{record_id}>\r\n"
        )
        fields += f"WARC-Payload-Digest: sha1:{digest(payload)}\r\ncontent-length: {len(block)}"
        return f"WARC/1.0\r\n{fields}\r\n\r\n".encode() + block + b"\r\n\r\n"

    content = build_record("warcinfo", 0, b"", b"x") + build_record(
        "revisit", 1, b"hi", b""
    )
    content += build_record("response", 2, b"hi", b"HTTP/1.0 200 OK\n\nhi")
    content += build_record("revisit", 3, b"?", b"")
    Path(folder.path, "other.warc").write_bytes(content)
    assert rows(resolve_revisits(read_records(folder)), "record_id", "payload") == [
        ("<urn:1>", b"hi"),
        ("<urn:2>", b"hi"),
        ("<urn:3>", None),
    ]
    with pytest.raises(ValueError, match="cut short"):
        list(
            parse_records(
                io.BytesIO(build_record("response", 1, b"", b"0123456789")[:-8])
            )
        )


def write_external_archive(folder, *records):
    """Write a simulated third-party archive from (record number, type, fields, block) tuples."""
    folder.create()
    content = (
        format_record(
            {"WARC-Record-ID": f"<urn:{n}>", "WARC-Type": record_type, **fields},
            block,
            1,
        )
        for n, record_type, fields, block in records
    )
    Path(folder.path, "other.warc.gz").write_bytes(b"".join(content))


def test_revisits_resolve_by_hexadecimal_digest_or_by_url_and_time(spark, folder):
    def make_response_fields(day):
        return {
            "WARC-Target-URI": "<http://a.example/>",
            "WARC-Date": f"2024-07-0{day}T12:00:00Z",
        }

    def make_revisit_fields(day):
        return {
            "WARC-Refers-To": "<urn:renumbered>",
            "WARC-Payload-Digest": "sha256:00ff",
            "WARC-Refers-To-Target-URI": "http://a.example/",
            "WARC-Refers-To-Date": f"2024-07-0{day}T12:00:00.000Z",
        }

    write_external_archive(
        folder,
        (1, "response", make_response_fields(1), b"old"),
        (2, "response", make_response_fields(2), b"new"),
        (
            3,
            "revisit",
            {"WARC-Payload-Digest": f"SHA-1:{hashlib.sha1(b'old').hexdigest()}"},
            b"",
        ),
        (4, "revisit", make_revisit_fields(2), b""),
        (5, "revisit", make_revisit_fields(3), b""),
    )
    conflicting_columns = dict.fromkeys(
        ["original", "original_id", "refers_to"], lit("own")
    )
    resolved_df = resolve_revisits(
        read_records(folder).withColumns(conflicting_columns)
    )
    assert rows(resolved_df, "record_id", "payload", "payload_digest", "original")[
        2:
    ] == [
        ("<urn:3>", b"old", digest(b"old"), "own"),
        ("<urn:4>", b"new", digest(b"new"), "own"),
        ("<urn:5>", None, "sha256:00ff", "own"),
    ]


def test_deduplication_preserves_revisit_of_earlier_crawl(spark, folder):
    write_external_archive(
        folder / "all" / "earlier", (1, "response", {"X-Page-ID": 1}, b"first")
    )
    write_external_archive(
        folder / "later",
        (
            2,
            "revisit",
            {"X-Page-ID": 2, "WARC-Refers-To": "<urn:1>"},
            b"HTTP/1.1 304\r\n\r\n",
        ),
        (3, "response", {"X-Page-ID": 3}, b"twice"),
        (4, "response", {"X-Page-ID": 4}, b"twice"),
    )
    deduplicate_archives(folder / "later", folder / "all" / "lean")
    stored = read_decompressed_archives(folder / "all" / "lean")
    assert stored.count(b"twice") == stored.count(b"WARC-Record-ID: <urn:2>") == 1
    resolved_df = resolve_revisits(read_records(folder / "all"))
    assert rows(resolved_df, "page_id", "record_type", "refers_to", "payload") == [
        (1, "response", None, b"first"),
        (2, "revisit", 1, b"first"),
        (3, "response", None, b"twice"),
        (4, "revisit", 3, b"twice"),
    ]


def test_empty_input_produces_no_records(spark, folder):
    write_archives(create_df(spark, SCHEMA, []), folder)
    assert rows(resolve_revisits(read_records(folder))) == []


def test_warc_revisits_query_reports_every_page(spark, data_dir):
    pages = rows(queries.read_table(spark, data_dir, "pages"), "page_id", "html")
    first_id_by_html = {html: page_id for page_id, html in reversed(pages)}
    assert rows(queries.warc_revisits(spark, data_dir)) == [
        (n, len(html.encode()), digest(html.encode()))
        + (
            ("response", None)
            if first_id_by_html[html] == n
            else ("revisit", first_id_by_html[html])
        )
        for n, html in pages
    ]
